"""Judge texts by a table of quality thresholds.

A rule bounds one measure of a text: its length, the length of its words, its share of symbols,
of stop words or of repeated lines. All measures and rules become one projection
of Spark's own functions, so texts are read once and stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.sources.tables import read_table

#: A word: everything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that for it was on are as with be at by this have from or not but what all were when we there an "
    "der die das und ist nicht mit von zu den ein eine auf für im dem des auch als sich es an er aus bei nach wie "
    "le la les de des et est une un que qui dans en pour pas sur au avec ce il elle plus par sont ne se ou "
    "el los las y del que con una por para su no es al lo como más o pero sus".split()
)


@dataclass(frozen=True)
class Rule:
    """A text breaks the rule if ``measure`` (a key of ``MEASURES``) is below ``least`` or above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Shares for which the counts of a text ``t`` are set in relation. Texts without words have null shares, which break no rule.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "words": lambda t: t["n_words"],
    "repeated word share": lambda t: t["n_repeat_words"] / F.nullif(t["n_words"], F.lit(0)),
    "characters a word": lambda t: t["word_chars"] / F.nullif(t["n_words"], F.lit(0)),
    "symbols a word": lambda t: t["n_symbols"] / F.nullif(t["n_words"], F.lit(0)),
    "exclamation marks a word": lambda t: t["n_exclamations"] / F.nullif(t["n_words"], F.lit(0)),
    "stop word share": lambda t: t["n_stop_words"] / F.nullif(t["n_words"], F.lit(0)),
    "repeated line share": lambda t: t["n_dup_lines"] / F.nullif(t["n_lines"], F.lit(0)),
}

#: Rules that every text must keep, whatever else is asked of it.
BASE_RULES = (Rule("short", "words", least=50), Rule("repetitive", "repeated word share", most=0.5))
RULES = (
    Rule("word length", "characters a word", least=2, most=15),
    Rule("symbols", "symbols a word", most=0.1),
    Rule("shouting", "exclamation marks a word", most=0.2),
    Rule("stop words", "stop word share", least=0.05),
    Rule("repeated lines", "repeated line share", most=0.5),
)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many ``words`` stand in runs of ``size`` words that the text has twice or more, the first one included.

    Runs are compared by 64-bit hashes.
    """
    runs = F.transform(F.slice(words, 1, F.greatest(F.lit(0), F.size(words) - (size - 1))), lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size))))

    def counted(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        again = lambda all_: F.filter(all_, lambda p, i: (p["run"] == F.get(all_, i + 1)["run"]) | (F.coalesce(p["run"] == F.get(all_, i - 1)["run"], F.lit(False))))
        starts = F.sort_array(F.transform(bound(placed, again), lambda p: p["at"]))
        # A run covers its words up to the next run's start.
        covered = lambda at: F.aggregate(F.transform(at, lambda a, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - a, F.lit(size)))), F.lit(0), lambda n, k: n + k)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(starts, covered))

    return bound(runs, counted)


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Everything that is counted in a whole text, as a struct of longs; a null text has no words and no lines."""
    lines_with_words = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(WORD))
    of_words = lambda words: F.struct(
        F.size(words).alias("n_words"),
        F.char_length(F.array_join(words, "")).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(sorted(stop_words)))).alias("n_stop_words"),
    )
    of_lines = lambda lines: F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
    signs = F.struct(
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOL)).alias("n_symbols"),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit("!")).alias("n_exclamations"),
    )
    parts = F.struct(
        bound(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), of_words).alias("words"),
        bound(lines_with_words, of_lines).alias("lines"),
        signs.alias("signs"),
    )
    names = {"words": ("n_words", "word_chars", "n_repeat_words", "n_stop_words"), "lines": ("n_lines", "n_dup_lines"), "signs": ("n_symbols", "n_exclamations")}
    return bound(parts, lambda p: F.struct(*(p[part][n].cast("long").alias(n) for part, ns in names.items() for n in ns)))


def broken_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    """The names of all ``rules`` that a text with these ``counts`` breaks, in the order of the table."""
    broken = []
    for rule in rules:
        value = MEASURES[rule.measure](counts)
        outside = [value < rule.least] * (rule.least is not None) + [value > rule.most] * (rule.most is not None)
        broken += [F.when(test, F.lit(rule.name)) for test in outside]
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, base_rules: Sequence[Rule] = BASE_RULES, stop_words: Collection[str] = STOP_WORDS) -> DataFrame:
    """``docs`` with the counts of every text, ``base_broken`` and ``broken``, the names of the rules that it breaks, and ``kept``.

    A text is kept if it breaks none. Null, empty and blank texts have no words: they break the rule on length only. Each row is
    judged on its own, so repeated rows get equal results, and an empty table gives an empty one. Columns of ``docs``
    that have the name of a new one are replaced. Stop words are those of four languages; for others give ``stop_words``.
    """
    judged = lambda counts: F.struct(counts.alias("counts"), broken_rules(counts, base_rules).alias("base_broken"), broken_rules(counts, rules).alias("broken"))
    names = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")
    new = {*names, "base_broken", "broken", "kept"}
    found = docs.select(F.struct(*(c for c in docs.columns if c not in new)).alias("doc"), bound(text_counts(F.col("text"), stop_words), judged).alias("found"))
    return found.select(
        "doc.*", *(f"found.counts.{n}" for n in names), "found.base_broken", "found.broken", ((F.size("found.base_broken") == 0) & (F.size("found.broken") == 0)).alias("kept")
    )


def documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents keep all quality rules?"""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (F.size("base_broken") > 0).alias("base_failed"), "kept", "broken")
