"""Audit how text filters overlap: what each would remove at each place in a chain of them.

A two-state transducer reads the bytes of every text once. A table gives each byte its class: whether it is part
of a word, a capital, a symbol, the beginning of a character. Where the state turns to white space a word ends, and its
span goes into a hash table that compares the words themselves. The filters then judge these counts. Only
how many documents fail which set of filters is kept, and every order of the filters is worked out from that small table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.llm.textmap import map_texts
from txnlens.sources.tables import read_table

IN_WORD, CAPITAL, SYMBOL, CHARACTER = 1, 2, 4, 8
SYMBOLS = b"#$%&*|"
#: What each byte is. ASCII white space is no part of a word; bytes 80 to BF go on with a character begun before.
BYTE_CLASSES = np.array(
    [
        IN_WORD * (b != 32 and not 9 <= b <= 13) | CAPITAL * (65 <= b <= 90) | SYMBOL * (b in SYMBOLS) | CHARACTER * (not 0x80 <= b < 0xC0)
        for b in range(256)
    ],
    np.uint8,
)
#: Bytes read at once; the state is carried from one stretch to the next.
STRETCH = 1 << 20

COUNTS = {"n_words": "long", "n_distinct": "long", "n_capitals": "long", "n_symbols": "long", "n_chars": "long", "digest": "binary"}

#: Stands for the condition that a smaller id has the same text.
REPEATED = "repeated"
#: Filters by letter, each with the condition on ``COUNTS`` under which a text fails it: short, repetitive, many capitals, symbols, repeated.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
    "E": REPEATED,
}


def word_spans(data: bytes, classes: Callable[[np.ndarray], None]) -> Iterator[tuple[int, int]]:
    """The spans of all words of ``data``; ``classes`` is given the byte classes of each stretch on the way."""
    begun = -1  # where the word began that is still open, or -1 in white space
    for at in range(0, len(data), STRETCH):
        found = BYTE_CLASSES[np.frombuffer(data, np.uint8, min(STRETCH, len(data) - at), at)]
        classes(found)
        state = np.concatenate(([begun >= 0], (found & IN_WORD) > 0))
        turns = (np.flatnonzero(state[1:] != state[:-1]) + at).tolist()
        if begun >= 0:
            turns.insert(0, begun)
        begun = turns.pop() if len(turns) % 2 else -1
        yield from zip(turns[::2], turns[1::2])
    if begun >= 0:
        yield begun, len(data)


def count_text(text: str | None) -> tuple[int, int, int, int, int, bytes]:
    """The ``COUNTS`` of a whole text; null is like empty."""
    data = (text or "").encode()
    totals = np.zeros(3, np.int64)

    def add(found: np.ndarray) -> None:
        totals[:] += [np.count_nonzero(found & kind) for kind in (CAPITAL, SYMBOL, CHARACTER)]

    n_words, words = 0, set()
    for start, end in word_spans(data, add):
        n_words += 1
        words.add(data[start:end])
    return (n_words, len(words), *totals.tolist(), blake2b(data, digest_size=16).digest())


def failed_sets(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """How many documents ``n`` fail exactly the filters ``fails`` (letters in order), by ``part``, ``good`` and ``toxic``.

    Equal texts are counted per part before they meet, so a text that a third of all documents share is no large group.
    """
    counted = map_texts(docs, lambda: count_text, COUNTS, keep=("doc_id", "part"))
    fails = F.concat(*(F.when(F.expr(test), letter).otherwise("") for letter, test in filters.items() if test != REPEATED), F.lit(""))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    marked = counted.select("doc_id", "part", "digest", fails.alias("fails")).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    kinds = ["part", "fails", "good", "toxic"]
    repeated = "".join(letter for letter, test in filters.items() if test == REPEATED)
    if not repeated:
        return marked.groupBy(kinds).agg(F.count("*").alias("n"))
    by_id = marked.groupBy("digest", "doc_id", *kinds).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")
    by_text = by_id.groupBy("digest", *kinds).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"), first)
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    fresh = F.col("unnamed") + F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    in_order = F.array_join(F.array_sort(F.split(F.concat("fails", F.lit(repeated)), "")), "")
    both = F.array(F.struct("fails", F.col("fresh").alias("n")), F.struct(in_order.alias("fails"), (F.col("n") - F.col("fresh")).alias("n")))
    split = by_text.withColumn("fresh", fresh).select("part", "good", "toxic", F.inline(both))
    return split.where("n > 0").groupBy(kinds).agg(F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS, part: str = "lang") -> DataFrame:
    """What each of ``filters`` does at each place of every order in which they can be applied.

    ``filters`` maps single letters to conditions, see ``FILTERS``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. One row for each value
    of the column ``part`` (null counts as empty), ``filter_order`` and ``step``, with numbers of documents of that part:
    ``kept`` after the step, ``removed`` in it, ``redundant`` (fail this filter, but went before), ``unique_fails`` (fail this filter
    only), ``good_lost`` and ``toxic_lost`` (removed here and labelled so), and ``shapley``, what the filter removes summed over
    all orders. Null texts are empty. Repeated rows count each; those with the same smallest id are no repeats of each
    other, and rows without an id neither are repeats nor make any. Of repeated labels the highest counts. An
    empty table has no parts and gives no rows.
    """
    parts = docs.select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    orders = ["".join(order) for order in permutations(filters)]
    places = F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    chains = failed_sets(parts, labels, filters).select("*", F.explode(F.lit(orders)).alias("filter_order")).select("*", places)
    chains = chains.withColumns(
        {
            "fails_here": F.expr("contains(fails, substr(filter_order, step, 1))"),
            "still_here": F.expr("translate(fails, left(filter_order, step - 1), '') = fails"),
            "only_here": F.expr("fails = substr(filter_order, step, 1)"),
        }
    )
    total = lambda test, n="n": F.coalesce(F.sum(F.when(F.expr(test), F.expr(n))), F.lit(0)).cast("long")
    return chains.groupBy("part", "filter_order", "step").agg(
        total("still_here AND NOT fails_here").alias("kept"),
        total("still_here AND fails_here").alias("removed"),
        total("NOT still_here AND fails_here").alias("redundant"),
        total("only_here").alias("unique_fails"),
        total("still_here AND fails_here AND good").alias("good_lost"),
        total("still_here AND fails_here AND toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in equally many orders.
        total("fails_here", f"n * {factorial(len(filters))} div length(fails)").alias("shapley"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much do five common text filters overlap, by language, in every order?"""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
