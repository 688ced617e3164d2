"""Find passages of evaluation benchmarks in training documents.

A positional inverted index holds where words stand in the training texts. Every
benchmark window of ``width`` words is looked up by its two rarest words: the
position list of the one, shifted by their distance, is intersected with the list of
the other. Only the rare words that look-ups need are indexed; common words never
leave their documents. What the lists agree on is then compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.columns import ascii_lower, row_key
from txnlens.llm.storage import stored
from txnlens.sources.tables import read_table

#: A word: digits, letters a-z and all characters beyond ASCII. Java matches such a list of ranges much faster than its complement.
WORD = r"[0-9a-z\x80-\x{10FFFF}]+"


def words(text: Column) -> Column:
    """All words of a text in order, A-Z lower-cased; none for a null text."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id`` and ``phrase`` (an array) for every ``width`` consecutive words of an item, or all words of a shorter one."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (width - 1)))
    return items.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), width).alias("phrase"))


def word_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each ``term`` occurs in all texts; terms that never do are left out."""
    return docs.select(F.explode(words(F.col("text"))).alias("term")).join(terms, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))


def rarest_pairs(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ``phrase`` its rarest word ``term`` at ``at`` and the next rarest ``other``, ``gap`` words on.

    Phrases with a word that no document has are left out. In a phrase of one word both are that word.
    """
    placed = phrases.select("phrase", F.posexplode("phrase").alias("at", "term")).join(counts, "term")
    found = placed.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("n", "at", "term"))).alias("found")).where(F.size("found") == F.size("phrase"))
    second = F.coalesce(F.get("found", F.lit(1)), F.col("found")[0])
    return found.select("phrase", F.col("found")[0]["term"].alias("term"), F.col("found")[0]["at"].alias("at"), second["term"].alias("other"), (second["at"] - F.col("found")[0]["at"]).alias("gap"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings ``term``, ``row`` (see ``row_key``) and ``at`` of all ``terms`` in all texts."""
    return docs.select(row_key().alias("row"), F.posexplode(words(F.col("text"))).alias("at", "term")).join(terms, "term", "left_semi").distinct()


def near_pairs(index: DataFrame, pairs: DataFrame, slop: int) -> DataFrame:
    """Places where both words of a pair stand at their distance, give or take ``slop`` words.

    ``row``, ``term``, ``other``, ``gap``, ``at`` (where ``term`` stands) and ``shift``, 0 where the distance is exact.
    """
    shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("shift")
    wanted = index.join(pairs, "term").select("row", "term", "other", "gap", "at", shifts)
    others = index.select("row", F.col("term").alias("other"), F.col("at").alias("expected"))
    return wanted.withColumn("expected", F.col("at") + F.col("gap") + F.col("shift")).join(others, ["row", "other", "expected"], "left_semi")


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, slop: int = 2) -> DataFrame:
    """How much of every document stands in ``benchmark`` (``item_id``, ``text``).

    Columns: ``doc_id``, ``row``, ``n_words``; ``n_hit``, the words inside a benchmark window; ``items``, the sorted ids
    (as strings) of the items with such windows; ``n_near``, the places where the two rarest words
    of a window stand together within ``slop`` words of their distance, but not at it.
    Null and empty texts have no words. An item's null id is skipped in ``items``, its words still hit. Rows equal in
    id and text share one result. Each of them is returned.
    """
    windows = benchmark_windows(benchmark, width)
    phrases = windows.select("phrase").distinct()
    # The word lists are written first: Spark then knows how small they are and need not shuffle the texts' words.
    vocabulary = stored(phrases.select(F.explode("phrase").alias("term")).distinct(), "benchmark-words")
    lookups = stored(rarest_pairs(phrases, word_counts(docs, vocabulary)), "benchmark-lookups")
    terms = stored(lookups.select(F.explode(F.array("term", "other")).alias("term")).distinct(), "benchmark-rare-words")
    index = stored(positional_index(docs, terms), "positional-index")
    places = near_pairs(index, lookups.select("term", "other", "gap").distinct(), slop)
    near = F.when(F.col("shift") != 0, F.struct("term", "other", "gap", "at"))
    exact = places.where("shift = 0").join(lookups.withColumnRenamed("at", "offset"), ["term", "other", "gap"])
    found = exact.select("row", F.struct((F.col("at") - F.col("offset")).alias("start"), "phrase").alias("window")).where("window.start >= 0")
    by_row = found.groupBy("row").agg(F.collect_set("window").alias("windows"))
    near_by_row = places.groupBy("row").agg(F.count_distinct(near).alias("n_near"))

    texts = docs.select("doc_id", row_key().alias("row"), "text").join(by_row, "row", "left").select("doc_id", "row", words(F.col("text")).alias("words"), "windows")
    # Both sides are bound to variables, so that a text is cut into words once.
    equal = F.transform(
        F.array("words"), lambda text: F.filter("windows", lambda w: F.slice(text, w["start"] + 1, F.size(w["phrase"])) == w["phrase"])
    )[0]
    checked = texts.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.when(F.col("windows").isNotNull(), equal).alias("hits"))
    inside = F.flatten(F.transform("hits", lambda w: F.sequence(w["start"], w["start"] + F.size(w["phrase"]) - 1)))
    hits = checked.select(
        "doc_id",
        "row",
        "n_words",
        F.coalesce(F.size(F.array_distinct(inside)), F.lit(0)).cast("long").alias("n_hit"),
        F.array_distinct(F.transform("hits", lambda w: w["phrase"])).alias("phrases"),
    )
    hits = stored(hits, "benchmark-hits")
    hit_phrases = hits.select("row", F.explode("phrases").alias("phrase")).distinct()
    items = hit_phrases.join(windows.distinct(), "phrase").groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (
        hits.drop("phrases")
        .join(items, "row", "left")
        .join(near_by_row, "row", "left")
        .withColumns({"items": F.coalesce("items", F.array().cast("array<string>")), "n_near": F.coalesce("n_near", F.lit(0))})
    )


def is_contaminated(share: int = 20) -> Column:
    """True if benchmark windows cover at least one in ``share`` words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and from which items?"""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "n_near",
    )
