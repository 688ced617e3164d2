"""Merkle fingerprints of texts.

A text is a tree: sections (parted by empty lines) of paragraphs (lines) of
sentences, long ones in pieces. Every node's hash is made from its children's, so equal roots mean equal
texts, and where two trees differ, equal branches need no further look. A fingerprint
is written as the root's hash and a short hash for every sentence, with ``,`` between
sentences, ``;`` between paragraphs and ``/`` between sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.llm.columns import row_key
from txnlens.llm.storage import checkpointed
from txnlens.sources.tables import read_table

SENTENCE_END = r"(?<=[.!?])(?= )"
#: Pieces of a sentence. One ends after 80 characters or more, at the first word whose last character is among the
#: first four of the next word, so that pieces meet again behind a change; without such a word, after 240 characters.
PIECE = r"(?s).{79,238}?(\S)(?= \S{0,3}\1)|.{240}|.+|^$"
SHORT = 8  # hex digits of a sentence's hash that the fingerprint shows


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text; null counts as empty."""
    nodes = lambda parts: F.md5(F.array_join(F.transform(parts, lambda p: p["node"]), ","))
    shown = lambda parts, sign: F.array_join(F.transform(parts, lambda p: p["leaves"]), sign)
    level = lambda parts, sign: F.struct(nodes(parts).alias("node"), shown(parts, sign).alias("leaves"))
    bound = lambda value, body: F.transform(F.array(value), body)[0]  # evaluates value once
    sentence = lambda s: bound(F.md5(s), lambda h: F.struct(h.alias("node"), F.left(h, F.lit(SHORT)).alias("leaves")))
    pieces = lambda p: F.flatten(F.transform(F.split(p, SENTENCE_END), lambda s: F.regexp_extract_all(s, F.lit(PIECE), F.lit(0))))
    paragraph = lambda p: bound(F.transform(pieces(p), sentence), lambda parts: level(parts, ","))
    section = lambda s: bound(F.transform(F.split(s, "\n", -1), paragraph), lambda parts: level(parts, ";"))
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section)
    return bound(sections, lambda parts: F.concat_ws("/", nodes(parts), shown(parts, "/")))


def leaves(mark: Column) -> Column:
    """The distinct short sentence hashes of a fingerprint."""
    return F.array_distinct(F.split(F.substring(mark, 34, 2**31 - 1), "[,;/]"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: 1 for equal roots, else the share of sentences in both (Dice).

    Different texts stay below 1 even if they have the same sentences in another order.
    """
    total = lambda x: F.size(x["a"]) + F.size(x["b"])
    shared = lambda x: F.least(2.0 * F.size(F.array_intersect(x["a"], x["b"])) / total(x), 1 - 1 / total(x))
    both = F.transform(F.array(F.struct(leaves(a).alias("a"), leaves(b).alias("b"))), shared)[0]
    return F.when(F.left(a, F.lit(32)) == F.left(b, F.lit(32)), 1.0).otherwise(both)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions ``(section, paragraph)`` at which two fingerprints differ. Equal sections are not opened."""
    parts = lambda mark, sign: F.split(mark, sign)
    sections = F.arrays_zip(parts(F.substring(a, 34, 2**31 - 1), "/").alias("a"), parts(F.substring(b, 34, 2**31 - 1), "/").alias("b"))

    def opened(pair: Column, at: Column) -> Column:
        rows = F.arrays_zip(parts(F.coalesce(pair["a"], F.lit("")), ";").alias("a"), parts(F.coalesce(pair["b"], F.lit("")), ";").alias("b"))
        marked = F.transform(rows, lambda p, i: F.struct(at.alias("section"), i.alias("paragraph"), p["a"].eqNullSafe(p["b"]).alias("same")))
        return F.when(pair["a"].eqNullSafe(pair["b"]), F.filter(marked, lambda _: F.lit(False))).otherwise(F.filter(marked, lambda p: ~p["same"]))

    return F.transform(F.flatten(F.transform(sections, opened)), lambda p: F.struct(p["section"], p["paragraph"]))


def following(docs: DataFrame) -> DataFrame:
    """``row``, its length ``n_chars`` and ``next``, the row with the next lower id (the last is followed by the first).

    Ids are sorted by range over all tasks. Only one row for each range, its first, meets the others in one task.
    """
    ids = docs.select(row_key().alias("row"), F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars")).distinct()
    # Written once, so that a row's range cannot change between the two uses.
    ranges = checkpointed(ids.repartitionByRange(F.desc("row")).withColumn("range", F.spark_partition_id()))
    firsts = ranges.groupBy("range").agg(F.max("row").alias("first"))
    order = Window.orderBy("range")
    after = firsts.select("range", F.coalesce(F.lead("first").over(order), F.first("first").over(order)).alias("after"))
    inside = F.lead("row").over(Window.partitionBy("range").orderBy(F.desc("row")))
    return ranges.withColumn("inside", inside).join(F.broadcast(after), "range").select("row", "n_chars", F.coalesce("inside", "after").alias("next"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited text, and how alike they are.

    The edited text has its last third replaced by the beginning of the document with the next lower id
    (the lowest id takes the highest). Columns: ``doc_id``, ``n_chars``, ``edited``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the edited and to the next text.
    Null texts count as empty. Rows that are equal in id and text count once in the order and are all returned.
    """
    # Both joins read the same columns, so Spark shuffles the texts once; the id is in the row key.
    marked = docs.select(row_key().alias("row"), F.coalesce("text", F.lit("")).alias("text"), fingerprint(F.col("text")).alias("fingerprint"))
    # Each row asks the next one for the beginning that it needs, so no more text than that is sent.
    asked = following(docs).select(F.col("next").alias("row"), F.col("row").alias("for"), F.floor(F.col("n_chars") / 3).cast("int").alias("n"))
    sent = marked.join(asked, "row").select(F.col("for").alias("row"), "n", F.left("text", F.col("n")).alias("begins"), F.col("fingerprint").alias("next_fingerprint"))
    kept = F.left("text", F.char_length("text") - F.col("n"))
    pairs = marked.join(sent.dropDuplicates(["row"]), "row").withColumn("edited", F.concat(kept, "begins"))
    edited = pairs.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return edited.select(
        F.col("row.id").alias("doc_id"),
        F.char_length("text").cast("long").alias("n_chars"),
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do fingerprints tell an edited copy of a document from another document?"""
    compared = compare_with_edits(read_table(spark, data_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
