"""Drop lines that many documents repeat: menus, notices, templates.

The operator decides about lines without moving text. Each line becomes a hash, stored
once in the session's shared folder; hashes are
partitioned by range and sorted by document and position, so the first
occurrence in each document is met in one pass and documents are counted as they
stream by. The result is one keep bitmap per document, run-length coded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.llm.columns import ASCII_SPACE, ascii_lower, row_key
from txnlens.llm.storage import stored
from txnlens.sources.tables import read_table


def lines_of(text: str = "text") -> Column:
    """A text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``row``, ``at`` and a 128-bit ``line`` hash of every line of at least ``min_chars`` characters.

    Lines that differ only in outer white space or in the case of A-Z are equal.
    """
    # The row key hashes the whole text, so it is made before the lines part: once for each document, not for each line.
    texts = docs.select(row_key().alias("row"), "text")
    trimmed = F.btrim("text_line", F.lit(ASCII_SPACE))
    lines = texts.select("row", F.posexplode(lines_of()).alias("at", "text_line")).where(F.char_length(trimmed) >= min_chars)
    keyed = lines.select("row", "at", ascii_lower(trimmed).alias("key"))
    return keyed.select("row", "at", F.struct(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")).alias("line"))


def repeated_lines(lines: DataFrame, min_docs: int, shares: int) -> DataFrame:
    """Hashes of lines that stand in at least ``min_docs`` documents, with their first occurrence.

    A line's rows are dealt to ``shares`` parts by document, so one that is in a third
    of all documents is counted by many tasks; each part then counts as one row.
    """
    dealt = lines.withColumn("share", F.pmod(F.xxhash64("row"), F.lit(shares))).repartitionByRange("line", "share")
    in_order = Window.partitionBy("line", "share").orderBy("row", "at")
    firsts = dealt.withColumn("before", F.lag("row").over(in_order)).where("before IS NULL OR before <> row")
    return (
        firsts.groupBy("line", "share")
        .agg(F.count("*").alias("docs"), F.min(F.struct("row", "at")).alias("first"))
        .groupBy("line")
        .agg(F.sum("docs").alias("docs"), F.min("first").alias("first"))
        .where(F.col("docs") >= min_docs)
    )


def kept_runs(dropped: Column, n_lines: Column) -> Column:
    """The keep bitmap as runs ``(start, length)`` of kept lines, from the sorted positions of the dropped ones."""
    before, after = F.concat(F.array(F.lit(-1)), dropped), F.concat(dropped, F.array(n_lines))
    gaps = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")))
    return F.filter(gaps, lambda run: run["length"] > 0)


def line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False, shares: int = 64) -> DataFrame:
    """``row`` (see ``row_key``) and ``dropped``, the sorted positions of lines to drop, for documents that lose any.

    A line goes from every document if at least ``min_docs`` documents have it; with
    ``keep_first`` its first occurrence by id and position stays. Rows equal in id and text count as one document.
    """
    lines = stored(hashed_lines(docs, min_chars), "line-hashes")
    doomed = lines.join(repeated_lines(lines, min_docs, shares), "line")
    if keep_first:
        doomed = doomed.where(F.struct("row", "at") != F.col("first"))
    return doomed.groupBy("row").agg(F.array_sort(F.collect_set("at")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, **rule) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines it keeps, joined by line feeds.

    Further columns: ``n_lines`` (before dropping), ``n_dropped`` and ``kept``, the keep bitmap as
    runs of kept lines. ``rule`` is as in ``line_bitmaps``. A null or empty text is one empty line; columns
    of ``docs`` with these names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "kept")]
    marked = docs.select(F.struct(*columns).alias("doc"), row_key().alias("row")).join(line_bitmaps(docs, **rule), "row", "left")
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    counted = marked.select("doc", "dropped", F.size(lines_of("doc.text")).alias("n_lines")).withColumn("kept", kept_runs(dropped, F.col("n_lines")))
    # The lines are bound to a variable, so that a text is split once and not once for each run.
    joined = F.transform(
        F.array(lines_of("doc.text")),
        lambda lines: F.array_join(F.flatten(F.transform("kept", lambda run: F.slice(lines, run["start"] + 1, run["length"]))), "\n"),
    )[0]
    text = F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(joined)
    return counted.select(
        *(text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in columns),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.size(dropped).cast("long").alias("n_dropped"),
        "kept",
    )


def repeated_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share?"""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same result for SQL engines with list functions.
REPEATED_LINES_DROPPED_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(r.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE r.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated r USING (key)
GROUP BY doc_id
"""
