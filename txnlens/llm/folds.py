"""Which rows a model may learn from, and samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def about(rows: DataFrame, n: int, doc_id: str = "doc_id") -> DataFrame:
    """All ``rows``, or where there are more than ``n``, a fixed random choice of about ``n`` of them by id.

    Counting reads only the columns that decide which rows there are. The choice
    depends on the ids alone, so a rerun of a lost task picks the same rows.
    """
    total = rows.count()
    if total <= n:
        return rows
    steps = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.col(doc_id), F.lit("sample")), F.lit(steps)) < int(steps * n / total))


def about_of_each(rows: DataFrame, n: int, group: str, least: int = 50, doc_id: str = "doc_id") -> DataFrame:
    """Like ``about``, but no value of the string column ``group`` is missed.

    Of a value that would be rare in an even choice, about ``least`` rows are taken, or fewer where there are so
    many values that this would more than double the sample; at least one row always.
    """
    steps = 1 << 30
    place = F.pmod(F.xxhash64(F.col(doc_id), F.lit("sample")), F.lit(steps))
    found = rows.groupBy(group).agg(F.count("*").alias("rows"), F.min(place).alias("first")).collect()  # one row for each value
    total = sum(r["rows"] for r in found)
    if total <= n:
        return rows
    even, least = int(steps * n / total), min(least, n // len(found))
    limits = {r[group]: max(min(steps, int(steps * least / r["rows"])), r["first"] + 1) for r in found}
    rare = [F.lit(x) for value, limit in limits.items() if limit > even for x in (value, limit)]
    return rows.where(place < (F.coalesce(F.create_map(*rare)[F.col(group)], F.lit(even)) if rare else F.lit(even)))
