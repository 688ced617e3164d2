"""The index of stored ids: right answers, few runs, and reads that follow the batch."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from txnlens.streaming.key_index import KeyIndex


@pytest.fixture
def index(spark, tmp_path):
    return KeyIndex(spark, str(tmp_path / "keys"), bucket_rows=500)


def ids(spark, start: int, end: int):
    return spark.range(start, end).select(F.sha2(F.col("id").cast("string"), 256).alias("transaction_id"))


def bytes_of(rows) -> int:
    """The size of all files that ``rows`` come from."""
    files = {row[0] for row in rows.select(F.input_file_name()).distinct().collect()}
    return sum(Path(f.removeprefix("file://")).stat().st_size for f in files)


def test_finds_exactly_the_stored_ids(spark, index):
    assert index.stored(ids(spark, 0, 5)).count() == 0
    for batch in range(6):
        index.add(ids(spark, 100 * batch, 100 * batch + 100), batch, batch)
        index.merge()
    assert len(index.runs()) <= 3 and sum(run.rows for run in index.runs()) == 600
    found = index.stored(ids(spark, 550, 650)).collect()
    assert sorted(found) == sorted(ids(spark, 550, 600).collect())


def test_reads_follow_the_batch_and_not_the_store(spark, index):
    wanted, read = ids(spark, 5, 8), []
    for batch, size in enumerate((20_000, 80_000)):
        index.add(ids(spark, 0, size), 0, batch)
        assert index.stored(wanted).count() == 3
        read.append(bytes_of(index.touched(index.runs()[0], wanted)))
    assert len(index.runs()) == 1 and read[1] < 1.3 * read[0]


def test_an_unfinished_run_is_not_read(spark, index):
    index.add(ids(spark, 0, 10), 0, 0)
    index.add(ids(spark, 10, 20), 1, 1)
    (Path(index.root) / index.runs()[1].folder / "_SUCCESS").unlink()
    assert [run.last for run in index.runs()] == [0]
