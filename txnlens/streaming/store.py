"""Append-only keyed stores with insert-if-absent commits.

A store is an optional read-only base table plus one folder per committed
micro-batch (``batch_id=N``). A folder counts from the moment Spark marks its write as
complete, so the rows of one batch become visible together, and a half-written
batch not at all. A batch that is replayed after its commit is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.sources.catalog import add_batches
from txnlens.streaming.key_index import BEFORE, KeyIndex


class BatchFolders:
    """Folders ``batch_id=N`` under one root, written once per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def ids(self) -> list[int]:
        """Committed batch ids: those whose folder has the marker that Spark writes last. No data is read."""
        context = self.spark.sparkContext
        markers = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch_id=*/_SUCCESS")
        found = markers.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(markers)
        return sorted(int(f.getPath().getParent().getName().removeprefix("batch_id=")) for f in found or [])

    def read_one(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.path(batch_id))

    def read(self) -> DataFrame | None:
        """All committed folders, with their ``batch_id``; None before the first commit."""
        ids = self.ids()
        return self.spark.read.option("basePath", self.root).parquet(*map(self.path, ids)) if ids else None


class KeyedStore:
    """Rows keyed by ``key``: a base table plus committed batches.

    ``columns`` fixes the stored columns and their order. An index of the keys lies beside the batches.
    Committed batches also appear in the catalog's table ``table``, if one is named; batches that a stopped
    run committed but did not add come first.
    """

    def __init__(self, spark: SparkSession, root: str, columns: list[str], base: DataFrame | None = None, key: str = "transaction_id", table: str | None = None):
        self.spark = spark
        self.table = table
        self.index = KeyIndex(spark, f"{root.rstrip('/')}-keys", key)
        self.batches = BatchFolders(spark, root)
        self.columns = columns
        self.base = base.select(*columns) if base is not None else None
        self.key = key
        if table:
            add_batches(spark, table, self.batches.ids())

    def read(self, excluding_batch: int | None = None) -> DataFrame | None:
        """Everything stored; optionally without one batch's own folder."""
        parts = []
        if self.base is not None:
            parts.append(self.base)
        committed = self.batches.read()
        if committed is not None:
            if excluding_batch is not None:
                committed = committed.where(F.col("batch_id") != F.lit(excluding_batch))
            parts.append(committed.select(*self.columns))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def stored_keys(self, rows: DataFrame, before_batch: int) -> DataFrame:
        """Keys of ``rows`` that the base table or a batch before ``before_batch`` has, from the index.

        Batches that are not indexed yet are added first.
        """
        last = max((run.last for run in self.index.runs()), default=BEFORE - 1)
        if last < BEFORE and self.base is not None:
            self.index.add(self.base.where(F.col(self.key).isNotNull()), BEFORE, BEFORE)
        for batch_id in self.batches.ids():
            if last < batch_id < before_batch:
                self.index.add(self.batches.read_one(batch_id), batch_id, batch_id)
        self.index.merge()
        return self.index.stored(rows)

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        self.batches.write(rows.select(*self.columns), batch_id)
        if self.table:
            add_batches(self.spark, self.table, [batch_id])
