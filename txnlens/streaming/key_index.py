"""An index of stored ids, so that a micro-batch reads only a small part of them.

Ids lie in runs, each cut into buckets by hash. A look-up reads the buckets that its ids fall into and no others, so
its cost follows the batch and not the store. Every committed batch becomes a run. Neighbouring runs of similar size
are merged, which keeps their number near the logarithm of the number of batches.

The index holds nothing of its own: runs are made from committed batches only, at the beginning of a later
batch. One that was cut off in the middle has no marker and is made again. Runs that a merged one has
replaced are no longer read and can be deleted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The batch id under which rows count that were stored before the first batch.
BEFORE = -1


class Run(NamedTuple):
    """Ids of the batches ``first`` to ``last``; the folder's name says it all."""

    first: int
    last: int
    buckets: int
    rows: int

    @property
    def folder(self) -> str:
        return "_".join(map(str, self))


class KeyIndex:
    """The ids of ``key`` under ``root``, about ``bucket_rows`` in a bucket."""

    def __init__(self, spark: SparkSession, root: str, key: str = "transaction_id", bucket_rows: int = 100_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.bucket_rows = bucket_rows

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def runs(self) -> list[Run]:
        """The complete runs that are in use, by batch: those that no larger run contains."""
        context = self.spark.sparkContext
        markers = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/*/_SUCCESS")
        found = markers.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(markers)
        every = [Run(*map(int, f.getPath().getParent().getName().split("_"))) for f in found or []]
        used: list[Run] = []
        for run in sorted(every, key=lambda r: (r.first, -r.last)):
            if not used or run.last > used[-1].last:
                used.append(run)
        return used

    def add(self, ids: DataFrame, first: int, last: int) -> None:
        """Write the ids of the batches ``first`` to ``last`` as one run."""
        rows = ids.count()
        run = Run(first, last, max(1, -(-rows // self.bucket_rows)), rows)
        dealt = ids.select(self.key, self._bucket(run.buckets).alias("bucket"))
        # One file for each bucket, its ids in order.
        ordered = dealt.repartition("bucket").sortWithinPartitions("bucket", self.key)
        ordered.write.partitionBy("bucket").mode("overwrite").parquet(f"{self.root}/{run.folder}")

    def _read(self, run: Run) -> DataFrame:
        return self.spark.read.schema(f"{self.key} string, bucket int").parquet(f"{self.root}/{run.folder}")

    def merge(self) -> None:
        """Merge the newest runs until each is more than twice as large as the next."""
        runs = self.runs()
        newest = [runs.pop()] if runs else []
        while runs and runs[-1].rows <= 2 * sum(r.rows for r in newest):
            newest.insert(0, runs.pop())
        if len(newest) > 1:
            ids = self._read(newest[0])
            for run in newest[1:]:
                ids = ids.unionByName(self._read(run))
            self.add(ids, newest[0].first, newest[-1].last)

    def touched(self, run: Run, ids: DataFrame) -> DataFrame:
        """The buckets of ``run`` into which any of ``ids`` falls. Only their numbers are gathered, and only their files are read."""
        buckets = [r["bucket"] for r in ids.select(self._bucket(run.buckets).alias("bucket")).distinct().collect()]
        return self._read(run).where(F.col("bucket").isin(buckets))

    def stored(self, ids: DataFrame) -> DataFrame:
        """Those of ``ids`` that the index has, each once for every run that holds it."""
        wanted = ids.select(self.key)
        found = wanted.limit(0)
        for run in self.runs():
            if run.rows:
                found = found.unionByName(self.touched(run, wanted).select(self.key).join(wanted, self.key, "left_semi"))
        return found
