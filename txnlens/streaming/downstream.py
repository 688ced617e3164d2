"""Tables kept current from the stream of newly stored transactions.

Both steps run after the store commit of a micro-batch and write only to the
batch's own folder, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators.aggregates import merge_merchant_partials, merchant_partials, rates_from_partials
from txnlens.operators.cleaning import clean_transactions, filter_positive_amount
from txnlens.operators.enrichment import enrich_transactions
from txnlens.schema import BASE_COLUMNS
from txnlens.streaming.store import BatchFolders

CLEAN_STREAM_COLUMNS = BASE_COLUMNS + ["risk_level", "amount_bucket"]
BASE_BATCH = -1


class CleanTableAppender:
    """Appends each batch's valid new rows, classified, to clean_transactions.

    Stored rows have unique, non-NULL ids, so cleaning a batch of new rows is
    just the amount filter; the initial table cleans the base store fully.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.folders = BatchFolders(spark, root)

    def initialise(self, base: DataFrame) -> None:
        self.folders.write(enrich_transactions(clean_transactions(base)).select(*CLEAN_STREAM_COLUMNS), BASE_BATCH)

    def __call__(self, new_rows: DataFrame, batch_id: int) -> None:
        rows = enrich_transactions(filter_positive_amount(new_rows)).select(*CLEAN_STREAM_COLUMNS)
        self.folders.write(rows, batch_id)

    def read(self) -> DataFrame:
        return self.folders.read().select(*CLEAN_STREAM_COLUMNS)


class MerchantRiskUpdater:
    """Keeps per-merchant fraud rates over everything stored so far.

    Each batch adds the partial sums of its valid new rows to the previous
    snapshot of partial sums and writes the result as its own snapshot. Readers
    get the rates of the newest committed snapshot, so there is always a whole table. Snapshots have one row per merchant, so the work per
    batch is bounded by the merchant vocabulary, not by the data or the number
    of batches. A replayed batch rebuilds the same snapshot from the same
    predecessor.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.snapshots = BatchFolders(spark, f"{root.rstrip('/')}/snapshots")
        self._last: int | None = None

    def initialise(self, base: DataFrame) -> None:
        self.snapshots.write(merchant_partials(clean_transactions(base)), BASE_BATCH)

    def _previous(self, batch_id: int) -> int | None:
        """The newest snapshot before ``batch_id``.

        Snapshots are listed for the first batch this object handles (a run may
        resume after earlier batches) and on a replay; afterwards the object
        remembers the one it wrote last.
        """
        if self._last is not None and self._last < batch_id:
            return self._last
        earlier = [i for i in self.snapshots.ids() if i < batch_id]
        return max(earlier) if earlier else None

    def __call__(self, new_rows: DataFrame, batch_id: int) -> None:
        increment = merchant_partials(filter_positive_amount(new_rows))
        previous = self._previous(batch_id)
        total = increment if previous is None else merge_merchant_partials(self.snapshots.read_one(previous), increment)
        self.snapshots.write(total, batch_id)
        self._last = batch_id

    def read(self) -> DataFrame:
        return rates_from_partials(self.snapshots.read_one(self.snapshots.ids()[-1]))
