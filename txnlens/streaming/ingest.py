"""Stream ingest: decode messages, reject bad ones, store each new id once.

Each micro-batch runs, inside ``foreachBatch``:

1. decode and validate every message (one pass, cached for the batch);
2. write rejects with their reason to the rejects table;
3. drop accepted messages whose id is stored or that repeat an earlier
   message of the batch (lowest partition and offset win), stamp the commit time
   and append them to the store;
4. record a one-row audit of the batch: read, rejected, accepted, skipped as
   repeats, newly stored;
5. hand the new rows to any downstream step (clean table, merchant rates).

Every write goes to the batch's own ``batch_id=N`` folder, and the check for
stored ids ignores that folder. A batch that is replayed after its commit leaves the
store as it is: nothing is stored twice or stamped anew. The streaming
checkpoint makes a restart resume after the last committed batch.

Scale note: repeats within the batch are reduced first. Stored ids are looked up in an index
(see ``key_index``), of which a micro-batch reads only the buckets that its ids fall into.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnlens.operators.events import decode_events, first_arrivals, log_position, new_rows_only
from txnlens.schema import BASE_COLUMNS, STAGING_COLUMNS
from txnlens.sources.catalog import ensure_staging
from txnlens.streaming.store import BatchFolders, KeyedStore

Clock = Callable[[int], dt.datetime]


class UnstorableMessage(ValueError):
    """Ends a strict ingest: says where the first message that cannot be stored lies, and why."""


def utc_now(batch_id: int) -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class IngestSink:
    """``foreachBatch`` handler that stores every new transaction once.

    ``store`` receives staging rows (``ingested_at`` stamped by ``clock``).
    ``keep_offset`` stores ``log_offset`` as well (for a dedup-only output).
    ``downstream`` callables get ``(new_rows, batch_id)`` after the commit.
    With ``strict`` the first message that cannot be stored ends the run in an error, once everything
    before it is committed; a restart stops at the same message and stores nothing new.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: KeyedStore,
        rejects_root: str | None = None,
        audit_root: str | None = None,
        clock: Clock = utc_now,
        stamp: bool = True,
        downstream: list[Callable[[DataFrame, int], None]] | None = None,
        strict: bool = False,
    ):
        self.spark = spark
        self.store = store
        self.rejects = BatchFolders(spark, rejects_root) if rejects_root else None
        self.audit = BatchFolders(spark, audit_root) if audit_root else None
        self.clock = clock
        self.stamp = stamp
        self.downstream = downstream or []
        self.strict = strict

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        position = log_position(batch)
        cached = decoded = decode_events(batch.select(*position, "value"), keep=position).persist()
        try:
            stop = None
            if self.strict:
                stop = decoded.where(~F.col("decoded")).orderBy(*position).select(*position, "reason").first()
            if stop:
                bound = F.struct(*[F.lit(stop[c]).cast("bigint") for c in position])
                decoded = decoded.where(F.struct(*[F.col(c).cast("bigint") for c in position]) < bound)
            # Counts ride on the writes as observations instead of extra passes.
            seen_msgs, seen_new = Observation(f"messages_{batch_id}"), Observation(f"stored_{batch_id}")
            observed = decoded.observe(
                seen_msgs,
                F.count(F.lit(1)).alias("messages_read"),
                F.count_if(~F.col("decoded")).alias("rejected"),
                F.count_if(F.col("decoded")).alias("accepted"),
            )
            rejected = observed.where(~F.col("decoded")).select(*position, "reason", "value")
            if self.rejects is not None:
                self.rejects.write(rejected, batch_id)
            else:
                rejected.write.format("noop").mode("overwrite").save()
            accepted = decoded.where("decoded").select(*BASE_COLUMNS, *position)
            arrivals = first_arrivals(accepted)
            new_rows = new_rows_only(arrivals, self.store.stored_keys(arrivals, before_batch=batch_id))
            if self.stamp:
                at = self.clock(batch_id)
                new_rows = new_rows.withColumn("ingested_at", F.lit(at).cast("timestamp"))
            replayed = batch_id in self.store.batches.ids()
            if not replayed:  # a committed batch keeps its rows and their commit time
                self.store.commit(new_rows.observe(seen_new, F.count(F.lit(1)).alias("stored_new")), batch_id)
            if self.audit is not None:
                msgs, stored_new = seen_msgs.get, self.store.batches.read_one(batch_id).count() if replayed else int(seen_new.get["stored_new"])
                row = (
                    int(msgs["messages_read"]),
                    int(msgs["rejected"]),
                    int(msgs["accepted"]),
                    int(msgs["accepted"]) - stored_new,
                    stored_new,
                )
                self.audit.write(
                    self.spark.createDataFrame(
                        [row],
                        "messages_read bigint, rejected bigint, accepted bigint, duplicates_skipped bigint, stored_new bigint",
                    ),
                    batch_id,
                )
            if self.downstream:
                committed = self.spark.read.parquet(self.store.batches.path(batch_id))
                for step in self.downstream:
                    step(committed, batch_id)
            if stop:
                at = ", ".join(f"{c} {stop[c]}" for c in position)
                raise UnstorableMessage(f"message at {at} cannot be stored: {stop['reason']}")
        finally:
            cached.unpersist()


def run_ingest(
    messages: DataFrame,
    sink: IngestSink,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the ingest query; with ``available_now`` it stops when the log is consumed."""
    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def staging_store(spark: SparkSession, root: str, base: DataFrame | None, namespace: str | None = None) -> KeyedStore:
    """The staging store: ten staging columns keyed by transaction_id.

    With a ``namespace``, its table ``raw_transactions`` is created if absent and shows what the stream has stored.
    """
    table = ensure_staging(spark, namespace, location=root, batches=True) if namespace else None
    return KeyedStore(spark, root, STAGING_COLUMNS, base, table=table)


def dedup_store(spark: SparkSession, root: str) -> KeyedStore:
    """A first-arrival store of decoded messages, keeping their offsets."""
    return KeyedStore(spark, root, BASE_COLUMNS + ["log_offset"], None)
