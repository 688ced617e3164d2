"""Event messages: decode, validate, key checks and conversion to staging rows.

Input rows are messages of the transaction topic: ``log_offset``,
``publish_ts`` and ``value`` (the JSON body). Arrival order is log order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions import events as ev
from txnlens.schema import BASE_COLUMNS


def allow_repeated_keys(messages: DataFrame) -> None:
    """Let the session parse objects with a repeated key, which it would reject as invalid otherwise."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_events(messages: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per message: ``keep`` columns, ``decoded``, ``reason`` and the nine typed fields.

    ``decoded`` is true for accepted messages; for the others ``reason`` names
    the first rule broken and all nine fields are NULL. The body is parsed
    once and each field is looked up once; later steps reuse those columns. Of a repeated key the last value counts.
    """
    keep = ["log_offset"] if keep is None else keep
    allow_repeated_keys(messages)
    sealed = messages.select(*keep, F.col(value).alias("_value"), ev.sealed_body(F.col(value)).alias("_sealed"))
    parsed = sealed.select(*keep, "_value", ev.opened_body(F.col("_sealed"), F.col("_value")).alias("_body"))
    looked_up = parsed.select(
        *keep,
        "_value",
        "_body",
        *[ev.field(F.col("_body"), c).alias(f"_v_{c}") for c in BASE_COLUMNS],
    )
    # A body with any record field present is an object; only the rest need the full test.
    any_present = F.lit(False)
    for c in BASE_COLUMNS:
        any_present = any_present | F.col(f"_v_{c}").isNotNull()
    obj = F.col("_body").isNotNull() & (any_present | ev.is_object(F.col("_body")))
    looked_up = looked_up.select(*keep, "_value", obj.alias("_obj"), *[f"_v_{c}" for c in BASE_COLUMNS])
    typed = looked_up.select(
        *keep,
        "_value",
        "_obj",
        *[ev.json_type(F.col(f"_v_{c}")).alias(f"_t_{c}") for c in BASE_COLUMNS],
        *[ev.typed_value(F.col(f"_v_{c}"), c).alias(f"_x_{c}") for c in BASE_COLUMNS],
    )
    reason = ev.reject_reason(
        F.col("_obj"),
        {c: F.col(f"_t_{c}") for c in BASE_COLUMNS},
        {c: F.col(f"_x_{c}") for c in BASE_COLUMNS},
    )
    checked = typed.select(*keep, "_value", *[f"_x_{c}" for c in BASE_COLUMNS], reason.alias("reason"))
    ok = F.col("reason").isNull()
    row = F.struct(
        ok.alias("decoded"),
        F.col("reason"),
        *[F.when(ok, F.col(f"_x_{c}")).alias(c) for c in BASE_COLUMNS],
        F.col("_value").alias(value),
    )
    # The outcome leaves through a one-row generator. A later filter on it (``decoded``)
    # then stays above the decoding instead of being pushed down with every
    # lookup inlined into it, which would parse each body many times over.
    return checked.select(*keep, F.inline(F.array(row)))


def accepted_events(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted messages only: ``keep`` columns and the nine typed fields."""
    keep = ["log_offset"] if keep is None else keep
    return decode_events(messages, keep=keep).where("decoded").select(*BASE_COLUMNS, *keep)


def rejected_events(messages: DataFrame) -> DataFrame:
    """Messages that cannot be stored: log_offset, reason, and the value as received."""
    return decode_events(messages).where(~F.col("decoded")).select("log_offset", "reason", "value")


def project_event_fields(messages: DataFrame, value: str = "value") -> DataFrame:
    """Per JSON-object message: record keys it lacks (record order) and extra keys (sorted).

    A key present with a null value is not missing. Messages that are not JSON
    objects give no row.
    """
    required = F.array(*[F.lit(c) for c in BASE_COLUMNS])
    keys = F.json_object_keys(F.col(value))
    allow_repeated_keys(messages)
    body = ev.opened_body(ev.sealed_body(F.col(value)), F.col(value))
    objects = messages.where(ev.is_object(body)).select("log_offset", keys.alias("_keys"))
    return objects.select(
        "log_offset",
        F.filter(required, lambda k: ~F.array_contains(F.col("_keys"), k)).alias("missing_fields"),
        F.array_sort(F.array_distinct(F.filter(F.col("_keys"), lambda k: ~F.array_contains(required, k)))).alias(
            "extra_fields"
        ),
    )


def conform_staging(accepted: DataFrame, ingested_at: Column) -> DataFrame:
    """Accepted messages as staging rows stamped with one ingest time per batch."""
    return accepted.select(*BASE_COLUMNS, ingested_at.cast("timestamp").alias("ingested_at"), "log_offset")


def log_position(messages: DataFrame) -> list[str]:
    """The columns that place a message in its log. Offsets repeat across the partitions of a topic."""
    return [c for c in ("partition", "log_offset") if c in messages.columns]


def first_arrivals(accepted: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Per id, the message that comes first by partition (if any) and offset; later repeats go, identical or not.

    The per-id limit is applied on each map partition before the shuffle, so a
    hot id costs one row per partition, not all of its repeats.
    """
    w = Window.partitionBy(key).orderBy(*log_position(accepted))
    return accepted.withColumn("_arrival", F.row_number().over(w)).where(F.col("_arrival") == 1).drop("_arrival")


def new_rows_only(batch: DataFrame, stored: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Batch rows whose id is not stored yet; repeats inside the batch are all kept."""
    return batch.join(stored.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def rows_to_store(batch: DataFrame, stored: DataFrame, ingested_at: Column, key: str = "transaction_id") -> DataFrame:
    """Insert-if-absent: new ids only, first arrival per id, stamped with the commit time."""
    fresh = new_rows_only(first_arrivals(batch, key), stored, key)
    return fresh.select(*BASE_COLUMNS, ingested_at.cast("timestamp").alias("ingested_at"))


def encode_events_json(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """``key`` and one JSON body per row with the nine record fields in order."""
    return df.select(key, ev.encode_event(BASE_COLUMNS).alias("value"))


def lost_corrections(accepted: DataFrame, stored: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Accepted messages that were skipped as repeats although they differ from the row that was stored.

    The stored row is the one of ``stored`` or, for a new id, the first accepted message. One row per such
    message: its offset and id, the fields that differ, and the amount on either side.
    """
    fields = [c for c in BASE_COLUMNS if c != key]
    first = first_arrivals(accepted)
    kept = F.struct(*fields)
    old = stored.join(first, key, "left_semi").select(key, kept.alias("_kept"), F.lit(None).cast("bigint").alias("_from"))
    new = new_rows_only(first, stored, key).select(key, kept.alias("_kept"), F.col("log_offset").alias("_from"))
    skipped = accepted.join(old.unionByName(new), key).where(~F.col("log_offset").eqNullSafe(F.col("_from")))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_kept.{c}")), F.lit(c)) for c in fields]))
    return skipped.select(
        "log_offset",
        key,
        changed.alias("changed_fields"),
        F.col("_kept.amount").alias("stored_amount"),
        F.col("amount").alias("sent_amount"),
    ).where(F.size("changed_fields") > 0)
