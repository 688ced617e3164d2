"""The transaction record and the tables built on it."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a transaction event, in record order.
BASE_COLUMNS = [
    "transaction_id",
    "user_name",
    "account_number",
    "amount",
    "merchant",
    "transaction_type",
    "location",
    "timestamp",
    "is_fraud",
]

# Fields carried as text in an event.
TEXT_COLUMNS = [
    "transaction_id",
    "user_name",
    "account_number",
    "merchant",
    "transaction_type",
    "location",
]

# The staging store adds the commit time to the nine fields.
STAGING_COLUMNS = BASE_COLUMNS + ["ingested_at"]

AMOUNT_TYPE = T.DecimalType(12, 2)
LABEL_TYPE = T.ShortType()


def base_schema(timestamp_type: T.DataType | None = None) -> T.StructType:
    """The nine-column record. Events carry instants; extracts carry wall-clock times."""
    ts = timestamp_type or T.TimestampType()
    return T.StructType(
        [
            T.StructField("transaction_id", T.StringType()),
            T.StructField("user_name", T.StringType()),
            T.StructField("account_number", T.StringType()),
            T.StructField("amount", AMOUNT_TYPE),
            T.StructField("merchant", T.StringType()),
            T.StructField("transaction_type", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("timestamp", ts),
            T.StructField("is_fraud", LABEL_TYPE),
        ]
    )


def staging_schema() -> T.StructType:
    """The staging store: the nine fields and the commit time."""
    return base_schema().add(T.StructField("ingested_at", T.TimestampType()))


# Message log rows as a stream source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
