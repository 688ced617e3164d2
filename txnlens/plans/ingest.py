"""Table-level entry points for event decoding, validation and insert-if-absent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import events
from txnlens.schema import BASE_COLUMNS, STAGING_COLUMNS
from txnlens.sources.tables import read_table
from txnlens.streaming.store import KeyedStore
from txnlens.workspace import run_dir, shared_dir

_TEXT_FIELDS = ["transaction_id", "user_name", "account_number", "merchant", "transaction_type", "location"]
_ALL_FIELDS = _TEXT_FIELDS[:3] + ["amount"] + _TEXT_FIELDS[3:] + ["timestamp", "is_fraud"]
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

_TEXT_OK = " AND ".join(f"coalesce(json_type(value, '$.{c}') IN ('VARCHAR', 'NULL'), false)" for c in _TEXT_FIELDS)
_MISSING = " OR ".join(f"json_type(value, '$.{c}') IS NULL" for c in _ALL_FIELDS)
_AMOUNT = "TRY_CAST(json_extract(value, '$.amount') AS VARCHAR)"
_TS_TEXT = "json_extract_string(value, '$.timestamp')"
_TS = f"TRY_CAST({_TS_TEXT} AS TIMESTAMPTZ)"
_LABEL = "TRY_CAST(json_extract(value, '$.is_fraud') AS VARCHAR)"

# Every message with its outcome: the first rule it breaks, or NULL when accepted.
MESSAGE_OUTCOMES_SQL = f"""
SELECT log_offset, publish_ts, value,
  CASE
    WHEN value IS NULL OR NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'malformed'
    WHEN {_MISSING} THEN 'missing_field'
    WHEN json_type(value, '$.transaction_id') = 'NULL' THEN 'null_key'
    WHEN NOT ({_TEXT_OK})
      OR NOT (json_type(value, '$.amount') = 'NULL'
              OR (json_type(value, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                  AND TRY_CAST({_AMOUNT} AS DECIMAL(12,2)) IS NOT NULL))
      OR NOT (json_type(value, '$.timestamp') = 'NULL'
              OR (json_type(value, '$.timestamp') = 'VARCHAR' AND regexp_matches({_TS_TEXT}, '{_ISO}')
                  AND {_TS} IS NOT NULL))
      OR NOT (json_type(value, '$.is_fraud') = 'NULL'
              OR (json_type(value, '$.is_fraud') IN ('BIGINT', 'UBIGINT') AND TRY_CAST({_LABEL} AS SMALLINT) IS NOT NULL))
    THEN 'bad_value'
  END AS reason
FROM txn_messages
"""

# Accepted messages with their nine typed fields.
ACCEPTED_MESSAGES_SQL = f"""
SELECT json_extract_string(value, '$.transaction_id') AS transaction_id,
       json_extract_string(value, '$.user_name') AS user_name,
       json_extract_string(value, '$.account_number') AS account_number,
       TRY_CAST({_AMOUNT} AS DECIMAL(12,2)) AS amount,
       json_extract_string(value, '$.merchant') AS merchant,
       json_extract_string(value, '$.transaction_type') AS transaction_type,
       json_extract_string(value, '$.location') AS location,
       {_TS} AS timestamp,
       TRY_CAST({_LABEL} AS SMALLINT) AS is_fraud,
       log_offset
FROM ({MESSAGE_OUTCOMES_SQL}) AS v
WHERE reason IS NULL
"""

DECODE_EVENTS_JSON_SQL = f"""
SELECT v.log_offset, v.reason IS NULL AS decoded,
       a.transaction_id, a.user_name, a.account_number, a.amount, a.merchant, a.transaction_type,
       a.location, a.timestamp, a.is_fraud
FROM ({MESSAGE_OUTCOMES_SQL}) AS v LEFT JOIN ({ACCEPTED_MESSAGES_SQL}) AS a USING (log_offset)
"""

INGEST_REJECTS_SQL = f"SELECT log_offset, reason, value FROM ({MESSAGE_OUTCOMES_SQL}) AS v WHERE reason IS NOT NULL"

PROJECT_EVENT_FIELDS_SQL = f"""
SELECT log_offset,
       list_filter({_ALL_FIELDS!r}::VARCHAR[], lambda k: NOT list_contains(json_keys(value), k)) AS missing_fields,
       list_sort(list_distinct(list_filter(json_keys(value), lambda k: NOT list_contains({_ALL_FIELDS!r}::VARCHAR[], k)))) AS extra_fields
FROM txn_messages
WHERE value IS NOT NULL AND coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
"""

# Accepted messages as staging rows, without the ingest time.
CONFORMED_ROWS_SQL = f"""
SELECT transaction_id, user_name, account_number, amount, merchant, transaction_type, location,
       timestamp, is_fraud, log_offset
FROM ({ACCEPTED_MESSAGES_SQL}) AS a
"""

NEW_ROWS_ONLY_SQL = f"""
SELECT * FROM ({ACCEPTED_MESSAGES_SQL}) AS a
WHERE NOT EXISTS (SELECT 1 FROM staging_txns s WHERE s.transaction_id = a.transaction_id)
"""

# First accepted arrival per id among messages whose id is not stored.
FIRST_NEW_ARRIVALS_SQL = f"""
SELECT * FROM ({NEW_ROWS_ONLY_SQL}) AS n
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY log_offset) = 1
"""


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_messages")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_txns")


def decode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with ``decoded`` and its nine typed fields (NULL when rejected)."""
    return events.decode_events(messages(spark, data_dir)).select("log_offset", "decoded", *BASE_COLUMNS)


def project_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.project_event_fields(messages(spark, data_dir))


def conform_staging(spark: SparkSession, data_dir: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Accepted messages typed as staging rows, stamped with one ingest time."""
    at = F.lit(ingested_at) if ingested_at is not None else F.current_timestamp()
    return events.conform_staging(events.accepted_events(messages(spark, data_dir)), at)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that cannot be stored, with the first reason that applies."""
    return events.rejected_events(messages(spark, data_dir))


def encode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.encode_events_json(staged(spark, data_dir))


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages whose id is not in the store; repeats within the messages kept."""
    accepted = events.accepted_events(messages(spark, data_dir))
    return events.new_rows_only(accepted, staged(spark, data_dir)).select(*BASE_COLUMNS, "log_offset")


def insert_ignore(spark: SparkSession, data_dir: str, commit_time: dt.datetime | None = None, batch_id: int = 0) -> DataFrame:
    """Append all accepted messages as one batch to a copy-free store over the staging table.

    The store is the staging table plus a folder for the new batch; applying
    the same batch again rewrites that folder with the same rows.
    """
    store = KeyedStore(spark, run_dir(spark, "staging"), STAGING_COLUMNS, staged(spark, data_dir))
    at = commit_time or dt.datetime.now(dt.timezone.utc)
    batch = events.accepted_events(messages(spark, data_dir))
    rows = events.rows_to_store(batch, store.read(excluding_batch=batch_id), F.lit(at))
    store.commit(rows, batch_id)
    return store.read()


def lost_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections that ingest dropped because their transaction was already stored."""
    shared_dir(spark)
    accepted = events.accepted_events(messages(spark, data_dir)).checkpoint()  # decoded once, read several times
    return events.lost_corrections(accepted, read_table(spark, data_dir, "staging_txns"))


_CHANGED = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in BASE_COLUMNS)
_STORED_FIELDS = ", ".join(BASE_COLUMNS)

LOST_CORRECTIONS_SQL = f"""
SELECT * FROM (
  SELECT a.log_offset, a.transaction_id, list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed_fields,
         s.amount AS stored_amount, a.amount AS sent_amount
  FROM ({ACCEPTED_MESSAGES_SQL}) AS a
  JOIN (SELECT {_STORED_FIELDS} FROM staging_txns
        UNION ALL SELECT {_STORED_FIELDS} FROM ({FIRST_NEW_ARRIVALS_SQL}) AS n) AS s USING (transaction_id)
) AS compared
WHERE len(changed_fields) > 0
"""
