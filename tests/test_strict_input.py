"""Inputs that must be read exactly: odd message bodies, line breaks in CSV fields, unfinished batches."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from txnlens.operators.aggregates import dataset_summary
from txnlens.operators.events import decode_events, project_event_fields
from txnlens.schema import BASE_COLUMNS, base_schema
from txnlens.sources.csv import read_transactions_csv, write_transactions_csv
from txnlens.streaming.store import BatchFolders

# An invented transaction, only for these tests.
BODY = {
    "transaction_id": "t1",
    "user_name": "A",
    "account_number": "ABCD1",
    "amount": 5.25,
    "merchant": "M",
    "transaction_type": "purchase",
    "location": "X",
    "timestamp": "2024-03-05T12:00:00",
    "is_fraud": 0,
}


def decoded(spark, *bodies):
    messages = spark.createDataFrame(list(enumerate(bodies)), "log_offset long, value string")
    return [r.asDict() for r in decode_events(messages).orderBy("log_offset").collect()]


def test_text_behind_the_object_is_malformed(spark):
    good = json.dumps(BODY)
    rows = decoded(spark, good, good + " xyz", good + "}", good + good, good + "," + good, good + "]", " " + good + "\n")
    assert [r["reason"] for r in rows] == [None, *["malformed"] * 5, None]


def test_last_value_of_a_repeated_key_counts(spark):
    body = json.dumps(BODY)[:-1] + ', "merchant": "N"}'
    assert decoded(spark, body)[0]["merchant"] == "N"
    messages = spark.createDataFrame([(0, body)], "log_offset long, value string")
    assert project_event_fields(messages).first()["missing_fields"] == []


@pytest.mark.parametrize(
    ("text", "hour"),
    [("2024-03-05T12:00", 12), ("2024-03-05T12:00:00+0200", 10), ("2024-03-05T12:00:00+02", 10), ("2024-03-05T12:00-02:00", 14), ("2024-03-05T12:00Z", 12), ("2024-03-05T12:00:00.5+02:00", 10)],
)
def test_iso_forms_of_event_times(spark, text, hour):
    messages = spark.createDataFrame([(0, json.dumps(BODY | {"timestamp": text}))], "log_offset long, value string")
    micros = decode_events(messages).select(F.unix_micros("timestamp")).first()[0]
    assert dt.datetime.fromtimestamp(micros // 1_000_000, dt.timezone.utc) == dt.datetime(2024, 3, 5, hour, tzinfo=dt.timezone.utc)


def test_line_breaks_survive_csv(spark, tmp_path):
    merchants = ["a\nb", "c\rd", "e\r\nf", 'g"h,i']
    rows = [(f"t{i}", "n", "x", Decimal("1.00"), m, "purchase", "l", dt.datetime(2024, 3, 1), 0) for i, m in enumerate(merchants)]
    source = spark.createDataFrame(rows, base_schema(spark.range(0).select(F.lit(None).cast("timestamp_ntz").alias("t")).schema["t"].dataType))
    path = str(tmp_path / "csv")
    write_transactions_csv(source, path)
    assert [r.merchant for r in read_transactions_csv(spark, path).orderBy("transaction_id").collect()] == merchants


def test_mean_is_rounded_once(spark):
    # 1.0049996 on average: rounding to six places first would lead to 1.01.
    rows = spark.range(2_500_000).select(F.lit(0).alias("is_fraud"), F.when(F.col("id") < 1_249_999, "1.01").otherwise("1.00").cast("decimal(12,2)").alias("amount"))
    assert dataset_summary(rows).first()["avg_amount"] == Decimal("1.00")


def test_half_written_batches_are_not_read(spark, tmp_path):
    folders = BatchFolders(spark, str(tmp_path / "store"))
    assert folders.read() is None
    folders.write(spark.range(3), 0)
    folders.write(spark.range(5), 1)
    Path(folders.path(1), "_SUCCESS").unlink()
    assert folders.ids() == [0]
    assert folders.read().count() == 3
    assert set(BASE_COLUMNS) == set(BODY)
