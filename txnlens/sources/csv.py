"""CSV files of transactions, read and written under the explicit record schema.

No type inference: account numbers keep leading zeros and stay strings.
Timestamps are written with six fractional digits (Spark's default cuts to
milliseconds), spaces around values are kept, NULL is written as an empty field and the
empty string quoted (""), so the two read back apart, and embedded commas and quotes are escaped by doubling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnlens.schema import BASE_COLUMNS, base_schema

FILE_ROWS = 1_000_000
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    # The writer trims spaces around values unless told not to; text is kept as stored.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_transactions_csv(
    spark: SparkSession,
    path: str,
    timestamp_type: T.DataType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a transactions CSV with a header; a missing path raises, never reads empty.

    With ``multi_line``, text fields may hold line breaks, and each file is read by one task;
    without it, files are split but a line break in a field makes the read fail.
    """
    schema = base_schema(timestamp_type or T.TimestampNTZType())
    reader = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        # NULL is an unquoted empty field and "" an empty string. Spark turns every value equal to
        # nullValue into NULL, so on reading nullValue names a character that text never holds.
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
    )
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def write_transactions_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Replace ``path`` with a header CSV of the record columns in record order.

    There is no index column. Writing twice leaves one copy. No file has more than ``FILE_ROWS``
    rows, since a file with line breaks in its fields is read by a single task.
    """
    cols = columns or BASE_COLUMNS
    df.select(*cols).write.mode("overwrite").options(**_CSV_OPTIONS).option("quoteAll", "false").option("maxRecordsPerFile", FILE_ROWS).csv(path)
