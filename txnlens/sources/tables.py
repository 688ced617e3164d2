"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.schema import MESSAGE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly table ``name``, usable as a file-stream source path.

    File stream sources need a directory or a glob; the glob also works when
    the table is a single Parquet file.
    """
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A message log stored as Parquet files, read as a stream in file order.

    This is the file stand-in for the event topic: each new file is one or more
    micro-batches. Rows carry ``log_offset``, ``publish_ts`` and ``value``.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def append_messages(bodies: DataFrame, path: str, value: str = "value") -> None:
    """Append message bodies to a file-backed log, the stand-in for a topic.

    Like an unkeyed topic, the log stores only the body; each message gets the publish time of the
    write and an offset above all those already in the log.
    """
    try:
        last = bodies.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(path).agg(F.max("log_offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None  # the log starts here
    start = 0 if last is None else last + 1
    bodies.select(
        (F.monotonically_increasing_id() + F.lit(start)).alias("log_offset"),
        F.current_timestamp().alias("publish_ts"),
        F.col(value).cast("string").alias("value"),
    ).write.mode("append").parquet(path)
