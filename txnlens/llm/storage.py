"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnlens.workspace import run_dir, shared_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, written as Parquet and read back.

    The plan behind it is not run again, a lost executor costs nothing that was written, and Spark
    plans joins with the table's real size.
    """
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def checkpointed(table: DataFrame) -> DataFrame:
    """``table``, computed once into the session's shared checkpoint folder; a session without one gets it first."""
    shared_dir(table.sparkSession)
    return table.checkpoint()
