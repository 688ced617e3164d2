"""Where jobs put the tables, models and stream progress they write.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``.
A local session that names none, as in tests, gets a fresh folder of its own, registered as the
checkpoint folder. On a cluster a missing setting is an error, since executors do not see the driver's folders.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            # Named for the session but not yet given to the context: checkpoint() needs both.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="txnlens-")
    spark.sparkContext.setCheckpointDir(local)  # the session's own setting cannot change while it runs
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
