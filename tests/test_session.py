"""Sessions that name no shared folder."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

JOB = """
import sys
from pyspark.sql import SparkSession
from txnlens.plans.batch import merchants_by_risk

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
assert merchants_by_risk(spark, sys.argv[1]).count() > 10
"""


def test_first_job_of_a_session_without_a_folder(sf0001):
    root = Path(__file__).resolve().parents[1]
    subprocess.run([sys.executable, "-c", JOB, sf0001], cwd=root, check=True, timeout=300)
