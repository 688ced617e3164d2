"""Corpus operators in a session that names no shared folder."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

JOB = """
import sys
from pyspark.sql import SparkSession
from txnlens.llm.mixing import source_mixture

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
assert source_mixture(spark, sys.argv[1]).count() > 100
"""


def test_mixing_is_the_first_job(sf0001):
    root = Path(__file__).resolve().parents[2]
    subprocess.run([sys.executable, "-c", JOB, sf0001], cwd=root, check=True, timeout=300)
