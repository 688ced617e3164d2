"""Can masked transactions still be told apart by what masking leaves readable?

Someone who knows a few facts about a payment can single out an account if no other account has a row with the same facts.
Whether a group of rows belongs to one account follows from its smallest and largest account, which combine in partial
aggregates, so common facts never gather in one task. One ``cube`` covers every combination of facts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTS = ["location", "merchant", "day", "amount"]


def known_facts(facts: list[str] = FACTS) -> list[str]:
    """Names of all non-empty combinations of facts, such as location+day."""
    return ["+".join(c) for size in range(1, len(facts) + 1) for c in combinations(facts, size)]


def reidentification_risk(masked: DataFrame) -> DataFrame:
    """Per combination of known facts: rows that have them all, rows that give their account away, and accounts so exposed.

    Rows without an account are left out. Every combination has a row, with zeros if nothing has its facts.
    """
    account = F.col("account_number")
    rows = masked.where(account.isNotNull()).select(account.alias("account"), "location", "merchant", F.to_date("timestamp").alias("day"), "amount")
    finest = rows.groupBy(*FACTS).agg(F.min("account").alias("low"), F.max("account").alias("high"), F.count("*").alias("n"))
    groups = finest.cube(*FACTS).agg(
        F.concat_ws("+", *[F.when(F.grouping(f) == 0, F.lit(f)) for f in FACTS]).alias("known"),
        *[F.grouping(f).alias(f"any_{f}") for f in FACTS],
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("n").alias("n"),
    )
    for fact in FACTS:  # a known fact must be there; one that is not known may be missing
        groups = groups.where((F.col(f"any_{fact}") == 1) | F.col(fact).isNotNull())
    # One row per combination and telling account, and one for all the other rows of the combination.
    telling = F.when(F.col("low") == F.col("high"), F.col("low"))
    per_account = groups.where("known != ''").groupBy("known", telling.alias("account")).agg(F.sum("n").alias("n"))
    found = per_account.groupBy("known").agg(
        F.sum("n").alias("transactions"),
        F.sum(F.when(F.col("account").isNotNull(), F.col("n"))).alias("telling_transactions"),
        F.count("account").alias("exposed_accounts"),
    )
    names = masked.sparkSession.createDataFrame([(k,) for k in known_facts()], "known string")
    return names.join(found, "known", "left").na.fill(0)
