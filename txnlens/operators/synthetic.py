"""Labelled synthetic transactions, generated in parallel from a seed.

Every value is a pure function of (seed, row number, field), drawn from an MD5
hash, so the table is the same whatever the partitioning and can be rebuilt
exactly. Two profiles:

* ``history``: amounts uniform in 1..5000, fraud with probability 0.30 above
  3000 and 0.05 otherwise, wall-clock times over the 30 days before ``now`` in
  whole minutes;
* ``event``: amounts uniform in 1..9999, fraud with probability 0.30 above 5000
  and 0.03 otherwise, all stamped ``now`` (UTC).

Names, accounts, merchants and cities are composed from short syllable lists,
so they look alike without being anyone's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.schema import AMOUNT_TYPE, BASE_COLUMNS

TRANSACTION_TYPES = ["purchase", "transfer", "withdrawal"]

# Syllables and suffixes for invented names, companies and cities.
SYLLABLES = ["al", "ber", "cor", "dan", "el", "fin", "gar", "hel", "ir", "jon", "kel", "lor", "mar", "nor", "os", "per"]
COMPANY_SUFFIXES = ["Ltd", "Group", "and Sons", "Inc", "PLC", "Partners"]
CITY_SUFFIXES = ["ton", "ford", "burg", "ville", "mouth", "stead"]

PROFILES = {
    "history": {"max_amount": 5000, "high_above": 3000, "p_high": 0.30, "p_low": 0.05},
    "event": {"max_amount": 9999, "high_above": 5000, "p_high": 0.30, "p_low": 0.03},
}


def _hex(seed: int, field: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(field)))


def _uniform(seed: int, field: str) -> Column:
    """A draw in [0, 1) from 48 bits of the hash."""
    return F.conv(F.substring(_hex(seed, field), 1, 12), 16, 10).cast("double") / float(16**12)


def _pick(seed: int, field: str, values: list[str]) -> Column:
    idx = (F.floor(_uniform(seed, field) * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _word(seed: int, field: str, syllables: int = 2) -> Column:
    parts = [_pick(seed, f"{field}{i}", SYLLABLES) for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def synthesize_transactions(
    spark: SparkSession,
    n: int,
    profile: str = "history",
    seed: int = 42,
    now: dt.datetime | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` labelled transactions of the given profile, with the nine record columns."""
    p = PROFILES[profile]
    now = now or dt.datetime.now(dt.timezone.utc)
    rows = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    h = _hex(seed, "uuid")
    # A version-4 UUID: the third part begins with 4, the fourth with 8, 9, a or b.
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    tid = F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("4"), F.substring(h, 14, 3)), F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12)
    )
    cents = F.floor(_uniform(seed, "amount") * ((p["max_amount"] - 1) * 100 + 1)) + 100
    amount = (cents / 100).cast(AMOUNT_TYPE)
    p_fraud = F.when(amount > p["high_above"], F.lit(p["p_high"])).otherwise(F.lit(p["p_low"]))
    label = (_uniform(seed, "fraud") < p_fraud).cast("smallint")
    letters = F.upper(F.concat(*[_pick(seed, f"acct{i}", list("ABCDEFGHIJKLMNOPQRSTUVWXYZ")) for i in range(4)]))
    digits = F.lpad(F.conv(F.substring(_hex(seed, "acctno"), 1, 11), 16, 10), 14, "0")
    if profile == "history":
        start = (now.astimezone(dt.timezone.utc).replace(tzinfo=None) if now.tzinfo else now) - dt.timedelta(days=30)
        minutes = F.floor(_uniform(seed, "minute") * 43201).cast("int")
        ts = F.timestamp_add("MINUTE", minutes, F.lit(start).cast("timestamp_ntz"))
    else:
        ts = F.lit(now).cast("timestamp")
    out = rows.select(
        tid.alias("transaction_id"),
        F.concat_ws(" ", _word(seed, "first"), _word(seed, "last", 3)).alias("user_name"),
        F.substring(F.concat(letters, digits), 1, 18).alias("account_number"),
        amount.alias("amount"),
        F.concat_ws(" ", _word(seed, "company"), _pick(seed, "suffix", COMPANY_SUFFIXES)).alias("merchant"),
        _pick(seed, "type", TRANSACTION_TYPES).alias("transaction_type"),
        F.concat(_word(seed, "city"), _pick(seed, "citysuffix", CITY_SUFFIXES)).alias("location"),
        ts.alias("timestamp"),
        label.alias("is_fraud"),
    )
    return out.select(*BASE_COLUMNS)
