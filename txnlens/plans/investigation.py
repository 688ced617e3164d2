"""Reports for fraud analysts and privacy officers over a folder of tables.

* ``compromise_points``: merchants whose customers were defrauded elsewhere soon after paying there.
* ``merchant_risk_history``: every merchant's fraud figures as hourly publications would have shown them.
* ``model_drift``: how far each day's amounts have moved from those that the fraud model learned from.
* ``reidentification_risk``: how many masked transactions can be singled out by the facts that stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import cleaning, compromise, drift, reidentification, risk_history
from txnlens.operators.masking import mask_pii
from txnlens.plans import sqltext
from txnlens.sources.tables import read_table


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant of the cleaned store: customers, and those defrauded elsewhere within a week of a visit."""
    return compromise.compromise_points(cleaning.clean_transactions(read_table(spark, data_dir, "staging_txns")))


COMPROMISE_POINTS_SQL = f"""
WITH known AS (
    SELECT * FROM {sqltext.cleaned("staging_txns")} AS c
    WHERE account_number IS NOT NULL AND merchant IS NOT NULL AND timestamp IS NOT NULL
), later AS (
    SELECT DISTINCT v.merchant, v.account_number
    FROM known v JOIN known f ON v.account_number = f.account_number AND v.merchant <> f.merchant
         AND f.timestamp > v.timestamp AND f.timestamp <= v.timestamp + INTERVAL 168 HOUR
    WHERE v.is_fraud = 0 AND f.is_fraud = 1
), customers AS (SELECT DISTINCT merchant, account_number FROM known WHERE is_fraud = 0)
SELECT c.merchant, count(*) AS customers, count(l.merchant) AS defrauded, count(l.merchant) / count(*) AS defrauded_share
FROM customers c LEFT JOIN later l ON c.merchant = l.merchant AND c.account_number = l.account_number
GROUP BY c.merchant
"""


def merchant_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published figures of every merchant, hour by hour; of repeated ids the first one ingested counts."""
    store = read_table(spark, data_dir, "staging_txns")
    return risk_history.merchant_risk_history(cleaning.clean_transactions(store, order_by=[F.col("ingested_at")]))


MERCHANT_RISK_HISTORY_SQL = f"""
WITH arrived AS (
    SELECT *, date_trunc('hour', ingested_at) + INTERVAL 1 HOUR AS run FROM {sqltext.cleaned("staging_txns")} AS c
), runs AS (
    SELECT merchant, run, lead(run) OVER (PARTITION BY merchant ORDER BY run) AS replaced_at
    FROM (SELECT DISTINCT merchant, run FROM arrived) AS d
)
SELECT r.merchant, r.run AS published_at, r.replaced_at, count(*) AS total_transactions, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       {sqltext.half_up_double("avg(is_fraud) * 100", 2)} AS fraud_rate_pct,
       {sqltext.mean_amount(f"sum({sqltext.cents()})", "count(amount)")} AS avg_amount
FROM runs r JOIN arrived a ON r.merchant IS NOT DISTINCT FROM a.merchant AND a.run <= r.run
GROUP BY r.merchant, r.run, r.replaced_at
"""


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the store, the distance of its amounts from the labelled history's."""
    learned = read_table(spark, data_dir, "txn_history").where(F.col("is_fraud").isNotNull())
    return drift.amount_drift(learned, read_table(spark, data_dir, "staging_txns"))


# Every amount of the history and of the day is tried; of several equally distant ones the largest is given.
MODEL_DRIFT_SQL = """
WITH past AS (SELECT amount FROM txn_history WHERE is_fraud IS NOT NULL AND amount IS NOT NULL),
scored AS (
    SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, amount
    FROM staging_txns WHERE amount IS NOT NULL AND timestamp IS NOT NULL
), steps AS (
    SELECT day, amount, 0 AS past_n, count(*) AS n FROM scored GROUP BY day, amount
    UNION ALL
    SELECT day, amount, count(*), 0 FROM past, (SELECT DISTINCT day FROM scored) AS d GROUP BY day, amount
), sums AS (
    SELECT day, amount, sum(past_n) OVER upto AS past_upto, sum(n) OVER upto AS upto,
           sum(past_n) OVER (PARTITION BY day) AS past_rows, sum(n) OVER (PARTITION BY day) AS transactions
    FROM steps WINDOW upto AS (PARTITION BY day ORDER BY amount RANGE UNBOUNDED PRECEDING)
), distances AS (
    SELECT *, abs(CAST(past_upto AS DOUBLE) / nullif(past_rows, 0) - CAST(upto AS DOUBLE) / transactions) AS distance FROM sums
)
SELECT day, CAST(transactions AS BIGINT) AS transactions, distance, CASE WHEN distance IS NOT NULL THEN amount END AS at_amount
FROM distances QUALIFY row_number() OVER (PARTITION BY day ORDER BY distance DESC NULLS LAST, amount DESC) = 1
"""


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the masked history can be singled out by place, merchant, day and amount."""
    return reidentification.reidentification_risk(mask_pii(read_table(spark, data_dir, "txn_history")))


def _singled_out_sql(known: str) -> str:
    facts = known.replace("+", ", ")
    present = " AND ".join(f"{fact} IS NOT NULL" for fact in known.split("+"))
    return f"""
SELECT '{known}' AS known, count(*) AS transactions, count(*) FILTER (WHERE accounts = 1) AS telling_transactions,
       count(DISTINCT account) FILTER (WHERE accounts = 1) AS exposed_accounts
FROM masked JOIN (SELECT {facts}, count(DISTINCT account) AS accounts FROM masked GROUP BY {facts}) AS g USING ({facts})
WHERE {present}"""


REIDENTIFICATION_RISK_SQL = f"""
WITH masked AS (
    SELECT {sqltext.ACCOUNT_TOKEN} AS account, location, merchant, CAST(timestamp AS DATE) AS day, amount
    FROM txn_history WHERE account_number IS NOT NULL
)
""" + "\nUNION ALL\n".join(_singled_out_sql(known) for known in reidentification.known_facts())
