"""Shared pieces of the DuckDB SQL that restates what each query returns.

The statements are independent checks of the Spark jobs: they run on DuckDB
over the same tables, registered as views under their table names. Rounding
follows Spark's: a double is rounded half up on its shortest decimal text, and
a decimal mean is carried to 6 places half up, then rounded half up to 2,
done here in exact integer arithmetic on cents.
"""

from __future__ import annotations


def half_up_double(expr: str, places: int) -> str:
    """Round a double half up on its shortest decimal text, as Spark does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


def mean_amount(cents_sum: str, rows: str) -> str:
    """DECIMAL(13,2) mean from an exact sum of cents: 6 places half up, then 2 half up."""
    micros = f"(sign({cents_sum}) * ((abs({cents_sum}) * 20000 + {rows}) // (2 * {rows})))"
    cents = f"(sign({micros}) * ((abs({micros}) + 5000) // 10000))"
    return f"CASE WHEN {rows} > 0 THEN CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(13,2)) END"


def exact_mean_amount(cents_sum: str, rows: str) -> str:
    """DECIMAL(13,2) mean from an exact sum of cents, rounded half up once."""
    cents = f"(sign({cents_sum}) * ((abs({cents_sum}) * 2 + {rows}) // (2 * {rows})))"
    return f"CASE WHEN {rows} > 0 THEN CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(13,2)) END"


def cents(amount: str = "amount") -> str:
    return f"CAST({amount} * 100 AS BIGINT)"


RISK_LEVEL = "CASE WHEN amount > 5000 THEN 'HIGH' WHEN amount > 1000 THEN 'MEDIUM' ELSE 'LOW' END"
AMOUNT_BUCKET = (
    "CASE WHEN amount < 100 THEN 'micro' WHEN amount < 1000 THEN 'small' "
    "WHEN amount < 5000 THEN 'medium' ELSE 'large' END"
)
ACCOUNT_TOKEN = "('ACC_' || upper(substr(sha256(account_number), 1, 12)))"
USER_TOKEN = "('USER_' || upper(substr(transaction_id, 1, 8)))"


def cleaned(table: str) -> str:
    """Positive amounts and present ids, then one row per id."""
    return (
        f"(SELECT * FROM {table} WHERE amount > 0 AND transaction_id IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)"
    )


def merchant_risk(source: str) -> str:
    """merchant_risk columns over a row source (a table name or a parenthesised query)."""
    return f"""
SELECT merchant,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       {half_up_double("avg(is_fraud) * 100", 2)} AS fraud_rate_pct,
       {mean_amount(f"sum({cents()})", "count(amount)")} AS avg_amount
FROM {source} AS src
GROUP BY merchant
"""
