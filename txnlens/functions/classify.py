"""Amount classifiers.

The two classifiers close their intervals on opposite sides: ``risk_level`` has
exclusive lower bounds (1000.00 is LOW, 5000.00 MEDIUM) while ``amount_bucket``
has inclusive ones (1000.00 is medium, 5000.00 large). A NULL amount matches no
comparison and falls through to the last branch: LOW and large.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk levels and their exclusive lower bounds on the amount.
HIGH_RISK_ABOVE = 5000
MEDIUM_RISK_ABOVE = 1000

# Amount buckets and their exclusive upper bounds.
MICRO_BELOW = 100
SMALL_BELOW = 1000
MEDIUM_BELOW = 5000


def _as_column(amount: Column | str) -> Column:
    return F.col(amount) if isinstance(amount, str) else amount


def risk_level(
    amount: Column | str = "amount",
    high_above: float = HIGH_RISK_ABOVE,
    medium_above: float = MEDIUM_RISK_ABOVE,
) -> Column:
    """HIGH above ``high_above``, else MEDIUM above ``medium_above``, else LOW."""
    a = _as_column(amount)
    return (
        F.when(a > F.lit(high_above), "HIGH")
        .when(a > F.lit(medium_above), "MEDIUM")
        .otherwise("LOW")
    )


def amount_bucket(
    amount: Column | str = "amount",
    micro_below: float = MICRO_BELOW,
    small_below: float = SMALL_BELOW,
    medium_below: float = MEDIUM_BELOW,
) -> Column:
    """micro below ``micro_below``, small below ``small_below``, medium below ``medium_below``, else large."""
    a = _as_column(amount)
    return (
        F.when(a < F.lit(micro_below), "micro")
        .when(a < F.lit(small_below), "small")
        .when(a < F.lit(medium_below), "medium")
        .otherwise("large")
    )
