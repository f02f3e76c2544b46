"""Numeric column helpers.

The reports round the way NumPy does: scale by 100, round half to even, scale
back. ``F.round`` rounds half up and ``F.bround`` rounds the decimal value,
both of which disagree with that on values such as 0.545.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to sum doubles exactly, so a mean does not depend on how
# rows were split into partitions.
EXACT_SUM_TYPE = "decimal(38,18)"


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def r2(x) -> Column:
    """Round to two decimals, half to even, on the value times 100."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def rint_long(x) -> Column:
    """Round to a whole number, half to even, as BIGINT."""
    return F.rint(_col(x)).cast("bigint")


def sum0(x) -> Column:
    """Sum that is 0, not null, over no values."""
    return F.coalesce(F.sum(_col(x)), F.lit(0).cast("bigint"))


def clip0(x) -> Column:
    """Raise negative values to 0; null stays null."""
    c = _col(x)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def exact_mean(x) -> Column:
    """Mean of a double column, summed exactly in decimal and cast back.

    Null and NaN inputs should already be null; the result is null over no
    values.
    """
    return F.avg(_col(x).cast(EXACT_SUM_TYPE)).cast("double")


def exact_sum(x) -> Column:
    """Sum of a double column in exact decimal arithmetic, cast back to double."""
    return F.sum(_col(x).cast(EXACT_SUM_TYPE)).cast("double")
