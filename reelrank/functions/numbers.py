"""Exact rating arithmetic.

Ratings carry two decimals.  Means are rounded half up from the exact quotient.
``round(avg(rating), 4)`` would round twice, because ``avg`` of a decimal is itself
rounded to a few places first (10,000 ratings of 3.0 and one of 3.5 would give
3.0001 instead of 3.0).  The quotient below is taken between decimals whose result
keeps 20 fraction digits, far more than any sum-over-count needs to decide the
fourth digit for counts up to 10^13.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SUM_TYPE = DecimalType(38, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_cents(rating: str | Column) -> Column:
    """Rating in hundredths as a 64-bit integer: sums of it stay in fast long arithmetic."""
    return (_col(rating) * 100).cast("long")


def cents_to_decimal(cents: str | Column) -> Column:
    """Inverse of :func:`rating_cents` for a summed value, as ``DECIMAL(38,2)``."""
    return (_col(cents).cast(DecimalType(20, 0)) / F.lit(100)).cast(SUM_TYPE)


def exact_quotient(total: str | Column, count: str | Column) -> Column:
    """``total / count`` as a decimal with 20 fraction digits (no intermediate rounding)."""
    return _col(total).cast(DecimalType(20, 2)) / _col(count).cast(DecimalType(18, 0))


def half_up_mean(total: str | Column, count: str | Column, digits: int = 4) -> Column:
    """Mean rounded half up to ``digits`` places from the exact quotient, as a double."""
    return F.round(exact_quotient(total, count), digits).cast("double")
