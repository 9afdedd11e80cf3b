"""Monetary sums that are deterministic to the cent, regardless of partitioning.

A plain sum of dollar doubles depends on the order of addition, so a total that falls on a half
cent can round up in one run and down in the next. Decimals fix that but allocate an object per row.
Amounts are instead represented as doubles in *cents*. Whole and half cents are exact in binary,
and whole cents and millionths of a cent are summed separately as integer values. This is exact
up to 2**53 cents, beyond which a double cannot represent cents anyway, and it cannot overflow.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, rint, when

_PARTS_PER_CENT = 1e6


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount


def to_cents(amount: Column | str) -> Column:
    """Convert dollars to cents, removing the floating-point error in prices such as 19.99 or 1.005."""
    amount = _to_column(amount)
    half_cents = rint(amount * 200)
    return when(half_cents / 200 == amount, half_cents / 2).otherwise(amount * 100)


def split(cents: Column | str) -> tuple[Column, Column]:
    """Split into whole cents and millionths of a cent, which can be summed in any order and passed to `combine`."""
    cents = _to_column(cents)
    whole = rint(cents)
    return whole, nanvl(rint((cents - whole) * _PARTS_PER_CENT), lit(0.0))


def combine(whole: Column | str, microcents: Column | str) -> Column:
    """Recombine the two components returned by `split` into cents."""
    return _to_column(whole) + _to_column(microcents) / _PARTS_PER_CENT


def total(cents: Column | str, over: WindowSpec | None = None) -> Column:
    """Return the unrounded sum in cents over a group or window frame, or null if it has no non-null values."""
    sums = [F.sum(part) for part in split(cents)]
    return combine(*(part if over is None else part.over(over) for part in sums))


def total_or_zero(cents: Column | str) -> Column:
    """Return `total`, treating nulls as 0."""
    return coalesce(total(cents), lit(0.0))


def whole_cents(cents: Column | str) -> Column:
    """Round to whole cents, half away from zero."""
    return F.round(cents)


def to_dollars(cents: Column | str) -> Column:
    """Convert cents to dollars for reporting, rounding half away from zero to the nearest cent."""
    return whole_cents(cents) / 100
