"""Column expressions for ratios and percentages. A zero denominator returns null.

`100 * a / b` and `a / b * 100` can differ in the last bit of a double, which can change the last
digit after rounding. Published series must not change, so each order has its own function.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharetrack.functions import ColumnOrName, as_column


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the scaled binary value, so 0.575 gives 0.57; `round` and `bround` both give 0.58."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute `100 * part / total` in double precision to avoid overflow on large counts."""
    return F.try_divide(as_column(part) * 100.0, total)


def ratio_as_percent(
    part: ColumnOrName, total: ColumnOrName, decimals: int | None = None
) -> Column:
    """Compute `part / total * 100`, rounded half to even if `decimals` is given."""
    value = F.try_divide(part, total) * 100.0
    return value if decimals is None else round_half_even(value, decimals)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
