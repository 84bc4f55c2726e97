"""Operators for monthly and yearly periods.

Data collected or broadcast here is bounded by the calendar: twelve values per year of history,
regardless of the number of rows per month.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.functions import ColumnOrName, as_column


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null if `day` is None."""
    return F.lit(day.isoformat() if day else None).cast("date")


@dataclass(frozen=True)
class MonthRange:
    """A half-open range of months, `[start, stop)`. A bound of None means unbounded."""

    start: date | None
    stop: date | None

    def holds(self, month: ColumnOrName) -> Column:
        """Test whether `month` is within the range."""
        meets_lower_bound = (
            as_column(month) >= date_literal(self.start) if self.start else F.lit(True)
        )
        meets_upper_bound = (
            as_column(month) < date_literal(self.stop) if self.stop else F.lit(True)
        )
        return meets_lower_bound & meets_upper_bound


def split_month_ranges(
    df: DataFrame, month_col: str, max_rows: float, max_months: int
) -> list[MonthRange]:
    """Split the whole calendar into ranges of up to `max_rows` rows, unless one month exceeds that.

    Each range contains at most `max_months` non-empty months.
    """
    month_counts = df.where(F.isnotnull(month_col)).groupBy(month_col).count().collect()
    split_points, n_rows, n_months = [], 0, 0
    for month, count in sorted(month_counts):
        if n_rows and (n_rows + count > max_rows or n_months == max_months):
            split_points.append(month)
            n_rows, n_months = 0, 0
        n_rows, n_months = n_rows + count, n_months + 1
    return [MonthRange(*bounds) for bounds in pairwise([None, *split_points, None])]


@dataclass(frozen=True)
class Months:
    """The loaded months in ascending order. Navigation skips months that were not loaded."""

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, month_col: str) -> "Months":
        """Build from the distinct values of a month column."""
        return cls(
            tuple(sorted(row[0] for row in df.select(month_col).distinct().collect()))
        )

    def __len__(self) -> int:
        return len(self.dates)

    @property
    def array(self) -> Column:
        """All loaded months as an array literal."""
        date_literals = ", ".join(f"DATE '{month.isoformat()}'" for month in self.dates)
        return F.expr(f"CAST(array({date_literals}) AS ARRAY<DATE>)")

    @property
    def first(self) -> Column:
        """The earliest month, or null if there is none."""
        return date_literal(min(self.dates, default=None))

    @property
    def last(self) -> Column:
        """The latest month, or null if there is none."""
        return date_literal(max(self.dates, default=None))

    def position(self, month: ColumnOrName) -> Column:
        """Return the 1-based position of a loaded month."""
        return F.array_position(self.array, as_column(month)).cast("int")

    def at(self, position: ColumnOrName) -> Column:
        """Return the month at a 1-based position, or null if out of range."""
        return F.get(self.array, as_column(position) - 1)

    def before(self, month: ColumnOrName) -> Column:
        """Return the previous loaded month. `month` must itself be a loaded month."""
        return self.at(self.position(month) - 1)

    def after(self, month: ColumnOrName) -> Column:
        """Return the next loaded month. `month` must itself be a loaded month."""
        return self.at(self.position(month) + 1)

    def collect(self, month: ColumnOrName) -> Column:
        """Aggregate a group's distinct loaded months into a sorted array.

        Uses a bitmap because `collect_set` would make each task sort all its rows.
        """
        index = self.position(month) - 1
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), index % 64)
        word_indices = range(len(self) // 64 + 1)
        bitmap = F.array(
            *(F.bit_or(F.when(F.shiftright(index, 6) == n, bit)) for n in word_indices)
        )
        return F.filter(
            self.array, lambda _, i: F.getbit(bitmap[F.shiftright(i, 6)], i % 64) == 1
        )


def latest_date(
    df: DataFrame, date_col: ColumnOrName, condition: Column | None = None
) -> date | None:
    """Return the latest date among rows matching `condition`, or None if there are none.

    This is almost always the overall latest date, so `condition` is checked on that date first to
    avoid evaluating it on the rest.
    """
    max_date = df.agg(F.max(date_col)).first()[0]
    if condition is None:
        return max_date
    matching_df = df.where(condition)
    is_latest = as_column(date_col) == date_literal(max_date)
    return (
        latest_date(matching_df, date_col)
        if matching_df.where(is_latest).isEmpty()
        else max_date
    )


def latest_month(
    df: DataFrame, month_col: str, condition: Column | None = None
) -> Column:
    """Return `latest_date` as a literal, which unlike a subquery allows row group pruning."""
    return date_literal(latest_date(df, month_col, condition))


def filter_latest_month(df: DataFrame, month_col: str) -> DataFrame:
    """Return the rows for the latest month."""
    return df.where(F.col(month_col) == latest_month(df, month_col))


def fill_missing_periods(counts: DataFrame, period_col: str, step: Column) -> DataFrame:
    """Add zero counts for the missing periods in a table with one row per month or year."""
    period_sequence = counts.agg(
        F.sequence(F.min(period_col), F.max(period_col), step).alias(period_col)
    )
    all_periods = period_sequence.select(F.explode(period_col).alias(period_col))
    return all_periods.join(F.broadcast(counts), period_col, "left").fillna(0)


def with_period_totals(
    df: DataFrame, period_cols: Sequence[str], **totals: Column
) -> DataFrame:
    """Join per-period aggregates onto each row. A window would shuffle a whole period to one task.

    `period_cols` is a month or year column, optionally with columns of fixed cardinality.
    """
    period_totals = df.groupBy(*period_cols).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return df.join(F.broadcast(period_totals), list(period_cols))
