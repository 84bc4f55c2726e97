"""Strict date parsing and month arithmetic. Malformed input becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharetrack.functions import ColumnOrName, as_column

# Accepted formats: 2024-1-5 and 5.1.2024, with optional leading zeros. Year 0 is invalid.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DOTTED_DATE_PATTERN = r"\A([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})\z"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse year-month-day. A plain cast would also accept '2019', padding and a time of day."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_dotted_date(text: ColumnOrName) -> Column:
    """Parse day.month.year with a four-digit year."""
    text = as_column(text)
    return F.when(
        text.rlike(_DOTTED_DATE_PATTERN),
        F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(date_col).cast("date"), "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def first_quarter_year(quarter_code: ColumnOrName) -> Column:
    """Extract the year from a first-quarter code such as '2024K1'; null for any other code."""
    return F.regexp_extract(quarter_code, r"\A([0-9]{4})K1\z", 1).try_cast("int")
