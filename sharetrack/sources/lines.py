"""Split raw text files, stored one per row in the `body` column, into numbered lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A valid count is empty or has few enough digits to fit in a 64-bit integer.
COUNT_PATTERN = "[0-9]{0,18}"

_LINE_END_PATTERN = r"\r?\n"


def line_at(line_no: int) -> Column:
    """Return a line of `body` (1-based) without any byte-order mark, or null if out of range."""
    line = F.get(F.split("body", _LINE_END_PATTERN, line_no + 1), line_no - 1)
    return F.regexp_replace(line, r"\A\ufeff", "") if line_no == 1 else line


def explode_data_lines(files: DataFrame, header_line_no: int) -> DataFrame:
    """Explode `body` into `line_no` and `line`, one row per non-empty line after the header."""
    return (
        files.select(
            "*",
            F.posexplode(F.split("body", _LINE_END_PATTERN)).alias("line_no", "line"),
        )
        .drop("body")
        .withColumn("line_no", F.col("line_no") + 1)
        .where(f"line_no > {header_line_no} AND line != ''")
    )
