"""Parse other companies' developer headcount files: a header, then one quoted line per company.

Lines are validated against a strict regex, because Spark's CSV reader would silently repair a stray
quote or a padded number, and these errors must be reported to the senders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.functions.text import empty_to_null
from sharetrack.sources.lines import COUNT_PATTERN, line_at, explode_data_lines
from sharetrack.sources.screening import ValidationResult, first_failure_reason

HEADER = "company;n_total;n_women"

# A field is either fully quoted, with inner quotes doubled, or contains no quote or ';'.
_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^";]*+)'
_COUNT_FIELD_PATTERN = f'({COUNT_PATTERN}|"{COUNT_PATTERN}")'
_THREE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN}\z"
_COMPANY_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN};{_COUNT_FIELD_PATTERN};{_COUNT_FIELD_PATTERN}\z"
)

_LINEAGE_COLUMNS = ["file_id", "line_no", "received_at"]


def parse_company_files(files: DataFrame) -> ValidationResult:
    """Parse company files into typed rows. File-level rejections have a null line number."""
    files = files.withColumn(
        "reason",
        first_failure_reason(
            {"no body": F.isnotnull("body"), "wrong header": line_at(1) == HEADER}
        ),
    )
    lines = explode_data_lines(files.where("reason IS NULL"), 1)
    line = F.col("line")

    # Counts never contain ';', so a valid line can be split from the right, ignoring quotes.
    counts = F.substring_index(line, ";", -2)
    companies = lines.where(line.rlike(_COMPANY_LINE_PATTERN)).select(
        *_LINEAGE_COLUMNS,
        _text(F.left(line, F.length(line) - F.length(counts) - 1)).alias("company"),
        _parse_count(F.substring_index(counts, ";", 1)).alias("n_total"),
        _parse_count(F.substring_index(counts, ";", -1)).alias("n_women"),
    )
    reason = F.when(line.rlike(_THREE_FIELDS_PATTERN), "a count is not a whole number")
    bad_lines = lines.where(~line.rlike(_COMPANY_LINE_PATTERN)).select(
        *_LINEAGE_COLUMNS,
        line,
        reason.otherwise("not three well-quoted fields").alias("reason"),
    )
    bad_files = files.where("reason IS NOT NULL").drop("body")
    return ValidationResult(
        companies, bad_lines.unionByName(bad_files, allowMissingColumns=True)
    )


def _text(field: Column) -> Column:
    """Unquote a validated field, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))


def _parse_count(field: Column) -> Column:
    """Cast a validated count field to bigint, returning null if it is empty."""
    return F.btrim(field, F.lit('"')).try_cast("bigint")
