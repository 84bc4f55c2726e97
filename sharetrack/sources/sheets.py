"""Parse recruitment sheets delivered as text: a preamble, a header, then ';'-delimited lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.functions.text import empty_to_null
from sharetrack.sources.lines import COUNT_PATTERN, line_at, explode_data_lines
from sharetrack.sources.screening import (
    ValidationResult,
    compute_once,
    first_failure_reason,
)

PREAMBLE_LINES = 7

FIELD_TYPES = {
    "vacancy_id": "bigint",
    "job_title": "string",
    "date_text": "string",
    "n_total": "bigint",
    "n_women": "bigint",
}

# Maps each field to its source column name, per sheet kind.
HEADINGS = {
    "applicants": {
        "vacancy_id": "vacancy_id",
        "job_title": "job_title",
        "date_text": "deadline_text",
        "n_total": "n_total",
        "n_women": "n_women",
    },
    "hires": {
        "vacancy_id": "vacancy_id",
        "date_text": "published_until_text",
        "n_total": "n_total",
        "n_women": "n_women",
    },
}

_LINEAGE_COLUMNS = ["sheet_id", "line_no", "sheet_kind", "received_at", "line"]


def parse_sheets(
    sheets: DataFrame, preamble_lines: int = PREAMBLE_LINES
) -> ValidationResult:
    """Parse sheets into typed rows, resolving columns by header name.

    Values are not trimmed or unquoted. Every row keeps its sheet, line number and raw line for
    lineage. A rejected row with a null line number means the whole sheet was rejected.
    """
    header_line = preamble_lines + 1
    sheets = compute_once(sheets, header=F.split(line_at(header_line), ";"))
    sheets = sheets.withColumn("reason", _sheet_rejection_reason())

    valid_sheets = sheets.where("reason IS NULL").withColumns(
        {
            "width": F.size("header"),
            **{f"{field}_at": _field_index(field) for field in FIELD_TYPES},
        }
    )
    lines = compute_once(
        explode_data_lines(valid_sheets, header_line), fields=F.split("line", ";")
    )
    lines = lines.withColumns(
        {field: F.get("fields", f"{field}_at") for field in FIELD_TYPES}
    )
    lines = lines.withColumn("reason", _line_rejection_reason())

    casts = (
        empty_to_null(name).try_cast(dtype).alias(name)
        for name, dtype in FIELD_TYPES.items()
    )
    rejected_sheets = sheets.where("reason IS NOT NULL").drop("body", "header")
    rejected_lines = lines.where("reason IS NOT NULL").select(
        *_LINEAGE_COLUMNS, "reason"
    )
    return ValidationResult(
        lines.where("reason IS NULL").select(*_LINEAGE_COLUMNS, *casts),
        rejected_lines.unionByName(rejected_sheets, allowMissingColumns=True),
    )


def _select_by_sheet_kind(by_kind: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("sheet_kind") == kind, col) for kind, col in by_kind.items())
    )


def _field_index(field: str) -> Column:
    """Return the field's zero-based column index, or null if the sheet kind has no such field."""
    column_name = _select_by_sheet_kind(
        {
            kind: F.lit(names[field])
            for kind, names in HEADINGS.items()
            if field in names
        }
    )
    return (F.array_position("header", column_name) - 1).cast("int")


def _sheet_rejection_reason() -> Column:
    expected = _select_by_sheet_kind(
        {kind: F.lit(sorted(names.values())) for kind, names in HEADINGS.items()}
    )
    actual = F.sort_array(
        F.filter("header", lambda name: F.array_contains(expected, name))
    )
    return first_failure_reason(
        {
            "no body": F.isnotnull("body"),
            "unknown kind of sheet": expected.isNotNull(),
            "ends before the header": F.isnotnull("header"),
            "header does not name each column once": actual == expected,
        }
    )


def _line_rejection_reason() -> Column:
    int_checks = {
        f"{field} is not a whole number": F.col(field).rlike(rf"\A{COUNT_PATTERN}\z")
        for field, dtype in FIELD_TYPES.items()
        if dtype == "bigint"
    }
    return first_failure_reason(
        {"wrong number of fields": F.expr("size(fields) = width"), **int_checks}
    )
