"""Report the share of women among applicants and hires by vacancy, year and job title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.dates import parse_dotted_date
from sharetrack.functions.shares import ratio_as_percent
from sharetrack.operators.calendar import fill_missing_periods
from sharetrack.operators.composition import sum_counts, tag_rows
from sharetrack.plans.recruitment.merging import (
    select_largest_applicant_counts,
    read_merged_sheets,
    read_recruitment_file,
    read_sheet,
)
from sharetrack.session import checkpoint
from sharetrack.sources.warehouse import Warehouse

# The yearly report columns plotted in each chart.
CHART_SERIES = {
    "hires": ["hires_women", "hires_men"],
    "recruitment_shares": ["pct_women_hires", "pct_women_applicants"],
}

_COUNT_COLUMNS = ["applicants_total", "applicants_women", "hires_total", "hires_women"]


def with_closing_date(merged: DataFrame) -> DataFrame:
    """Parse `closing_date` from the deadline, or the publication end date if the deadline is null."""
    date_text = F.coalesce("deadline_text", "published_until_text")
    return merged.withColumn("closing_date", parse_dotted_date(date_text))


def find_undated_rows(merged: DataFrame) -> DataFrame:
    """Return the recruitment rows whose closing date is missing or unparseable."""
    undated = with_closing_date(merged).where("closing_date IS NULL")
    return undated.select(
        *merged.columns, F.lit("no readable closing date").alias("reason")
    )


def _with_shares(counts: DataFrame, decimals: int | None = None) -> DataFrame:
    return counts.withColumns(
        {
            f"pct_women_{stage}": ratio_as_percent(
                f"{stage}_women", f"{stage}_total", decimals
            )
            for stage in ("applicants", "hires")
        }
    )


def vacancy_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each recruitment row's closing date and share of women among applicants and hires.

    Shares are rounded to two decimals and are null when there is no total. Values above 100 are
    kept, as they indicate a data quality issue in the sheet.
    """
    return _with_shares(
        with_closing_date(read_merged_sheets(spark, input_dir)), decimals=2
    ).select(
        "vacancy_id",
        "job_title",
        "closing_date",
        "pct_women_applicants",
        "pct_women_hires",
    )


def sum_by_year(merged: DataFrame) -> DataFrame:
    """Sum applicants and hires by year, filling gaps between the first and last year.

    A vacancy's applicants are counted once per hire row, matching how the file lists them.
    """
    dated = with_closing_date(merged).where("closing_date IS NOT NULL")
    yearly_totals = checkpoint(
        sum_counts(
            dated, [F.year("closing_date").alias("calendar_year")], _COUNT_COLUMNS
        )
    )
    gap_filled = fill_missing_periods(yearly_totals, "calendar_year", F.lit(1))
    return _with_shares(
        gap_filled.withColumn("hires_men", F.expr("hires_total - hires_women"))
    )


def build_recruitment_charts(yearly_report: DataFrame) -> dict[str, DataFrame]:
    """Unpivot the yearly report into one long-format table per chart."""
    output_columns = ["series", "calendar_year", "value"]
    return {
        chart: yearly_report.unpivot("calendar_year", series, "series", "value").select(
            output_columns
        )
        for chart, series in CHART_SERIES.items()
    }


def yearly_recruitment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report applicants and hires per year from the recruitment file, and write both charts.

    The file is read as stored, and built only if it is missing. Years without vacancies have zero
    counts. Rows without a parseable closing date go to `quarantine/undated_vacancies`.
    """
    warehouse = Warehouse(spark, output_dir)
    merged = read_recruitment_file(warehouse, input_dir)
    warehouse.save("quarantine/undated_vacancies", find_undated_rows(merged))
    yearly_report = warehouse.save("yearly_recruitment", sum_by_year(merged))
    for chart, chart_data in build_recruitment_charts(yearly_report).items():
        warehouse.save(f"charts/{chart}", chart_data)
    return yearly_report


def compute_selection_ratios(applicants: DataFrame, hires: DataFrame) -> DataFrame:
    """Compute the ratio of women's to men's hiring rates per year and job title.

    Each vacancy is counted once, and only if it has a parseable deadline and consistent counts.
    """
    hire_totals = hires.groupBy("vacancy_id").agg(
        F.sum("n_total").alias("hired"), F.sum("n_women").alias("women")
    )
    vacancies = (
        select_largest_applicant_counts(applicants.where("vacancy_id IS NOT NULL"))
        .join(hire_totals, "vacancy_id", "left")
        .fillna(0, ["hired", "women"])
        .withColumn("calendar_year", F.year(parse_dotted_date("deadline_text")))
        .selectExpr(
            "calendar_year",
            "job_title",
            "1 AS n_vacancies",
            "n_women AS women_applied",
            "n_total - n_women AS men_applied",
            "women AS women_hired",
            "hired - women AS men_hired",
        )
        .where("calendar_year IS NOT NULL")
        .where(
            "women_hired BETWEEN 0 AND women_applied AND men_hired BETWEEN 0 AND men_applied"
        )
    )
    ratio_expr = "try_divide(try_divide(women_hired, women_applied), try_divide(men_hired, men_applied))"
    totals = sum_counts(
        vacancies, ["calendar_year", "job_title"], vacancies.columns[2:]
    )
    return totals.withColumn("selection_ratio", F.expr(ratio_expr))


def hiring_selection_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the hiring rates of women and men per job title and year.

    A `selection_ratio` below 1 means that a woman who applied was less likely to be hired than a
    man.
    """
    applicants = read_sheet(spark, input_dir, "applicants")
    return compute_selection_ratios(applicants, read_sheet(spark, input_dir, "hires"))


# Maps each issue to a SQL predicate on the per-vacancy aggregates in `find_quality_issues`.
_QUALITY_CHECKS = {
    "women_exceed_total": "women_exceed",
    "null_total_wins": "n_counted BETWEEN 1 AND n_applicant_rows - 1",
    "applicants_multiplied": "n_applicant_rows > 0 AND n_hire_rows > 1",
    "hires_without_applicants": "n_applicant_rows = 0",
    "more_hires_than_applicants": "n_hired > most_applicants",
}


def find_quality_issues(applicants: DataFrame, hires: DataFrame) -> DataFrame:
    """Return one row per vacancy and issue, aggregating both sheets together to avoid a join."""
    common_columns = ["vacancy_id", "n_total", "n_women"]
    vacancy_metrics = (
        applicants.selectExpr(*common_columns, "false AS is_hire")
        .union(hires.selectExpr(*common_columns, "true AS is_hire"))
        .groupBy("vacancy_id")
        .agg(
            F.expr("count_if(NOT is_hire) AS n_applicant_rows"),
            F.expr("count_if(is_hire) AS n_hire_rows"),
            F.expr("count_if(NOT is_hire AND n_total IS NOT NULL) AS n_counted"),
            F.expr("bool_or(n_women > n_total) AS women_exceed"),
            F.expr(
                "sum(CAST(n_total AS DECIMAL(19, 0))) FILTER (WHERE is_hire) AS n_hired"
            ),
            F.expr("max(n_total) FILTER (WHERE NOT is_hire) AS most_applicants"),
        )
    )
    issues = tag_rows(
        vacancy_metrics,
        "issue",
        {name: F.expr(sql) for name, sql in _QUALITY_CHECKS.items()},
    )
    return issues.select("vacancy_id", "issue", "n_applicant_rows", "n_hire_rows")


def recruitment_consistency_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """List vacancies with data quality issues that would distort the recruitment report.

    Returns one row per vacancy and issue; valid vacancies are omitted. Rows with a null ID are
    treated as one vacancy, as in the merge.
    """
    applicants = read_sheet(spark, input_dir, "applicants")
    return find_quality_issues(applicants, read_sheet(spark, input_dir, "hires"))
