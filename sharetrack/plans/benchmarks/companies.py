"""The share of women among other companies' developers."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.shares import percent
from sharetrack.functions.text import last_matching_rule, null_safe_not_in
from sharetrack.operators.dedup import keep_greatest
from sharetrack.operators.ranking import exact_quantiles
from sharetrack.session import checkpoint
from sharetrack.sources.company_files import parse_company_files
from sharetrack.sources.inputs import read_input
from sharetrack.sources.warehouse import Warehouse

# Companies excluded from every comparison.
EXCLUDED_COMPANIES = ("Skinnevik Drift", "Sorvane Konsult")

# Chart label positions, chosen to avoid overlaps. Later rules take precedence.
LABEL_PLACEMENTS = (
    ("top left", ("Skinnevik Drift", "Kvesto")),
    ("bottom right", ("Dovanek Verk", "Pelvomar")),
    ("top right", ("Zumri.Lab", "Tuskelid", "Blåfnugg")),
)
DEFAULT_LABEL_POSITION = "middle right"

_QUARTILES = {"pct_q1": 0.25, "pct_median": 0.5, "pct_q3": 0.75}


def _read_reports(
    spark: SparkSession, input_dir: str, excluded: Collection[str]
) -> DataFrame:
    reports = parse_company_files(
        read_input(spark, input_dir, "company_files")
    ).accepted
    return reports.where(null_safe_not_in("company", excluded))


def read_company_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the company files into typed rows, and quarantine invalid files and lines.

    Values are not trimmed, and empty fields become null. Rejected records are written to
    `quarantine/company_files` with the rejection reason.
    """
    reports, rejected = parse_company_files(
        read_input(spark, input_dir, "company_files")
    )
    Warehouse(spark, output_dir).save("quarantine/company_files", rejected)
    return reports.drop("received_at")


def company_comparison(
    spark: SparkSession,
    input_dir: str,
    excluded: Collection[str] = EXCLUDED_COMPANIES,
    placements: Sequence[tuple[str, Collection[str]]] = LABEL_PLACEMENTS,
) -> DataFrame:
    """Build chart data for other companies: developer count, share of women and label position.

    Returns one row per report line, omitting `excluded` companies. `placements` lists
    (position, companies) pairs; later pairs take precedence.
    """
    reports = _read_reports(spark, input_dir, excluded).drop("received_at")
    return reports.withColumns(
        {
            "pct_women": percent("n_women", "n_total"),
            "text_position": last_matching_rule(
                "company", placements, DEFAULT_LABEL_POSITION
            ),
        }
    )


def compute_shares_by_size(reports: DataFrame) -> DataFrame:
    """Compute pooled shares and exact quartiles per size band from each company's latest report."""
    valid_reports = reports.where(
        "company IS NOT NULL AND n_total > 0 AND n_women <= n_total"
    )
    size_band_sql = """CASE
        WHEN n_total < 10 THEN '1-9'
        WHEN n_total < 100 THEN '10-99'
        WHEN n_total < 1000 THEN '100-999'
        ELSE '1000+' END"""
    latest_reports = checkpoint(
        keep_greatest(
            valid_reports, ["company"], ["received_at", "file_id", "line_no"]
        ).withColumns(
            {
                "size_band": F.expr(size_band_sql),
                "pct_women": percent("n_women", "n_total"),
            }
        )
    )
    pooled_shares = latest_reports.groupBy("size_band").agg(
        F.count("*").alias("n_companies"),
        percent(F.expr("sum(double(n_women))"), F.expr("sum(double(n_total))")).alias(
            "pct_pooled"
        ),
    )
    quartiles = exact_quantiles(latest_reports, ["size_band"], "pct_women", _QUARTILES)
    return pooled_shares.join(quartiles, "size_band")


def company_size_benchmark(
    spark: SparkSession, input_dir: str, excluded: Collection[str] = EXCLUDED_COMPANIES
) -> DataFrame:
    """Report the typical share of women among developers by company size.

    Each company is counted once, using its latest report with valid counts.
    """
    return compute_shares_by_size(_read_reports(spark, input_dir, excluded))
