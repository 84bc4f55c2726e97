"""Streaming job for interim applicant counts per vacancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sharetrack.functions.dates import parse_dotted_date
from sharetrack.functions.shares import sum_or_zero
from sharetrack.plans.recruitment.merging import (
    applicant_count_order,
    nullify_empty_strings,
)
from sharetrack.sources.upserts import compute_changes, upsert_with_totals
from sharetrack.sources.warehouse import Warehouse
from sharetrack.streaming.landing import NUM_BATCHES, Landing


def quarter_totals(vacancies: DataFrame) -> DataFrame:
    """Aggregate vacancies by deadline quarter. Unparseable deadlines are grouped under null."""
    quarter = F.trunc(parse_dotted_date("deadline_text"), "quarter").alias(
        "quarter_start"
    )
    return vacancies.groupBy(quarter).agg(
        F.count("*").alias("n_vacancies"),
        sum_or_zero("n_total").alias("applicants_total"),
        sum_or_zero("n_women").alias("applicants_women"),
    )


def update_applicant_totals(warehouse: Warehouse, applicants: DataFrame) -> None:
    """Upsert the most complete count for each vacancy and apply the deltas to the totals."""
    counts = warehouse.table("fullest_counts")
    totals = warehouse.table("applicant_totals")
    changes = compute_changes(
        counts, nullify_empty_strings(applicants), applicant_count_order()
    )
    upsert_with_totals(counts, changes, totals, quarter_totals, ["quarter_start"])


def track_applicant_totals(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that updates `applicant_totals` and `fullest_counts` (one row per vacancy)."""
    applicants = landing.read(warehouse.spark, "vacancy_applicants")
    return landing.start(
        applicants, warehouse, "applicant_totals", update_applicant_totals
    )


def stream_applicant_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally update quarterly applicant totals as interim counts arrive.

    Each vacancy contributes only its most complete count, in the quarter of that count's deadline.
    """
    warehouse = Warehouse(spark, output_dir)
    landing = Landing.of_input(warehouse, input_dir, "vacancy_applicants", batches)
    track_applicant_totals(landing, warehouse).awaitTermination()
    return warehouse.table("applicant_totals").read()
