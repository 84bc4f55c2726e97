"""Streaming job for responses from the statistics service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sharetrack.functions.shares import percent
from sharetrack.plans.benchmarks.labour_cells import RECENCY_ORDER, validate_batch
from sharetrack.plans.benchmarks.labour_market import (
    SHARE_CELL_FILTER,
    pivot_counts_by_sex,
)
from sharetrack.sources.upserts import compute_changes
from sharetrack.sources.warehouse import Warehouse
from sharetrack.streaming.landing import NUM_BATCHES, Landing


def update_labour_shares(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert the latest share for each occupation, taking both counts from the same response."""
    cells = validate_batch(warehouse, responses, SHARE_CELL_FILTER)
    shares = (
        pivot_counts_by_sex(cells, ["occupation_code", "quarter_code", *RECENCY_ORDER])
        .drop("n_men")
        .where("n_both > 0 AND n_women IS NOT NULL")
        .withColumn("pct_women", percent("n_women", "n_both"))
    )
    table = warehouse.table("labour_shares")
    table.append(
        compute_changes(table, shares, ["quarter_code", *RECENCY_ORDER]).winners
    )


def track_labour_shares(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that upserts new and revised shares of women into `labour_shares`."""
    responses = landing.read(warehouse.spark, "labour_cubes")
    return landing.start(responses, warehouse, "labour_shares", update_labour_shares)


def stream_labour_shares(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain the latest share of women for each occupation as statistics responses arrive.

    The latest response for the latest quarter is kept, regardless of arrival order. Invalid
    responses are written to `quarantine/labour_responses`.
    """
    warehouse = Warehouse(spark, output_dir)
    landing = Landing.of_input(warehouse, input_dir, "labour_cubes", batches)
    track_labour_shares(landing, warehouse).awaitTermination()
    return warehouse.table("labour_shares").read().drop("fetched_at")
