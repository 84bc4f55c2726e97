"""Cube cells from saved labour statistics: employment by occupation, quarter, age and sex."""

from collections.abc import Collection, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.operators.composition import tag_rows
from sharetrack.operators.dedup import keep_greatest, key_hash
from sharetrack.sources.cubes import flatten_cubes
from sharetrack.sources.inputs import read_input
from sharetrack.sources.screening import ValidationResult
from sharetrack.sources.upserts import compute_changes
from sharetrack.sources.warehouse import Warehouse

# The statistics service's dimension ids, and the codes that the reports use.
DIMENSIONS = {
    "occupation": "Yrke",
    "measure": "ContentsCode",
    "quarter": "Tid",
    "age": "Alder",
    "sex": "Kjonn",
}
SOFTWARE_OCCUPATION_CODE = "251"
EMPLOYEES_MEASURE_CODE = "Lonsstakere"
ALL_AGES = "999D"
AGE_GROUPS = ("0-39", "40-54", "55+")
BOTH_SEXES, MEN, WOMEN = "0", "1", "2"

CELL_KEY = [f"{name}_code" for name in DIMENSIONS]
RECENCY_ORDER = ["fetched_at", "response_id"]

# Maps each dimension that has a total to (total code, component codes).
_TOTAL_COMPONENTS = {"sex": (BOTH_SEXES, (MEN, WOMEN)), "age": (ALL_AGES, AGE_GROUPS)}


def flatten_responses(
    responses: DataFrame, selection: Mapping[str, Collection[str]] | None = None
) -> ValidationResult:
    """Return the valid responses' cells, optionally filtered by code, and the invalid responses."""
    return flatten_cubes(responses, DIMENSIONS, selection)


def validate_batch(
    warehouse: Warehouse,
    responses: DataFrame,
    selection: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Quarantine invalid responses and return the valid ones' cells, optionally filtered by code.

    Duplicate responses, within or across batches, are counted once.
    """
    deduplicated = responses.dropDuplicates(["response_id"])
    cells, rejected = flatten_cubes(deduplicated, DIMENSIONS, selection, parse_now=True)
    warehouse.table("quarantine/labour_responses").append(rejected)
    return cells


def read_cells(
    spark: SparkSession,
    input_dir: str,
    selection: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Read the cells of the valid responses in `input_dir`."""
    return flatten_responses(
        read_input(spark, input_dir, "labour_cubes"), selection
    ).accepted


def flatten_labour_cubes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten saved statistics responses to one row per cell, and quarantine invalid responses.

    Each row has the five dimension codes, the occupation, age and sex labels, and the cell value,
    which is null if the response has no number for it. Responses are not deduplicated.
    """
    labelled_dimensions = ["occupation", "age", "sex"]
    responses = read_input(spark, input_dir, "labour_cubes")
    cells, rejected = flatten_cubes(
        responses, DIMENSIONS, labelled=labelled_dimensions, parse_now=True
    )
    Warehouse(spark, output_dir).replace("quarantine/labour_responses", rejected)
    label_columns = (f"{name}_label" for name in labelled_dimensions)
    return cells.select(
        "response_id", "cell_no", *CELL_KEY, *label_columns, "cell_value"
    )


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return each cell from the latest response that contains it, even if that value is null."""
    return keep_greatest(
        cells.select(*CELL_KEY, "cell_value", *RECENCY_ORDER), CELL_KEY, RECENCY_ORDER
    )


def merge_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert a batch of responses into the cell table. Idempotent and order-independent."""
    table = warehouse.table("labour_cells")
    table.append(
        compute_changes(
            table, validate_batch(warehouse, responses), RECENCY_ORDER
        ).winners
    )


def upsert_labour_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the latest value of every statistics cell into the `labour_cells` table.

    Responses are split into `batches` id ranges, and each is written before the next is merged.
    """
    warehouse = Warehouse(spark, output_dir)
    responses = read_input(spark, input_dir, "labour_cubes")
    boundaries = responses.approxQuantile(
        "response_id", [n / batches for n in range(batches)], 0.01
    )[1:]
    for low, high in pairwise([float("-inf"), *boundaries, float("inf")]):
        in_range = (F.col("response_id") > low) & (F.col("response_id") <= high)
        merge_responses(warehouse, responses.where(in_range))
    return warehouse.table("labour_cells").read()


def find_conflicting_cells(cells: DataFrame) -> DataFrame:
    """Return cells with multiple distinct values, and their range. Null counts as a value."""
    versioned_value = F.struct(*RECENCY_ORDER, "cell_value")
    return (
        cells.groupBy(key_hash(CELL_KEY).alias("cell_hash"), *CELL_KEY, "cell_value")
        .agg(
            F.count("*").alias("n"),
            F.min(versioned_value).alias("oldest"),
            F.max(versioned_value).alias("newest"),
        )
        .groupBy("cell_hash", *CELL_KEY)
        .agg(
            F.sum("n").alias("n_responses"),
            F.count("*").alias("n_values"),
            F.min("oldest")["cell_value"].alias("oldest_value"),
            F.max("newest")["cell_value"].alias("newest_value"),
            F.min("cell_value").alias("min_value"),
            F.max("cell_value").alias("max_value"),
        )
        .where("n_values > 1")
        .drop("cell_hash")
    )


def cube_cell_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find statistics cells whose values differ between responses.

    Both revised and withdrawn values are reported, with the oldest and newest value of each cell.
    """
    return find_conflicting_cells(read_cells(spark, input_dir))


def find_mismatched_totals(cells: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Find sex or age totals that differ from the sum of their components in the same response.

    Each component is re-keyed to the codes of its total, so both checks share one aggregation.
    """
    code_columns = {name: F.col(f"{name}_code") for name in _TOTAL_COMPONENTS}
    check_filters = {
        name: code_columns[name].isin(total, *components)
        for name, (total, components) in _TOTAL_COMPONENTS.items()
    }
    tagged = tag_rows(
        cells.where("cell_value IS NOT NULL"), "check_name", check_filters
    )
    tagged = tagged.withColumn("n_parts", F.lit(None).cast("int"))
    for name, (total, components) in _TOTAL_COMPONENTS.items():
        is_current_check = F.col("check_name") == name
        is_total = is_current_check & (code_columns[name] == total)
        tagged = tagged.withColumns(
            {
                "n_parts": F.when(is_total, len(components)).otherwise(
                    F.col("n_parts")
                ),
                f"{name}_code": F.when(is_current_check, total).otherwise(
                    code_columns[name]
                ),
            }
        )
    return (
        tagged.groupBy("response_id", "check_name", *CELL_KEY)
        .agg(
            F.expr("max(if(n_parts IS NULL, NULL, cell_value)) AS stated_total"),
            F.expr("sum(if(n_parts IS NULL, cell_value, NULL)) AS parts_total"),
            F.expr("count(*) = max(n_parts) + 1 AS complete"),
        )
        .where(
            F.col("complete")
            & (F.abs(F.expr("stated_total - parts_total")) > tolerance)
        )
        .drop("complete")
    )


def cube_total_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find totals for both sexes or all ages that do not equal the sum of their components.

    Cells are compared only within a response, and a check is skipped if any of its cells has no
    value.
    """
    return find_mismatched_totals(read_cells(spark, input_dir))
