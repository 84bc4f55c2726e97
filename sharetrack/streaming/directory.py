"""Streaming jobs for staff directory data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sharetrack.functions.dates import month_index
from sharetrack.functions.text import first_name
from sharetrack.operators.calendar import Months
from sharetrack.operators.joins import equi_join, lookup_join
from sharetrack.operators.reshape import with_run_number
from sharetrack.operators.sieve import KeyBloomFilter
from sharetrack.plans.areas.statistics import AREA_MONTH_KEYS, count_areas
from sharetrack.plans.directory.history import filter_current_memberships
from sharetrack.plans.directory.loading import with_loaded_month
from sharetrack.plans.people.cleaning import one_row_per_person, people_in_place
from sharetrack.plans.people.labels import read_name_labels, with_labels
from sharetrack.session import checkpoint
from sharetrack.sources.upserts import ChangeSet, upsert_with_totals
from sharetrack.sources.warehouse import Warehouse
from sharetrack.streaming.landing import NUM_BATCHES, Landing

# Maximum distance between successive months in a spell; 2 tolerates a gap of one missing month.
MAX_MONTHS_APART = 2


def append_new_rows(warehouse: Warehouse, exports: DataFrame) -> None:
    """Deduplicate the batch and append rows not yet stored for their month.

    Only the row digests of the affected months are read from the table.
    """
    table = warehouse.table("ingested_rows")
    batch = with_loaded_month(exports).drop("fetched_at")
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    deduped = checkpoint(
        batch.withColumn("row_digest", digest).dropDuplicates(["row_digest"])
    )
    stored = table.read_months(Months.of(deduped, "loaded_month").dates).select(
        "row_digest"
    )
    seen = lookup_join(
        stored, deduped.select("row_digest"), ["row_digest"], "left_semi"
    )
    table.append(
        deduped.join(seen, "row_digest", "left_anti").hint("rebalance", "loaded_month")
    )


def ingest_exports(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that appends exports to `ingested_rows`, deduplicated within each month."""
    exports = landing.read(warehouse.spark, "member_exports")
    return landing.start(exports, warehouse, "ingested_rows", append_new_rows)


def stream_export_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Ingest directory exports as they arrive, storing each distinct row once per month.

    A retried download adds only the rows missing from its month.
    """
    warehouse = Warehouse(spark, output_dir)
    landing = Landing.of_input(warehouse, input_dir, "member_exports", batches)
    ingest_exports(landing, warehouse).awaitTermination()
    return warehouse.table("ingested_rows").read().drop("row_digest")


def update_area_stats(
    warehouse: Warehouse, current: DataFrame, labels: DataFrame
) -> None:
    """Deduplicate incoming and stored rows per person, upsert changes and update the area counts.

    Rows with no key conflict, in the batch or in the table, are written without a shuffle.
    """
    table = warehouse.table("kept_rows")
    batch = checkpoint(people_in_place(current).drop("person_hash", "first_name"))
    months = Months.of(batch, "snapshot_month").dates
    in_stored_months = batch.where(F.col("snapshot_month").isin(table.months()))
    stored = checkpoint(table.read_months(months, wanted=in_stored_months))
    existing = stored.drop("label")
    candidates, inserts = KeyBloomFilter(stored, table.keys).sift(
        batch.select(existing.columns)
    )
    deduped = one_row_per_person(existing.union(candidates)).select(existing.columns)
    changed = checkpoint(
        deduped.exceptAll(existing).hint("rebalance", "snapshot_month")
    )
    replaced = equi_join(
        stored, changed.select(table.keys), table.keys, "left_semi", nulls_match=True
    )
    upserts = inserts.union(changed)
    labelled = with_labels(
        upserts.withColumn("first_name", first_name("given_names")), labels
    )
    changes = ChangeSet(stored, labelled, replaced)
    totals = warehouse.table("area_stats")
    upsert_with_totals(
        table, changes, totals, count_areas, AREA_MONTH_KEYS, months, in_place=True
    )


def track_area_stats(
    landing: Landing, warehouse: Warehouse, labels: DataFrame
) -> StreamingQuery:
    """Start a query that updates `area_stats` as raw snapshot rows arrive."""
    current = filter_current_memberships(
        landing.read(warehouse.spark, "member_snapshots")
    )
    write_batch = partial(update_area_stats, labels=checkpoint(labels))
    return landing.start(current, warehouse, "area_stats", write_batch)


def stream_area_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the area statistics as raw snapshot rows arrive.

    When a later row replaces a person's stored row, they are removed from their old area's counts.
    """
    warehouse = Warehouse(spark, output_dir)
    landing = Landing.of_input(warehouse, input_dir, "member_snapshots", batches)
    track_area_stats(
        landing, warehouse, read_name_labels(spark, input_dir)
    ).awaitTermination()
    return warehouse.table("area_stats").read()


def update_spells(warehouse: Warehouse, listed: DataFrame) -> None:
    """Recompute and upsert spells for each ident in `listed`, which must hold all its `months`."""
    months = listed.select("ident", F.explode("months").alias("month"))
    spells = (
        with_run_number(
            months, ["ident"], month_index("month"), max_gap=MAX_MONTHS_APART
        )
        .groupBy("ident", "run_no")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("n_months"),
        )
        .drop("run_no")
    )
    warehouse.table("presence_spells").append(spells)


def track_presence_spells(landing: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that maintains `presence_spells`, the continuous periods each ident is listed.

    The streaming state is each ident's set of months, so a late month can merge two spells.
    """
    months_by_ident = (
        landing.read(warehouse.spark, "member_snapshots")
        .where("ident IS NOT NULL")
        .groupBy("ident")
        .agg(F.collect_set("loaded_month").alias("months"))
    )
    return landing.start(
        months_by_ident, warehouse, "presence_spells", update_spells, "update"
    )


def stream_presence_spells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Track the continuous periods (spells) in which each staff id is listed, as snapshots arrive.

    A one-month gap does not end a spell, and ongoing spells are included.
    """
    warehouse = Warehouse(spark, output_dir)
    landing = Landing.of_input(warehouse, input_dir, "member_snapshots", batches)
    track_presence_spells(landing, warehouse).awaitTermination()
    return warehouse.table("presence_spells").read()
