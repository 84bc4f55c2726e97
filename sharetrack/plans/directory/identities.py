"""Resolve identities and count distinct people from the directory's staff ids and emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.shares import sum_or_zero
from sharetrack.functions.text import has_text, normalise_email
from sharetrack.operators.composition import sum_counts
from sharetrack.operators.graph import connected_components
from sharetrack.operators.joins import lookup_join
from sharetrack.plans.directory.history import read_snapshots
from sharetrack.session import checkpoint
from sharetrack.sources.warehouse import Warehouse

# A sketch has 2^14 registers: at most 16 KiB, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def group_identities(snapshots: DataFrame) -> DataFrame:
    """Group idents into connected components by shared email address. Return each ident with its
    component's smallest ident as `identity_id`, and the component's ident and address counts.
    """
    edges = checkpoint(
        snapshots.where(has_text("ident"))
        .select("ident", "email")
        .distinct()
        .select("ident", normalise_email("email").alias("address"))
    )
    identities = checkpoint(
        connected_components(edges, "ident", "address", "identity_id")
    )
    # Assign each address to a single ident to avoid double counting when summing per identity.
    address_counts = (
        edges.dropna()
        .groupBy("address")
        .agg(F.min("ident").alias("ident"))
        .groupBy("ident")
        .agg(F.count("*").alias("n_addresses"))
    )
    counts_by_ident = identities.join(address_counts, "ident", "left").fillna(0)
    counts_by_ident = counts_by_ident.withColumn("n_idents", F.lit(1))
    identity_sizes = checkpoint(
        sum_counts(counts_by_ident, ["identity_id"], ["n_idents", "n_addresses"])
    )
    return lookup_join(identities, identity_sizes, ["identity_id"]).select(
        "ident", *identity_sizes.columns
    )


def resolve_identities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group staff ids into identities across changes of id or email.

    Address matching ignores surrounding spaces and ASCII case. Shared mailboxes also link ids, so
    an identity with many idents suggests a shared mailbox.
    """
    return group_identities(read_snapshots(spark, input_dir))


def build_people_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of emails per month and area."""
    return (
        snapshots.where(F.isnotnull("area") & has_text("email"))
        .groupBy("loaded_month", "area")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("email", _HLL_LG_CONFIG_K).alias("emails"),
        )
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct people per area and year, per area, per year and overall.

    A null area or year marks a total over that dimension.
    """
    aggregations = [
        sum_or_zero("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("emails")).alias("approx_people"),
    ]
    grouping_sets = [["area", "calendar_year"], ["area"], ["calendar_year"]]
    return (
        sketches.withColumn("calendar_year", F.year("loaded_month"))
        .groupingSets(grouping_sets, "area", "calendar_year")
        .agg(*aggregations)
        .unionByName(sketches.agg(*aggregations), allowMissingColumns=True)
    )


def approx_distinct_people(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate the number of distinct people per area.

    Distinct counts are not additive across months or areas, but sketches can be merged. A null area
    or year marks a total over that dimension. `n_rows` is exact.
    """
    sketches = build_people_sketches(read_snapshots(spark, input_dir, output_dir))
    return estimate_distinct_people(
        Warehouse(spark, output_dir).replace("people_sketches", sketches)
    )
