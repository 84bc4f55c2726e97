"""Name list maintenance jobs: label source coverage, list audits and names to review or add."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetrack.functions.text import first_name, has_text
from sharetrack.operators.calendar import with_period_totals
from sharetrack.operators.dedup import top_n_per_key
from sharetrack.operators.joins import lookup_join
from sharetrack.operators.ranking import with_row_number
from sharetrack.operators.spelling import one_edit_keys
from sharetrack.plans.directory.history import find_history_warehouse, read_snapshots
from sharetrack.plans.people.cleaning import (
    read_latest_people,
    read_people,
    read_unlabelled_people,
    store_people,
)
from sharetrack.plans.people.labels import (
    get_unambiguous_names,
    parse_name_lists,
    build_name_labels,
    read_name_labels,
    with_labels,
)
from sharetrack.session import checkpoint
from sharetrack.sources.inputs import read_input
from sharetrack.sources.warehouse import Warehouse


def count_label_sources(people: DataFrame) -> DataFrame:
    """Count people and distinct names per month and label source, with the share of the month."""
    counts = people.groupBy("snapshot_month", "label_source").agg(
        F.count("*").alias("n_people"), F.count_distinct("first_name").alias("n_names")
    )
    with_totals = with_period_totals(
        checkpoint(counts), ["snapshot_month"], n_month=F.sum("n_people")
    )
    return with_totals.selectExpr(*counts.columns, "n_people / n_month AS share")


def label_source_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the label sources per month, including the reasons why people are unlabelled.

    The source is 'male_list', 'female_list' or 'dictionary' for labelled people, and 'ambiguous',
    'not_found' or 'no_name' for unlabelled people.
    """
    return count_label_sources(read_people(spark, input_dir))


def find_unlabelled_names(people: DataFrame) -> DataFrame:
    """Return the non-empty first names that have no label, with their row counts."""
    unlabelled = people.where("label = 'unknown' AND first_name != ''")
    return unlabelled.groupBy("first_name").agg(F.count("*").alias("n_person_months"))


def find_nearest_names(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match each name to the closest unambiguous dictionary name within one edit, ignoring case."""
    known_names = get_unambiguous_names(dictionary).withColumn(
        "folded", F.lower("first_name")
    )
    max_length = known_names.agg(F.max(F.length("folded"))).scalar()

    def with_match_keys(df: DataFrame) -> DataFrame:
        exact = df.withColumns({"edit_distance": F.lit(0), "key": F.col("folded")})
        fuzzy = df.withColumn("key", F.explode(one_edit_keys("folded")))
        return exact.unionByName(fuzzy.withColumn("edit_distance", F.lit(1)))

    join_keys = ["edit_distance", "key"]
    entry = F.expr("struct(first_name AS nearest_name, name_label AS nearest_label)")
    best_per_key = checkpoint(
        with_match_keys(known_names)
        .groupBy(*join_keys)
        .agg(F.min(entry).alias("entry"))
    )
    query_names = names.select("first_name", F.lower("first_name").alias("folded"))
    return (
        lookup_join(
            with_match_keys(query_names.where(F.length("folded") <= max_length + 1)),
            best_per_key,
            join_keys,
        )
        .groupBy("first_name")
        .agg(F.min(F.struct("edit_distance", "entry")).alias("best"))
        .select("first_name", "best.entry.*", "best.edit_distance")
    )


def unknown_name_worklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the unlabelled first names and suggest a close dictionary match where one exists.

    Names are ranked by row count, descending. Suggestions catch misspellings: they are within a
    case-insensitive edit distance of one.
    """
    names = checkpoint(find_unlabelled_names(read_people(spark, input_dir)))
    ranked = with_row_number(
        names, [F.desc("n_person_months"), "first_name"], "name_rank"
    )
    nearest = find_nearest_names(names, read_input(spark, input_dir, "name_dictionary"))
    return ranked.join(nearest, "first_name", "left")


def audit_name_lists(
    people: DataFrame, dictionary: DataFrame, list_lines: DataFrame
) -> DataFrame:
    """Return the line count, matching person-month count and `effect` for each list and name."""
    name_counts = people.groupBy("first_name").agg(
        F.count("*").alias("n_person_months")
    )
    effect_sql = """CASE
        WHEN list_name = 'female' AND n_lists = 2 THEN 'overruled_by_male_list'
        WHEN first_name = '' THEN 'blank_line'
        WHEN name_label = list_name THEN 'repeats_dictionary'
        WHEN n_person_months = 0 THEN 'matches_nobody'
        WHEN name_label IN ('female', 'male') THEN 'reverses_dictionary'
        ELSE 'fills_gap' END"""
    return (
        parse_name_lists(list_lines)
        .groupBy("list_name", "first_name")
        .agg(F.count("*").alias("n_lines"))
        .withColumn("n_lists", F.count("*").over(Window.partitionBy("first_name")))
        .join(dictionary, "first_name", "left")
        .join(name_counts, "first_name", "left")
        .fillna(0)
        .selectExpr(
            "list_name",
            "first_name",
            "n_lines",
            "n_person_months",
            f"{effect_sql} AS effect",
        )
    )


def name_list_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the effect of each name list entry, so redundant or harmful ones can be removed.

    An entry fills a dictionary gap, contradicts or duplicates the dictionary, matches nobody, is
    blank, or is overridden by the male list.
    """
    dictionary = read_input(spark, input_dir, "name_dictionary")
    list_lines = read_input(spark, input_dir, "name_list_lines")
    return audit_name_lists(
        read_unlabelled_people(spark, input_dir), dictionary, list_lines
    )


def find_frequent_names(snapshots: DataFrame, min_share: float) -> DataFrame:
    """Return the first names that appear in at least `min_share` of the rows with a name.

    Counts are exact: names repeat so often that partial aggregation shuffles little more data than
    an approximate sketch would.
    """
    counts = checkpoint(
        snapshots.groupBy(first_name("given_names").alias("first_name"))
        .agg(F.count("*").alias("approx_rows"))
        .where(has_text("first_name"))
    )
    n_named = counts.agg(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= n_named * min_share)


def frequent_first_names(
    spark: SparkSession, input_dir: str, min_share: float = 0.0025
) -> DataFrame:
    """Find the first names so common that one wrong label would bias the statistics.

    These are the names in at least `min_share` of all raw rows with a name, current or not.
    """
    names = find_frequent_names(read_snapshots(spark, input_dir), min_share)
    labelled = with_labels(names, read_name_labels(spark, input_dir))
    return labelled.select("first_name", "label", "approx_rows")


def draw_stratified_sample(people: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` people per area and label from one month, with sampling weights.

    People are ordered by a seeded hash of their email, so the sample does not depend on how the
    rows are ordered or partitioned.
    """
    stratum_keys = ["area", "label"]
    people = checkpoint(people.where("area IS NOT NULL"))
    email_hash = F.xxhash64(F.lit(seed), "email")
    sampled = top_n_per_key(
        people, stratum_keys, [email_hash, "email"], sample_size, "draw_no"
    )
    stratum_sizes = people.groupBy(*stratum_keys).agg(F.count("*").alias("n_stratum"))
    weight = F.col("n_stratum") / F.least("n_stratum", F.lit(sample_size))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys,
        "draw_no",
        "ident",
        "team",
        "first_name",
        "n_stratum",
        weight.alias("weight"),
    )


def label_review_sample(
    spark: SparkSession, input_dir: str, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a repeatable sample of the latest month's people, for checking their labels by hand.

    Each area and label gives `sample_size` people, or all it has. `weight` is the number of people
    that a drawn one stands for.
    """
    return draw_stratified_sample(
        read_latest_people(spark, input_dir), sample_size, seed
    )


def relabel_people(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Apply new labels to the stored people table and count the changes per month and name.

    The raw history is not read, and the table is rewritten only if a label changes.
    """
    table = warehouse.table("people")
    relabelled = with_labels(
        table.read().withColumnRenamed("label", "old_label"), labels
    )
    relabelled = relabelled.withColumn(
        "label", F.expr("if(is_erased, old_label, label)")
    )
    changes = checkpoint(
        relabelled.where("label != old_label")
        .groupBy(
            "snapshot_month",
            "first_name",
            "old_label",
            F.col("label").alias("new_label"),
        )
        .agg(F.count("*").alias("n_people"))
    )
    if not changes.isEmpty():
        table.replace(relabelled)
    return changes


def relabel_after_list_change(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply edited name lists to the stored people table and report the label changes.

    If the people table does not exist yet, it is first built using only the dictionary.
    """
    warehouse = Warehouse(spark, output_dir)
    dictionary = read_input(spark, input_dir, "name_dictionary")
    list_lines = read_input(spark, input_dir, "name_list_lines")
    if not warehouse.table("people").exists():
        dictionary_labels = build_name_labels(dictionary, list_lines.where("false"))
        history_warehouse = find_history_warehouse(spark, input_dir, output_dir)
        store_people(
            warehouse,
            read_snapshots(spark, input_dir, output_dir),
            dictionary_labels,
            history_warehouse,
        )
    return relabel_people(warehouse, build_name_labels(dictionary, list_lines))
