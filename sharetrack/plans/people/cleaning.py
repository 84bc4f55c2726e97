"""Build the people table: filter to current memberships, deduplicate by email and month, and label."""

from collections.abc import Collection, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.text import first_name, has_text
from sharetrack.operators.calendar import latest_month, split_month_ranges
from sharetrack.operators.dedup import keep_first, key_hash
from sharetrack.operators.sieve import (
    KeyBloomFilter,
    BloomFilterSplit,
    bloom_filter_capacity,
)
from sharetrack.plans.directory.history import (
    filter_current_memberships,
    find_history_warehouse,
    is_current,
    read_snapshots,
    with_dates,
)
from sharetrack.plans.directory.quality import find_unparseable_dates
from sharetrack.plans.people.erased import union_erased_people
from sharetrack.plans.people.labels import read_name_labels, with_labels
from sharetrack.session import MAX_UNSORTED_FOLDERS, run_concurrently
from sharetrack.sources.warehouse import Warehouse

PERSON_MONTH_KEY = ["email", "snapshot_month"]

_SHUFFLE_KEY = ["person_hash", *PERSON_MONTH_KEY]
_TIEBREAK_COLUMNS = ["ident", "team", "role_list", "member_type", "given_names"]


def _with_person_hash(current: DataFrame) -> DataFrame:
    return current.withColumn("person_hash", key_hash(PERSON_MONTH_KEY))


def one_row_per_person(current: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by email and month, keeping the row whose area sorts last, and add `first_name`.

    Rows without an email are treated as one person. The key includes the month, so the full history
    is deduplicated in one shuffle, and the output can be reprocessed together with new rows.
    Any columns in `per` are added to the deduplication key.
    """
    sort_order = [F.desc_nulls_last("area"), *map(F.asc_nulls_last, _TIEBREAK_COLUMNS)]
    hashed = _with_person_hash(
        current.select(
            *dict.fromkeys([*PERSON_MONTH_KEY, "area", *_TIEBREAK_COLUMNS, *per])
        )
    )
    deduplicated = keep_first(hashed, [*_SHUFFLE_KEY, *per], sort_order)
    return deduplicated.withColumn("first_name", first_name("given_names"))


def split_duplicate_candidates(current: DataFrame) -> BloomFilterSplit:
    """Use a Bloom filter on email and month to separate possible duplicates from unique rows."""
    with_first_name = current.withColumn("first_name", first_name("given_names"))
    return KeyBloomFilter(current, PERSON_MONTH_KEY, repeated=True).sift(
        with_first_name
    )


def people_in_place(current: DataFrame) -> DataFrame:
    """Return the same rows as `one_row_per_person`, shuffling only possible duplicates.

    Unique rows stay in their input partitions, so the result can be written by month without
    another shuffle. `current` is evaluated three times, so it should be a plain scan.
    """
    candidates, unique_rows = split_duplicate_candidates(current)
    deduplicated = (
        one_row_per_person(candidates)
        .drop("person_hash")
        .hint("rebalance", "snapshot_month")
    )
    return _with_person_hash(
        unique_rows.select(deduplicated.columns).union(deduplicated)
    )


def build_people(
    snapshots: DataFrame, labels: DataFrame, in_place: bool = False
) -> DataFrame:
    """Build one labelled row per person and month, retaining the email column.

    With `in_place`, the same rows are computed using `people_in_place`.
    """
    deduplicate = people_in_place if in_place else one_row_per_person
    return with_labels(deduplicate(filter_current_memberships(snapshots)), labels)


def build_people_in_batches(
    snapshots: DataFrame,
    labels: DataFrame,
    home: Warehouse | None,
    months: Collection[date] | None = None,
) -> Iterator[DataFrame]:
    """Yield the labelled and erased people of a history, or of its `months`, in batches of months.

    A single Bloom filter would saturate on a large history, and its false positives would inflate
    the shuffle. Duplicates always share a month, so each batch takes as many whole months as fit
    in its own filter, capped at the number that can be written without a sort.
    """
    max_rows = bloom_filter_capacity(snapshots.sparkSession)
    for month_range in split_month_ranges(
        snapshots, "loaded_month", max_rows, MAX_UNSORTED_FOLDERS
    ):
        people = build_people(
            snapshots.where(month_range.holds("loaded_month")), labels, in_place=True
        )
        yield union_erased_people(people, home, months).where(
            month_range.holds("snapshot_month")
        )


def filter_has_email(people: DataFrame) -> DataFrame:
    """Keep rows with an email, which is required to track a person across months."""
    return people.where(has_text("email"))


def build_people_with_totals(current: DataFrame, **totals: Column) -> DataFrame:
    """Return one row per non-empty email and month, with aggregates over all its memberships.

    Both sides are already partitioned by the join key, so the join needs no extra shuffle.
    """
    current = filter_has_email(current)
    aggregates = (total.alias(name) for name, total in totals.items())
    person_totals = _with_person_hash(current).groupBy(*_SHUFFLE_KEY).agg(*aggregates)
    return one_row_per_person(current).join(person_totals, _SHUFFLE_KEY)


def read_unlabelled_people(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read people from the raw history, for jobs that need neither labels nor erased people."""
    return one_row_per_person(
        filter_current_memberships(read_snapshots(spark, input_dir, output_dir))
    )


def read_people(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read labelled people from the raw history, including those erased from it."""
    snapshots = read_snapshots(spark, input_dir, output_dir)
    people = build_people(snapshots, read_name_labels(spark, input_dir))
    return union_erased_people(
        people, find_history_warehouse(spark, input_dir, output_dir)
    ).drop("is_erased")


def read_latest_people(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    having: str = "true",
) -> DataFrame:
    """Read people for the latest month with a current row matching `having`, cleaning only that month."""
    snapshots = read_snapshots(spark, input_dir, output_dir)
    month = latest_month(
        with_dates(snapshots), "loaded_month", is_current() & F.expr(having)
    )
    latest_snapshot = snapshots.where(F.col("loaded_month") == month)
    return build_people(latest_snapshot, read_name_labels(spark, input_dir))


def store_people(
    warehouse: Warehouse,
    snapshots: DataFrame,
    labels: DataFrame,
    home: Warehouse | None,
) -> DataFrame:
    """Overwrite the people table, whose schema excludes email and surname, and its quarantine table.

    `home` is the warehouse that stores the snapshots, if any.
    """

    def write_people() -> DataFrame:
        return warehouse.replace(
            "people", build_people_in_batches(snapshots, labels, home), in_place=True
        )

    return run_concurrently(
        warehouse.spark,
        write_people,
        lambda: warehouse.save(
            "quarantine/unreadable_dates", find_unparseable_dates(snapshots)
        ),
    )[0]


def clean_and_label(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored people table from the raw history, and return it.

    It has one row per current person and month, labelled 'female', 'male' or 'unknown' by first
    name. Rows with unparseable dates are written to `quarantine/unreadable_dates`.
    """
    snapshots = read_snapshots(spark, input_dir, output_dir)
    history_warehouse = find_history_warehouse(spark, input_dir, output_dir)
    labels = read_name_labels(spark, input_dir)
    return store_people(
        Warehouse(spark, output_dir), snapshots, labels, history_warehouse
    ).drop("is_erased")
