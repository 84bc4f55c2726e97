"""Erase expired personal data from the stored tables while preserving headcounts."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.text import has_text
from sharetrack.operators.calendar import Months
from sharetrack.operators.joins import equi_join, lookup_join
from sharetrack.operators.sieve import KeyBloomFilter
from sharetrack.plans.directory.history import find_history_warehouse, read_snapshots
from sharetrack.plans.people.cleaning import (
    PERSON_MONTH_KEY,
    build_people,
    store_people,
)
from sharetrack.plans.people.erased import (
    get_erasure_ids_by_month,
    is_erasure_applied,
    union_erased_people,
)
from sharetrack.plans.people.labels import read_name_labels
from sharetrack.session import checkpoint
from sharetrack.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class RetentionFilter:
    """Identify rows whose staff id or email appears in or after `cutoff_month`.

    Most rows are `safe` because their email appears recently. Only the expiry candidates in
    `doubtful` need an exact lookup, and rows with the same email always fall on the same side of
    the split. Values that may expire are never checkpointed.
    """

    def __init__(self, snapshots: DataFrame, cutoff_month: Column):
        is_recent = F.col("loaded_month") >= cutoff_month
        is_active = F.bool_or(is_recent & has_text("email")).alias("is_listed")
        inactive_emails = (
            snapshots.groupBy("email").agg(is_active).where("NOT is_listed")
        )
        email_filter = KeyBloomFilter(inactive_emails, ["email"])
        self.doubtful, self.safe = email_filter.sift(snapshots)
        ident_filter = KeyBloomFilter(self.doubtful.where(~is_recent), ["ident"])
        recent_rows = snapshots.where(is_recent)
        self._first_recent = cutoff_month
        self._listed = {
            key: checkpoint(
                bloom_filter.sift(
                    recent_rows.where(has_text(key)).select(key)
                ).caught.distinct()
            )
            for key, bloom_filter in (("ident", ident_filter), ("email", email_filter))
        }

    def mark(self, candidates: DataFrame, month_column: str) -> DataFrame:
        """Add `is_expired`: true if the candidate predates the cutoff and neither key appears since."""
        joined = candidates
        for key, active_keys in self._listed.items():
            joined = lookup_join(
                joined, active_keys.withColumn(f"has_{key}", F.lit(True)), [key], "left"
            )
        is_inactive = F.isnull("has_ident") & F.isnull("has_email")
        is_expired = (F.col(month_column) < self._first_recent) & is_inactive
        return joined.select(*candidates.columns, is_expired.alias("is_expired"))


def _erase_months(
    warehouse: Warehouse,
    safe_rows: DataFrame,
    retained_candidates: DataFrame,
    erased_people: DataFrame,
    months: Collection[date],
) -> None:
    """Store `erased_people`, then overwrite `months` in the history with the retained rows.

    Retains `safe_rows` and `retained_candidates`; only the latter can have an erased person's email.
    """
    history = warehouse.table("raw_history")
    erased_table = warehouse.table("erased_people")
    erasure_id = history.notes().get("n_erasures", 0) + 1
    retained_keys = retained_candidates.selectExpr(
        "loaded_month AS snapshot_month", "email", "true AS is_listed"
    )
    redacted = (
        equi_join(
            erased_people,
            retained_keys.distinct(),
            PERSON_MONTH_KEY,
            "left",
            nulls_match=True,
        )
        .fillna(False, "is_listed")
        .withColumns(
            {
                "email": F.expr("if(is_listed, email, NULL)"),
                "erasure_no": F.lit(erasure_id),
            }
        )
    )
    previously_erased = erased_table.read_months(months).where(
        is_erasure_applied(warehouse)
    )
    erased_table.replace_months(
        previously_erased.unionByName(redacted.select(erased_table.schema.names)),
        months,
    )
    erasure_ids = get_erasure_ids_by_month(warehouse) | {
        str(month): erasure_id for month in months
    }
    retained_rows = safe_rows.unionByName(
        retained_candidates.select(safe_rows.columns).hint("rebalance", "loaded_month")
    )
    history.replace_months(
        retained_rows,
        months,
        in_place=True,
        erasures=erasure_ids,
        n_erasures=erasure_id,
    )


def expire_personal_data(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    recent_months: int = 12,
) -> DataFrame:
    """Erase the names, ids and emails of people absent for the last `recent_months` months.

    Their rows are deleted from the stored history. The people table, which is returned, retains
    them without id or first name, so the statistics are unchanged, including in later rebuilds.

    Months not yet stored are written without their expired rows. Versions written by earlier jobs
    are superseded but not deleted: the erasure is complete only once the directories listed by
    `sharetrack unused` have been removed. Rosters and exports must be regenerated.
    """
    warehouse = Warehouse(spark, output_dir)
    history_warehouse = find_history_warehouse(spark, input_dir, output_dir)
    history = warehouse.table("raw_history")
    labels = read_name_labels(spark, input_dir)
    snapshots = read_snapshots(spark, input_dir, output_dir)
    loaded_months = Months.of(snapshots, "loaded_month")
    retention = RetentionFilter(
        snapshots, F.add_months(loaded_months.last, 1 - recent_months)
    )
    flagged_candidates = retention.mark(retention.doubtful, "loaded_month")
    expiring_months = Months.of(flagged_candidates.where("is_expired"), "loaded_month")

    if months := sorted(
        set(expiring_months.dates) | (set(loaded_months.dates) - set(history.months()))
    ):
        in_months = F.col("loaded_month").isin(months)
        candidates = retention.doubtful.where(in_months)
        safe_rows = retention.safe.where(in_months)
        people = union_erased_people(
            build_people(candidates, labels), history_warehouse, months
        )
        erased_people = retention.mark(people, "snapshot_month").where(
            "is_expired OR is_erased"
        )
        retained_candidates = flagged_candidates.where(in_months).where(
            "NOT is_expired"
        )
        _erase_months(warehouse, safe_rows, retained_candidates, erased_people, months)
    erased_table = warehouse.table("erased_people")
    if not erased_table.read().where(~is_erasure_applied(warehouse)).isEmpty():
        erased_table.replace(erased_table.read().where(is_erasure_applied(warehouse)))
    stored_people = store_people(warehouse, history.read(), labels, home=warehouse)
    if n_unused := len(list(warehouse.unused_paths())):
        _log.warning(
            "%d unused folders in %s may hold erased values.", n_unused, warehouse.path
        )
    return stored_people
