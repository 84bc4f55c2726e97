"""Upsert a batch into a keyed table, shuffling and writing only the keys in the batch."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrack.functions import ColumnOrName
from sharetrack.operators.composition import sum_counts
from sharetrack.operators.dedup import keep_greatest
from sharetrack.operators.joins import equi_join
from sharetrack.session import checkpoint
from sharetrack.sources.tables import Table


class ChangeSet(NamedTuple):
    """The existing rows for a batch's keys (`stored`) and the rows to upsert (`winners`).

    `losers` holds the existing rows that the upsert supersedes, if they are already known.
    """

    stored: DataFrame
    winners: DataFrame
    losers: DataFrame | None = None


def compute_changes(
    table: Table, batch: DataFrame, order_by: Sequence[ColumnOrName]
) -> ChangeSet:
    """Select the greatest batch row per key by `order_by`, if it is new or outranks the stored row.

    Ties keep the stored row, so replaying a batch or applying a stale one is a no-op.
    """
    deduped = checkpoint(
        keep_greatest(batch.select(table.schema.names), table.keys, order_by)
    )
    stored = table.read(wanted=deduped)
    if not table.exists():
        return ChangeSet(stored, deduped)
    candidates = stored.withColumn("is_stored", F.lit(True)).unionByName(
        deduped.withColumn("is_stored", F.lit(False))
    )
    merged = keep_greatest(candidates, table.keys, [*order_by, "is_stored"])
    return ChangeSet(stored, merged.where("NOT is_stored").drop("is_stored"))


def upsert_with_totals(
    details: Table,
    changes: ChangeSet,
    totals: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    group_by: Sequence[str],
    months: Collection[date] | None = None,
    in_place: bool = False,
) -> None:
    """Upsert into `details` and incrementally update `totals` by applying signed deltas.

    `aggregate` returns the `group_by` columns, then the row count, then any other sums. If both
    tables are partitioned by month, `months` lists the affected partitions. With `in_place`, the
    upserted rows are not checkpointed or repartitioned, and should be cheap to evaluate twice.

    Both commits record the same sequence number. If the numbers differ, because a job failed
    between the commits or another writer changed the totals, the totals are fully recomputed. This
    ensures that no delta is lost or applied twice.
    """
    sequence_no = details.notes().get("n_upserts", 0)
    in_sync = totals.notes(latest_only=True).get("n_upserts") == sequence_no
    upserts = changes.winners if in_place else checkpoint(changes.winners)
    details.append(upserts, in_place=in_place, n_upserts=sequence_no + 1)
    if in_sync:
        if (replaced := changes.losers) is None:
            keys = upserts.select(details.keys)
            replaced = equi_join(
                changes.stored, keys, details.keys, "left_semi", nulls_match=True
            )
        measures = [name for name in totals.schema.names if name not in group_by]
        retractions = aggregate(replaced).withColumns(
            {name: -F.col(name) for name in measures}
        )
        previous_totals = (
            totals.read() if months is None else totals.read_months(months)
        )
        with_deltas = previous_totals.unionByName(aggregate(upserts)).unionByName(
            retractions
        )
        new_totals = sum_counts(with_deltas, group_by, measures).where(
            F.col(measures[0]) > 0
        )
    else:
        new_totals = aggregate(details.read())
    if months is None:
        totals.replace(new_totals, n_upserts=sequence_no + 1)
    else:
        affected_months = months if in_sync else details.months()
        totals.replace_months(new_totals, affected_months, n_upserts=sequence_no + 1)
