"""Keep people in the counts after their raw rows have expired.

`erased_people` retains each person's area, team, roles and label, without name or id. Its rows take
effect exactly when the raw rows are deleted from the history, because the same write records the
applied erasure id for each month.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.operators.joins import lookup_join
from sharetrack.sources.warehouse import Warehouse


def get_erasure_ids_by_month(warehouse: Warehouse) -> dict[str, int]:
    """Return the applied erasure id for each month with erased rows, keyed by month string."""
    return warehouse.table("raw_history").notes().get("erasures", {})


def is_erasure_applied(warehouse: Warehouse) -> Column:
    """Return a predicate for `erased_people` rows whose erasure is committed to the stored history."""
    erasure_keys = [
        f"{month} {erasure_id}"
        for month, erasure_id in get_erasure_ids_by_month(warehouse).items()
    ]
    return F.concat_ws(" ", "snapshot_month", "erasure_no").isin(erasure_keys)


def union_erased_people(
    people: DataFrame,
    warehouse: Warehouse | None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Union `people` with the stored erased people (only for `months`, if given); add `is_erased`."""
    people = people.withColumn("is_erased", F.lit(False))
    if warehouse is None or not get_erasure_ids_by_month(warehouse):
        return people
    erased_table = warehouse.table("erased_people")
    join_key = ["snapshot_month", "email"]
    erased_people = (
        erased_table.read() if months is None else erased_table.read_months(months)
    ).where(is_erasure_applied(warehouse))
    # An erased person may still have lower-ranked rows under another id; avoid double counting them.
    erased_keys = erased_people.where("is_listed").select(join_key)
    remaining_people = lookup_join(
        people, erased_keys, join_key, "left_anti", nulls_match=True
    )
    deidentified = erased_people.drop("is_listed", "email", "erasure_no").withColumn(
        "is_erased", F.lit(True)
    )
    return remaining_people.unionByName(deidentified, allowMissingColumns=True)
