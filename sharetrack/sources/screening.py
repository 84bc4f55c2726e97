"""Validation helpers that split input into accepted and quarantined rows without dropping any."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationResult(NamedTuple):
    """An input's accepted rows, and its rejected rows with a `reason`. Both are lazy."""

    accepted: DataFrame
    rejected: DataFrame


def first_failure_reason(checks: Mapping[str, Column]) -> Column:
    """Return the reason for the first check that is false or null, or null if all checks pass."""
    failures = (
        F.when(condition, F.lit(None)).otherwise(reason)
        for reason, condition in checks.items()
    )
    return F.coalesce(*failures)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so downstream filters do not recompute them.

    Predicate pushdown inlines a derived column's whole expression at every reference, which would
    parse a document many times. A filter on a generator's output cannot be pushed below it.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
