"""Run the cross-check SQL in DuckDB and compare results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from sharetrack.crosscheck import crosscheck_sql
from sharetrack.sources.inputs import INPUT_SCHEMAS

# Maps the DuckDB types returned by the cross-check queries to Spark type names.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(input_dir: str):
    """Open an in-memory DuckDB database and load each input table found in `input_dir`."""
    conn = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(input_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE TABLE {table} AS FROM read_parquet('{files}')")
    return conn


def query_expected_rows(input_dir: str, query_name: str) -> list[tuple]:
    """Run a cross-check query and return its rows."""
    return connect(input_dir).sql(crosscheck_sql(query_name)).fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, conn, query_name: str) -> None:
    """Assert that `result` has the same columns, types and rows as a cross-check query."""
    sql = crosscheck_sql(query_name)
    dtypes = [
        (row[0], _SPARK_TYPES[row[1]]) for row in conn.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert result.dtypes == dtypes, f"{result.dtypes} != {dtypes}"
    assert_same_rows(result.collect(), conn.sql(sql).fetchall())


def _sort_key(row: tuple) -> tuple:
    return tuple(repr(round(v, 6) + 0.0 if isinstance(v, float) else v) for v in row)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
