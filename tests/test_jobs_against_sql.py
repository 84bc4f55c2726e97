"""Jobs expressible in SQL return the same columns, types and rows as the DuckDB reference."""

import re
from functools import cache

import pytest

from sharetrack.catalog import JOBS
from sharetrack.session import checkpoint
from tests.comparison import assert_matches_sql, connect

get_cached_connection = cache(connect)


@pytest.mark.parametrize(
    "name",
    ["area_role_stats", "org_rollup", "upsert_recruitment_merge", "area_share_change"],
)
def test_job_matches_sql_without_broadcasts(spark, odd_dir, as_if_large, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), get_cached_connection(odd_dir), name)


@pytest.mark.parametrize("name", ["loaded_months_calendar", "daily_memberships"])
def test_job_is_independent_of_session_time_zone(spark, odd_dir, configure, name):
    configure({"spark.sql.session.timeZone": "America/Santiago"})
    assert_matches_sql(JOBS[name](spark, odd_dir), get_cached_connection(odd_dir), name)
