"""The Bloom filter has no false negatives, even if saturated, and never drops or duplicates rows."""

import pytest

from sharetrack.operators.joins import BROADCAST_LIMIT_SETTING
from sharetrack.operators.sieve import KeyBloomFilter
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("limit", [-1, 240, 2**20])
def test_bloom_filter_detects_all_duplicate_keys(spark, configure, limit):
    configure({BROADCAST_LIMIT_SETTING: str(limit)})
    duplicate_keys = [None, "", *map(str, range(100))]
    input_rows = list(
        enumerate([*duplicate_keys, *duplicate_keys, *map(str, range(100, 1000))])
    )
    df = spark.createDataFrame(input_rows, "number int, key string")
    candidate_rows, unique_rows = (
        split_df.collect()
        for split_df in KeyBloomFilter(df, ["key"], repeated=True).sift(df)
    )
    assert_same_rows(candidate_rows + unique_rows, input_rows)
    assert not {row.key for row in unique_rows} & set(duplicate_keys)
    if limit == 2**20:
        assert len(unique_rows) == 900
