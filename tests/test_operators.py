"""Tests comparing the operators' large-data code paths with brute-force results."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sharetrack.operators import ranking
from sharetrack.operators.calendar import Months, latest_month
from sharetrack.operators.dedup import keep_greatest, nulls_greatest
from sharetrack.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    equi_join,
    lookup_join,
)
from sharetrack.operators.patterns import (
    FEW_PATTERNS_THRESHOLD,
    candidate_pairs,
    find_patterns,
    find_substrings,
    is_valid_pattern,
    extract_required_literals,
)
from sharetrack.operators.reshape import pivot_unique, repeat_in_order
from sharetrack.operators.spelling import one_edit_keys
from sharetrack.session import checkpoint
from tests.builders import month
from tests.comparison import assert_same_rows


def create_string_df(spark, column_name, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize(
    "how, nulls_match",
    [("inner", True), ("left", False), ("left_semi", False), ("left_anti", True)],
)
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how, nulls_match):
    df = spark.range(300).selectExpr("if(id < 100, NULL, greatest(id, 280)) AS key")
    lookup_df = spark.createDataFrame(
        [(None, 0), (280, 1), (280, 2), (299, 3)], "key long, v int"
    )
    expected = equi_join(df, lookup_df, ["key"], how, nulls_match).collect()
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how, nulls_match).collect(), expected
    )


def test_salted_lookup_distributes_duplicate_rows_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    duplicates_df = spark.range(4000).selectExpr("'hot' AS key")
    joined_df = lookup_join(
        duplicates_df, create_string_df(spark, "key", ["hot"]), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3


def test_salting_is_deterministic_on_retry_regardless_of_row_order(spark, as_if_large):
    def get_partition_ids(value_expr):
        df = spark.range(300, numPartitions=1).selectExpr(
            "'hot' AS key", f"{value_expr} AS n"
        )
        joined_df = lookup_join(df, create_string_df(spark, "key", ["hot"]), ["key"])
        return dict(joined_df.select("n", F.spark_partition_id()).collect())

    first_attempt = get_partition_ids("id")
    assert (
        first_attempt == get_partition_ids("299 - id")
        and len(set(first_attempt.values())) > 1
    )


def test_unskewed_keys_are_joined_without_salt(spark, as_if_large, capsys):
    joined_df = lookup_join(spark.range(1000), spark.range(500, 2000), ["id"])
    joined_df.explain()
    assert "_salt" not in capsys.readouterr().out and joined_df.count() == 500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_shuffled_hash_join_when_lookup_partition_fits_in_memory(
    spark, as_if_large, configure, capsys, how
):
    df = spark.range(1000)
    lookup_df = spark.range(700, 1700)
    for limit, strategy in ((4000, "ShuffledHashJoin"), (3000, "SortMergeJoin")):
        configure({BROADCAST_LIMIT_SETTING: str(limit)})
        joined_df = lookup_join(df, lookup_df, ["id"], how, nulls_match=True)
        joined_df.explain()
        assert strategy in capsys.readouterr().out
        assert joined_df.count() == {"left": 1000, "left_anti": 700}.get(how, 300)


def test_expensive_keys_are_counted_only_when_cheap_key_is_skewed(
    spark, as_if_large, capsys
):
    lookup_df = spark.range(900).selectExpr("id", "id AS digest")
    join_keys = ["id", "digest"]
    failing_digest_df = spark.range(900).selectExpr(
        "id", "bigint(raise_error(string(id))) AS digest"
    )
    lookup_join(failing_digest_df, lookup_df, join_keys, cheap_key="id")
    for digest_expr, is_salted in (("id", False), ("greatest(id, 600)", True)):
        df = spark.range(900).selectExpr(
            "greatest(id, 600) AS id", f"{digest_expr} AS digest"
        )
        joined_df = lookup_join(df, lookup_df, join_keys, cheap_key="id")
        joined_df.explain()
        assert ("_salt" in capsys.readouterr().out) == is_salted
        assert joined_df.count() == (900 if is_salted else 300)


def test_broadcast_check_uses_data_size_not_row_count(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "1000"})
    assert fits_broadcast(create_string_df(spark, "x", ["a"] * 20))
    assert not fits_broadcast(create_string_df(spark, "x", ["a" * 2000]))


def test_deduplication_can_rank_nulls_highest(spark):
    df = spark.createDataFrame(
        [(1, 5), (1, None), (None, 3), (None, 4)], "key int, n int"
    )
    assert dict(keep_greatest(df, ["key"], ["n"]).collect()) == {1: 5, None: 4}
    assert dict(keep_greatest(df, ["key"], nulls_greatest("n")).collect()) == {
        1: None,
        None: 4,
    }


def test_previous_and_next_month_skip_gaps(spark):
    months = Months((month(1), month(4), month(5)))
    months_df = spark.range(1).select(F.explode(months.array).alias("m"))
    actual = months_df.select(months.before("m"), months.after("m")).collect()
    assert actual == [(None, month(4)), (month(1), month(5)), (month(4), None)]


@pytest.mark.parametrize("at_most, expected", [(3, month(3)), (2, month(2)), (0, None)])
def test_latest_month_respects_filter_condition(spark, at_most, expected):
    df = spark.createDataFrame([(month(n), n) for n in (1, 2, 3)], "m date, n int")
    latest_month_col = latest_month(df, "m", F.col("n") <= at_most)
    assert spark.range(1).select(latest_month_col).first()[0] == expected


@pytest.fixture
def scores():
    rng = random.Random(0)
    random_scores = [
        (rng.choice("aaab"), float(rng.choice([7, rng.randint(0, 40)])))
        for _ in range(200)
    ]
    return [*random_scores, ("alone", 1.0)]


def test_ranks_are_correct_across_partitions(spark, as_if_large, scores):
    df = spark.createDataFrame(scores, "g string, v double")
    expected = [(g, v, 1 + sum(h == g and w > v for h, w in scores)) for g, v in scores]
    ranked_df = ranking.rank_descending(df, ["g"], "v", "rank")
    assert_same_rows(ranked_df.select("g", "v", "rank").collect(), expected)


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df = ranking.with_row_number(spark.range(100), [F.desc("id")], "n")
    assert dict(numbered_df.collect()) == {n: 100 - n for n in range(100)}


def test_quantiles_are_exact(spark, as_if_large, scores):
    df = spark.createDataFrame(scores, "g string, v double")
    quantiles = {"low": 0.0, "mid": 0.5, "high": 0.83, "top": 1.0}
    expected = [
        (
            g,
            *np.quantile(
                [v for h, v in scores if h == g], list(quantiles.values())
            ).tolist(),
        )
        for g in dict(scores)
    ]
    assert_same_rows(
        ranking.exact_quantiles(df, ["g"], "v", quantiles).collect(), expected
    )


@pytest.mark.parametrize(
    "few", [0, FEW_PATTERNS_THRESHOLD], ids=["anchored", "as constants"]
)
def test_pattern_and_substring_search_match_brute_force(spark, few):
    patterns = ["", "a", "ab", "ab?", "ab*c", "ab{0}c", "ab+", "a|c", "^b", "c$", "a.c"]
    patterns += [".b", ".?b"]
    patterns += [
        "(a)b",
        "a(b|c)",
        "[bc]a",
        r"a\.",
        "a)",
        "*",
        "(?i)AB",
        "😀b",
        "abcabcab",
        "b" * 20,
    ]
    texts = generate_strings("abc", 3) + [
        "a.",
        "a\rc",
        "a\nc",
        "c\n",
        "x😀b",
        "a)",
        "cabcabcabc",
        "b" * 21,
    ]
    patterns += ["a{", "a {b}", r"a\{", "b{2,}", "b{1,2}c", "+a", "?a"]
    texts += ["a{", "a {b}"]

    def try_search(pattern, text):
        try:
            return re.search(pattern, text)
        except re.error:
            return False

    input_dfs = create_string_df(spark, "text", texts), create_string_df(
        spark, "pattern", patterns
    )
    pairs = list(itertools.product(texts, patterns))
    regex_matches_df = find_patterns(*input_dfs, few)
    substring_matches_df = find_substrings(*input_dfs, few)
    assert_same_rows(
        regex_matches_df.collect(), [(t, p) for t, p in pairs if try_search(p, t)]
    )
    assert_same_rows(
        substring_matches_df.collect(), [(t, p) for t, p in pairs if p in t]
    )


def test_literal_prefilter_preserves_all_matches_for_random_patterns(spark):
    rng = random.Random(4)
    tokens = [
        *"aabbcA||()()?*+.^$",
        *r"(?: (?! (?= (?i) [ab] [^a] {0,1} \x61 \|".split(),
    ]
    patterns = {"".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(4000)}
    texts_df = create_string_df(spark, "text", generate_strings("abcA|", 3))
    valid_patterns_df = create_string_df(spark, "pattern", patterns).where(
        is_valid_pattern("pattern")
    )
    expected_df = texts_df.crossJoin(checkpoint(valid_patterns_df)).where(
        "text RLIKE pattern"
    )
    assert set(find_patterns(texts_df, valid_patterns_df).collect()) == set(
        expected_df.collect()
    )


def test_literal_prefilter_is_selective_for_alternations_and_groups(spark):
    roles = [f"Lead {n}|Chief {n}" for n in range(1000)] + [
        f"(ext) Los {n}" for n in range(1000)
    ]
    roles += [f"[Ss]enior {n}" for n in range(1000)]
    texts_df = create_string_df(
        spark, "text", [*roles, *(f"ext Los {n}, Senior {n}" for n in range(1000))]
    )
    patterns_df = create_string_df(spark, "pattern", roles)
    n_candidates = candidate_pairs(
        texts_df, patterns_df, extract_required_literals(F.col("pattern"))
    ).count()
    assert 3000 <= n_candidates <= 3 * find_patterns(texts_df, patterns_df).count()


@pytest.mark.parametrize(
    "few", [0, FEW_PATTERNS_THRESHOLD], ids=["anchored", "as constants"]
)
def test_posix_classes_follow_perl_semantics(spark, few):
    patterns_df = create_string_df(
        spark, "pattern", ["^[[:upper:]]", "[[:digit:][:^alpha:]]l", "^[:upper:]"]
    )
    actual = find_patterns(
        create_string_df(spark, "text", ["Tech lead", "uvl"]), patterns_df, few
    ).collect()
    expected = [("Tech lead", "^[[:upper:]]"), ("Tech lead", "[[:digit:][:^alpha:]]l")]
    assert_same_rows(actual, [*expected, ("uvl", "^[:upper:]")])


@pytest.mark.parametrize(
    "stem", ["", "z" * 31], ids=["short", "around the digest length"]
)
def test_strings_share_key_iff_within_edit_distance_one(spark, stem):
    alphabet = "a1:😀"
    texts = [stem + suffix for suffix in generate_strings(alphabet, 3)]
    keyed_rows = (
        create_string_df(spark, "text", texts)
        .select("text", one_edit_keys("text"))
        .collect()
    )
    keys = {text: set(map(str, edit_keys)) for text, edit_keys in keyed_rows}
    for text in texts:
        splits = [
            (text[:pos], text[pos + skip :])
            for pos in range(len(text) + 1)
            for skip in (0, 1)
        ]
        variants = {
            head + middle + tail for head, tail in splits for middle in ["", *alphabet]
        }
        assert {other for other in texts if keys[text] & keys[other]} == variants & set(
            texts
        )


def test_pivot_adds_null_columns_for_missing_codes_and_rejects_duplicates(spark):
    df = spark.createDataFrame([(1, "a", 5)], "key int, code string, v int")
    arguments = (["key"], "code", {"a": "n_a", "b": "n_b"}, "v")
    assert pivot_unique(df, *arguments).collect() == [(1, 5, None)]
    with pytest.raises(PySparkException, match="Several rows"):
        pivot_unique(df.union(df), *arguments).collect()


def test_large_repeat_counts_explode_in_order_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("b", 30_001), ("c", 1), ("a", 2)], "x string, copies long"
    )
    rows = (
        repeat_in_order(counts_df, "copies", ["x"])
        .select("x", F.spark_partition_id())
        .collect()
    )
    assert [x for x, _ in rows] == ["a"] * 2 + ["b"] * 30_001 + ["c"]
    assert len({partition_id for x, partition_id in rows if x == "b"}) > 1
