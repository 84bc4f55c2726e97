from datetime import date

import pytest
from pyspark.sql import functions as F

from sharetrack.functions import dates, shares, text


@pytest.fixture
def check(spark):
    """Assert that an expression over column `x` maps each input to its expected output."""

    def assert_expression(expression, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
        assert dict(df.select("x", expression).collect()) == cases

    return assert_expression


def test_iso_dates_are_parsed_strictly(check):
    invalid = [
        "2019",
        "21-6-1",
        "2023-02-29",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
    ]
    invalid += ["2024-01-05 00:00:00", "٢٠٢٤-01-05", "", None]
    valid = {"2024-1-5": date(2024, 1, 5), "2024-02-29": date(2024, 2, 29)}
    check(dates.parse_iso_date("x"), {**valid, **dict.fromkeys(invalid)})


def test_dotted_dates_are_parsed_strictly(check):
    invalid = ["1.3.19", "31.02.2019", "2020-06-15", "5.1.2024 ", "5x1x2024", "", None]
    valid = {"5.1.2024": date(2024, 1, 5), "31.12.1999": date(1999, 12, 31)}
    check(dates.parse_dotted_date("x"), {**valid, **dict.fromkeys(invalid)})


def test_year_is_extracted_only_for_first_quarters(check):
    check(
        dates.first_quarter_year("x"), {"2024K1": 2024, "2024K2": None, "x2024K1": None}
    )


def test_rounding_is_half_to_even_on_the_binary_value(check):
    cases = {
        0.575: 0.57,
        0.125: 0.12,
        0.285: 0.28,
        0.035: 0.04,
        2.675: 2.68,
        1.005: 1.0,
    }
    check(shares.round_half_even(F.col("x"), 2), cases, "double")


def test_percentages_depend_on_operation_order_and_are_null_for_zero_totals(check):
    check(shares.percent(F.lit(23), "x"), {40: 57.5, 0: None, None: None}, "bigint")
    check(
        shares.ratio_as_percent(F.lit(23), "x", 0),
        {40: 57.0, 184: 12.0, 0: None},
        "bigint",
    )


def test_first_name_ends_at_a_space_or_hyphen(check):
    cases = {
        "Ann-Mari B": "Ann",
        "A B-C": "A",
        " Ann": "",
        "A\u00a0B": "A\u00a0B",
        None: None,
    }
    check(text.first_name("x"), cases)


def test_roles_are_split_without_trimming(check):
    check(
        text.split_roles("x"),
        {"a, a,  b, ": ["a", " b", ""], "a,b": ["a,b"], None: None},
    )
    check(text.non_empty_roles("x"), {"a, , a": ["a"], "": [], None: []})


def test_is_lead_matches_whole_word_only(check):
    cases = {
        "Tech lead": True,
        "LEAD/x": True,
        "ålead": True,
        "leader": False,
        None: False,
    }
    check(text.is_lead("x"), cases)


def test_email_normalisation_lowercases_ascii_only(check):
    check(text.normalise_email("x"), {" ÅB@X ": "Åb@x", "\ta": "\ta", "  ": None})


def test_null_safe_not_in_keeps_nulls(check):
    check(text.null_safe_not_in("x", ["a"]), {"a": False, "b": True, None: True})


def test_last_matching_rule_takes_precedence(check):
    rules = [("first", ["a", "b"]), ("second", ["b"])]
    cases = {"a": "first", "b": "second", "c": "none", None: "none"}
    check(text.last_matching_rule("x", rules, "none"), cases)
