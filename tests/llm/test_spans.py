"""Test span expressions against pure-Python reference implementations."""

import re
from random import Random

from pyspark.sql import functions as F

from sharetrack.llm.spans import (
    ascii_lower,
    find_match_spans,
    merge_spans,
    replace_spans,
    prefix_scan,
)


def test_prefix_scan_computes_running_sums_for_varying_lengths(spark):
    df = spark.createDataFrame(
        [(list(range(n)),) for n in range(35)], "values array<int>"
    )
    sums_df = df.select("values", prefix_scan(F.col("values"), lambda a, b: a + b))
    for values, sums in sums_df.collect():
        assert sums == [sum(values[: i + 1]) for i in range(len(values))]


def test_match_spans_use_code_point_offsets(spark):
    texts = ["", "12", "😀 1 é22😀333", "none", "4 " * 500]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, spans in df.select(
        "text", find_match_spans(F.col("text"), "[0-9]+")
    ).collect():
        assert spans == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", text)]


def test_span_merging_and_removal_match_reference(spark):
    rng, text = Random(1), "\ufeffa😀\ufeffbé" * 8
    starts_per_case = [rng.sample(range(44), rng.randint(0, 9)) for _ in range(60)]
    cases = [
        (text, [(start, start + rng.randint(1, 4)) for start in starts])
        for starts in starts_per_case
    ]
    df = spark.createDataFrame(
        cases, "text string, spans array<struct<start:int,end:int>>"
    )
    remaining_text = replace_spans(
        F.col("text"), F.col("merged"), lambda span: F.lit("")
    )
    merged_df = df.withColumn("merged", merge_spans(F.col("spans")))
    for row in merged_df.withColumn("cut", remaining_text).collect():
        mask = "".join(
            "01"[any(a <= i < b for a, b in row.spans)] for i in range(len(text))
        )
        assert row.merged == [match.span() for match in re.finditer("1+", mask)]
        assert row.cut == "".join(c for c, bit in zip(text, mask) if bit == "0")


def test_lowercases_only_ascii_letters(spark):
    lowercased = (
        spark.range(1)
        .select(ascii_lower(F.lit("ABC")), ascii_lower(F.lit("ÉAİΣ")))
        .first()
    )
    assert lowercased == ("abc", "ÉaİΣ")
