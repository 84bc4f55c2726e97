"""Test line deduplication against hand-computed results and a SQL reference."""

from pyspark.sql import functions as F

from sharetrack.llm.line_dedup import dedup_lines
from sharetrack.llm.queries import line_dedup_report, read_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    make_duckdb,
    make_documents,
    make_edge_case_texts,
    with_conflicting_columns,
)

BOILERPLATE_LINE = "This banner é has exactly forty letters."


def test_keeps_frequent_line_only_in_document_with_highest_id(spark):
    assert len(BOILERPLATE_LINE) == 40
    texts = [
        (1, f"first\n{BOILERPLATE_LINE}\nlast\n{BOILERPLATE_LINE}"),
        (2, f" \t{BOILERPLATE_LINE.replace('T', 't')}\r\n"),
        (3, BOILERPLATE_LINE),
        (3, BOILERPLATE_LINE),
        (4, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE.replace('é', 'É')}"),
        (4, "another text\nof the same id"),
        (None, f"no id\n{BOILERPLATE_LINE}"),
        (9, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    deduped_df = dedup_lines(with_conflicting_columns(make_documents(spark, texts)))
    assert deduped_df.orderBy("doc_id", "text").select(
        "text", "n_lines", "n_dropped"
    ).collect() == [
        ("no id", 2, 1),
        ("first\nlast", 4, 2),
        ("", 2, 1),
        ("", 1, 1),
        ("", 1, 1),
        (BOILERPLATE_LINE.replace("é", "É"), 2, 1),
        ("another text\nof the same id", 2, 0),
        (f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}", 2, 0),
    ]


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    texts = [(n % 4, BOILERPLATE_LINE) for n in range(12)] + [
        (n, f"  {BOILERPLATE_LINE[1:]}  ") for n in range(20, 30)
    ]
    assert (
        dedup_lines(make_documents(spark, texts)).agg(F.sum("n_dropped")).first()[0]
        == 0
    )


def test_edge_case_rows_and_skewed_line_match_sql(spark, tmp_path, as_if_large):
    docs_df = make_documents(
        spark,
        make_edge_case_texts()
        + [(n, f"{n}\n{BOILERPLATE_LINE}") for n in range(20, 300)],
    )
    with_conflicting_columns(docs_df).drop("untyped").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = line_dedup_report(spark, str(tmp_path))
    assert_matches_sql(report_df, make_duckdb(documents=docs_df), "line_dedup_report")


def test_handles_skewed_rows_with_conflicting_columns(spark, as_if_large):
    docs_df = make_documents(
        spark,
        [(0, BOILERPLATE_LINE)] * 100 + [(n, BOILERPLATE_LINE) for n in range(1, 9)],
    )
    assert (
        dedup_lines(with_conflicting_columns(docs_df)).where("text = ''").count() == 107
    )


def test_sample_report_matches_sql(spark, medium_dir):
    connection = make_duckdb(documents=read_table(spark, medium_dir, "documents"))
    assert_matches_sql(
        line_dedup_report(spark, medium_dir), connection, "line_dedup_report"
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
