"""Test substring deduplication against injected duplicates and a brute-force window search."""

import re
from collections import Counter

from pyspark.sql import functions as F

from sharetrack.llm.queries import read_table
from sharetrack.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    make_text,
    with_conflicting_columns,
)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_removes_duplicate_paragraphs_ignoring_case_and_punctuation(spark):
    shared = make_text(35, 0)
    unique = [make_text(35, seed) for seed in range(1, 5)]
    variant = f"  {shared.upper().replace(' ', ', ')}!"
    texts = [
        f"{unique[0]}\n{shared}",
        f"😀{unique[1]}\n{variant}\n{unique[2]}",
        f"{unique[3]}\nx\n{unique[3]}",
    ]
    rows = collect_by_doc_id(
        dedup_substrings(make_documents(spark, texts), passage_words=None)
    )
    assert [rows[n].text for n in range(3)] == [
        texts[0],
        f"😀{unique[1]}\n{unique[2]}",
        f"{unique[3]}\nx\n",
    ]
    assert rows[1].removed == [(len(unique[1]) + 2, len(unique[1]) + len(variant) + 3)]


def test_removes_short_lines_only_within_a_long_duplicate(spark):
    short_lines = "\n".join(make_text(5, seed) for seed in range(9))
    texts = [
        short_lines,
        f"{make_text(40, 20)}\n{short_lines}\nthe end",
        f"{make_text(40, 21)}\n{make_text(5, 0)}",
    ]
    rows = collect_by_doc_id(
        dedup_substrings(make_documents(spark, texts), passage_words=None)
    )
    assert [rows[n].text for n in range(3)] == [
        short_lines,
        f"{make_text(40, 20)}\nthe end",
        texts[2],
    ]


def test_rank_determines_which_document_keeps_a_frequent_passage(spark, as_if_large):
    passage = make_text(50, 0)
    texts = [
        f"{make_text(n % 37 + 1, n)} {passage} {make_text(60, -n * 1000)}"
        for n in range(1, 200)
    ]
    deduped_df = dedup_substrings(
        make_documents(spark, texts).repartition(6), rank=-F.col("doc_id")
    )
    rows = deduped_df.collect()
    assert [row.doc_id for row in rows if passage in row.text] == [198]
    assert all(row.text.endswith(texts[row.doc_id][-250:]) for row in rows)


def test_removes_all_long_duplicates_and_preserves_unique_text(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    rows = collect_by_doc_id(dedup_substrings(docs_df.repartition(4)))
    first_seen = {}
    for doc_id, text in docs_df.orderBy("doc_id").select("doc_id", "text").collect():
        matches = list(re.finditer(r"[^\W\d_]+|\d+", text))
        words = tuple(word[0].lower() for word in matches)
        duplicate_indices = set()
        removed_spans = rows[doc_id].removed
        removed_indices = {
            i
            for i, word in enumerate(matches)
            for a, b in removed_spans
            if a <= word.start() < b
        }
        for width in (32, 50):
            for start in range(len(words) - width + 1):
                earliest = first_seen.setdefault(
                    words[start : start + width], (doc_id, start)
                )
                if earliest < (doc_id, start):
                    duplicate_indices.update(range(start, start + width))
                # Skip windows that overlap their first occurrence, which must be preserved.
                if width == 50 and earliest <= (doc_id, start - width):
                    assert removed_indices.intersection(range(start, start + width))
        assert removed_indices <= duplicate_indices
        assert len(rows[doc_id].text) == len(text) - rows[doc_id].n_removed_chars
    assert any(row.removed for row in rows.values())


def test_edge_case_rows_are_unchanged_except_periodic_text(spark):
    *others, (periodic_id, _) = make_edge_case_texts()
    for n_partitions in (1, 5):
        docs_df = with_conflicting_columns(
            make_documents(spark, make_edge_case_texts()).repartition(n_partitions)
        )
        actual = Counter(dedup_substrings(docs_df).select("doc_id", "text").collect())
        assert actual == Counter([*others, (periodic_id, "la " * 32)])


def test_tables_without_words_are_unchanged(spark):
    assert dedup_substrings(make_documents(spark, [])).collect() == []
    assert dedup_substrings(make_documents(spark, ["..."])).first().removed == []
