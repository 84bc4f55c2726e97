"""Test quality filters against full-text tokenisation, reference counts and held-out labels."""

import math
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
import sentencepiece

from sharetrack.llm.quality import COUNTS, measure_texts, rate_quality
from sharetrack.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    make_text,
    get_tokenizer_path,
    with_conflicting_columns,
)


def compute_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_counts_match_reference(spark):
    texts = [
        *make_edge_case_texts(),
        (10, "a b c\na b c\n \n \na b c <#>"),
        (11, "a a a a"),
        (12, "a a a"),
    ]
    rated_rows = rate_quality(
        with_conflicting_columns(make_documents(spark, texts, lang=None))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rated_rows) == Counter(texts)
    for row in rated_rows:
        n_words, *_, n_repeats = counts = compute_reference_counts(row.text or "")
        assert tuple(row[name] for name in COUNTS) == counts
        assert row.base_failed == (n_words < 50 or 2 * n_repeats > n_words)
        assert row.kept == (row.reason is None) and not (row.kept and row.base_failed)
        assert (row.token_entropy is None) == (n_words == 0)
        assert row.row == "mine"


def test_metrics_match_full_text_tokenisation():
    path = get_tokenizer_path("piece_bpe_32k.model")
    text = "the ꙮ cat and the 🦩 cat, naïvely"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = model.encode(text)
    n_pairs = sum(n * (n - 1) for n in Counter(ids).values())
    metrics = measure_texts(pa.array(["other words", text]), [path])[1].as_py()
    assert metrics["chars_per_token"] == pytest.approx(
        len(text.replace(" ", "")) / len(ids)
    )
    assert metrics["fallback_share"] == pytest.approx(
        sum(model.is_byte(ids)) / len(ids)
    )
    assert metrics["fallback_share"] > 0 and metrics["script"] == "latin"
    entropy = -math.log2((n_pairs + 1) / (len(ids) * (len(ids) - 1) + 1))
    assert metrics["token_entropy"] == pytest.approx(entropy)


def test_thresholds_are_per_script_and_unaffected_by_duplicates(spark):
    rng = Random(0)

    def make_ethiopic_text(n_words):
        letters = [chr(code) for code in range(0x1200, 0x1248)]
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n_words))

    clean_texts = [make_text(120, seed) for seed in range(30)] + [
        make_ethiopic_text(120) for _ in range(30)
    ]
    mixed_text = f"{make_text(200, 50)} {make_ethiopic_text(40)}"
    table_text = make_text(100, 51).replace(" ", " | ")
    rated_rows = rate_quality(
        make_documents(spark, [*clean_texts, mixed_text, *[table_text] * 100])
    ).collect()
    assert {row.text for row in rated_rows if row.kept} == set(clean_texts)
    assert {row.band_group for row in rated_rows} == {"latin/en", "ethiopic/en"}


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    verdicts_df = quality_verdicts(spark, medium_dir).where("NOT base_failed")
    labelled_df = verdicts_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    confusion_matrix = Counter(labelled_df.select("quality", "kept").collect())
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False] > 0


def test_empty_input_returns_no_rows(spark):
    assert rate_quality(make_documents(spark, [])).collect() == []
