"""Test sequence packing against a reference best-fit packer and with tokeniser round trips."""

import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sharetrack.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenise_and_chunk,
    pack_pieces,
)
from sharetrack.llm.queries import packed_pieces, build_packing_plan, read_table
from sharetrack.llm.vocabularies import text_tokeniser
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    make_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

load_cached_tokenizer = cache(Tokenizer.from_file)


def token_ids(text, path=None):
    path = path or get_tokenizer_path("byte_bpe_50k.json")
    return load_cached_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def assert_same_token_ids(texts, path):
    ids, offsets = text_tokeniser(path).encode(pa.array(texts, pa.string()))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [token_ids(text, path) for text in texts]


def expected_pieces(texts):
    pieces = Counter()
    for doc_id, text in texts:
        ids = np.array([*token_ids(text), 0], "<u4")
        ends = list(range(len(ids), 0, -2048))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    return pieces


def count_contiguous_sequences(packed_rows, capacity=2048):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "'s",
    "a",
    "1",
    "[ ]",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert_same_token_ids(texts, get_tokenizer_path("byte_bpe_50k.json"))


def test_other_tokenisers_and_long_whitespace_fall_back_to_full_text_encoding(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    for path in (
        str(tmp_path / "spaced.json"),
        get_tokenizer_path("word_bpe_49k.json"),
    ):
        assert_same_token_ids(["Hello  World", ""], path)
    assert_same_token_ids(
        [" " * 1_100_000 + "a"], get_tokenizer_path("byte_bpe_50k.json")
    )


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_bitset_packer_matches_reference_bounded_best_fit(max_open):
    rng, packer, free_capacities = Random(max_open), BestFitPacker(40, max_open), []
    for _ in range(2000):
        length = rng.randint(1, 40)
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length), default=40
        )
        if best_fit < 40:
            free_capacities.remove(best_fit)
        free_capacities = sorted(filter(None, [*free_capacities, best_fit - length]))[
            -max_open:
        ]
        assert packer.place(length)[1] == 40 - best_fit and packer.n_open == len(
            free_capacities
        )


def test_packs_all_edge_case_rows(spark):
    packed_rows = build_packing_plan(
        with_conflicting_columns(make_documents(spark, make_edge_case_texts()))
    ).collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(
        make_edge_case_texts()
    )
    count_contiguous_sequences(packed_rows)


def test_token_ids_round_trip_regardless_of_input_partitioning(spark, as_if_large):
    texts = [make_text(seed % 40, seed) for seed in range(300)]
    pieces_df = tokenise_and_chunk(make_documents(spark, texts), sequence_length=64)
    packed_df, repacked_df = (
        pack_pieces(with_conflicting_columns(df), 64, open_bins=16, waves_per_lane=3)
        for df in (pieces_df, pieces_df.repartition(7))
    )
    rows = packed_df.orderBy("doc_id", "piece").collect()
    assert rows == repacked_df.orderBy("doc_id", "piece").collect()
    count_contiguous_sequences(rows, 64)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    restored_ids = defaultdict(list)
    for row in rows:
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored_ids[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert list(restored_ids.values()) == [[*token_ids(text), 0] for text in texts]


def test_sample_packing_is_near_optimal(spark, medium_dir):
    packed_rows = packed_pieces(spark, medium_dir).collect()
    texts = (
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(texts)
    assert (
        count_contiguous_sequences(packed_rows)
        <= 1.005 * sum(row.length for row in packed_rows) / 2048 + 1
    )


def test_empty_input_returns_no_rows(spark):
    assert build_packing_plan(make_documents(spark, [])).collect() == []
