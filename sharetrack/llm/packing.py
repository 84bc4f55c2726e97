"""Pack tokenised documents into training sequences with little padding and no unnecessary splits.

`tokenise_and_chunk` creates chunks, `pack_pieces` bin-packs them, and `assemble_sequences`
concatenates them.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrack.llm.rows import materialise_rows, text_or_empty, with_results
from sharetrack.llm.vocabularies import text_tokeniser, vocabulary_path
from sharetrack.llm.workers import (
    lengths_to_offsets,
    map_texts,
    prepare_workers,
    concat_ranges,
    expand_batch,
)
from sharetrack.operators.ranking import with_row_number

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

# Larger slices have fewer distinct words to encode per byte.
_SLICE_BYTES = 1 << 21


class BestFitPacker:
    """Online best-fit bin packer that keeps at most `max_open` bins open, closing the fullest first.

    Bit f of a bitmask is set when an open bin has exactly f free capacity, so finding either the
    best-fitting bin or the fullest bin is a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._free_sizes = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign an item to a bin and return the bin ID and the item's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}."
            )
        if candidate_mask := self._free_sizes >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.n_bins
            self.n_bins += 1
        if free_space > length:
            self._by_free[free_space - length].append(bin_id)
            self._free_sizes |= 1 << (free_space - length)
            self.n_open += 1
        if self.n_open > self._max_open:
            self._take(_lowest_set_bit(self._free_sizes))
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def tokenise_and_chunk(
    docs_df: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    sequence_length: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and split only documents exceeding `sequence_length`.

    Returns one row per chunk: `doc_id`, a zero-based `piece` index, `start` and `length` in tokens,
    and `token_ids` as little-endian uint32 values. All chunks except the first are full length.
    Null or empty text yields only `end_id`. Duplicate rows are chunked independently.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    chunk_fn = partial(
        _chunk_batch,
        path=vocabulary_path(tokenizer),
        capacity=sequence_length,
        end_id=end_id,
    )
    return map_texts(texts_df, chunk_fn, _PIECE_SCHEMA, _SLICE_BYTES)


def _chunk_batch(
    batch: pa.RecordBatch, path: str, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_ids, offsets = text_tokeniser(path).encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    n_chunks = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    ends = (
        doc_lengths[doc_indices]
        - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(token_ids),
    ]
    return expand_batch(
        batch,
        doc_indices,
        piece=chunk_indices.astype(np.int32),
        start=starts,
        length=ends - starts,
        token_ids=pa.Array.from_buffers(
            pa.large_binary(), len(doc_indices), buffers
        ).cast(pa.binary()),
    )


def pack_pieces(
    chunks_df: DataFrame,
    sequence_length: int = 2048,
    open_bins: int = 4096,
    waves_per_lane: int = 8,
) -> DataFrame:
    """Bin-pack chunks by `length`, adding a `sequence_id` and a contiguous `offset` within it.

    Chunks are partitioned into bounded groups (`lane`), each packed by one `BestFitPacker` in
    batches (`wave`). Each wave is a round-robin sample of all lengths, sorted longest first and
    sized to roughly fill the open bins, so short chunks can fill gaps before those bins close.

    Only IDs and lengths are shuffled to the lanes. Ties are broken by `doc_id` and `piece`, so the
    result is independent of input partitioning. Duplicate rows are placed separately.
    """
    materialised_df = materialise_rows(chunks_df)
    wave_size = 2 * open_bins
    n_waves = max(1, math.ceil(materialised_df.count() / wave_size))
    order = [F.desc("length"), "doc_id", "piece", "row_id"]
    lanes_df = (
        with_row_number(
            materialised_df.select("row_id", "row.length", "row.doc_id", "row.piece"),
            order,
            "rank",
        )
        .select("row_id", "length", "rank", (F.col("rank") % n_waves).alias("wave"))
        .withColumn("lane", F.expr(f"wave div {waves_per_lane}"))
    )

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("wave", "ascending"), ("rank", "ascending")])
        packer = BestFitPacker(sequence_length, open_bins)
        bin_ids, offsets = np.array(
            [packer.place(length) for length in lane["length"].to_pylist()]
        ).T
        base_sequence_id = lane["lane"][0].as_py() * waves_per_lane * wave_size
        columns = [lane["row_id"], base_sequence_id + bin_ids, offsets]
        return pa.table(columns, ["row_id", "sequence_id", "offset"])

    prepare_workers(chunks_df.sparkSession)
    assignments_df = lanes_df.groupBy("lane").applyInArrow(
        pack_lane, "row_id long, sequence_id long, offset long"
    )
    return with_results(
        materialised_df.join(assignments_df, "row_id"), "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
