"""Deduplicate paragraphs and passages within and across documents.

Texts are split into units, whose words are hashed ignoring case, punctuation and whitespace. Units
are grouped by digest across the corpus, and only the earliest occurrence is kept.

A unit is a paragraph: a line, extended with adjacent lines if it is too short. Text pasted into
the middle of a line would never match a paragraph, so word windows are units too. They are selected
by content (winnowing; Schleimer et al., 2003), so every copy of a sufficiently long passage yields
the same windows regardless of its position.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetrack.llm.rows import (
    DOCUMENT_KEY,
    join_findings,
    document_key,
    text_or_empty,
    with_results,
)
from sharetrack.llm.spans import merge_spans, replace_spans
from sharetrack.llm.words import HASH_BASES, Words, hash_ranges
from sharetrack.llm.workers import map_texts, expand_batch
from sharetrack.session import checkpoint_to_parquet

_RANKING_COLUMNS = ("rank", *DOCUMENT_KEY)
_UNIT_SCHEMA = "rank long, doc_id long, text_hash long, digest_a long, digest_b long, start int, end int"


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 32,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate substrings from `text`, and add the `removed` spans and `n_removed_chars`.

    A unit has at least `min_words` words; shorter duplicates are common phrases or boilerplate.
    Every duplicate passage of `passage_words` words is detected at any position, though up to
    `passage_words - min_words` words may remain at an end that is not a line boundary. Set
    `passage_words` to None to hash paragraphs only.

    The occurrence with the lowest integer `rank` is kept, with ties broken by `doc_id` and then
    offset. Nulls sort last. Spans hold `start` and `end` code point offsets into the input text.

    Null and empty texts are unchanged. Rows with the same id and text count as one document, and
    all are returned with the same result. A self-repeating text keeps its first occurrence intact.
    """
    rank = F.lit(0) if rank is None else rank
    texts = docs.select(
        rank.cast("long").alias("rank"),
        *document_key(),
        text_or_empty("text").alias("text")
    )
    find_units = partial(_find_units, min_words=min_words, passage_words=passage_words)
    units = map_texts(texts, find_units, _UNIT_SCHEMA)

    # Duplicates found within a batch have a null `digest_a` and only pass through the window.
    is_batch_duplicate = F.col("digest_a").isNull()
    salted_digest = F.when(
        is_batch_duplicate, F.xxhash64(*DOCUMENT_KEY, "start")
    ).otherwise(F.col("digest_b"))
    sort_order = [*(F.asc_nulls_last(name) for name in _RANKING_COLUMNS), "start"]
    occurrence_rank = F.rank().over(
        Window.partitionBy("digest_a", "digest_b").orderBy(*sort_order)
    )
    duplicate_spans = checkpoint_to_parquet(
        units.withColumn("digest_b", salted_digest)
        .withColumn("place", occurrence_rank)
        .where(is_batch_duplicate | (F.col("place") > 1))
        .groupBy(*DOCUMENT_KEY)
        .agg(merge_spans(F.collect_set(F.struct("start", "end"))).alias("removed"))
    )
    removed = F.coalesce("removed", F.array())
    deduplicated_text = replace_spans(
        F.col("text"), F.col("removed"), lambda span: F.lit("")
    )
    n_chars = F.aggregate(
        removed, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return with_results(
        join_findings(docs, duplicate_spans),
        text=F.when(F.col("row.text").isNotNull(), deduplicated_text),
        removed=removed,
        n_removed_chars=n_chars.cast("long"),
    )


def _find_units(
    batch: pa.RecordBatch, min_words: int, passage_words: int | None
) -> pa.RecordBatch:
    """Extract a batch's units, nulling `digest_a` on all but the first occurrence of each digest.

    This limits skew: a digest has at most one row per batch, however often its passage repeats.
    """
    batch = batch.sort_by([(name, "ascending") for name in _RANKING_COLUMNS])
    keys = batch.select(DOCUMENT_KEY).to_pandas(types_mapper=pd.ArrowDtype)
    batch = batch.filter(~keys.duplicated().to_numpy())
    words = Words(batch["text"].to_pylist())
    line_starts = np.concatenate([[0], np.flatnonzero(words.codes == ord("\n")) + 1])
    line_first_words = np.searchsorted(words.starts, line_starts)

    ranges = [_paragraphs(words, np.unique(line_first_words), min_words)]
    if passage_words is not None:
        ranges.append(_winnow_passages(words, min_words, passage_words))
    first, stop = np.concatenate(ranges, axis=1)
    first, stop = np.divmod(np.unique(first * (len(words) + 1) + stop), len(words) + 1)
    digest_a, digest_b = (
        hash_ranges(words.hashes, first, stop, base) for base in HASH_BASES
    )

    _, unique_indices, group_ids = np.unique(
        digest_a, return_index=True, return_inverse=True
    )
    first_occurrence = unique_indices[group_ids]
    is_duplicate = (first_occurrence != np.arange(len(first))) & (
        digest_b == digest_b[first_occurrence]
    )
    # In periodic text a unit overlaps its own first occurrence, which must not be removed.
    should_emit = ~is_duplicate | (first >= stop[first_occurrence])

    # A word's span includes trailing separators, and leading ones if it is first on its line.
    cut_offsets = np.append(words.starts, len(words.codes))
    cut_offsets[line_first_words] = line_starts
    text_indices = words.owners[first]
    text_starts = words.text_bounds[text_indices]
    text_ends = words.text_bounds[text_indices + 1] - 1
    return expand_batch(
        batch,
        text_indices,
        digest_a=pa.array(digest_a.view(np.int64), mask=is_duplicate),
        digest_b=digest_b.view(np.int64),
        start=(cut_offsets[first] - text_starts).astype(np.int32),
        end=(np.minimum(cut_offsets[stop], text_ends) - text_starts).astype(np.int32),
    ).filter(should_emit)


def _paragraphs(words: Words, line_bounds: np.ndarray, min_words: int) -> np.ndarray:
    """Find the shortest whole-line ranges with `min_words` words that start or end at each line.

    Returns two rows of word indices: the inclusive starts and the exclusive ends.
    """
    line_starts = line_bounds[:-1]
    line_ends = line_bounds[1:]
    forward_ends = line_bounds.take(
        np.searchsorted(line_bounds, line_starts + min_words), mode="clip"
    )
    backward_starts = line_bounds.take(
        np.searchsorted(line_bounds, line_ends - min_words + 1) - 1, mode="clip"
    )
    first, stop = ranges = np.array(
        [[line_starts, backward_starts], [forward_ends, line_ends]]
    ).reshape(2, -1)
    return ranges[
        :, (stop - first >= min_words) & (words.owners[first] == words.owners[stop - 1])
    ]


def _winnow_passages(words: Words, min_words: int, passage_words: int) -> np.ndarray:
    """Select the `min_words` windows that have the minimum hash in some `passage_words` range."""
    first = np.arange(max(len(words) - min_words + 1, 0))
    in_same_text = words.owners[first] == words.owners[first + min_words - 1]
    first = first[in_same_text]
    padding = max(passage_words - min_words, 0)
    # Separate texts with `padding` max-value sentinels so that each is winnowed independently.
    positions = first + (words.owners[first] + 1) * padding
    hashes = np.full(
        positions.max(initial=padding) + padding + 1, np.iinfo(np.uint64).max
    )
    hashes[positions] = hash_ranges(words.hashes, first, first + min_words)
    max_of_minima = _sliding_reduce(
        np.maximum, _sliding_reduce(np.minimum, hashes, padding + 1), padding + 1
    )
    selected = first[hashes[positions] == max_of_minima[positions - padding]]
    return np.array([selected, selected + min_words])


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values
