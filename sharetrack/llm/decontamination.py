"""Detect documents that contain benchmark questions, even with different numbers, names or units.

Documents and benchmark items are converted to templates, split into token windows and joined on the
window hash. Windows that match an item at the same offset form an alignment. An alignment counts
only if its slots are consistent: item values must map one-to-one to document values.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.llm.rows import (
    DOCUMENT_KEY,
    join_findings,
    select_keyed_texts,
    text_or_empty,
    with_results,
)
from sharetrack.llm.templates import Templates, Windows
from sharetrack.llm.words import Words, hash_ranges, mix64
from sharetrack.llm.workers import (
    lengths_to_offsets,
    map_texts,
    concat_ranges,
    expand_batch,
)
from sharetrack.operators.joins import equi_join, lookup_join
from sharetrack.session import checkpoint_to_parquet

_ITEM_SCHEMA = (
    "item_id long, template long, n_tokens long, width long, "
    "window long, first long, stop long, slots array<long>"
)
_HIT_SCHEMA = "doc_id long, text_hash long, window long, place long, values array<long>"

# The Bloom filter is sized at 256 bits per benchmark window, capped at this total (32 MiB).
_MAX_BLOOM_FILTER_BITS = 1 << 28


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Add a `contaminated` flag to each document. `kwargs` are passed to `find_leaks`.

    Also adds `n_items`, and the `item_id`, `coverage` and `reparameterised` of the item with the
    highest coverage. Null and empty texts are not flagged. Duplicate rows are preserved and get
    identical results.
    """
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "reparameterised")
    )
    findings = checkpoint_to_parquet(
        find_leaks(docs, benchmark, **kwargs)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return with_results(
        join_findings(docs, findings),
        contaminated=F.isnotnull("n_items"),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("best.item_id"),
        coverage=F.coalesce("best.coverage", F.lit(0.0)),
        reparameterised=F.coalesce("best.reparameterised", F.lit(False)),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_coverage: float = 0.5,
    token_limits: tuple[int, int] = (13, 25),
    min_consistency: float = 0.8,
    min_item_words: int = 5,
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    A pair matches if matching windows of `width` tokens cover at least the fraction `min_coverage`
    of the item. The required token count is clamped to `token_limits`, because short matches occur
    by chance and a long match is a leak regardless of item length. A window matches either verbatim
    or as a template, in an alignment where at least the fraction `min_consistency` of value pairs
    is one-to-one. A row is `reparameterised` if template matches add to the verbatim coverage.

    Items that differ only in slot values are deduplicated to the smallest `item_id`. Items shorter
    than a window must match verbatim, and those shorter than `min_item_words` are skipped.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    extract_item_windows = partial(_item_windows, width=width, min_words=min_item_words)
    item_windows = checkpoint_to_parquet(
        map_texts(items, extract_item_windows, _ITEM_SCHEMA)
    )
    min_tokens, max_tokens = (F.lit(limit) for limit in token_limits)
    threshold = F.ceil(min_coverage * F.col("n_tokens"))
    windows = checkpoint_to_parquet(
        item_windows.select("template", "n_tokens", "window", "first", "stop", "slots")
        .distinct()
        .withColumn(
            "n_needed",
            F.least("n_tokens", F.greatest(min_tokens, F.least(max_tokens, threshold))),
        )
    )
    widths, n_windows = item_windows.agg(F.collect_set("width"), F.count("*")).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows, n_windows)
    )
    extract_doc_windows = partial(
        _candidate_windows, width=width, literal_widths=widths, sieve=bloom_filter
    )
    hits = checkpoint_to_parquet(
        map_texts(select_keyed_texts(docs), extract_doc_windows, _HIT_SCHEMA)
    )

    candidates = lookup_join(
        hits, _select_discriminative_windows(windows), ["window"]
    ).select(*DOCUMENT_KEY, "template")
    candidate_windows = lookup_join(
        checkpoint_to_parquet(candidates.distinct()), windows, ["template"]
    )
    join_keys = [*DOCUMENT_KEY, "window"]
    matches = equi_join(
        candidate_windows, hits.distinct(), join_keys, "inner", nulls_match=True
    )
    leaks = checkpoint_to_parquet(
        _compute_coverage(matches, min_consistency).where("n_covered >= n_needed")
    )
    canonical_ids = item_windows.groupBy("template").agg(
        F.min("item_id").alias("item_id")
    )
    return lookup_join(
        leaks, checkpoint_to_parquet(canonical_ids), ["template"]
    ).selectExpr(
        *DOCUMENT_KEY,
        "item_id",
        "n_covered / n_tokens AS coverage",
        "n_covered > n_literal AS reparameterised",
    )


def _token_positions() -> Column:
    return F.sequence("first", F.col("stop") - 1)


def _select_discriminative_windows(windows: DataFrame) -> DataFrame:
    """Select a subset of each template's windows such that any leak must match at least one.

    The most frequent windows, such as shared instructions, are excluded as long as they cover too
    few tokens to be a leak. Joining on them would produce many false candidate pairs.
    """
    window_counts = windows.groupBy("window").agg(F.count("*").alias("n_uses"))
    with_counts = checkpoint_to_parquet(
        lookup_join(windows, checkpoint_to_parquet(window_counts), ["window"])
    )
    counts_desc = F.sort_array(F.collect_list("n_uses"), asc=False)
    thresholds = (
        with_counts.select(
            "template",
            "n_needed",
            "n_uses",
            F.explode(_token_positions()).alias("token"),
        )
        .groupBy("template", "n_needed", "token")
        .agg(F.max("n_uses").alias("n_uses"))
        .groupBy("template", "n_needed")
        .agg(F.element_at(counts_desc, F.col("n_needed").cast("int")).alias("max_uses"))
        .drop("n_needed")
    )
    discriminative_windows = with_counts.join(thresholds, "template").where(
        "n_uses <= max_uses"
    )
    return checkpoint_to_parquet(discriminative_windows.select("window", "template"))


def _compute_coverage(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Count total and verbatim matched tokens per document and template."""
    group_keys = [*DOCUMENT_KEY, "template", "n_tokens", "n_needed"]
    is_literal = F.isnull("shift")

    def count_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values))

    n_one_to_one = F.least(
        count_distinct(F.col("pairs.slot")), count_distinct(F.col("pairs.value"))
    )
    consistent_alignments = (
        matches.withColumn(
            "shift", F.when(F.size("slots") > 0, F.col("place") - F.col("first"))
        )
        .select(
            *group_keys,
            "shift",
            "slots",
            "values",
            F.posexplode(_token_positions()).alias("i", "token"),
        )
        .withColumns({"slot": F.get("slots", "i"), "value": F.get("values", "i")})
        .groupBy(*group_keys, "shift")
        .agg(
            F.collect_set("token").alias("tokens"),
            F.collect_set(F.when(F.col("slot") > 0, F.struct("slot", "value"))).alias(
                "pairs"
            ),
        )
        .where(n_one_to_one >= min_consistency * F.size("pairs"))
    )
    return (
        consistent_alignments.withColumn("token", F.explode("tokens"))
        .groupBy(*group_keys)
        .agg(
            F.size(F.collect_set("token")).alias("n_covered"),
            F.size(F.collect_set(F.when(is_literal, F.col("token")))).alias(
                "n_literal"
            ),
        )
    )


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of the benchmark windows, setting two bits of one 64-bit word for each.

    It only prunes non-matching windows before the join, so capping its size loses no matches.
    """
    n_words = min(
        1 << math.ceil(math.log2(4 * n_windows + 1)), _MAX_BLOOM_FILTER_BITS // 64
    )
    bitmask = F.expr(
        "shiftleft(1L, int(window & 63)) | shiftleft(1L, int(window >> 6 & 63))"
    )
    words = (
        windows.groupBy(F.expr(f"window >> 12 & {n_words - 1}").alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _apply_bloom_filter(windows: Windows, sieve: np.ndarray) -> Windows:
    hashes, one = windows.hashes, np.uint64(1)
    bitmasks = (one << (hashes & 63)) | (one << (hashes >> 6 & 63))
    words = sieve.take((hashes >> 12 & (len(sieve) - 1)).view(np.int64))
    return windows.where(np.flatnonzero(words & bitmasks == bitmasks))


def _with_slots(
    template_windows: Windows,
    literal_windows: Sequence[Windows],
    token_values: np.ndarray,
) -> tuple[Windows, pa.Array]:
    """Concatenate the windows and return each one's `token_values` (empty for literal windows)."""
    windows = Windows(*map(np.concatenate, zip(template_windows, *literal_windows)))
    lengths = windows.stop - windows.first
    lengths[len(template_windows.first) :] = 0
    flat_values = token_values[concat_ranges(windows.first, lengths)].view(np.int64)
    return windows, pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), flat_values
    )


def _candidate_windows(
    batch: pa.RecordBatch, width: int, literal_widths: Sequence[int], sieve: Broadcast
) -> pa.RecordBatch:
    """Return the document windows that pass the Bloom filter `sieve`, with their slot `values`."""
    templates = Templates(Words(batch["text"].to_pylist()))
    windows, values = _with_slots(
        _apply_bloom_filter(templates.template_windows(width), sieve.value),
        [
            _apply_bloom_filter(templates.literal_windows(n), sieve.value)
            for n in literal_widths
        ],
        templates.values,
    )
    row_indices = templates.owners[windows.first]
    positions = windows.first - templates.bounds[row_indices]
    return expand_batch(
        batch,
        row_indices,
        window=windows.hashes.view(np.int64),
        place=positions,
        values=values,
    )


def _item_windows(batch: pa.RecordBatch, width: int, min_words: int) -> pa.RecordBatch:
    """Extract benchmark item windows, numbering slots by their value's first position in the item."""
    words = Words(batch["text"].to_pylist())
    templates = Templates(words)
    widths = np.minimum(np.diff(words.bounds), width)
    positions = np.arange(len(templates.owners)) - templates.bounds[templates.owners]
    first_positions = (
        pd.Series(positions)
        .groupby([templates.owners, templates.values])
        .transform("min")
    )
    slots = np.where(templates.kinds, first_positions + 1, 0).astype(np.uint64)
    token_hashes = templates.hashes + mix64(slots << 8)
    template_hashes = hash_ranges(
        token_hashes, templates.bounds[:-1], templates.bounds[1:]
    )

    def get_literal_windows(n: int) -> Windows:
        windows = templates.literal_windows(n)
        return windows.where(widths[templates.owners[windows.first]] == n)

    literal_windows = [
        get_literal_windows(n) for n in range(min(min_words, width), width + 1)
    ]
    windows, slot_lists = _with_slots(
        templates.template_windows(width), literal_windows, slots
    )
    row_indices = templates.owners[windows.first]
    return expand_batch(
        batch,
        row_indices,
        template=template_hashes[row_indices].view(np.int64),
        n_tokens=np.diff(templates.bounds)[row_indices],
        width=widths[row_indices],
        window=windows.hashes.view(np.int64),
        first=windows.first - templates.bounds[row_indices],
        stop=windows.stop - templates.bounds[row_indices],
        slots=slot_lists,
    )
