"""Flag low-quality documents whose metrics under public tokenisers are outliers for their language.

Prose has stable tokeniser fertility. Symbols and broken encodings split into short tokens or
byte-fallback tokens, while tables and keyword lists repeat the same few tokens. Typical values vary
widely between languages, so each metric's tolerance band is fitted on the corpus itself, per
language and script.
"""

import math
import unicodedata
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.llm.rows import text_or_empty, row_as_struct, with_results
from sharetrack.llm.vocabularies import vocabulary_path, word_vocabulary
from sharetrack.llm.workers import lengths_to_offsets, apply_text_udf
from sharetrack.operators.joins import lookup_join
from sharetrack.session import checkpoint_to_parquet

VOCABULARIES = ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Larger slices have fewer distinct words to encode per byte. `_repeated_trigram_mask` supports up to 4 MiB.
_SLICE_BYTES = 1 << 21


class ToleranceBand(NamedTuple):
    """A metric's minimum tolerance around its group median, and fallback bounds when no group applies."""

    below: float
    above: float
    lowest: float
    highest: float


TOLERANCE_BANDS = {
    "chars_per_token": ToleranceBand(below=0.45, above=0.9, lowest=0.3, highest=10.0),
    "fallback_share": ToleranceBand(
        below=math.inf, above=0.15, lowest=0.0, highest=0.75
    ),
    "token_entropy": ToleranceBand(
        below=1.0, above=math.inf, lowest=4.5, highest=math.inf
    ),
}


def rate_quality(
    docs: DataFrame,
    vocabularies: Sequence[str] = VOCABULARIES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    bands: Mapping[str, ToleranceBand] = TOLERANCE_BANDS,
    n_spreads: float = 6.0,
    min_group_size: int = 20,
    keep_text: bool = True,
) -> DataFrame:
    """Add quality metrics and a `kept` flag to documents with `text` and `lang` columns.

    Words are split on ASCII whitespace. A document is `base_failed` if it has too few words, or too
    many in repeated trigrams. Otherwise three metrics, each averaged over the `vocabularies`, must
    fall within their tolerance bands, and `reason` names the first that does not:

    * `chars_per_token`, the number of code points in the words divided by the token count;
    * `fallback_share`, the fraction of byte-fallback tokens;
    * `token_entropy`, the collision entropy in bits, which does not grow with text length.

    A band extends from the median by `n_spreads` times the distance to the nearer quartile, and by
    at least the tolerance in `bands`. These statistics cover all distinct texts that pass the base
    rules and share the document's language and `script`. If there are fewer than `min_group_size`,
    `band_group` falls back to the script alone. If that is also too small, the fixed bounds apply.

    A null or empty text has no words and null metrics, and fails. A null language falls back to the
    script. Duplicate rows are kept. If `keep_text` is false, texts are neither stored nor returned.
    """
    text = text_or_empty("text")
    paths = [vocabulary_path(file) for file in vocabularies]
    fields = [
        *(f"{name} long" for name in COUNTS),
        *(f"{name} double" for name in TOLERANCE_BANDS),
    ]
    metrics = apply_text_udf(
        docs.sparkSession,
        text,
        partial(measure_texts, vocabulary_paths=paths),
        ", ".join([*fields, "script string"]),
        _SLICE_BYTES,
    )
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    metrics_df = checkpoint_to_parquet(
        docs.select(
            row_as_struct(docs if keep_text else docs.drop("text")),
            F.xxhash64(text).alias("text_hash"),
            F.col("lang").cast("string").alias("lang"),
            metrics.alias("measures"),
        )
    ).select("row", "text_hash", "lang", "measures.*")
    metrics_df = metrics_df.withColumns(
        {
            "base_failed": (n_words < min_words)
            | (100 * n_repeats > max_repeat_percent * n_words),
            "language": F.concat("script", F.lit("/"), "lang"),
        }
    )
    fitted_bands = checkpoint_to_parquet(
        _fit_bands(metrics_df, bands, n_spreads, min_group_size)
    )
    for group in ("language", "script"):
        metrics_df = lookup_join(
            metrics_df, fitted_bands.toDF(group, f"{group}_band"), [group], "left"
        )
    evaluated_df = metrics_df.withColumn(
        "band", F.coalesce("language_band", "script_band")
    ).withColumn(
        "reason",
        F.coalesce(F.when(F.col("base_failed"), "base"), *_band_violations(bands)),
    )
    return with_results(
        evaluated_df.withColumns(
            {"kept": F.isnull("reason"), "band_group": F.col("band.group")}
        ),
        *COUNTS,
        "base_failed",
        "kept",
        "reason",
        *TOLERANCE_BANDS,
        "script",
        "band_group",
    )


def _fit_bands(
    metrics_df: DataFrame,
    bands: Mapping[str, ToleranceBand],
    n_spreads: float,
    min_group_size: int,
) -> DataFrame:
    """Return a struct of each metric's `low` and `high` bounds for every sufficiently large `group`."""

    def compute_bounds(name: str, band: ToleranceBand) -> Column:
        # Rounding keeps cardinality low, so each task counts its values and only the counts are merged.
        quartiles = F.percentile(F.round(name, 2), [0.25, 0.5, 0.75])
        q1, median, q3 = (quartiles[i] for i in range(3))
        # Low-quality texts skew the quartile on one side, so the nearer quartile is more robust.
        margin = n_spreads * F.least(median - q1, q3 - median)
        low = median - F.greatest(margin, F.lit(band.below))
        high = median + F.greatest(margin, F.lit(band.above))
        return F.struct(low.alias("low"), high.alias("high")).alias(name)

    return (
        metrics_df.where("NOT base_failed")
        .select(
            F.explode(F.array("language", "script")).alias("group"), "text_hash", *bands
        )
        .where("group IS NOT NULL")
        .distinct()
        .groupBy("group")
        .agg(
            F.count("*").alias("n_texts"),
            *(compute_bounds(*item) for item in bands.items()),
        )
        .where(F.col("n_texts") >= min_group_size)
        .select("group", F.struct("group", *bands).alias("band"))
    )


def _band_violations(bands: Mapping[str, ToleranceBand]) -> list[Column]:
    def check_bounds(name: str, band: ToleranceBand) -> Column:
        low = F.coalesce(F.col(f"band.{name}.low"), F.lit(band.lowest))
        high = F.coalesce(F.col(f"band.{name}.high"), F.lit(band.highest))
        return F.when(~F.col(name).between(low, high), name)

    return [check_bounds(name, band) for name, band in bands.items()]


def measure_texts(texts: pa.Array, vocabulary_paths: Sequence[str]) -> pa.StructArray:
    """Compute the `COUNTS`, the `TOLERANCE_BANDS` metrics and the script for each text in a slice."""
    n_texts = len(texts)
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    words = word_lists.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    distinct_words = words.dictionary
    word_ids = words.indices.to_numpy()

    def sum_by_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, weights, n_texts).astype(np.int64)

    word_lengths = pc.utf8_length(distinct_words).to_numpy()[word_ids]
    n_words = sum_by_text(None)
    word_chars = sum_by_text(word_lengths)
    counts = [
        n_words,
        word_chars,
        pc.count_substring_regex(texts, "[#*$%&|<>]").cast(pa.int64()),
        np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ),
        sum_by_text(_repeated_trigram_mask(word_ids, text_indices)),
    ]
    metrics_by_vocabulary = [
        _fertility_metrics(path, distinct_words, word_ids, n_words, word_chars)
        for path in vocabulary_paths
    ]
    metrics = [
        pa.array(values, mask=n_words == 0)
        for values in np.mean(metrics_by_vocabulary, axis=0)
    ]
    scripts = _dominant_scripts(
        distinct_words, word_ids, text_indices, word_lengths, n_texts
    )
    return pa.StructArray.from_arrays(
        [*counts, *metrics, scripts], [*COUNTS, *TOLERANCE_BANDS, "script"]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_trigram_mask(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    mask = np.zeros(len(word_ids), bool)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    if len(starts):
        ids = word_ids.astype(np.int64)
        n_ids = int(word_ids.max()) + 1
        # Factorise the bigrams first so that trigram keys fit in 64 bits without collisions.
        bigram_ids = pd.factorize(ids[starts] * n_ids + ids[starts + 1])[0]
        trigram_keys = (bigram_ids * n_ids + ids[starts + 2]) * (
            text_indices[-1] + 1
        ) + text_indices[starts]
        repeat_starts = starts[pd.Index(trigram_keys).duplicated(keep=False)]
        mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask


def _fertility_metrics(
    path: str,
    distinct_words: pa.Array,
    word_ids: np.ndarray,
    n_words: np.ndarray,
    word_chars: np.ndarray,
) -> np.ndarray:
    """Compute the three metrics for one vocabulary as an array of shape (3, n_texts)."""
    vocabulary = word_vocabulary(path)
    token_ids, offsets = vocabulary.encode_words(distinct_words).take(word_ids)
    offsets = offsets[lengths_to_offsets(n_words)]
    metrics = np.zeros((3, len(n_words)))
    for text_idx in np.flatnonzero(np.diff(offsets)):
        tokens, counts = np.unique(
            token_ids[offsets[text_idx] : offsets[text_idx + 1]], return_counts=True
        )
        n = float(counts.sum())
        # Add-one smoothing keeps the entropy finite for texts with no repeated tokens.
        collision_rate = (counts @ counts - n + 1) / (n * (n - 1) + 1)
        n_fallbacks = counts @ vocabulary.is_fallback[tokens]
        metrics[:, text_idx] = (
            word_chars[text_idx] / n,
            n_fallbacks / n,
            -math.log2(collision_rate),
        )
    return metrics


def _dominant_scripts(
    distinct_words: pa.Array,
    word_ids: np.ndarray,
    text_indices: np.ndarray,
    word_lengths: np.ndarray,
    n_texts: int,
) -> pa.Array:
    """Return the script with the most characters in each text, classifying words by their first character."""
    first_chars = pc.utf8_slice_codeunits(distinct_words, 0, 1).dictionary_encode()
    names, script_ids = np.unique(
        ["", *map(_unicode_script, first_chars.dictionary.to_pylist())],
        return_inverse=True,
    )
    word_scripts = script_ids[1:][first_chars.indices.to_numpy()][word_ids]
    n_letters = word_lengths * (word_scripts > 0)
    char_counts = np.bincount(
        text_indices * len(names) + word_scripts, n_letters, n_texts * len(names)
    )
    dominant_ids = char_counts.reshape(n_texts, len(names)).argmax(axis=1)
    return pa.array(names[dominant_ids], pa.string(), mask=dominant_ids == 0)


def _unicode_script(character: str) -> str:
    """Return a letter's script (the first word of its Unicode name), or an empty string for non-letters."""
    return (
        unicodedata.name(character, "").partition(" ")[0].lower()
        if character.isalpha()
        else ""
    )
