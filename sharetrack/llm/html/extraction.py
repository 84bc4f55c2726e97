"""Train the block labeller and use it to extract the main text of HTML pages.

The model follows Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020): a bidirectional LSTM reads a page's leaf blocks in order and classifies each in context.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrack.llm.html.blocks import Page
from sharetrack.llm.html.features import (
    N_FEATURES,
    WORD_COLUMNS,
    extract_block_features,
    markup_labels,
)
from sharetrack.llm.html.layouts import generate_random_page
from sharetrack.llm.html.lstm import Batch, BiLstm
from sharetrack.llm.rows import text_or_empty
from sharetrack.llm.workers import apply_text_udf

# Maximum number of blocks per page used in training. Extraction uses all blocks.
_TRAINING_BLOCKS = 80
_PAGES_PER_BATCH = 32

# Number of words taken from each sampled page to fill the synthetic layouts.
_WORDS_PER_PAGE = 200


def extract_main_text(pages_df: DataFrame, labeller: BiLstm | None = None) -> DataFrame:
    """Add the main `text` extracted from each page's full `html`, and its length as `n_chars`.

    Blocks that `labeller` classifies as main text are joined by LF in page order, with character
    references decoded and whitespace collapsed. A line break ends a block. If no labeller is
    given, one is trained on a sample of the input.

    Null or empty HTML, or a page without main text, yields an empty string. Malformed markup is
    parsed best-effort. Rows are processed independently, so duplicates get identical results.
    """
    extract = partial(
        main_texts, labeller=labeller or train_labeller(sample_pages(pages_df))
    )
    text = apply_text_udf(
        pages_df.sparkSession, text_or_empty("html"), extract, "string"
    )
    return pages_df.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_texts(htmls: pa.Array, labeller: BiLstm) -> pa.Array:
    """Return the main text of each HTML page in an Arrow array."""
    pages = [Page(html) for html in htmls.to_pylist()]
    lengths = np.array([len(page.blocks) for page in pages])
    masks = np.split(
        labeller.scores(extract_block_features(pages), lengths) > 0, np.cumsum(lengths)
    )
    main_blocks = (
        compress(page.blocks, is_main) for page, is_main in zip(pages, masks)
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in main_blocks],
        pa.string(),
    )


def sample_pages(
    pages_df: DataFrame, max_pages: int = 200, max_bytes: int = 200_000
) -> list[str]:
    """Deterministically sample up to `max_pages` distinct pages of at most `max_bytes` each."""
    html = text_or_empty("html")
    n_buckets = max(pages_df.count() // (2 * max_pages), 1)
    sample_df = (
        pages_df.where(
            (F.pmod(F.xxhash64(html), n_buckets) == 0)
            & (F.octet_length(html) <= max_bytes)
        )
        .select(html.alias("html"))
        .distinct()
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    return [row.html for row in sample_df.collect()]


def train_labeller(
    htmls: Sequence[str], n_layouts: int = 2000, n_steps: int = 500, seed: int = 0
) -> BiLstm:
    """Train a labeller on pages labelled by their semantic markup and on synthetic layouts.

    The layouts use words from the input pages, supplemented with random strings if there are too few.
    """
    rng, words, examples = Random(seed), [], []

    def add_example(page: Page, labels: Sequence[bool]) -> None:
        # Keep both ends of a long page, where the boilerplate is; the middle is repetitive.
        indices = np.arange(len(labels))
        indices = indices[np.minimum(indices, indices[::-1]) < _TRAINING_BLOCKS // 2]
        examples.append(
            (
                extract_block_features([page])[indices].astype(np.float16),
                np.float32(labels)[indices],
            )
        )

    for page in map(Page, htmls):
        words += " ".join(block.text for block in page.blocks).split()[:_WORDS_PER_PAGE]
        if labels := markup_labels(page):
            add_example(page, labels)
    while len(words) < 10 * _WORDS_PER_PAGE:
        words.append("".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9))))
    for _ in range(n_layouts):
        add_example(*generate_random_page(words, rng))

    labeller = BiLstm(N_FEATURES, seed=seed)
    labeller.fit(_generate_batches(examples, np.random.default_rng(seed)), n_steps)
    return labeller


def _generate_batches(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], rng: np.random.Generator
) -> Iterator[Batch]:
    """Yield random batches forever, shuffling half the blocks' word features to reduce overfitting."""
    while True:
        sample_indices = rng.integers(len(examples), size=_PAGES_PER_BATCH)
        features, labels = zip(*(examples[index] for index in sample_indices))
        inputs = np.concatenate(features, dtype=np.float32)
        shuffle_indices = np.flatnonzero(rng.random(len(inputs)) < 0.5)
        inputs[shuffle_indices, WORD_COLUMNS] = inputs[
            rng.permutation(shuffle_indices), WORD_COLUMNS
        ]
        yield Batch(inputs, np.concatenate(labels), np.array(list(map(len, labels))))
