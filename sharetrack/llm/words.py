"""Vectorised word segmentation and hashing that avoids creating a Python object per word.

A word is a run of letters or a run of digits, or a single character in scripts without spaces.
Hashes ignore case, punctuation and whitespace.
"""

import sys
import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np

from sharetrack.llm.workers import lengths_to_offsets

OTHER, LETTER, DIGIT, IDEOGRAPH = range(4)

# Kana and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)

# Bases for polynomial hashes modulo 2**64. Any large odd numbers work.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the character class and lowercase lookup tables, indexed by code point."""
    class_table = np.zeros(sys.maxunicode + 1, np.uint8)
    lower_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = [chr(code) for code in range(0x20000)]
    class_by_category = {"L": LETTER, "M": LETTER, "N": DIGIT}
    class_table[: len(chars)] = [
        class_by_category.get(unicodedata.category(c)[0], OTHER) for c in chars
    ]
    lower_table[: len(chars)] = [ord(c.lower()[0]) for c in chars]
    lower_table[ord("ς")] = ord("σ")
    for first, last in _UNSPACED_SCRIPT_RANGES:
        class_table[first : last + 1] = IDEOGRAPH
    return class_table, lower_table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Return a 64-bit hash of each `values[start:end]`, in O(1) per range using prefix sums."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumprod(np.broadcast_to(np.uint64(base), len(values)), out=prefix_sums[1:])
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = np.cumprod(
        np.broadcast_to(np.uint64(pow(base, -1, 1 << 64)), len(values) + 1)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


class Words:
    """The words in a batch of texts, stored as parallel arrays in input order.

    `codes` holds the code points of all texts, each text followed by an LF. `starts` and `ends` are
    word offsets into it and `text_bounds` text offsets. `bounds` indexes each text's first word.
    """

    def __init__(self, texts: Sequence[str]):
        class_table, lower_table = _character_tables()
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.text_bounds = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        char_classes = class_table.take(self.codes)
        lower_codes = lower_table.take(self.codes)
        is_class_change = np.diff(char_classes, prepend=np.uint8(OTHER)) != 0
        boundaries = np.flatnonzero(is_class_change | (char_classes == IDEOGRAPH))
        word_segments = np.flatnonzero(char_classes[boundaries])
        self.starts = boundaries[word_segments]
        self.ends = boundaries[word_segments + 1]
        self.hashes = hash_ranges(lower_codes, self.starts, self.ends)
        self.classes = char_classes[self.starts]
        self.capitalised = lower_codes[self.starts] != self.codes[self.starts]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def __len__(self) -> int:
        return len(self.hashes)


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of `words`, as computed by `Words`."""
    return np.unique(Words(list(words)).hashes)


def isin_sorted(hashes: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    """Test whether each hash is in `sorted_lookup`, which must be sorted and non-empty."""
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, hashes), mode="clip")
        == hashes
    )
