"""Convert texts to templates by replacing numbers, names and units with typed placeholders.

"Tom ran 5 km" and "Mary Ann ran twelve miles" both become "NAME ran NUMBER UNIT". The words that a
placeholder replaces are its slot value. Counted nouns are also treated as units, as in "5 marbles"
or "5 Meilen", so no per-language unit list is needed.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from sharetrack.llm.words import (
    DIGIT,
    Words,
    hash_ranges,
    hash_words,
    isin_sorted,
    mix64,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, money, etc. Only recognised directly after a number.
_UNIT_WORDS = """
    mm cm m km meter metre kilometer kilometre centimeter centimetre inch inches foot feet ft yard
    mile mph mg g kg gram kilogram ton tonne lb pound oz ounce ml l liter litre gallon cup
    ms s sec second min minute h hr hour day week month year cent dollar euro usd eur gbp yen
    percent degree watt volt joule byte kb mb gb
"""

# Stop words: not names when they start a sentence or task, and not units after a number.
_COMMON_WORDS = """
    a an the this that these those each every all some any no not i you he she it we they his her
    its our their there here how what when where which who why if then so and or but as at by for
    from in of on to with after before is are was were be do does did has have had can will would
    find compute calculate solve given let suppose more less fewer than times plus minus per
"""


@cache
def _word_list_hashes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    units = [unit + suffix for unit in _UNIT_WORDS.split() for suffix in ("", "s")]
    return hash_words([_NUMBER_WORDS]), hash_words(units), hash_words([_COMMON_WORDS])


class Windows(NamedTuple):
    """Template token ranges [`first`, `stop`) and their hashes."""

    first: np.ndarray
    stop: np.ndarray
    hashes: np.ndarray

    def where(self, mask: np.ndarray) -> "Windows":
        """Return the windows selected by `mask`."""
        return Windows(*(values[mask] for values in self))


class Templates:
    """Tokens for a batch of texts, as parallel arrays. `bounds` indexes each text's first token.

    Adjacent names or numbers, such as "Mary Ann" or "1,250.5", are merged into one token.
    """

    def __init__(self, words: Words):
        self._words = words
        kinds = _classify_slots(words)
        is_continuation = np.zeros(len(words), bool)
        slots = np.flatnonzero(kinds[1:]) + 1
        is_continuation[slots] = (
            (kinds[slots] == kinds[slots - 1])
            & (words.starts[slots] - words.ends[slots - 1] <= 1)
            & (words.owners[slots] == words.owners[slots - 1])
        )
        token_starts = np.flatnonzero(~is_continuation)
        self._token_of = np.cumsum(~is_continuation) - 1
        self.kinds = kinds[token_starts]
        self.owners = words.owners[token_starts]
        self.bounds = np.searchsorted(token_starts, words.bounds)

        slots = np.flatnonzero(self.kinds)
        token_ends = np.append(token_starts[1:], len(words))
        self.hashes = words.hashes[token_starts]
        self.values = np.zeros(len(token_starts), np.uint64)
        self.hashes[slots] = mix64(self.kinds[slots].astype(np.uint64))
        self.values[slots] = hash_ranges(
            words.hashes, token_starts[slots], token_ends[slots]
        )

    def template_windows(self, width: int) -> Windows:
        """Return the `width`-token windows that have a placeholder and are at least a third literal.

        With fewer literal words, a window would match any table of figures or list of names.
        """
        first = _window_starts(self.owners, width)
        n_slots = np.concatenate([[0], np.cumsum(self.kinds != LITERAL)])
        n_slots = n_slots[first + width] - n_slots[first]
        first = first[(n_slots > 0) & (3 * n_slots <= 2 * width)]
        return Windows(
            first, first + width, hash_ranges(self.hashes, first, first + width)
        )

    def literal_windows(self, width: int) -> Windows:
        """Return all windows of `width` original words, for case-insensitive exact matching."""
        first = _window_starts(self._words.owners, width)
        hashes = hash_ranges(self._words.hashes, first, first + width)
        return Windows(
            self._token_of[first], self._token_of[first + width - 1] + 1, hashes
        )


def _window_starts(text_indices: np.ndarray, width: int) -> np.ndarray:
    end_text_indices = text_indices[width - 1 :]
    return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)


def _classify_slots(words: Words) -> np.ndarray:
    number_hashes, unit_hashes, stop_word_hashes = _word_list_hashes()
    kinds = np.zeros(len(words), np.uint8)
    capitalised = np.flatnonzero(words.capitalised)
    kinds[capitalised[~isin_sorted(words.hashes[capitalised], stop_word_hashes)]] = NAME
    kinds[(words.classes == DIGIT) | isin_sorted(words.hashes, number_hashes)] = NUMBER
    after_number = np.flatnonzero(kinds[:-1] == NUMBER) + 1
    after_number = after_number[
        words.owners[after_number] == words.owners[after_number - 1]
    ]
    hashes = words.hashes[after_number]
    is_adjacent = words.starts[after_number] - words.ends[after_number - 1] <= 1
    is_counted_noun = (
        is_adjacent
        & (kinds[after_number] != NUMBER)
        & ~isin_sorted(hashes, stop_word_hashes)
    )
    kinds[after_number[is_counted_noun | isin_sorted(hashes, unit_hashes)]] = UNIT
    return kinds
