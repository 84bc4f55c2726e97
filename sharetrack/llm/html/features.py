"""Build block feature vectors for the labeller and derive training labels from semantic markup.

A feature vector has three parts: the block's tag path, its hashed words, and numeric features
describing its size and position in the DOM tree.
"""

import math
from collections.abc import Sequence

import numpy as np

from sharetrack.llm.html.blocks import BLOCK_TAGS, CUES, TEXT_TAGS, Element, Page
from sharetrack.llm.words import Words

_TAG_INDICES = {tag: index for index, tag in enumerate(sorted(BLOCK_TAGS))}

# A path is a bitmask with one bit set for each tag and cue of any enclosing element.
_TAG_BITS = {tag: 1 << index for tag, index in _TAG_INDICES.items()}
_CUE_BITS = {cue: 1 << index for index, cue in enumerate(CUES, len(_TAG_BITS))}
_N_PATH_BITS = len(_TAG_BITS) + len(_CUE_BITS)

_HEADER_MASK = _TAG_BITS["header"] | _CUE_BITS["header"]
_BOILERPLATE_MASK = sum(
    _TAG_BITS[tag] for tag in "footer nav menu aside dialog form label button".split()
) | sum(bit for cue, bit in _CUE_BITS.items() if cue not in ("content", "header"))

_N_WORD_BUCKETS = 96
_N_NUMERIC_FEATURES = 13

# Position of the hashed word features, and total length of the feature vector.
WORD_COLUMNS = slice(0, _N_WORD_BUCKETS)
N_FEATURES = _N_WORD_BUCKETS + _N_PATH_BITS + len(_TAG_INDICES) + _N_NUMERIC_FEATURES


class _ElementStats:
    """Per-element statistics, indexed by element number. Character counts exclude link text."""

    def __init__(self, page: Page):
        elements = page.elements
        # The container of a paragraph or list item is its nearest ancestor not in TEXT_TAGS.
        self.containers = containers = [0] * len(elements)
        for element in elements[1:]:
            parent = element.parent.number
            index = element.number
            containers[index] = (
                containers[parent] if element.tag in TEXT_TAGS else index
            )
        self.own_chars = [0.0] * len(elements)
        self.own_blocks = [0] * len(elements)
        for block in page.blocks:
            container = containers[block.element.number]
            self.own_chars[container] += len(block.text) * (1 - block.link_share)
            self.own_blocks[container] += 1
        self.all_chars = self.own_chars.copy()
        self._enclosed = [0] * len(elements)
        for element in elements[:0:-1]:
            parent = element.parent.number
            index = element.number
            self.all_chars[parent] += self.all_chars[index]
            self._enclosed[parent] |= self._enclosed[index] | _TAG_BITS[element.tag]

        densest_index = max(range(len(elements)), key=self.own_chars.__getitem__)
        title_containers = {
            containers[element.number] for element in elements if element.tag == "h1"
        }
        self.paths = [0]
        self.in_densest = [densest_index == 0]
        self.by_title = [0 in title_containers]
        for element in elements[1:]:
            parent = element.parent.number
            index = element.number
            self.paths.append(self.paths[parent] | self._own_bits(element))
            self.in_densest.append(self.in_densest[parent] or index == densest_index)
            self.by_title.append(self.by_title[parent] or index in title_containers)

    def _own_bits(self, element: Element) -> int:
        bits = _TAG_BITS[element.tag] | sum(_CUE_BITS[cue] for cue in element.cues)
        # A form or "has-sidebar" element wrapping the title and most of the text is not boilerplate.
        has_most_text = 2 * self.all_chars[element.number] > self.all_chars[0]
        has_title_or_main = self._enclosed[element.number] & (
            _TAG_BITS["h1"] | _TAG_BITS["main"]
        )
        return (
            bits & ~_BOILERPLATE_MASK if has_most_text and has_title_or_main else bits
        )


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return a matrix with one row of `N_FEATURES` values per block, in page and block order."""
    blocks = [block for page in pages for block in page.blocks]
    paths, numeric_features = [], []
    for page in pages:
        stats = _ElementStats(page)
        paths += [stats.paths[block.element.number] for block in page.blocks]
        numeric_features += _numeric_features(page, stats)

    words = Words([block.text for block in blocks])
    buckets = words.owners * _N_WORD_BUCKETS + (words.hashes % _N_WORD_BUCKETS).astype(
        np.int64
    )
    counts = np.bincount(buckets, minlength=len(blocks) * _N_WORD_BUCKETS)
    tag_indices = np.array(
        [_TAG_INDICES[block.element.tag] for block in blocks], np.int64
    )
    path_bytes = np.array(paths, "<u8").view(np.uint8).reshape(-1, 8)
    feature_groups = [
        counts.reshape(-1, _N_WORD_BUCKETS) / (np.diff(words.bounds)[:, None] + 1),
        np.unpackbits(path_bytes, axis=1, count=_N_PATH_BITS, bitorder="little"),
        tag_indices[:, None] == np.arange(len(_TAG_INDICES)),
        np.array(numeric_features).reshape(-1, _N_NUMERIC_FEATURES),
    ]
    return np.concatenate(feature_groups, axis=1, dtype=np.float32)


def _numeric_features(page: Page, stats: _ElementStats) -> list[tuple[float, ...]]:
    rows = []
    previous = page.elements[0]
    n_chars = stats.all_chars[0] + 1
    for text, element, link_density in page.blocks:
        index = element.number
        container = stats.containers[element.number]
        # Find the lowest common ancestor: an ancestor opened before the previous block encloses both.
        ancestor = element
        while ancestor.number > previous.number:
            ancestor = ancestor.parent
        rows.append(
            (
                math.log(min(len(text), 2000)) / 4,
                link_density,
                text[-1] in ".!?",
                min(element.depth, 8) / 8,
                min(previous.depth - ancestor.depth, 4) / 2,
                min(element.depth - ancestor.depth, 4) / 2,
                container == stats.containers[previous.number],
                stats.own_chars[container] / n_chars,
                stats.all_chars[container] / n_chars,
                math.log(min(stats.own_blocks[container], 30)) / 3,
                stats.in_densest[index],
                stats.by_title[index],
                bool(stats.paths[index] & _BOILERPLATE_MASK),
            )
        )
        previous = element
    return rows


def markup_labels(page: Page) -> list[bool] | None:
    """Label main-text blocks using <article> or <main>, or return None if neither yields any.

    Nested boilerplate and header elements are excluded, except for an <h1> title in a header.
    """
    paths = _ElementStats(page).paths
    for content_bit in (_TAG_BITS["article"], _TAG_BITS["main"]):
        labels = [
            bool(path & content_bit)
            and not path & (_BOILERPLATE_MASK | (0 if tag == "h1" else _HEADER_MASK))
            for path, tag in (
                (paths[b.element.number], b.element.tag) for b in page.blocks
            )
        ]
        if any(labels):
            return labels
    return None
