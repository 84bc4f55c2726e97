"""Parse HTML into leaf blocks: the text segments between block-level tags, in document order.

The parser accepts any string. Unclosed tags are closed where a browser would close them, and
unmatched end tags are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags that contain prose, and tags that contain other blocks. All other tags are inline.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption caption".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    """body main article section div center header footer nav menu aside address dialog details
    summary form fieldset legend label button table tr td th""".split()
)

# Keywords in class, id or role attributes that indicate each type of page section.
CUES = {
    "content": "article content entry main post story",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager share social tags",
    "header": "header masthead topbar logo",
    "footer": "footer foot contentinfo copyright colophon",
    "sidebar": "sidebar side aside rail complementary widget related popular recommended teaser",
    "notice": "notice cookie cookies consent gdpr alert modal popup dialog disclaimer",
    "advert": "ad ads adsbygoogle advert adverts advertisement banner promo sponsor sponsored",
    "comments": "comment comments reply replies respond responses discussion",
    "form": "form newsletter subscribe signup login search",
}
_CUE_OF_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}

# Elements whose content is never page text. If unclosed, they extend to the end of the page.
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript template iframe select svg".split()
}

# Elements with fallback content, rendered only by browsers that do not support them.
_FALLBACK_TAGS = frozenset(
    "audio video canvas object datalist noembed noframes".split()
)

# Void and document-level tags, whose attributes do not describe the text that follows.
_IGNORED_ATTRIBUTE_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)

# An inline element with one of these cues becomes its own block, unless it appears within prose.
_BOX_CUES = frozenset(["advert", "notice", "comments"])

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_CUE_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden\b|display\s*:\s*none"""
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `number` is its index within the page, in start-tag order."""

    tag: str
    cues: frozenset[str]
    parent: "Element | None"
    number: int
    depth: int
    is_hidden: bool


@dataclass(slots=True)
class _MarkedInline:
    """An open inline element, either hidden within `element` (`hides`) or promoted to that block."""

    tag: str
    element: Element
    hides: bool
    n_nested: int = 0


class Block(NamedTuple):
    """A text segment with character references decoded and whitespace collapsed."""

    text: str
    element: Element
    link_share: float


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the cues in a start tag's attributes and whether the element is hidden."""
    words = _ATTRIBUTE_WORD_PATTERN.findall(
        " ".join(_CUE_ATTRIBUTE_PATTERN.findall(attributes))
    )
    cues = frozenset(filter(None, (_CUE_OF_WORD.get(word.lower()) for word in words)))
    return cues, bool(_HIDDEN_PATTERN.search(attributes))


class Page:
    """A parsed page: its text `blocks` and block-level `elements`, parents before children."""

    def __init__(self, html: str):
        self._current = Element("body", frozenset(), None, 0, 0, False)
        self.elements: list[Element] = [self._current]
        self.blocks: list[Block] = []
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._marked: list[_MarkedInline] = []
        self._n_linked = 0
        self._link_within: Element | None = None

        position = int(html.startswith("\N{BYTE ORDER MARK}"))
        while match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _NON_RENDERED_END_PATTERNS and not attributes.endswith("/"):
                position = (
                    _NON_RENDERED_END_PATTERNS[tag].search(html, position).start()
                )
            else:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _is_muted(self) -> bool:
        return bool(self._marked) and self._marked[-1].hides

    def _add_text(self, fragment: str) -> None:
        if (
            fragment
            and (self._pieces or not fragment.isspace())
            and not self._is_muted()
        ):
            self._pieces.append(unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", fragment)))
            if self._link_within:
                self._n_linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text and not self._current.is_hidden:
                self.blocks.append(
                    Block(text, self._current, min(self._n_linked / len(text), 1.0))
                )
            self._pieces, self._n_linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            if not self._is_muted():
                self._end_block()
        elif tag in BLOCK_TAGS and tag != "body":
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._close()
            self._open(tag, *_parse_attributes(attributes))
        elif tag not in _IGNORED_ATTRIBUTE_TAGS and not attributes.endswith("/"):
            self._start_inline(tag, *_parse_attributes(attributes))
        if tag == "a":
            self._link_within = self._current if "href" in attributes.lower() else None

    def _start_inline(
        self, tag: str, cues: frozenset[str], hides_content: bool
    ) -> None:
        hides_content = hides_content or tag in _FALLBACK_TAGS
        is_block = (
            cues & _BOX_CUES and not self._pieces and self._current.tag not in TEXT_TAGS
        )
        if (hides_content or is_block) and not self._is_muted():
            if not hides_content:
                self._open(tag, cues, hides_content)
            self._marked.append(_MarkedInline(tag, self._current, hides_content))
        elif self._marked and self._marked[-1].tag == tag:
            self._marked[-1].n_nested += 1

    def _open(self, tag: str, cues: frozenset[str], hides_content: bool) -> None:
        parent = self._current
        block_tag = tag if tag in BLOCK_TAGS else "div"
        index = len(self.elements)
        is_hidden = hides_content or parent.is_hidden
        self._current = Element(
            block_tag, cues, parent, index, parent.depth + 1, is_hidden
        )
        self.elements.append(self._current)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_within = None
        is_marked = self._marked and self._marked[-1].tag == tag
        if is_marked and self._marked[-1].n_nested:
            self._marked[-1].n_nested -= 1
        elif is_marked and self._marked[-1].hides:
            self._marked.pop()
        elif self._n_open.get(tag):
            self._end_block()
            while self._close() != tag:
                pass

    def _close(self) -> str:
        """Close the current element and its open inline elements, and return its original tag."""
        closed, self._current = self._current, self._current.parent
        tag = closed.tag
        while self._marked and self._marked[-1].element is closed:
            inline = self._marked.pop()
            tag = tag if inline.hides else inline.tag
        self._n_open[tag] -= 1
        if self._link_within is closed:
            self._link_within = None
        return tag
