"""Generate labelled synthetic pages from corpus words to train the labeller.

Only pages with semantic markup can be labelled automatically, and a model trained on those alone
would rely entirely on that markup. Synthetic layouts also use class names only, or no cues at all,
and include every boilerplate type, forcing the model to learn from structure and context too.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from sharetrack.llm.html.blocks import CUES, Page

# Private-use character prefixed to each main-text block and stripped once labels are extracted.
_MAIN_TEXT_MARKER = chr(0xE000)

# Common phrases for each boilerplate type.
_BOILERPLATE_PHRASES = {
    "menu": ("Home", "About", "Contact", "News", "Log in", "Share", "Next", "Previous"),
    "footer": (
        "All rights reserved.",
        "Copyright 2020",
        "Privacy policy",
        "Terms of use",
    ),
    "sidebar": ("Related articles", "Most read", "Popular posts", "You may also like"),
    "notice": (
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save", "Special offer"),
    "comments": (
        "Comments",
        "Reply",
        "said:",
        "wrote:",
        "Posted by",
        "Leave a comment",
    ),
    "form": (
        "Subscribe to our newsletter",
        "Your email",
        "Search",
        "Send",
        "Sign up",
        "Accept",
    ),
}


def generate_random_page(words: Sequence[str], rng: Random) -> tuple[Page, list[bool]]:
    """Return a synthetic page built from `words` and a main-text label for each block."""
    page = Page(_LayoutGenerator(words, rng).page())
    labels = [block.text.startswith(_MAIN_TEXT_MARKER) for block in page.blocks]
    page.blocks = [
        block._replace(text=block.text.removeprefix(_MAIN_TEXT_MARKER))
        for block in page.blocks
    ]
    return page, labels


class _LayoutGenerator:
    """Generates a page's HTML, mostly in one style: semantic tags, class names, or bare markup."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._styles = rng.choice(
            [
                ["semantic", "semantic", "named"],
                ["named"],
                ["bare"],
                ["semantic", "named", "bare"],
            ]
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _one_of[T](self, *options: T) -> T:
        return self._random.choice(options)

    def _repeat(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, *builders_with_probs: tuple[Callable[[], str], float]) -> str:
        fragments = [
            builder() for builder, prob in builders_with_probs if self._chance(prob)
        ]
        if self._chance(0.3):
            self._random.shuffle(fragments)
        return "".join(fragments)

    def _text(self, min_words: int, max_words: int, kind: str | None = None) -> str:
        if kind and self._chance(0.3):
            return self._random.choice(_BOILERPLATE_PHRASES[kind])
        n_words = int(
            min_words * ((max_words + 1) / min_words) ** self._random.random()
        )
        start = self._random.randrange(max(len(self._words) - n_words, 1))
        text = escape(" ".join(self._words[start : start + n_words])).rstrip(".") or "a"
        return text + "." * self._chance(0.75 if max_words > 12 else 0.15)

    def _link(self, max_words: int = 3, kind: str | None = None) -> str:
        return f'<a href="/">{self._text(1, max_words, kind)}</a>'

    def _tagged(self, tags: str, content: str) -> str:
        tag = self._random.choice(tags.split())
        return content if tag == "none" else f"<{tag}>{content}</{tag}>"

    def _box(self, kind: str, semantic_tags: str, content: str) -> str:
        style = self._random.choice(self._styles)
        if style == "bare":
            return self._tagged("div div div section", content)
        tag = (
            self._random.choice(semantic_tags.split()) if style == "semantic" else "div"
        )
        if tag in ("div", "section") or self._chance(0.3):
            return f'<{tag} class="{CUES[kind].split()[0]}">{content}</{tag}>'
        return f"<{tag}>{content}</{tag}>"

    def _links(self, max_words: int, kind: str | None = None) -> str:
        item_tag, wrapper_tags = self._one_of(
            *[("li", "ul")] * 3, ("none", "div p"), ("div", "none")
        )
        links = self._repeat(
            lambda: self._tagged(item_tag, self._link(max_words, kind)) + " ", 2, 8
        )
        return self._tagged(wrapper_tags, links)

    def _menu(self) -> str:
        return self._box("menu", "nav", self._links(3, "menu"))

    def _header(self) -> str:
        site_name = self._link() if self._chance(0.6) else self._text(1, 5)
        tagline = (lambda: self._tagged("p div", self._text(3, 15)), 0.4)
        content = self._tagged("h1 div p none", site_name) + self._some(
            tagline, (self._menu, 0.5)
        )
        return self._box("header", "header", content)

    def _footer(self) -> str:
        lines = self._repeat(
            lambda: self._tagged("p div none", self._text(3, 40, "footer")), 1, 2
        )
        links = (lambda: self._links(3, "footer"), 0.4)
        return self._box("footer", "footer", self._some(links, (lambda: lines, 1)))

    def _notice(self) -> str:
        button = self._tagged("button", self._text(1, 2, "form")) * self._chance(0.4)
        text = self._text(8, 50, "notice") + f" {self._link()}" * self._chance(0.4)
        return self._box(
            "notice", "div aside dialog", self._tagged("p none", text) + button
        )

    def _advert(self) -> str:
        link = self._link(12, "advert")
        text = self._one_of(
            link, self._text(3, 30, "advert"), f"{self._text(2, 9)} {link}"
        )
        return self._box("advert", "div div aside", self._tagged("p none none", text))

    def _form(self) -> str:
        fields = self._repeat(
            lambda: self._tagged("label button", self._text(1, 4, "form")), 1, 3
        )
        intro = self._tagged("h3 p none", self._text(2, 25, "form"))
        if self._chance(0.7):
            return self._tagged("form", intro + fields)
        return self._box("form", "form", intro + fields)

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            title = self._tagged("h3 h4 div", self._link(10)) * self._chance(0.7)
            return self._tagged(
                "div none", title + self._tagged("p", self._text(6, 60))
            )

        heading = self._tagged("h2 h3 h4", self._text(1, 4, "sidebar")) * self._chance(
            0.7
        )
        entries = (
            self._links(10) if self._chance(0.6) else self._repeat(build_teaser, 1, 4)
        )
        return self._box("sidebar", "aside", heading + entries)

    def _comments(self) -> str:
        item_tag, wrapper_tag = self._one_of(
            *[("div", "none")] * 3, ("li", "ol"), ("article", "none"), ("none", "none")
        )
        author_tag = self._one_of("div", "p", "h4", "b", "")
        text_tag = self._one_of("p", "p", "div")
        has_reply = self._chance(0.4)

        def build_comment() -> str:
            name = self._link(2) if self._chance(0.3) else self._text(1, 5, "comments")
            author = self._tagged(author_tag, name) if author_tag else ""
            text = self._repeat(lambda: self._tagged(text_tag, self._text(4, 90)), 1, 2)
            return self._tagged(
                item_tag, author + text + self._link(1, "comments") * has_reply
            )

        heading = self._tagged("h2 h3", self._text(1, 3, "comments")) * self._chance(
            0.7
        )
        thread = self._tagged(wrapper_tag, self._repeat(build_comment, 1, 5))
        return self._box(
            "comments", "section", heading + thread + self._some((self._form, 0.2))
        )

    def _main(self, tags: str, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        if max_words > 50 and self._chance(0.15):
            text += f" {self._link(5)} {self._text(3, 40)}"
        return self._tagged(tags, _MAIN_TEXT_MARKER + text)

    def _paragraphs(self, tag: str) -> str:
        def build_paragraph() -> str:
            return self._main(tag, self._random.choice([1, 15, 30]), 200) + "<br>" * (
                tag == "none"
            )

        def build_table_row() -> str:
            return self._tagged(
                "tr", self._repeat(lambda: self._main("td td th", 1, 6), 2, 3)
            )

        builders, weights = zip(
            (build_paragraph, 40),
            (lambda: self._main("h2 h3 h4", 1, 10), 4),
            (
                lambda: self._tagged(
                    "ul ol", self._repeat(lambda: self._main("li", 1, 60), 1, 5)
                ),
                2,
            ),
            (lambda: self._tagged("blockquote", self._main("p none", 4, 80)), 2),
            (lambda: self._main("pre dd", 3, 60), 1),
            (lambda: self._tagged("figure", self._main("figcaption", 3, 20)), 1),
            (lambda: self._tagged("table", self._repeat(build_table_row, 1, 3)), 0.6),
            (self._advert, 1.5),
            (
                self._random.choice(
                    [self._sidebar, self._form, self._menu, self._notice]
                ),
                1,
            ),
        )
        sampled_builders = self._random.choices(
            builders, weights, k=int(20 ** self._random.random()) - 1
        )
        return build_paragraph() + "".join(builder() for builder in sampled_builders)

    def _article(self) -> str:
        title = self._main("h1 h1 h1 h1 h1 h1 h2 h2 div", 1, 14) * self._chance(0.9)
        if title.startswith("<h1") and self._chance(0.2):
            title = self._box("header", "header", title)
        tag = self._one_of(*["p"] * 6, "div", "none")
        layout_selector = self._random.random()

        def build_wrapped_paragraph() -> str:
            return self._tagged(
                outer_tag, self._tagged(inner_tag, self._main(tag, 3, 200))
            )

        if layout_selector < 0.12:
            body = self._repeat(
                lambda: self._tagged("section div", self._paragraphs(tag)), 2, 3
            )
        elif layout_selector < 0.22:
            outer_tag = self._one_of("section", "div")
            inner_tag = self._one_of("div", "none")
            body = self._repeat(build_wrapped_paragraph, 2, 14)
        elif layout_selector < 0.4:
            body = self._box("content", "div", self._paragraphs(tag))
        else:
            body = self._paragraphs(tag)
        trailing_parts = (
            (self._menu, 0.1),
            (self._footer, 0.06),
            (self._comments, 0.1),
            (self._sidebar, 0.05),
        )
        article = self._box(
            "content",
            "article article main",
            title + body + self._some(*trailing_parts),
        )
        if self._chance(0.04):
            article += self._advert() + self._box(
                "content", "div", self._paragraphs(tag)
            )
        return article

    def _flat_page(self) -> str:
        """Generate a page with text directly in the body and optional links above and below it."""

        def build_links() -> str:
            return self._repeat(lambda: self._link(3, "menu") + " ", 2, 8)

        def build_footer() -> str:
            return self._tagged("p div", build_links() + self._text(1, 5, "footer"))

        title = self._main("h1", 1, 14) * self._chance(0.5)
        text = title + self._paragraphs(self._one_of("p", "p", "div", "none"))
        menu = self._tagged("p div", build_links()) * self._chance(0.5)
        return menu + text + self._some((build_footer, 0.5))

    def page(self) -> str:
        """Generate the HTML for a complete page."""
        if self._chance(0.07):
            return self._flat_page()
        top_parts = (
            (self._notice, 0.25),
            (self._header, 0.6),
            (self._menu, 0.7),
            (self._advert, 0.35),
        )
        bottom_parts = (
            (self._advert, 0.2),
            (self._form, 0.15),
            (self._footer, 0.85),
            (self._notice, 0.15),
        )
        main_column = self._article() + self._some(
            (self._advert, 0.1), (self._comments, 0.4)
        )
        main_column = (
            self._box("content", "main div", main_column)
            if self._chance(0.3)
            else main_column
        )
        columns = [
            self._some((self._sidebar, 0.2)),
            main_column,
            self._some((self._sidebar, 0.4)),
        ]
        if self._chance(0.1):
            bottom = self._one_of(
                self._some(*bottom_parts), self._text(3, 40, "footer")
            )
            rows = [self._some(*top_parts)], columns, [bottom]
            body = "<table>" + "".join(
                "<tr><td>" + "<td>".join(cells) for cells in rows
            )
        else:
            middle = self._tagged("div none", "".join(columns))
            body = self._some(*top_parts) + middle + self._some(*bottom_parts)
        return "<div>" * self._one_of(0, 0, 0, 1, 1, 2, 5) + body
