"""Test parsing on handwritten cases, LSTM gradients numerically, and extraction on held-out pages."""

import re
from html import unescape
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sharetrack.llm.html.blocks import Page
from sharetrack.llm.html.extraction import extract_main_text, main_texts, train_labeller
from sharetrack.llm.html.features import extract_block_features
from sharetrack.llm.html.layouts import generate_random_page
from sharetrack.llm.html.lstm import Batch, BiLstm
from sharetrack.llm.queries import page_texts, read_table
from tests.llm.corpus import make_text, with_conflicting_columns

# A synthetic article page with reader comments.
ARTICLE_BLOCKS = [
    "A quiet harbour",
    f"{make_text(70, 1)}.",
    "Short & sweet.",
    "An item",
    f"{make_text(50, 2)}.",
]
PAGE_HTML = f"""<!doctype html><title>Not <b>text</b></title><body class="has-sidebar">
<div id="cookieBanner">We use cookies, and by reading on you agree.<button>OK</button></div>
<header><h1><a href="/">The Daily Example</a></h1>
<nav><a href="/a">News</a> <a href="/b">Sport</a></nav></header>
<main><article><h1>A quiet
 harbour</h1><p>{ARTICLE_BLOCKS[1]}<p>Short &amp; <i>sweet</i>.</p><div class="ad-slot">{make_text(12, 3)}</div>
<ul><li>An item</ul><script>document.write("<p>no</p>")</script><p>{ARTICLE_BLOCKS[4]}</p></article>
<section id="comments"><h2>2 comments</h2>
<div><b>Reader</b><p>{make_text(60, 4)}.</p></div></section></main>
<aside><h3>Also</h3><p>{make_text(30, 5)}.</p></aside><form><label>Email</label></form>
<footer>&copy; Nobody</footer>"""


def extract_article_text(html):
    blocks = re.split(
        "</?p>|</?h1>|<br>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    texts = (
        " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
    )
    return "\n".join(filter(None, texts))


@pytest.fixture(scope="module")
def htmls(spark, medium_dir):
    return [
        row.html
        for row in read_table(spark, medium_dir, "pages").orderBy("page_id").collect()
    ]


@pytest.fixture(scope="module")
def labeller(htmls):
    return train_labeller(htmls[:100])


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<P>a<B>b</b>\n c<p>d<br/>e", [("p", "ab c"), ("p", "d"), ("p", "e")]),
        (
            "<p title='>'>1 &lt; 2 < 3&#x21;&nbsp;</div><!-- <p>x --><!-->y",
            [("p", "1 < 2 < 3! y")],
        ),
        (
            "<li>a<li>b</li>c<style>p</STYLE >d<script>e",
            [("li", "a"), ("li", "b"), ("body", "cd")],
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};",
            [("body", "A\ufffd")],
            id="long numbers",
        ),
        (
            "<div hidden><p>a</div><div class='x hidden-xs'>b<svg/>c<a href=",
            [("div", "bc")],
        ),
        ("<p>a<span hidden>b<span>c</span><br>d</span>e<img hidden>f", [("p", "aef")]),
        (
            "<p>a<video>b</video>c<i style='display:none'>d<p>e",
            [("p", "ac"), ("p", "e")],
        ),
        ("<html hidden><p>a <span class=ad>b</span> c", [("p", "a b c")]),
        ("<main> <b class=ad>a<b>b</b>c</b>d", [("div", "abc"), ("main", "d")]),
        ("<div><span class=ad>a</div>b</span>", [("div", "a"), ("body", "b")]),
    ],
)
def test_parses_malformed_html_into_blocks(html, blocks):
    assert [(block.element.tag, block.text) for block in Page(html).blocks] == blocks


@pytest.mark.parametrize(
    "opening",
    [
        "span class='ad'",
        "ins class='adsbygoogle'",
        "small class='disclaimer'",
        "b hidden",
        "video",
    ],
)
def test_removes_inline_boilerplate_from_article(labeller, opening):
    inline_element = f"<{opening}>{make_text(12, 9)}</{opening.split()[0]}>"
    page = PAGE_HTML.replace("<ul><li>An item", f"{inline_element}<ul><li>An item")
    assert main_texts(pa.array([page]), labeller).to_pylist() == [
        "\n".join(ARTICLE_BLOCKS)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(4, n_dense=3, n_hidden=2)
    model.weights = {
        name: weights.astype(float) for name, weights in model.weights.items()
    }
    batch = Batch(
        rng.normal(size=(9, 4)), rng.integers(0, 2, 9), np.array([3, 0, 5, 1])
    )

    def compute_loss():
        scores = model.scores(batch.inputs, batch.lengths)
        return np.mean(np.logaddexp(0, scores) - batch.labels * scores)

    for name, gradient in model.gradients(batch).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            model.weights[name][index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_scores_are_bidirectional_and_independent_across_sequences():
    inputs = np.ones((10, 4), np.float32)
    model = BiLstm(4)
    baseline_scores = model.scores(inputs, np.array([5, 5]))
    for endpoint in (0, 4):
        changed = (
            model.scores(
                inputs + (np.arange(10) == endpoint)[:, None], np.array([5, 5])
            )
            != baseline_scores
        )
        assert changed.tolist() == [True] * 5 + [False] * 5


def test_removes_boilerplate_marked_by_tag_or_class(labeller):
    class_based_html = re.sub(
        "<(header|nav|main|article|aside|footer)>", r'<div class="\1">', PAGE_HTML
    )
    class_based_html = re.sub(
        "</(header|nav|main|article|aside|footer)>", "</div>", class_based_html
    )
    assert (
        main_texts(pa.array([PAGE_HTML, class_based_html]), labeller).to_pylist()
        == ["\n".join(ARTICLE_BLOCKS)] * 2
    )


def test_extracts_held_out_pages_with_and_without_semantic_markup(labeller, htmls):
    expected = [extract_article_text(html) for html in htmls[100:]]
    assert main_texts(pa.array(htmls[100:]), labeller).to_pylist() == expected
    plain_div_pages = [
        re.sub('<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", h)
        for h in htmls[100:]
    ]
    assert (
        np.mean(
            np.equal(
                main_texts(pa.array(plain_div_pages), labeller).to_pylist(), expected
            )
        )
        > 0.9
    )


def test_labeller_is_accurate_on_held_out_layouts(labeller):
    rng = Random(99)
    words = make_text(3000, 0).split()
    pages, labels = zip(*(generate_random_page(words, rng) for _ in range(200)))
    scores = labeller.scores(
        extract_block_features(pages), np.array(list(map(len, labels)))
    )
    assert np.mean((scores > 0) == np.concatenate(labels)) > 0.98


def test_extracts_text_from_edge_case_pages(spark, labeller):
    paragraphs = [f"{make_text(12, seed)}." for seed in range(4000)]
    expected = {
        None: "",
        "": "",
        "<nav><a href='/'>Home</a></nav>": "",
        f"{ARTICLE_BLOCKS[1]} 😀": f"{ARTICLE_BLOCKS[1]} 😀",
        "<div>" * 20_000 + f"<article><p>{ARTICLE_BLOCKS[1]}": ARTICLE_BLOCKS[1],
        "<article><p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
    }
    input_rows = [(None, None, html) for html in expected] * 2
    pages_df = spark.createDataFrame(input_rows, "page_id long, text int, html string")
    rows = extract_main_text(with_conflicting_columns(pages_df), labeller).collect()
    assert len(rows) == len(input_rows)
    assert all(
        (row.text, row.n_chars) == (expected[row.html], len(row.text)) for row in rows
    )


def test_sample_page_texts_match_reference(spark, medium_dir, htmls):
    rows = page_texts(spark, medium_dir).orderBy("page_id").collect()
    assert [row.text for row in rows] == [extract_article_text(html) for html in htmls]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []
