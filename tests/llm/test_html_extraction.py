"""Tests for HTML text extraction. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from cohortml.llm import dom
from cohortml.llm.html_extraction import extract_text, fit_extractor
from cohortml.llm.tree_model import Forest
from cohortml.runtime import create_local_dataframe
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support.compare import assert_same_rows


def labelled_page(seed):
    """Generate the HTML and expected text of a page, usually an article surrounded by boilerplate.

    Sections are marked up with either semantic tags or random class names.
    """
    rng = random.Random(seed)

    def make_text(max_words):
        return random_text(rng.random(), rng.randint(2, max_words))

    def make_section(tag, inner_html):
        if seed % 2:
            return f"<{tag}>{inner_html}</{tag.split()[0]}>"
        return f'<div class="{"".join(rng.choices("qxzkj", k=6))}">{inner_html}</div>'

    def make_links():
        return "".join(
            f'<li><a href="/">{make_text(3)}</a>' for _ in range(rng.randint(2, 6))
        )

    if seed % 25 == 0:
        return make_section("div", make_section("nav", make_links())), ""
    headline, *paragraphs = content_blocks = [
        make_text(8),
        *[make_text(80) for _ in range(rng.randint(1, 8))],
    ]
    advert = make_section('div class="ad"', make_text(20))
    body = [
        f"<p>{paragraph}</p>{advert * (rng.random() < 0.15)}"
        for paragraph in paragraphs
    ]
    comment_indices = range(rng.randint(0, 4))
    comments = "".join(
        f"<div><b>{make_text(2)}</b><p>{make_text(60)}</div>" for _ in comment_indices
    )
    columns = [
        make_section("article", f"<h1>{headline}</h1>{''.join(body)}"),
        make_section("aside", make_links()),
    ]
    rng.shuffle(columns)
    sections = [
        make_section("nav", make_links()),
        *columns,
        make_section('div id="comments"', comments),
    ]
    return (
        f"<title>{headline}</title>{''.join(sections)}{make_section('footer', make_text(12))}",
        "\n".join(content_blocks),
    )


def make_labelled_pages(spark, rows):
    return create_local_dataframe(spark, rows, "html string, text string")


def blocks(source):
    return [node.text for node in dom.parse(source).nodes if node.text]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_page, range(200)), (None, "a"), ("a", None)]
    return fit_extractor(make_labelled_pages(spark, rows))


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<p>a <b>b<i>c</i></b>\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;&copy", ["<p> &amp; é🙂 ©"]),
        (
            '<script>var t="</p><p>x";</SCRIPT >a<style>p{}</style><!-- <p>b -->c',
            ["ac"],
        ),
        ("<p title='a > b' x=\"<p>\">1 < 2 <3</p>", ["1 < 2 <3"]),
        ("<svg/>a<svg><text>b</text></svg></div></p>c<!-- open", ["a", "c"]),
        ('a<p class="open>b<script>c', ["a", "b"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=[
        "blocks",
        "references",
        "unshown",
        "brackets",
        "stray ends",
        "unclosed",
        "huge reference",
    ],
)
def test_parses_text_blocks_from_malformed_html(source, expected):
    assert blocks(source) == expected


def test_start_tags_implicitly_close_paragraphs_list_items_and_cells():
    nodes = dom.parse("<ul><li><p>a<li>b</ul><table><tr><td>c<td>d<tr><td>e").nodes
    parents = [
        nodes[node.parent].tag for node in nodes if node.tag in ("li", "tr", "td")
    ]
    assert parents == ["ul", "ul", "table", "tr", "tr", "table", "tr"]


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([-1, 0, 0, 2, 2, 4, -1, 6])
    forest = Forest(parents, np.array([0, 1, 1, 2, 2, 3, 0, 1]))
    log_potentials = np.random.default_rng(0).normal(0, 2, (8, 2, 2))
    expected = np.zeros((8, 2, 2))
    for states in product((0, 1), repeat=8):
        pairs = np.arange(8), np.append(states, 1)[parents], np.array(states)
        expected[pairs] += np.exp(log_potentials[pairs].sum())
    assert forest.pair_marginals(log_potentials) == pytest.approx(
        expected / expected[0].sum()
    )


def test_exact_match_rate_on_held_out_pages(spark, model):
    held_out = make_labelled_pages(spark, map(labelled_page, range(1000, 1200))).toDF(
        "html", "wanted"
    )
    assert extract_text(held_out, model).filter("text = wanted").count() >= 194


def test_handles_edge_case_pages(spark, model):
    paragraphs = [random_text(seed, 40) for seed in range(6_000)]
    long_article = "<article><h1>Long</h1>" + "".join(
        f"<p>{paragraph}" for paragraph in paragraphs
    )
    deeply_nested = "<div>" * 3_000 + '<nav><a href="/">Home</a></nav>'
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, "<script>a</script>", ""),
        (4, deeply_nested, ""),
    ]
    rows += [
        (None, long_article, "\n".join(["Long", *paragraphs])),
        *[(5, *labelled_page(1))] * 2,
    ]
    pages = create_local_dataframe(
        spark, [row[:2] for row in rows], "page_id bigint, html string"
    )
    extracted = extract_text(with_conflicting_columns(pages, "text"), model).select(
        "page_id", "html", "text"
    )
    assert_same_rows(extracted, rows)
    assert not extract_text(pages.limit(0), model).collect()


def test_fit_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(make_labelled_pages(spark, [(None, None)]))
