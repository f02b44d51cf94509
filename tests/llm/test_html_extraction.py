"""Tests for HTML main-text extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialmart.llm import queries
from dialmart.llm.crf import ChainModel
from dialmart.llm.dom import extract_leaf_blocks
from dialmart.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    main_text,
)
from dialmart.llm.page_layouts import generate_synthetic_pages
from dialmart.sources.tables import read_table
from tests.llm.corpus import fetch_sql_rows, with_conflicting_columns
from tests.support import create_df, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town stood in a foot of water."
SECOND_PARAGRAPH = (
    "Engineers had warned of it for years, but the money for a new dyke never came."
)
OTHER_PARAGRAPH = "I have lived here for forty years and I have never seen anything like it in my life."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Warnings</h2><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nWarnings\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)

LAYOUTS = {
    "landmarks": f"<header><h1>Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}"
    f"</article><aside><article><p>{OTHER_PARAGRAPH}</p></article></aside></main><footer>{OTHER_PARAGRAPH}</footer>",
    "furniture inside the article": f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div "
    f"class='inline-ad'><p>{OTHER_PARAGRAPH}</p></div><h2>Warnings</h2><form><p>{OTHER_PARAGRAPH}<button>Go</button>"
    f"</form><p>{SECOND_PARAGRAPH}<section id=comments><article><p>{OTHER_PARAGRAPH * 9}</article></section></article>",
    "classes": f"<div id=cookieNotice><p>{OTHER_PARAGRAPH}</div><div class=menu>{NAV_LINKS_HTML}</div><div class="
    f"'post has-sidebar'>{ARTICLE_HTML}</div><div class=comment-list><p>{OTHER_PARAGRAPH * 9}</div>",
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}<p>&copy; Gazette</p></div>",
    "a table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Contact</a> &copy; Us</table>",
    "a form round all": f"<form><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article></form>",
    "a wrapper named like furniture": f"<div class=sidebar-layout><article>{ARTICLE_HTML}</article></div>"
    f"<footer>{OTHER_PARAGRAPH}</footer>",
    "articles that are only teasers": f"<div>{ARTICLE_HTML}</div><div><article><h3><a href=/>Drought</a>"
    "</h3></article></div>",
    "line breaks for paragraphs": f"{NAV_LINKS_HTML}<div><h1>Flood</h1>{FIRST_PARAGRAPH}<br> <br><b>Warnings</b><br>"
    f"<br>{SECOND_PARAGRAPH}</div>",
    "prose outside the article": f"<div><p>{OTHER_PARAGRAPH * 5}</p></div><article>{ARTICLE_HTML}</article>",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(label_by_markup(read_table(spark, sample_dir, "pages")))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<P>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x41;&nbsp;1 < 2", ["<b> &amp; éA 1 < 2"]),
        (
            "<title>t</title><script>'</p>'</script>a<!-- <p> -->b<style>p{}</style>",
            ["ab"],
        ),
        ("<div title='>'>a<div>b</div>c</span></div>d", ["a", "b", "c", "d"]),
        (
            "<p hidden>a<p>b<svg><text>c</text></svg><i style='display: none'>d</i>",
            ["b"],
        ),
        ("a<script>never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_extracts_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = Random(1)
    for length in [*range(7)] * 10:
        scores = [rng.gauss() for _ in range(length)]
        transitions = [[rng.gauss(), rng.gauss()] for _ in range(2)]
        totals = {
            labels: sum(
                transitions[a][b] + s * b
                for a, b, s in zip((0, *labels), labels, scores)
            )
            for labels in product((False, True), repeat=length)
        }
        crf = ChainModel(
            {str(step): score for step, score in enumerate(scores)}, transitions
        )
        assert crf.decode([[name] for name in crf.weights]) == list(
            max(totals, key=totals.get)
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    assert main_text(LAYOUTS[layout], model) == ARTICLE_TEXT


def test_accuracy_on_held_out_synthetic_pages(model):
    correct = [
        main_text(page, model) == text
        for page, text in generate_synthetic_pages(300, seed=1)
    ]
    assert sum(correct) / len(correct) > 0.9


def test_learns_custom_layout_from_manual_labels(spark):
    render_page = "<div><p>{1}</p></div><table><tr><td><pre>{0}</pre></table>".format
    rows = [
        (render_page(f"line {n}", OTHER_PARAGRAPH), f"line {n}") for n in range(200)
    ]
    rows += [(None, "a"), ("a", None)]
    custom_model = fit_extractor(
        create_df(spark, rows, "html string, main_text string")
    )
    assert (
        main_text(render_page("line new", FIRST_PARAGRAPH), custom_model) == "line new"
    )


def test_handles_arbitrary_markup(model):
    tokens = "< > </ <p> </p> <li> <td <a href=' <article> </div> <!-- <svg/> <script> & x class=ad"

    @settings(deadline=None)
    @given(st.lists(st.sampled_from([*tokens.split(), " "])).map("".join))
    def check_extraction(page):
        assert "  " not in main_text(page, model)

    check_extraction()


def test_handles_edge_case_rows(spark):
    long_html = (
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}" * 20_000
        + "<div>" * 50_000
        + "end"
        + "<a " * 50_000
    )
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, None, f"<nav>{NAV_LINKS_HTML}</nav>")] * 2,
    ]
    rows += [(3, "u", long_html)]
    pages_df = with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    assert collect_rows(
        extract_main_text(pages_df, fit_extractor(label_by_markup(pages_df)))
    ) == [
        *((page_id, url, "") for page_id, url, _ in rows[:-1]),
        (3, "u", f"{FIRST_PARAGRAPH}\n" * 20_000 + "end"),
    ]
    empty_df = pages_df.limit(0)
    assert extract_main_text(
        empty_df, fit_extractor(label_by_markup(empty_df))
    ).isEmpty()


def test_query_returns_article_text_for_each_page(spark, sample_dir):
    expected = []
    for page_id, url, page in fetch_sql_rows("FROM pages", sample_dir):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in fragments if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(queries.html_extraction(spark, sample_dir)) == expected
