"""Tests for the minimum cut against brute force, and for main text extraction on synthetic pages."""

from __future__ import annotations

import html
import re
import time
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_as_dict, rows
from tests.llm.texts import read
from wardline.llm.extraction import Weights, extract_main_text, fit_weights, main_text
from wardline.llm.min_cut import min_cut_source_side
from wardline.llm.queries import page_texts

FIRST_PARAGRAPH = "The river rose in the night, and by morning the lower fields were under a foot of brown water."
SECOND_PARAGRAPH = "Nobody was hurt, though the footbridge will have to be rebuilt before the autumn fair."
UNRELATED_PARAGRAPH = "This sentence is just as long and as well formed as the others, but it is not part of the story."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))

CAPACITIES = st.lists(st.integers(0, 9), min_size=7, max_size=7)
EDGES = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
)


@settings(deadline=None, database=None, max_examples=300)
@given(CAPACITIES, CAPACITIES, EDGES)
def test_min_cut_matches_brute_force(from_source, to_sink, edges):
    def cut_cost(subset: tuple[int, ...]) -> int:
        terminal_cost = sum(
            to_sink[node] if node in subset else from_source[node] for node in range(7)
        )
        return terminal_cost + sum(
            capacity for a, b, capacity in edges if (a in subset) != (b in subset)
        )

    expected = min(
        (subset for size in range(8) for subset in combinations(range(7), size)),
        key=cut_cost,
    )
    assert min_cut_source_side(from_source, to_sink, edges) == list(expected)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><main>{ARTICLE_HTML}</main><footer>{UNRELATED_PARAGRAPH}</footer>",
        f"<article>{ARTICLE_HTML}<section id='comments'><article><p>{UNRELATED_PARAGRAPH * 9}</article></section></article>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='inlineAd'>{UNRELATED_PARAGRAPH}</div><p>{SECOND_PARAGRAPH}<form><p>{UNRELATED_PARAGRAPH}</form></article>",
        f"<div class='cookie-notice'>{UNRELATED_PARAGRAPH}</div><div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>© Site</div>",
        f"<form><div class='page has-sidebar'><main>{ARTICLE_HTML}</main><aside>{UNRELATED_PARAGRAPH}</aside></div></form>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Contact</table>",
        f"<title>{UNRELATED_PARAGRAPH}</title><script>'<p>{UNRELATED_PARAGRAPH}'</script><!-- {UNRELATED_PARAGRAPH} --><![if x]>{ARTICLE_HTML}<p hidden>{UNRELATED_PARAGRAPH}",
        f"<div><div class='post-meta'><a href='/me'>By me</a></div></div><div>{ARTICLE_HTML}</div>",
        f"<div><p>{UNRELATED_PARAGRAPH}</p></div><div class='post-body'>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul><button>{UNRELATED_PARAGRAPH}</button>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "story",
    [
        f"<article><div><header><h1>Flood</h1></header>{ARTICLE_HTML}</div></article>",
        f"<div class='post'><div class='post-header'><h1>Flood</h1></div>{ARTICLE_HTML}</div>",
    ],
)
def test_keeps_article_header_and_drops_site_and_comment_headers(story):
    site_header = "<header class='main-header'><h1>Site</h1></header>"
    comments = f"<div id='comments'><article><header><h3>A reader</h3></header><p>{UNRELATED_PARAGRAPH}</article></div>"
    assert (
        main_text(f"<div class='single-post'>{site_header}{story}{comments}</div>")
        == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_closing_br_tag_separates_words():
    assert (
        main_text(f"<main>{FIRST_PARAGRAPH}</br>{SECOND_PARAGRAPH}</main>")
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_ambiguous_blocks_are_classified_by_neighbours():
    page = f"<ul>{LINKS_HTML}<li>{UNRELATED_PARAGRAPH}{LINKS_HTML}</ul><div><p>{FIRST_PARAGRAPH}<p>Later<p>{SECOND_PARAGRAPH}</div>"
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\nLater\n\n{SECOND_PARAGRAPH}"
    assert (
        main_text(page, Weights(adjacency=0, same_parent=0))
        == f"{UNRELATED_PARAGRAPH}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_fits_weights_for_site_with_links_as_main_content(table):
    def make_labelled_page(number: int) -> tuple[str, str]:
        titles = [f"Title {number} {n}" for n in range(number + 2)]
        list_items = "".join(f"<li><a href='/'>{title}</a>" for title in titles)
        return (
            f"<nav><ul>{LINKS_HTML}</ul></nav><ul>{list_items}</ul><div><p>{UNRELATED_PARAGRAPH}</div>",
            "\n\n".join(titles),
        )

    train_df = table(
        "html string, text string",
        [*map(make_labelled_page, range(8)), (None, ""), (ARTICLE_HTML, None)],
    )
    holdout_page, expected = make_labelled_page(9)
    assert (
        main_text(holdout_page)
        != expected
        == main_text(holdout_page, fit_weights(train_df))
    )
    assert fit_weights(train_df.limit(0)) == Weights()


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><header><h1> A &amp;amp;\n B</h1></header><p>f<b>is</b>h&nbsp;&#x1F41F;<br>&lt;p&gt;</i><p> </p>"
    assert main_text(page) == "A &amp; B\n\nfish 🐟 <p>"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <p> </p> <li> <td> <svg> <a </div> <div> & &#x ' = x".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<script>", "</", "<b>x", "&#" + "9" * 5000]
)
def test_long_malformed_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    assert main_text(
        f"<main>{ARTICLE_HTML}</main>" + piece * (200_000 // len(piece))
    ).startswith(FIRST_PARAGRAPH)
    assert time.process_time() - start_time < 5


def test_parser_handles_quoted_brackets_and_empty_comments():
    page = f"<!--><svg/><P title='a > b' CLASS=lead>{FIRST_PARAGRAPH}<SCRIPT>if (a<b) '</p>'</Script ><p>1 < 2 &#00065;. {SECOND_PARAGRAPH}"
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\n1 < 2 A. {SECOND_PARAGRAPH}"


def test_handles_edge_case_pages(table):
    long_page = "<main>" + f"<p>{FIRST_PARAGRAPH}" * 5000
    nested_page = "<div>" * 5000 + ARTICLE_HTML
    pages = table(
        "page_id long, html string",
        [
            (1, None),
            (1, ""),
            (2, long_page),
            (3, nested_page),
            (None, f"<nav>{ARTICLE_HTML}"),
        ],
    )
    texts = extract_main_text(pages.withColumn("text", pages.page_id))
    assert rows(texts, "page_id", "n_chars", "score") == [
        (1, 0, "extra"),
        (1, 0, "extra"),
        (2, 5000 * (len(FIRST_PARAGRAPH) + 2) - 2, "extra"),
        (3, len(FIRST_PARAGRAPH + SECOND_PARAGRAPH) + 2, "extra"),
        (None, 0, "extra"),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        page.page_id: extract_article(page.html)
        for page in read(sample, "pages").itertuples()
    }
    assert collect_as_dict(page_texts(spark, sample), "page_id", "text") == expected
