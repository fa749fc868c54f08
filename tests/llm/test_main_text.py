"""Tests for the minimum cut solver and main text extraction on synthetic web pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtally.llm.corpus import read_table
from roadtally.llm.html_blocks import extract_blocks
from roadtally.llm.main_text import (
    PRIOR_SHAPE_ODDS,
    extract_main_text,
    fit_shape_odds,
    extract_page_text,
)
from roadtally.llm.min_cut import find_source_partition
from roadtally.llm.queries import page_texts
from tests.compare import make_dataframe, collect_sorted_tuples
from tests.llm.texts import generate_prose, read_stored_rows

FIRST, SECOND, OTHER = (f"{generate_prose(seed, 60)}." for seed in range(3))
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_prose(5, 6).split()
)
BODY = f"<h1>Title</h1><p>{FIRST}<p>Yes<p>{SECOND}<p>The end."
ARTICLE = f"Title {FIRST} Yes {SECOND} The end."

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}</article>
        <section id="comments"><article><p>{OTHER * 20}</article></section></main><aside><p>{OTHER}</aside>
        <div>{OTHER}</div><footer>{OTHER}</footer>""",
    "named": f"""<div class="cookie-banner">{OTHER}</div><div class="page has-sidebar"><div class="postBody">{BODY}
        </div><div id="sidebar"><div class="content">{OTHER}</div></div></div>""",
    "unmarked": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><ul>{LINKS}</ul><p>© 2020 Somebody</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td><a href=/>Home</a> | <a href=/a>About us</a></table>",
    "interrupted": f"""<article><header><h1>Title</h1><span>Share this</span></header><p>{FIRST}</p>
        <div class="ad">{OTHER}</div><p>Yes</p><form><label>Mail</label><button>Go</button></form>
        <p hidden>{OTHER}<p>{SECOND}<script>document.write("<p>no</p>")</script><p>The end.</article>""",
    "meaningless names": f"""<div class="a"><div class="b"><p>{OTHER}</div><div class="c">{BODY}</div><div class="d">
        {f'<div class="e"><b>Ann</b><p>{OTHER}</p><a href="#r">Answer</a></div>' * 5}</div></div>""",
    "in parts": f"""<div><h1>Title</h1><div class="t"><p>{FIRST}<p>Yes</div><div class="u">Buy two, pay for one.</div>
        <div class="t"><p>{SECOND}<p>The end.</div></div><div><p>{OTHER}</div>""",
    "line breaks": f"<table><tr><td>{OTHER}<td><h1>Title</h1>{FIRST}<br>Yes<br>{SECOND}<br>The end.</table>",
    "teasers": f"<main><article>{BODY}<ul>{LINKS}</ul></article><div><article><p>{OTHER}</article></div></main>",
    "wrapped": f'<body class="nav-open"><form id="page"><nav>{LINKS}</nav><div>{BODY}</div></form>',
}


@pytest.fixture(scope="module")
def fitted_odds(spark, sample_dir):
    return fit_shape_odds(read_table(spark, sample_dir, "pages"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(preferences, edges):
    def cost(labels):
        unary_cost = sum(
            abs(value)
            for value, label in zip(preferences, labels)
            if label != (value > 0)
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    assert tuple(find_source_partition(preferences, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout_with_prior_and_fitted_odds(
    layout, fitted_odds
):
    assert (
        extract_page_text(LAYOUTS[layout])
        == extract_page_text(LAYOUTS[layout], fitted_odds)
        == ARTICLE
    )


def test_short_block_is_classified_by_adjacent_blocks():
    assert (
        extract_page_text(f"<div><p>{FIRST}<p>Contact<p>{SECOND}</div>")
        == f"{FIRST} Contact {SECOND}"
    )
    assert (
        extract_page_text(f"<ul>{LINKS}<li>Contact{LINKS}</ul><div><p>{FIRST}</div>")
        == FIRST
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#xE9;&eacute; &amp;lt; &nope;",
            ["a&b <p> ééé &lt; &nope;"],
        ),
        ("<P>un<B>bro</b>ken<br>line \n\t&nbsp; end </P>", ["unbroken line end"]),
        (
            "<p title=\"a > b\" class='x'>1 < 2<!-- <p>no --> ok<img alt=it's>",
            ["1 < 2 ok"],
        ),
        (
            "<title>no</title><STYLE>p{}</style ><script>'</p>'</script>yes<script>never closed",
            ["yes"],
        ),
        ("<p><b>one<p>two</b></i></div>three", ["one", "two three"]),
        (
            "<p>see <svg><path/><text>no</text></svg>this <select><option>no</select>too",
            ["see this too"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
)
def test_extract_blocks_returns_visible_text(page, texts):
    assert [block.text for block in extract_blocks(page)] == texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <svg> </svg> <li> <tr> <div> </div> <h1> <header> <!-- x".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(
        f"<article>{'<p>Short one.' * 30_000}</article>"
    ) == " ".join(["Short one."] * 30_000)
    assert (
        extract_page_text(
            f"{'<div><b>' * 30_000}{FIRST}{'</i>' * 30_000}{'<a ' * 30_000}"
        )
        == FIRST
    )


def test_extraction_handles_edge_cases_column_collisions_and_empty_input(spark):
    pages = make_dataframe(
        spark, html=[None, "", "<nav>x</nav>", BODY, BODY]
    ).withColumn("text", F.lit(1))
    assert (
        collect_sorted_tuples(
            extract_main_text(pages, fit_shape_odds(pages)).select("text")
        )
        == [("",)] * 3 + [(ARTICLE,)] * 2
    )
    assert (
        extract_main_text(pages.limit(0), fit_shape_odds(pages.limit(0))).collect()
        == []
    )


def test_fitting_shifts_odds_towards_markup_derived_labels(spark):
    odds = fit_shape_odds(
        make_dataframe(
            spark, html=[f"<article>Short</article><footer>{OTHER}</footer>"]
        )
    )
    assert PRIOR_SHAPE_ODDS[0] < 0 < odds[0]


def test_query_returns_article_text_for_every_page(spark, sample_dir):
    expected = []
    for page in read_stored_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, sample_dir)) == sorted(expected)
