"""Main text extraction from web pages using a minimum cut over their text blocks.

A classifier assigns each block the log odds of being content, which become its source or sink capacity.
Blocks that are adjacent or share a parent are connected by edges, with higher weights for blocks closer in the DOM.
The minimum cut therefore keeps a short line inside an article and drops an isolated sentence among menus.

The classifier sums the log odds of a block's position in the page and of its shape: length, link density and last
character. Shape log odds are learned from the pages themselves, using blocks that can be labelled from their markup.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import apply_text_udf
from roadtally.llm.corpus import sample_by_hash
from roadtally.llm.factorization_machine import sigmoid
from roadtally.llm.html_blocks import Block, Element, extract_blocks
from roadtally.llm.min_cut import find_source_partition

SAMPLE_PAGES = 2000

# Bucket boundaries for each shape feature, and the prior log odds of each bucket.
LENGTH_BREAKS = (20, 60, 150, 400)
LENGTH_ODDS = (-1.25, -0.75, 0.0, 1.5, 2.5)
LINK_BREAKS = (0.1, 0.4, 0.7)
LINK_ODDS = (0.0, -0.5, -2.0, -3.0)
SENTENCE_ENDS = tuple('.!?…。"”')
SENTENCE_ODDS = (0.0, 0.5)
PRIOR_SHAPE_ODDS = tuple(map(sum, product(LENGTH_ODDS, LINK_ODDS, SENTENCE_ODDS)))

# The prior's weight is a fraction of the labelled blocks. Shape log odds are clipped so they never outweigh the markup.
PRIOR_WEIGHT = 0.05
MAX_SHAPE_ODDS = 3.0

# Log odds by block position: in an element marked as boilerplate, inside the main container, outside it, and
# on a page with no distinct main container.
BOILERPLATE = -10.0
INSIDE = 3.5
OUTSIDE = -5.0
UNDIVIDED = 0.25

# Containers are scored by non-link text length. A content marker and the headline each multiply the score by this.
MAIN_PART_FACTOR = 4

# Log odds adjustments for a block in a prose element, and for a block made up entirely of links.
PROSE_ODDS = dict.fromkeys("blockquote h1 h2 h3 h4 h5 h6 p pre".split(), 0.6)
LINK_LIST_ODDS = -1.5

# Smoothness weights in log odds: between adjacent blocks, plus extra for a shared parent or grandparent.
NEIGHBOURS, SIBLINGS, COUSINS = 0.25, 1.25, 0.5

CAPACITY_PER_ODDS = 100


def _shape_bucket(block: Block) -> int:
    length_bin = bisect_right(LENGTH_BREAKS, len(block.text))
    link_bin = bisect_right(LINK_BREAKS, block.link_share)
    return (length_bin * len(LINK_ODDS) + link_bin) * len(
        SENTENCE_ODDS
    ) + block.text.endswith(SENTENCE_ENDS)


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_content_wrapper(blocks: Sequence[Block]) -> Element | None:
    """Return the form or misleadingly named div that wraps the headline and most of the non-link text, if any."""
    text_lengths, with_h1 = Counter(), set()
    for block in blocks:
        text_lengths[block.element.aside] += _non_link_length(block)
        if block.element.tag == "h1":
            with_h1.add(block.element.aside)
    largest = max(text_lengths, key=text_lengths.get, default=None)
    if (
        largest
        and largest.tag in ("form", "div")
        and largest in with_h1
        and None not in with_h1
    ):
        return largest if text_lengths[largest] > 4 * text_lengths[None] else None
    return None


def _find_main_container(blocks: Mapping[int, Block]) -> Element | None:
    """Given blocks by index, return the element directly containing the most non-link text, or its enclosing article."""
    h1_parents = {
        i: block.element.holder
        for i, block in blocks.items()
        if block.element.tag == "h1"
    }
    lengths, with_h1 = Counter(), set()
    for i, block in blocks.items():
        element = block.element
        container = element.holder if element.tag in PROSE_ODDS else element
        for candidate, weight in (container, 1.0), (
            container.holder or container,
            0.75 if container is element else 0.4,
        ):
            lengths[candidate] += weight * _non_link_length(block)
            starts_here = (
                candidate.blocks.start >= i - 1 or candidate is h1_parents.get(i - 1)
            )
            if i - 1 in h1_parents and starts_here:
                with_h1.add(candidate)
    scores = {
        node: length * MAIN_PART_FACTOR ** (node.in_content + (node in with_h1))
        for node, length in lengths.items()
    }
    best = ancestor = max(filter(scores.get, scores), key=scores.get, default=None)
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.holder
    return ancestor or best


def _position_log_odds(blocks: Sequence[Block]) -> list[float]:
    """Score blocks by position. The main container's matching siblings and preceding headline count as inside it."""
    wrapper = _find_content_wrapper(blocks)
    candidates = {
        i: block
        for i, block in enumerate(blocks)
        if block.element.aside in (None, wrapper)
    }
    main = _find_main_container(candidates)

    def is_continuation(node: Element | None) -> bool:
        matches_main = node and (node.holder, node.tag, node.classes) == (
            main.holder,
            main.tag,
            main.classes,
        )
        return bool(matches_main and (main.classes or main.tag == "section"))

    def score_position(i: int, element: Element) -> float:
        if main is None or main.tag in ("", "html", "body"):
            return UNDIVIDED
        is_headline = element.tag == "h1" and 0 < main.blocks.start - i <= 3
        is_inside = (
            i in main.blocks
            or is_headline
            or is_continuation(element)
            or is_continuation(element.holder)
        )
        return INSIDE if is_inside else OUTSIDE

    return [
        score_position(i, block.element) if i in candidates else BOILERPLATE
        for i, block in enumerate(blocks)
    ]


def _build_smoothness_edges(
    blocks: Sequence[Block],
) -> Iterator[tuple[int, int, float]]:
    """Yield edges linking each block to the previous one, and to the last ones with the same parent and grandparent."""
    last_child, last_grandchild = {}, {}
    for i, (_, _, element) in enumerate(blocks):
        parent = element.holder or element
        if i:
            yield i - 1, i, NEIGHBOURS
        for last_seen, ancestor, weight in (
            (last_child, parent, SIBLINGS),
            (last_grandchild, parent.holder, COUSINS),
        ):
            key = ancestor, element.aside
            if key in last_seen:
                yield last_seen[key], i, weight
            last_seen[key] = i


def extract_page_text(html: str, shape_odds: Sequence[float] = PRIOR_SHAPE_ODDS) -> str:
    """Return the text of a page's content blocks, joined by spaces."""
    blocks = extract_blocks(html)
    log_odds = [
        pos_odds
        + PROSE_ODDS.get(block.element.tag, 0.0)
        + LINK_LIST_ODDS * block.link_share
        + shape_odds[_shape_bucket(block)]
        for block, pos_odds in zip(blocks, _position_log_odds(blocks))
    ]
    edges = (
        (u, v, round(CAPACITY_PER_ODDS * weight))
        for u, v, weight in _build_smoothness_edges(blocks)
    )
    is_content = find_source_partition(
        [round(CAPACITY_PER_ODDS * value) for value in log_odds], edges
    )
    return " ".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _decode_pages(htmls: pa.Array) -> Iterator[str]:
    return (html.decode(errors="replace") for html in htmls.to_pylist())


def _encode_labelled_shapes(htmls: pa.Array) -> pa.Array:
    """Encode each page's markup-labelled blocks as ``2 * shape_bucket + is_content``."""

    def encode_blocks(blocks: list[Block]) -> list[int]:
        return [
            2 * _shape_bucket(block) + (pos_odds == INSIDE)
            for block, pos_odds in zip(blocks, _position_log_odds(blocks))
            if pos_odds == BOILERPLATE
            or pos_odds == INSIDE
            and block.element.in_content
        ]

    return pa.array(
        [encode_blocks(extract_blocks(html)) for html in _decode_pages(htmls)],
        pa.list_(pa.int32()),
    )


def fit_shape_odds(pages: DataFrame, sample_size: int = SAMPLE_PAGES) -> list[float]:
    """Estimate the content log odds of each shape bucket from the ``html`` of about ``sample_size`` pages.

    Both classes are weighted equally. Falls back to the prior unless the markup provides examples of both.
    """
    sample = sample_by_hash(pages.select("html"), "html", sample_size)
    cells = sample.select(
        F.explode_outer(
            apply_text_udf("html", _encode_labelled_shapes, pa.list_(pa.int32()))
        ).alias("cell")
    )
    counts = np.zeros((len(PRIOR_SHAPE_ODDS), 2))
    for cell, count in cells.groupBy("cell").count().dropna().collect():
        counts.flat[cell] = count
    totals = counts.sum(axis=0)
    prior = sigmoid(np.array(PRIOR_SHAPE_ODDS))
    boilerplate_freq, content_freq = (counts / totals if totals.all() else 0 * counts).T
    log_odds = np.log(
        (content_freq + PRIOR_WEIGHT * prior)
        / (boilerplate_freq + PRIOR_WEIGHT * (1 - prior))
    )
    return np.clip(log_odds, -MAX_SHAPE_ODDS, MAX_SHAPE_ODDS).tolist()


def extract_main_text(
    pages: DataFrame, shape_odds: Sequence[float] = PRIOR_SHAPE_ODDS
) -> DataFrame:
    """Add or replace ``text`` with the article and headline extracted from each row's full ``html``, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, and all whitespace, including between blocks, is collapsed to single spaces.

    Null, empty and content-free pages produce an empty string. A block whose cut costs tie is treated as
    boilerplate. Malformed HTML is parsed on a best-effort basis. Duplicate rows get the same text.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, shape_odds) for html in _decode_pages(htmls)],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf("html", extract_batch, pa.string()))
