"""Main text extraction from web pages using tag path ratios.

An article's paragraphs share a tag path from the root and are long and punctuated, whereas the paths
of menus and notices have little text or punctuation. Following Wu et al., "Web News Extraction via Path
Ratios" (2013), each page is processed in four steps:

1. Aggregate: compute each path's non-link text length and punctuation count, as totals and per-block means.
2. Smooth: average each feature with those of nearby blocks, weighted by distance in the page and the DOM tree.
3. Fuse: take the geometric mean of the four features, each normalised by its maximum on the page.
4. Threshold: classify paths that reach a given fraction of the top score as content.

The content paths determine the article element. Its headings, lists and one-word paragraphs are
also kept, since the ratios can't classify such short blocks. Blocks detected as boilerplate or
comments are treated as having no text.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.filters.furniture import find_article_region, non_boilerplate_mask
from tickwright.llm.filters.markup import HEADINGS, Block, Element, parse_page
from tickwright.llm.text.blocks import apply_block_udf, utf8, with_fields

# Layout containers. Unlike with paragraphs, a different class or id on these implies a different kind of content.
LAYOUT_TAGS = frozenset("article center div main section td".split())

# Smoothing weights for blocks at distances 1 and 2: a Gaussian kernel with a standard deviation of one block.
_NEIGHBOUR_WEIGHTS = np.exp(-np.arange(1, 3) ** 2 / 2)
_MAX_LINK_DENSITY = 0.7

_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？،؟।]")
_DIGITS = re.compile(r"\d+")


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace each page's `html` with the extracted article `text` and its length in code points, `n_chars`.

    Blocks are joined in document order, separated by a blank line. `threshold` is the fraction of the top
    score a path needs to count as content. Other columns are preserved; `text` and `n_chars` are overwritten.

    Null or empty HTML and boilerplate-only pages produce an empty text. Long and malformed pages are
    parsed in full. Rows are processed independently, so null ids and duplicate rows don't matter. Ties
    between paths go to the first in document order.
    """
    article = apply_block_udf(
        partial(_extract_articles, threshold), "text string", utf8("html")
    )
    return (
        with_fields(pages, article)
        .drop("html")
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def extract_article(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    keep_mask = non_boilerplate_mask(elements, blocks)
    region = find_article_region(elements, blocks, keep_mask)
    indices = np.arange(len(blocks))
    is_candidate = keep_mask & (region.first <= indices) & (indices < region.end)
    path_ids = _tag_paths(elements, blocks)
    scores = score_tag_paths(blocks, path_ids, is_candidate)[path_ids] * is_candidate
    if not scores.any():
        return ""

    is_content = scores >= threshold * scores.max()
    is_singleton = np.bincount(path_ids)[path_ids] == 1
    on_best_path = is_candidate & (
        path_ids == path_ids[_find_best_block(blocks, scores, is_content, is_singleton)]
    )
    article = _find_article_element(
        blocks, np.flatnonzero(on_best_path), is_content, is_singleton
    )
    article_indices = [
        index for index in range(article.first, article.end) if is_candidate[index]
    ]
    article_blocks = [
        blocks[index]
        for index in article_indices
        if not _is_link_list(blocks[index], on_best_path[index])
    ]
    if not any(block.element.box.tag == "h1" for block in article_blocks):
        article_blocks = [
            blocks[i]
            for i in range(article.first)
            if keep_mask[i] and blocks[i].is_headline
        ][-1:] + article_blocks
    return "\n\n".join(block.text for block in article_blocks)


def score_tag_paths(
    blocks: list[Block], path_ids: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Compute the fused score of each tag path, from 0 to 1, given each block's path id."""
    if not blocks:
        return np.zeros(0)
    lengths = np.array([len(block.text) for block in blocks])
    prose_ratio = is_candidate * np.maximum(
        1 - np.array([block.link_chars for block in blocks]) / lengths, 0
    )
    # Count the end of a block as a punctuation mark so that unpunctuated text doesn't score zero.
    punctuation_counts = np.array(
        [len(_PUNCTUATION.findall(block.text)) + 1 for block in blocks]
    )
    block_counts = np.bincount(path_ids)
    totals = np.stack(
        [
            np.bincount(path_ids, lengths * prose_ratio),
            np.bincount(path_ids, punctuation_counts * prose_ratio),
        ]
    )
    features = np.vstack([totals, totals / block_counts])[:, path_ids]

    weighted_sums = features.copy()
    weights = np.ones(len(blocks))
    parents = np.array([id(_container(block)) for block in blocks])
    depths = np.array([block.element.box.depth for block in blocks])
    for offset, weight in enumerate(_NEIGHBOUR_WEIGHTS, 1):
        tree_distance = np.abs(depths[offset:] - depths[:-offset]) + 2 * (
            parents[offset:] != parents[:-offset]
        )
        pair_weights = (
            weight
            * (is_candidate[offset:] & is_candidate[:-offset])
            / 4.0 ** tree_distance.clip(max=16)
        )
        for target, source in (
            (np.s_[offset:], np.s_[:-offset]),
            (np.s_[:-offset], np.s_[offset:]),
        ):
            weighted_sums[:, target] += pair_weights * features[:, source]
            weights[target] += pair_weights
    smoothed = np.stack(
        [
            np.bincount(path_ids, feature) / block_counts
            for feature in weighted_sums / weights
        ]
    )

    normalised = smoothed / np.maximum(
        smoothed.max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return (totals[0] > 0) * normalised.prod(axis=0) ** (1 / len(normalised))


def _extract_articles(threshold: float, pages: pa.Array) -> dict[str, list[str]]:
    return {
        "text": [
            extract_article(html.decode(errors="replace"), threshold)
            for html in pages.to_pylist()
        ]
    }


def _tag_paths(elements: list[Element], blocks: list[Block]) -> np.ndarray:
    """Assign an integer id to each block's tag path from the root.

    Each segment is a tag with its class and id. The last segment is the tag alone unless it is in `LAYOUT_TAGS`.
    """
    path_ids, element_paths = {}, {None: -1}
    for element in elements:
        class_and_id = _DIGITS.sub(
            "",
            f"{element.attributes.get('class', '')}#{element.attributes.get('id', '')}",
        )
        element_paths[element] = path_ids.setdefault(
            (element_paths[element.parent], element.tag, class_and_id), len(path_ids)
        )
    leaf_ids = {}
    boxes = (block.element.box for block in blocks)
    leaf_keys = (
        (
            element_paths[box]
            if box.tag in LAYOUT_TAGS
            else (element_paths[box.parent], box.tag)
        )
        for box in boxes
    )
    return np.array(
        [leaf_ids.setdefault(key, len(leaf_ids)) for key in leaf_keys], np.int64
    )


def _container(block: Block) -> Element:
    """Return the element that contains a block and its sibling paragraphs."""
    box = block.element.box
    return box if box.tag in LAYOUT_TAGS else box.parent or box


def _find_best_block(
    blocks: list[Block],
    scores: np.ndarray,
    is_content: np.ndarray,
    is_singleton: np.ndarray,
) -> int:
    """Return the top-scoring block's index, preferring a multi-block content path beside a headline over a singleton path."""
    headline_containers = {_container(block) for block in blocks if block.is_headline}
    alternative_scores = scores * (
        is_content
        & ~is_singleton
        & np.array([_container(block) in headline_containers for block in blocks])
    )
    return (
        alternative_scores
        if is_singleton[scores.argmax()] and alternative_scores.any()
        else scores
    ).argmax()


def _find_article_element(
    blocks: list[Block],
    best_indices: np.ndarray,
    is_content: np.ndarray,
    is_singleton: np.ndarray,
) -> Element:
    """Find the element containing the best path's blocks, expanded to an enclosing `<article>` or over adjacent content."""
    box = blocks[best_indices[0]].element.box
    headline_index = next(
        (i for i in range(best_indices[-1], -1, -1) if blocks[i].is_headline), -1
    )
    is_headline_sibling = (
        headline_index >= 0
        and box.depth > 1
        and blocks[headline_index].element.box.parent is box.parent
    )
    article = (
        box.parent
        if is_headline_sibling and box.tag == "div"
        else _container(blocks[best_indices[0]])
    )
    while article.end <= best_indices[-1]:
        article = article.parent

    enclosing_article = article
    while enclosing_article and enclosing_article.tag != "article":
        enclosing_article = enclosing_article.parent
    if enclosing_article:
        return enclosing_article

    # Content nested deeper than the article body, such as a reply thread, is not part of the article.
    # Neither is a singleton block next to an element that already has both a headline and a body.
    is_mergeable = is_content & (
        np.array([block.element.box.depth for block in blocks]) <= box.depth
    )
    parent = article.parent
    while parent:
        adjacent = [
            i
            for i in (article.first - 1, article.end)
            if parent.first <= i < parent.end
        ]
        if adjacent and not any(
            is_mergeable[i]
            and not (is_singleton[i] and article.first <= headline_index)
            for i in adjacent
        ):
            break
        article, parent = parent, parent.parent
    return article


def _is_link_list(block: Block, on_best_path: bool) -> bool:
    tag = block.element.box.tag
    is_link_dense = block.link_chars > _MAX_LINK_DENSITY * len(block.text)
    return (
        is_link_dense
        and tag not in HEADINGS
        and (tag in LAYOUT_TAGS or not on_best_path)
    )
