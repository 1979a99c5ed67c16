"""Boilerplate detection: find the parts of a page that aren't article content, however much prose they contain.

Text statistics can't distinguish a long comment thread from an article, so this module uses structural
signals: a tag, role, class or id, a heading such as "3 comments", consecutive posts with bylines, or
markup that identifies another element as the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from tickwright.llm.filters.markup import HEADINGS, Block, Element

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
# The boilerplate keywords that mark a site header, and the keywords that mark an article.
MASTHEAD_WORDS = frozenset("banner header masthead".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
# Keywords of modifier classes, which describe an element's state rather than its role: `has-sidebar`, `comments-open`.
STATE_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
# Comment section headings in English, German, French and Spanish.
COMMENT_HEADING_PATTERN = re.compile(
    r"[\W\d]*((readers?'? )?comments?|replies|leave a (comment|reply)|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)

_POST_TAGS = frozenset("div li section".split())
_MAX_BYLINE_LENGTH = 80
_SENTENCE_ENDS = tuple(".!?。！？")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _BlockTotals:
    """Prefix sums of a per-block value, for totalling it over an element's blocks."""

    def __init__(self, values: Iterable[int]):
        self._before = np.cumsum([0, *values])
        self.total = self._before[-1]

    def within(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.first]


def non_boilerplate_mask(elements: list[Element], blocks: list[Block]) -> np.ndarray:
    """Return a mask of the blocks outside all boilerplate elements and comment threads."""
    boilerplate = _find_boilerplate_elements(elements, blocks)
    keep_mask = np.array([block.element not in boilerplate for block in blocks], bool)
    keep_mask[list(_find_comment_section_blocks(blocks))] = False
    for post in list(_find_comment_posts(elements, blocks, keep_mask)):
        keep_mask[post.first : post.end] = False
    return keep_mask


def find_article_region(
    elements: list[Element], blocks: list[Block], keep_mask: np.ndarray
) -> Element:
    """Return the marked-up article region: an `<article>` with a headline, else the main element, else the body."""
    prose = _BlockTotals(
        block.prose_chars * keep for block, keep in zip(blocks, keep_mask.tolist())
    )
    headlines = _BlockTotals(
        block.is_headline and keep for block, keep in zip(blocks, keep_mask.tolist())
    )
    articles = [
        element
        for element in elements
        if element.tag == "article" and headlines.within(element)
    ]
    main_elements = [
        element for element in elements if _is_main(element) and prose.within(element)
    ]
    return max(articles or main_elements, key=prose.within, default=elements[0])


def _find_boilerplate_elements(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the elements labelled as boilerplate, and their descendants.

    Labels are ignored on elements that wrap the article and on the article's own header.
    """
    words = {element: _id_and_class_words(element) for element in elements}
    labels = {
        element: element_labels
        for element in elements
        if (element_labels := _boilerplate_labels(element, words[element]))
    }
    wrappers = _find_content_wrappers(elements, blocks, labels)
    in_article = set()
    boilerplate = set()
    for element in elements:
        if (
            element.parent in in_article
            or element.tag in ("article", "main")
            or words[element] & ARTICLE_WORDS
        ):
            in_article.add(element)
        is_article_header = element in in_article and labels.get(element) == {"header"}
        if element.parent in boilerplate or (
            element in labels and element not in wrappers and not is_article_header
        ):
            boilerplate.add(element)
    return boilerplate


def _find_content_wrappers(
    elements: list[Element], blocks: list[Block], labels: dict[Element, set[str]]
) -> set[Element]:
    """Return main elements, their ancestors, and forms or labelled containers wrapping the page or its headline and body."""
    wrappers = set()
    for element in reversed(elements):
        if element in wrappers or _is_main(element):
            wrappers.update((element, element.parent))

    nearest_labelled = {None: None}
    paragraph_lengths = defaultdict(list)
    for element in elements:
        nearest_labelled[element] = (
            element if element in labels else nearest_labelled[element.parent]
        )
    for block in filter(_is_paragraph, blocks):
        paragraph_lengths[nearest_labelled[block.element]].append(block.prose_chars)
    unlabelled_prose = sum(paragraph_lengths[None])

    prose = _BlockTotals(block.prose_chars for block in blocks)
    headlines = _BlockTotals(block.element.box.tag == "h1" for block in blocks)
    for element, element_labels in labels.items():
        if element.tag == "form" or element.tag not in BOILERPLATE_TAGS:
            lengths = paragraph_lengths[element]
            has_article_body = (
                len(lengths) > 1
                and sum(lengths) > unlabelled_prose
                and not element_labels & MASTHEAD_WORDS
            )
            has_most_prose = 2 * prose.within(element) > prose.total
            is_whole_page = element.end - element.first == len(blocks)
            if (has_article_body and is_whole_page) or (
                headlines.within(element) and (has_article_body or has_most_prose)
            ):
                wrappers.add(element)
    return wrappers


def _find_comment_section_blocks(blocks: list[Block]) -> Iterator[int]:
    """Yield block indices from a `COMMENT_HEADING_PATTERN` match to its section's end or the next equal or higher heading."""
    section_end, heading_tag = 0, ""
    for index, block in enumerate(blocks):
        box = block.element.box
        if box.tag in HEADINGS and (index >= section_end or box.tag <= heading_tag):
            is_comment_heading = box.tag != "h1" and COMMENT_HEADING_PATTERN.fullmatch(
                block.text
            )
            section_end = box.parent.end if is_comment_heading else 0
            heading_tag = box.tag
        if index < section_end:
            yield index


def _find_comment_posts(
    elements: list[Element], blocks: list[Block], keep_mask: np.ndarray
) -> Iterator[Element]:
    """Yield runs of similar siblings: later `<article>` elements, or containers with a byline after the article body.

    The article body starts at the first paragraph after the headline. Siblings that are much longer than it
    on average are treated as article sections rather than posts, since the detected body is then only a summary.
    """
    candidates = np.flatnonzero(keep_mask).tolist()
    headline_index = max(
        (index for index in candidates if blocks[index].is_headline),
        default=len(blocks),
    )
    lead_index = next(
        (
            index
            for index in candidates
            if index > headline_index and _is_paragraph(blocks[index])
        ),
        None,
    )
    if lead_index is None:
        return
    article_body = blocks[lead_index].element.box.parent or elements[0]
    sibling_groups = defaultdict(list)
    for element in elements:
        is_later_article = element.tag == "article" and element.first > lead_index
        if is_later_article or (
            element.first >= article_body.end and _has_byline(element, blocks)
        ):
            sibling_groups[
                element.parent,
                element.tag,
                *element.attributes.get("class", "").split()[:1],
            ].append(element)
    prose = _BlockTotals(block.prose_chars for block in blocks)
    for siblings in sibling_groups.values():
        has_adjacent_pair = any(
            previous.end == current.first for previous, current in pairwise(siblings)
        )
        if has_adjacent_pair and sum(map(prose.within, siblings)) <= 2 * len(
            siblings
        ) * prose.within(article_body):
            yield from siblings


def _has_byline(element: Element, blocks: list[Block]) -> bool:
    """Check whether a container starts with a byline then a paragraph, or ends with a paragraph then a byline."""
    if element.tag not in _POST_TAGS or element.end - element.first < 2:
        return False
    boundary_pairs = (element.first, element.first + 1), (
        element.end - 1,
        element.end - 2,
    )
    return any(
        _is_byline(blocks[outer]) and _is_paragraph(blocks[inner])
        for outer, inner in boundary_pairs
    )


def _is_byline(block: Block) -> bool:
    is_phrase = len(block.text) <= _MAX_BYLINE_LENGTH and not block.text.endswith(
        _SENTENCE_ENDS
    )
    return is_phrase and block.element.box.tag not in HEADINGS


def _is_paragraph(block: Block) -> bool:
    return (
        block.element.box.tag not in HEADINGS
        and block.prose_chars > block.link_chars
        and not _is_byline(block)
    )


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _id_and_class_words(element: Element) -> set[str]:
    """Split an element's id and classes into lowercase words, skipping names that contain any of `STATE_WORDS`."""
    all_words = set()
    for (
        name
    ) in f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split():
        words = set(map(str.lower, _NAME_WORD.findall(name)))
        if not words & STATE_WORDS:
            all_words |= words
    return all_words


def _boilerplate_labels(element: Element, words: set[str]) -> set[str]:
    return (
        {element.tag} & BOILERPLATE_TAGS
        | {element.attributes.get("role")} & BOILERPLATE_ROLES
        | words & BOILERPLATE_WORDS
    )
