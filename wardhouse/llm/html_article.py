"""Identify the article blocks of a page from semantic markup or layout heuristics."""

import math
import re
from collections import Counter
from collections.abc import Sequence

from wardhouse.llm.html_blocks import HEADINGS, Element, Region, TextBlock

_COMMENTS_HEADING_PATTERN = re.compile(
    r"\W*\d*\W*(?:(?:reader )?comments?|responses|replies|leave a (?:reply|comment)"
    r"|kommentare|commentaires|comentarios)\W*\d*\W*",
    re.IGNORECASE,
)
_PARAGRAPH_TAGS = HEADINGS | {
    "p",
    "pre",
    "blockquote",
    "li",
    "ul",
    "ol",
    "dd",
    "dt",
    "dl",
}
_PAGE_TAGS = ("", "html", "body")
_HEADLINE_WEIGHT = 600
_MIN_BODY_CHARS = 100


def remove_boilerplate_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop blocks marked up as boilerplate and those under a heading like "3 comments".

    Within an article header, only headings are kept.
    """
    blocks = [
        block
        for block in blocks
        if block.element.region < Region.ARTICLE_HEADER
        or (
            block.element.region is Region.ARTICLE_HEADER
            and block.element.tag in HEADINGS
        )
    ]
    comment_starts = _min_ancestor_values(blocks, _find_comment_starts(blocks))
    return [block for i, block in enumerate(blocks) if i < comment_starts[i]]


def _find_comment_starts(blocks: list[TextBlock]) -> dict[Element, int]:
    """Map each element that ends in a comment section to the block index of its comments heading.

    The heading must start the element or its last section. Otherwise it is treated as article text.
    """
    section_starts: dict[Element, int] = {}
    element_starts: dict[Element, int] = {}
    seen: set[Element] = set()
    for i, block in enumerate(blocks):
        tag = block.element.tag
        parent = block.element.parent
        if tag in HEADINGS and i:
            if (
                tag != "h1"
                and len(block.text) < 40
                and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
            ):
                (section_starts if parent in seen else element_starts).setdefault(
                    parent, i
                )
            elif (
                parent in section_starts
                and tag <= blocks[section_starts[parent]].element.tag
            ):
                del section_starts[parent]
        while parent is not None and parent not in seen:
            seen.add(parent)
            parent = parent.parent
    return section_starts | element_starts


def find_declared_article(blocks: list[TextBlock]) -> list[TextBlock]:
    """Return the blocks of an ``article`` element, falling back to ``main``, then an empty list.

    To exclude teasers, a candidate must contain the headline or over 25% of the non-link text.
    """

    def count_non_link_chars(text_blocks: list[TextBlock]) -> int:
        return sum(len(block.text) - block.link_chars for block in text_blocks)

    for min_region in (Region.ARTICLE, Region.MAIN):
        candidates = [block for block in blocks if block.element.region >= min_region]
        has_body = any(block.element.region is min_region for block in candidates)
        has_headline = any(block.element.tag == "h1" for block in candidates)
        if has_body and (
            has_headline
            or 4 * count_non_link_chars(candidates) > count_non_link_chars(blocks)
        ):
            return _prepend_headline(_remove_other_articles(candidates), blocks)
    return []


def _remove_other_articles(blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop articles outside the one with the headline (teasers) or nested in it (comments).

    If that article has too little body text, keep all blocks, since the body is in another one.
    """
    body_chars: Counter[Element | None] = Counter()
    for block in blocks:
        body_chars[block.element.article] += block.body_chars
    headline_articles = (
        block.element.article for block in blocks if block.element.tag == "h1"
    )
    article = max(headline_articles, key=body_chars.__getitem__, default=None)
    if article is None or body_chars[article] < _MIN_BODY_CHARS:
        return blocks
    return [block for block in blocks if block.element.article in (article, None)]


def _prepend_headline(
    article_blocks: list[TextBlock], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Prepend an immediately preceding ``h1`` if the article does not start with a heading."""
    preceding = blocks[: blocks.index(article_blocks[0])][-1:]
    if article_blocks[0].element.tag in HEADINGS:
        return article_blocks
    return [block for block in preceding if block.element.tag == "h1"] + article_blocks


def infer_article_mask(blocks: list[TextBlock], weights: Sequence[float]) -> list[bool]:
    """Return a mask selecting the headline and the blocks in the highest-scoring element.

    ``weights`` holds each block's prose score. Articles precede their comments, so scores decay
    with each new container after the headline. Prose before the headline is also down-weighted.
    """
    headline_index = next(
        (i for i, block in enumerate(blocks) if block.element.tag == "h1"), -1
    )
    scores: Counter[Element] = Counter()
    container_order: dict[Element, int] = {}
    for i, (block, weight) in enumerate(zip(blocks, weights)):
        container = block.element
        while container.tag in _PARAGRAPH_TAGS:
            container = container.parent
        if i == headline_index:
            weight = _HEADLINE_WEIGHT * (not block.link_chars)
        elif weight:
            weight /= (
                container_order.setdefault(container, len(container_order) + 1)
                if i > headline_index
                else 4
            )
        scores[container] += weight
        # Text directly inside a div may be one paragraph among sibling divs.
        if container.parent and container.parent.tag not in _PAGE_TAGS:
            scores[container.parent] += weight * (
                0.9 if container is block.element else 0.5
            )

    def contains_prose(element: Element) -> bool:
        return element in container_order or any(
            element is child.parent for child in container_order
        )

    # An element containing only the headline is selected only if the page has no prose.
    ranked = [element for element, weight in scores.most_common(3) if weight]
    mask = _containment_mask(
        blocks, set([*filter(contains_prose, ranked), *ranked][:1])
    )
    return [is_inside or i == headline_index for i, is_inside in enumerate(mask)]


def _containment_mask(blocks: list[TextBlock], containers: set[Element]) -> list[bool]:
    """Return a mask selecting the blocks inside any of the containers."""
    return [
        value == 0
        for value in _min_ancestor_values(blocks, dict.fromkeys(containers, 0))
    ]


def _min_ancestor_values(
    blocks: list[TextBlock], values: dict[Element, int]
) -> list[float]:
    """Return the minimum value over each block's enclosing elements, memoised per element."""
    min_values: dict[Element | None, float] = {None: math.inf}
    for block in blocks if values else ():
        path, element = [], block.element
        while element not in min_values:
            path.append(element)
            element = element.parent
        for element in reversed(path):
            min_values[element] = min(
                min_values[element.parent], values.get(element, math.inf)
            )
    return [min_values.get(block.element, math.inf) for block in blocks]
