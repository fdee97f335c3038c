"""Extract the main text of web pages using two-pass block classification.

The first pass labels each block independently by length, link density and stop-word density. The
second resolves short or ambiguous blocks using the nearest unambiguous blocks before and after
them. The algorithm follows Pomikálek, "Removing boilerplate and duplicate
content from web corpora" (2011), and also uses semantic markup that identifies menus or articles.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.html_article import (
    find_declared_article,
    infer_article_mask,
    remove_boilerplate_blocks,
)
from wardhouse.llm.html_blocks import TextBlock, extract_text_blocks
from wardhouse.workers import prepare_workers

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it its not of on or she that the"
    " their they this to was we were which will with you"
    " als am auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich"
    " sie sind und von wird zu"
    " à au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une"
    " al como con del el las lo los más no para por se su una y".split()
)

_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|\b(?:all rights reserved|uses? cookies|accept cookies)\b", re.IGNORECASE
)
_ADVERT_PATTERN = re.compile(
    r"\W*(?:advertisement|sponsored|anzeige|publicité|publicidad)\s*(?::|$)", re.I
)


class Label(Enum):
    """Block label: content (GOOD), boilerplate (BAD) or ambiguous (NEAR_GOOD, SHORT)."""

    GOOD = "good"
    NEAR_GOOD = "near good"
    SHORT = "short"
    BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.25
    max_link_density: float = 0.25
    max_article_link_density: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: TextBlock, in_article: bool) -> Label:
        """Classify a block independently of its neighbours.

        Inside the article, a block with few stop words is treated as ambiguous: it may be a list,
        a quotation in another language, or code.
        """
        length = len(block.text)
        link_density_limit = (
            self.max_article_link_density if in_article else self.max_link_density
        )
        if block.link_chars > link_density_limit * length:
            return Label.BAD
        if _ADVERT_PATTERN.match(block.text) or (
            not in_article and _LEGAL_NOTICE_PATTERN.search(block.text)
        ):
            return Label.BAD
        if length < self.short_length:
            return Label.SHORT
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if stop_density >= self.high_stop_density and length > self.long_length:
            return Label.GOOD
        return (
            Label.NEAR_GOOD
            if in_article or stop_density >= self.low_stop_density
            else Label.BAD
        )


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    *,
    html: str = "html",
    into: str = "text",
) -> DataFrame:
    """Add a column with the ``extract_page_text`` result for each page, without a shuffle.

    Extraction is deterministic. Pages that are null, empty or have no content yield an empty
    string. Pages are never truncated, and malformed markup is tolerated.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        decoded_pages = (
            (page or b"").decode(errors="replace") for page in batch.to_pylist()
        )
        return pa.array(
            [extract_page_text(page, rules) for page in decoded_pages], pa.string()
        )

    return pages.withColumn(into, extract(F.col(html).cast("binary")))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return content blocks in document order, one per line, with character references decoded."""
    blocks = remove_boilerplate_blocks(extract_text_blocks(html))
    if article_blocks := find_declared_article(blocks):
        blocks, article_mask = article_blocks, [True] * len(article_blocks)
    else:
        article_mask = infer_article_mask(
            blocks, [_prose_weight(block, rules) for block in blocks]
        )
    labels = [
        rules.label(block, is_inside) for block, is_inside in zip(blocks, article_mask)
    ]
    content_mask = _contiguous_content_mask(
        list(resolve_ambiguous_labels(labels, article_mask)), article_mask
    )
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def resolve_ambiguous_labels(
    labels: Sequence[Label], in_article: Sequence[bool]
) -> Iterator[bool]:
    """Yield whether each block is content, using its nearest unambiguous neighbours (second pass).

    Outside the article, an ambiguous block needs content on both sides. Inside, a short block needs
    it on one side, article boundaries count as content, and ``NEAR_GOOD`` blocks are always kept.
    """
    previous_labels = list(_nearest_unambiguous_labels(labels, in_article))
    next_labels = list(
        _nearest_unambiguous_labels(reversed(labels), reversed(in_article))
    )[::-1]
    for label, is_inside, *neighbours in zip(
        labels, in_article, previous_labels, next_labels
    ):
        if label in (Label.GOOD, Label.BAD):
            yield label is Label.GOOD
        elif is_inside:
            yield label is Label.NEAR_GOOD or Label.GOOD in neighbours
        else:
            yield Label.BAD not in neighbours


def _nearest_unambiguous_labels(
    labels: Iterable[Label], in_article: Iterable[bool]
) -> Iterator[Label]:
    nearest_label, was_inside = Label.BAD, False
    for label, is_inside in zip(labels, in_article):
        if is_inside and not was_inside:
            nearest_label = Label.GOOD
        yield nearest_label
        if label in (Label.GOOD, Label.BAD):
            nearest_label = label
        elif is_inside and label is Label.NEAR_GOOD:
            nearest_label = Label.GOOD
        was_inside = is_inside


def _prose_weight(block: TextBlock, rules: BlockRules) -> int:
    label = rules.label(block, in_article=not _LEGAL_NOTICE_PATTERN.search(block.text))
    if label is Label.BAD or (label is Label.SHORT and block.element.tag != "p"):
        return 0
    return len(block.text) * (3 if label is Label.GOOD else 1)


def _contiguous_content_mask(
    content_mask: list[bool], in_article: list[bool]
) -> Iterator[bool]:
    """Mask out prose separated from the article by boilerplate, such as reader comments."""
    for is_content, run in groupby(zip(content_mask, in_article), key=itemgetter(0)):
        article_flags = [is_inside for _, is_inside in run]
        yield from [is_content and any(article_flags)] * len(article_flags)
