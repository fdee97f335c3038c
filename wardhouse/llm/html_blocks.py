"""Parse a web page into text blocks annotated with metadata from their markup."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that begin and end a block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Inline formatting elements. Their end tags never end a block.
STYLE_TAGS = frozenset("b big code em font i s small strong u".split())
# Void elements, elements with non-prose content, and boilerplate elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Class and id keywords that indicate adverts or other boilerplate.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertising".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer"
    " discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo recommended related replies reply share sharing side sidebar"
    " signup social sponsor sponsored subscribe topbar widget".split()
)
# Combined with "header", these keywords indicate an article header.
ARTICLE_NAMES = frozenset("article entry post story".split())
# Maps a start tag to the open elements it closes when their end tags are omitted.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "a": ("a",),
}
IMPLICITLY_CLOSED_TAGS |= {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MIN_WRAPPED_CHARS = 200
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Region(IntEnum):
    """Page region declared by markup. For nested regions, the highest value takes precedence."""

    PLAIN = 0
    MAIN = 1
    ARTICLE = 2
    ARTICLE_HEADER = 3
    NAMED_FURNITURE = 4
    FURNITURE = 5


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its position in the document tree.

    ``holder`` is the nearest block element and ``article`` the nearest article. Either may be the
    element itself.
    """

    tag: str
    parent: "Element | None" = None
    holder: "Element | None" = None
    article: "Element | None" = None
    region: Region = Region.PLAIN
    unseen: bool = False
    in_link: bool = False


@dataclass(slots=True)
class TextBlock:
    """Whitespace-normalised text with its link character count and enclosing element."""

    text: str
    link_chars: int
    element: Element

    @property
    def body_chars(self) -> int:
        """Number of characters outside links and headings."""
        return 0 if self.element.tag in HEADINGS else len(self.text) - self.link_chars


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in document order, tolerating unclosed and unmatched tags."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        root.holder = root
        self._open, self._elements = [root], []
        self._open_tags: dict[str, list[Element]] = defaultdict(list)
        self._blocks: list[TextBlock] = []
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = self._found_content = False

    def finish(self) -> list[TextBlock]:
        # Discard a truncated tag or comment at the end of the input, as browsers do.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()
        if not self._found_content:
            self._excuse_large_wrappers()
        for element in self._elements:
            element.region = max(element.region, element.parent.region)
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
        if tag in BLOCK_TAGS and self._open[-1].holder.tag == "p":
            if self._open[-1].unseen == self._open[-1].holder.unseen:
                self.handle_endtag("p")
        while self._open[-1].tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1].tag)
        if tag == "br":
            self._line_break()
        elif tag not in VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if (
            tag in STYLE_TAGS
            and self._open_tags[tag][-1].holder is not self._open[-1].holder
        ):
            return
        while True:
            if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].unseen:
                self._end_block()
            closed = self._open.pop()
            self._open_tags[closed.tag].pop()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        in_content = bool(self._open_tags["article"] or self._open_tags["main"])
        element = Element(
            tag, parent, region=_get_declared_region(tag, attributes, in_content)
        )
        element.holder = element if tag in BLOCK_TAGS else parent.holder
        element.article = (
            element if element.region is Region.ARTICLE else parent.article
        )
        element.in_link = parent.in_link or (
            tag == "a" and _is_outgoing_link(element, attributes)
        )
        element.unseen = parent.unseen or _is_hidden(tag, attributes)
        if tag == "main" or (tag == "h1" and (in_content or self._open_tags["form"])):
            self._excuse_wrappers()
        self._open.append(element)
        self._elements.append(element)
        self._open_tags[tag].append(element)

    def _excuse_wrappers(self) -> None:
        """Reclassify wrappers around the main content as non-boilerplate.

        A form, or an element with a class or id like ``sidebar-layout``, may wrap the whole page.
        """
        if not self._found_content:
            self._found_content = True
            for wrapper in self._open:
                if wrapper.region is Region.NAMED_FURNITURE or wrapper.tag == "form":
                    wrapper.region = (
                        Region.ARTICLE if wrapper.tag == "article" else Region.PLAIN
                    )

    def _excuse_large_wrappers(self) -> None:
        """Ignore a boilerplate class or id on elements containing a headline and most of the text.

        Applies only when every headline is inside boilerplate.
        """
        body_chars: Counter[Element] = Counter()
        for block in self._blocks:
            body_chars[block.element] += block.body_chars
        char_threshold = max(body_chars.total() / 2, _MIN_WRAPPED_CHARS)
        with_headline = {
            block.element for block in self._blocks if block.element.tag == "h1"
        }
        with_content_headline = set(with_headline)
        for element in reversed(self._elements):
            body_chars[element.parent] += body_chars[element]
            if element in with_headline:
                with_headline.add(element.parent)
            if (
                element in with_content_headline
                and element.region < Region.NAMED_FURNITURE
            ):
                with_content_headline.add(element.parent)
        for element in () if self._open[0] in with_content_headline else with_headline:
            if (
                element.region is Region.NAMED_FURNITURE
                and body_chars[element] > char_threshold
            ):
                element.region = Region.PLAIN

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as a space and end the block on a second consecutive one."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._blocks.append(
                TextBlock(text, self._link_chars, self._open[-1].holder)
            )
        self._parts, self._link_chars = [], 0


def _is_outgoing_link(anchor: Element, attributes: dict[str, str | None]) -> bool:
    """Return whether an anchor is a link, excluding section or article permalinks in headings."""
    block_tag = anchor.holder.tag
    if "href" not in attributes or (block_tag == "h1" and anchor.article):
        return False
    return not (block_tag in HEADINGS and (attributes["href"] or "").startswith("#"))


def _extract_name_words(*attribute_values: str | None) -> set[str]:
    """Split classes or ids into lowercase words, skipping state names like ``has-comments``."""
    return {
        word.lower()
        for name in " ".join(filter(None, attribute_values)).split()
        if not _STATE_CLASS_PATTERN.search(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    }


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    if (
        tag in ("ins", "span")
        and _extract_name_words(attributes.get("class")) & ADVERT_NAMES
    ):
        return True
    style = attributes.get("style") or ""
    return (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(style))
    )


def _get_declared_region(
    tag: str, attributes: dict[str, str | None], in_content: bool
) -> Region:
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return Region.MAIN
    # Ignore heading ids, which are generated from the heading text (e.g. "side-effects").
    element_id = None if tag in HEADINGS else attributes.get("id")
    words = (
        set()
        if tag in ("html", "body")
        else _extract_name_words(attributes.get("class"), element_id)
    )
    boilerplate_words = words & BOILERPLATE_NAMES
    if boilerplate_words == {"header"} or (tag == "header" and not boilerplate_words):
        if in_content or words & ARTICLE_NAMES:
            return Region.ARTICLE_HEADER
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return Region.FURNITURE
    if boilerplate_words:
        return Region.NAMED_FURNITURE
    return Region.ARTICLE if "article" in (tag, role) else Region.PLAIN
