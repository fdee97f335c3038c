"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import random
import re

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from wardhouse.llm.html_blocks import extract_text_blocks
from wardhouse.llm.html_text import (
    BlockRules,
    Label,
    extract_main_text,
    extract_page_text,
    resolve_ambiguous_labels,
)
from wardhouse.llm.jobs import page_texts, read_table

LONG_PARAGRAPH = (
    "The river rose in the night and the people of the town were on the roofs. " * 4
).strip()
OTHER_PARAGRAPH = (
    "It is not true that we have to say this, but they will be with us in a day. " * 4
).strip()
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
BODY = f"<h1>Flood</h1><p>{LONG_PARAGRAPH}</p><p>Short.</p><p>{LONG_PARAGRAPH}</p><p>The end.</p>"
EXPECTED = f"Flood\n{LONG_PARAGRAPH}\nShort.\n{LONG_PARAGRAPH}\nThe end."

PAGES = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><article>{BODY}</article>"
    f"<aside><p>{OTHER_PARAGRAPH}</aside><div>{OTHER_PARAGRAPH}</div><footer>{OTHER_PARAGRAPH}</footer>",
    "comments in the article": f"<article>{BODY}<section id='comments'><article>{OTHER_PARAGRAPH}</article>"
    f"</section><form><label>Name</label><textarea>{OTHER_PARAGRAPH}</textarea></form></article>",
    "class names": f"<div class='topBar'>{MENU}</div><div class='cookie-notice'>{OTHER_PARAGRAPH}</div>"
    f"<div class='post has-comments'>{BODY}</div><div class='comment_list'><p>{OTHER_PARAGRAPH}</div>",
    "no names": f"<div>{MENU}</div><div>Hello!</div><div>{BODY}</div><div>{MENU}</div>"
    f"<div><h3>2 comments</h3><p>{OTHER_PARAGRAPH}<p>{OTHER_PARAGRAPH}</div><div>© Someone. {OTHER_PARAGRAPH}</div>",
    "long comments without a heading": f"<div><div>{BODY}</div><div>"
    + f"<div><div><a href='/u'>someone</a> wrote</div><p>{OTHER_PARAGRAPH} {OTHER_PARAGRAPH}</div>"
    * 6,
    "headline apart from the text": f"<div>{OTHER_PARAGRAPH}</div>{MENU}<div class='post-header'>{BODY[:14]}"
    f"By someone</div><div>{BODY[14:]}<div>Advertisement</div></div>{MENU}<div><p>{OTHER_PARAGRAPH}</div>",
    "text in divisions": f"{MENU}<div>{BODY.replace('p>', 'div>')}</div><div>Contact us</div>",
    "table layout": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Contact us</table>",
    "wrapped in a form": f"<form><div>{MENU}</div><div>{BODY}</div></form>",
    "wrapper named like furniture": f"<div class='sidebar-layout'><main>{BODY}</main>Ends</div>",
    "article header": f"<article><header><h1>Flood</h1><p>By someone</p></header>{BODY[14:]}",
    "comments as nested articles": f"<article>{BODY}<div><article><p>{OTHER_PARAGRAPH}</article></div>",
    "teasers as articles": f"<article><h2>Also</h2><p>{OTHER_PARAGRAPH}</article><article>{BODY}</article>"
    f"<article><h2>More</h2><p>{OTHER_PARAGRAPH}</article>",
    "body in an inner article": f"<article>{BODY[:14]}<article>{BODY[14:]}</article></article>",
    "headline before the article": f"<main>{BODY[:14]}<article>{BODY[14:]}</article></main>",
    "comments without an element": f"<article>{BODY}<h2>2 comments</h2><p>{OTHER_PARAGRAPH}<h3>Re</h3>Yes",
    "headline that is a link": f"<article><h1><a href='/flood'>Flood</a></h1>{BODY[14:]}",
    "unmarked page in a named wrapper": "<div class='header'><h1>Site</h1></div>"
    f"<div class='content-sidebar-wrap'><div>{BODY}</div><div class='sidebar'>{OTHER_PARAGRAPH}</div></div>",
    "comments with a headline": f"<div>{BODY}</div><div id='comments'><h1>Your say</h1>"
    + f"<p>{OTHER_PARAGRAPH}" * 9,
    "advert inside a paragraph": "<article>"
    + BODY.replace("Short.", "Short.<ins class='ad'>Buy a boat.</ins>"),
    "unseen": f"<title>T</title><script>a='</p><p>{OTHER_PARAGRAPH}'</script><style>p{{}}</style><div>{BODY}"
    f"<!-- {OTHER_PARAGRAPH} --><p hidden>{OTHER_PARAGRAPH}<p style='display: none'>{OTHER_PARAGRAPH}</div>",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    assert extract_page_text(f"<html><body>{PAGES[name]}</body></html>") == EXPECTED


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<h2 id='side-effects'>Side effects</h2>", "Side effects"),
        ("<h2><a href='#after'>Afterwards</a></h2>", "Afterwards"),
        ("<h2>Comments</h2><p>Use #.</p><h2>Strings</h2>", "Comments\nUse #.\nStrings"),
        ("<pre>x = 1 <span class='comment'># one</span></pre>", "x = 1 # one"),
        ("<b><p>Bold</b> and plain</p>", "Bold and plain"),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(markup, text):
    assert (
        extract_page_text(f"<article>{BODY}{markup}<p>{LONG_PARAGRAPH}")
        == f"{EXPECTED}\n{text}\n{LONG_PARAGRAPH}"
    )


def test_first_pass_labels_blocks_by_length_links_and_stop_words():
    blocks = extract_text_blocks(
        f"<p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH[:100]}<p>Brief<p><a href='/'>{LONG_PARAGRAPH}</a> more<p>{'keyword ' * 40}"
    )
    labels = [BlockRules().label(block, in_article=False) for block in blocks]
    assert labels == [Label.GOOD, Label.NEAR_GOOD, Label.SHORT, Label.BAD, Label.BAD]


def test_short_blocks_inherit_labels_from_nearest_unambiguous_neighbours():
    good = Label.GOOD
    short = Label.SHORT
    bad = Label.BAD
    labels = [short, good, short, short, good, short, bad, short, bad]
    assert list(resolve_ambiguous_labels(labels, [False] * 9)) == [
        False,
        *[True] * 4,
        *[False] * 4,
    ]
    assert list(resolve_ambiguous_labels(labels, [True] * 9)) == [
        *[True] * 6,
        *[False] * 3,
    ]


def test_decodes_entities_and_normalises_whitespace():
    page = "<article><p> a&nbsp;&amp;amp;\n\t<b>b</b>c &#x1F600;&lt;p&gt;<br>d<br> <br>e</article>"
    assert extract_page_text(page) == "a &amp; bc 😀<p> d\ne"


def test_random_markup_yields_trimmed_blocks_in_document_order():
    rng = random.Random(3)
    tags = "article main div p h1 h2 b span a li td form header script br".split()
    attributes = [
        "",
        "",
        " class='sidebar'",
        " class='ad'",
        " id",
        " href",
        " href='#'",
        " hidden",
    ]
    markup = [f"<{tag}{attribute}>" for tag in tags for attribute in attributes]
    markup += [f"</{tag}>" for tag in tags] * 6 + [
        "<h2>Comments</h2>",
        f" {LONG_PARAGRAPH} ",
    ] * 8
    for _ in range(2000):
        text = extract_page_text(
            "".join(f"{rng.choice(markup)} {number} " for number in range(30))
        )
        numbers = list(map(int, re.findall(r"\b\d+\b", text)))
        assert numbers == sorted(set(numbers)) and "<" not in text
        assert all(
            line and line == " ".join(line.split()) for line in text.splitlines()
        )


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 20_000 + f"<p>{LONG_PARAGRAPH}" + "</span>" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}&#{'9' * 5000};"),
        (4, "<![ x><main><a href="),
    ]
    rows += [
        (5, nested_page),
        (5, nested_page),
        (None, "<article>" + f"<p>{LONG_PARAGRAPH}" * 10_000),
    ]
    pages_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "text AS html"
    )
    extracted_df = extract_main_text(pages_df)
    expected = [
        "\n".join([LONG_PARAGRAPH] * 10_000),
        "",
        "",
        "",
        "",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
    ]
    assert [
        text for _, text in collect_sorted_rows(extracted_df, "doc_id", "text")
    ] == expected
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_element_text_from_sample_pages(spark, samples):
    data_dir, expected = str(samples / "sf0.01"), []
    for page_id, url, page in collect_sorted_rows(read_table(spark, data_dir, "pages")):
        blocks = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, data_dir)) == expected
