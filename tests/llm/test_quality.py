"""Test quality rules against a Python reference, hand-written cases and the labelled sample."""

import random
from collections import Counter

import pytest

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from wardhouse.llm.jobs import document_quality, read_table
from wardhouse.llm.quality import assess_quality, filter_by_quality

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "\n",
        " ",
        "\t",
        "\r\n",
        "\xa0",
        "\x0b",
        "a b c ",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a",
        "a a a",
        "a a a a",
        "x\nx\n x\n\n\n",
        prose(0, 60_000) * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    actual = collect_sorted_rows(
        assess_quality(documents(spark, enumerate(texts))), "doc_id", *METRIC_COLUMNS
    )
    assert actual == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_rules_require_fifty_words_and_at_most_half_repeated(spark):
    repeated = f"{prose(1, 15)} {prose(1, 15)}"
    texts = [
        prose(0, 49),
        prose(0, 50),
        f"{repeated} {prose(2, 30)}",
        f"{repeated} {prose(2, 29)}",
    ]
    actual = collect_sorted_rows(
        assess_quality(documents(spark, enumerate(texts))), "doc_id", "kept"
    )
    assert actual == [(0, False), (1, True), (2, True), (3, False)]


@pytest.mark.parametrize(
    ("rule", "lines"),
    [
        (
            "navigation",
            ["Home | News | About us.", "Read more...", "Start » Shop » Shoes."],
        ),
        ("boilerplate", ["© Someone. All rights reserved.", "This site uses cookies."]),
        ("punctuation", ["Posted by someone", "BUY!! NOW!! CHEAP!!", "word " * 40]),
        (
            None,
            [
                "He said: “Go home.”",
                "  ",
                "Really?!",
                f"{prose(3)} and so on",
                "a | b is or.",
            ],
        ),
    ],
)
def test_line_rules_remove_only_matching_lines(spark, rule, lines):
    texts = [f"{prose(0)}\n{line}\n{prose(1)}" for line in lines]
    actual = (
        assess_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.failed_rules for row in actual] == [[rule] if rule else []] * len(lines)
    clean_text = f"{prose(0)}\n{prose(1)}"
    assert [row.clean_text for row in actual] == (
        [clean_text] * len(lines) if rule else texts
    )


def test_rejects_documents_with_over_forty_percent_removed(spark):
    body = prose(0, 75)[1:]
    texts = [f"{body}\n{'|' * 400}", f"{body}\n{'|' * 401}"]
    assert len(texts[0]) == 1000
    actual = collect_sorted_rows(
        assess_quality(documents(spark, enumerate(texts))), "removed_chars", "kept"
    )
    assert actual == [(400, True), (401, False)]


def test_filter_preserves_duplicate_rows_and_all_columns(spark):
    valid_row = (None, f"{prose(0)}\nShare this", None)
    input_df = with_conflicting_columns(
        documents(spark, [valid_row, valid_row, (2, None)])
    )
    input_df = input_df.selectExpr("*", "'mine' AS kept", "'mine' AS clean_text")
    filtered_df = filter_by_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_rows(filtered_df, "text", "kept") == [(prose(0), "mine")] * 2
    assert_conflicting_columns_preserved(filtered_df)
    assert_conflicting_columns_preserved(assess_quality(input_df))
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_quality_results_match_labelled_sample(spark, samples):
    folder = str(samples / "sf0.01")
    quality_df = document_quality(spark, folder)
    labelled_df = quality_df.join(read_table(spark, folder, "labels"), "doc_id").filter(
        "n_words >= 50"
    )
    match_counts = Counter(
        row.kept == bool(row.quality) for row in labelled_df.collect()
    )
    assert match_counts[True] >= 0.99 * match_counts.total()
    assert not any(
        node in get_physical_plan(quality_df) for node in ("Python", "Exchange")
    )
