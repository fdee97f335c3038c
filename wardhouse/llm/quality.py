"""Rule-based quality filtering: clean each text line by line and reject it if too little remains.

All rules are row-level Spark expressions, so no shuffle or Python worker is needed.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.expressions import (
    evaluate_once,
    null_to_empty,
    trim_whitespace,
    words,
)
from wardhouse.llm.frames import get_unused_column_name, expand_struct

SYMBOL = r"[#*$%&|<>]"
SENTENCE_MARK = r"[.!?…。！？؟।]"
SENTENCE_END = r"""[.!?…。！？؟।:;]["'”’»)\]]*$"""
PUNCTUATION_RUN = r"[!?#*$%&~^=+]{2,}"
MENU_SEPARATOR = r"[|•·]| [»›>/] "

# Site navigation labels, matched only when they make up a whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal notices, consent banners and page templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

WINDOW_WORDS = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks.

    Line rules are checked in this order, and the first failure is reported:

    - ``navigation``: the line is a navigation label, or has two or more menu separators and at
      least one per ``chars_per_separator`` characters.
    - ``boilerplate``: it has at most ``notice_chars`` characters and contains a boilerplate phrase.
    - ``punctuation``: it has two or more runs such as ``!!`` or ``###`` and at least one per
      ``chars_per_run`` characters; or it lacks terminal punctuation, and either has at most
      ``fragment_chars`` characters or contains no sentence-ending mark at all.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 40
    chars_per_separator: int = 30
    chars_per_run: int = 30
    notice_chars: int = 200
    fragment_chars: int = 60
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Add quality metrics, the cleaned text and a pass/fail flag to each document.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by
    repeated trigrams). ``base_failed`` is true if there are too few words or too many repeated
    words.

    Cleaning adds ``clean_text``, ``failed_rules`` (one rule name per removed line) and
    ``removed_chars``. A document is ``kept`` unless it fails the base checks or loses more than
    ``max_loss_percent`` of its characters.

    Null text is treated as empty, so it has no words and is rejected. Blank lines are never
    removed. Rows are evaluated independently, so duplicate rows get the same result. Texts are
    processed without truncation, in O(n log n) time.
    """
    return expand_struct(
        documents, _build_assessment(null_to_empty(F.col(text)), rules)
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Return documents that pass ``assess_quality``, with their input columns and cleaned text."""
    kept_col = get_unused_column_name(documents, "kept")

    def select_output(result: Column) -> Column:
        return F.struct(
            result["clean_text"].alias(text), result["kept"].alias(kept_col)
        )

    assessment = _build_assessment(null_to_empty(F.col(text)), rules)
    return (
        expand_struct(documents, evaluate_once(assessment, select_output))
        .filter(F.col(kept_col))
        .drop(kept_col)
    )


def _build_assessment(text: Column, rules: QualityRules) -> Column:
    metrics_expr = F.struct(
        evaluate_once(words(text), _word_metrics).alias("words"),
        evaluate_once(
            F.split(text, "\n"), lambda lines: _line_metrics(lines, rules)
        ).alias("lines"),
    )
    return evaluate_once(
        metrics_expr, lambda metrics: _build_verdict(text, metrics, rules)
    )


def _build_verdict(text: Column, metrics: Column, rules: QualityRules) -> Column:
    word_metrics = metrics["words"]
    line_metrics = metrics["lines"]
    n_words = word_metrics["count"]
    n_repeat_words = word_metrics["repeated"]
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    n_chars = F.length(text).cast("bigint")
    within_loss_limit = (
        100 * line_metrics["removed_chars"] <= rules.max_loss_percent * n_chars
    )
    return F.struct(
        n_words.alias("n_words"),
        word_metrics["chars"].alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        line_metrics["repeated"].alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
        *(
            line_metrics[name].alias(name)
            for name in ("clean_text", "failed_rules", "removed_chars")
        ),
    )


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    def check_line(line: Column) -> Column:
        failed_rule = evaluate_once(
            trim_whitespace(line), lambda trimmed: _failed_rule(trimmed, rules)
        )
        return F.struct(line.alias("line"), failed_rule.alias("failed"))

    def summarise(results: Column) -> Column:
        passed = F.filter(results, lambda result: result["failed"].isNull())
        removed = F.filter(results, lambda result: result["failed"].isNotNull())
        non_blank = F.filter(lines, lambda line: trim_whitespace(line) != "")
        n_duplicates = evaluate_once(
            non_blank, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        )
        return F.struct(
            n_duplicates.cast("bigint").alias("repeated"),
            F.array_join(passed["line"], "\n").alias("clean_text"),
            removed["failed"].alias("failed_rules"),
            F.length(F.array_join(removed["line"], ""))
            .cast("bigint")
            .alias("removed_chars"),
        )

    return evaluate_once(F.transform(lines, check_line), summarise)


def _failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a trimmed line fails, or null if it passes."""
    n_chars = F.length(line)

    def has_high_density(pattern: str, chars_per_match: int) -> Column:
        n_matches = F.regexp_count(line, F.lit(pattern)).cast("bigint")
        return evaluate_once(
            n_matches, lambda count: (count >= 2) & (count * chars_per_match >= n_chars)
        )

    def matches_phrase(phrases: tuple[str, ...], template: str) -> Column:
        has_match = line.rlike(template.format("|".join(map(re.escape, phrases))))
        return (n_chars <= rules.notice_chars) & has_match if phrases else F.lit(False)

    is_label = matches_phrase(rules.navigation_labels, r"(?iU)^\W*(?:{})\W*$")
    is_fragment = ~F.right(line, F.lit(8)).rlike(SENTENCE_END) & (
        (n_chars <= rules.fragment_chars) | ~line.rlike(SENTENCE_MARK)
    )
    return (
        F.when(line == "", F.lit(None))
        .when(
            is_label | has_high_density(MENU_SEPARATOR, rules.chars_per_separator),
            "navigation",
        )
        .when(
            matches_phrase(rules.boilerplate_phrases, r"(?iU)\b(?:{})\b"), "boilerplate"
        )
        .when(
            is_fragment | has_high_density(PUNCTUATION_RUN, rules.chars_per_run),
            "punctuation",
        )
    )


def _word_metrics(all_words: Column) -> Column:
    n_repeated = evaluate_once(_repeated_window_starts(all_words), _words_covered)
    return F.struct(
        F.size(all_words).cast("bigint").alias("count"),
        F.length(F.array_join(all_words, "")).cast("bigint").alias("chars"),
        F.when(F.size(all_words) > WINDOW_WORDS, n_repeated)
        .otherwise(0)
        .alias("repeated"),
    )


def _repeated_window_starts(all_words: Column) -> Column:
    """Return the sorted start positions of n-grams that occur more than once.

    Candidates are found cheaply by sorting integers with the n-gram hash in the high bits and its
    position in the low bits. Only those candidates are then sorted and compared by their words, so
    a hash collision never counts as a repeat.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(all_words) - WINDOW_WORDS)
    candidates = _filter_duplicate_items(
        F.transform(starts, pack_key), lambda k: F.shiftright(k, _POSITION_BITS)
    )
    repeated = _filter_duplicate_items(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )
    return F.sort_array(repeated["start"])


def _filter_duplicate_items(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items with duplicate keys. ``key_fn`` must extract a prefix of the sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key_fn(item) == key_fn(F.get(sorted_items, i + 1)))
            | (key_fn(item) == key_fn(F.get(sorted_items, i - 1))),
        )

    return evaluate_once(F.sort_array(items), keep_adjacent_duplicates)


def _words_covered(starts: Column) -> Column:
    span_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(span_lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
