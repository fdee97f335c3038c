"""Tests for language identification on held-out data and synthetic texts."""

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from wardhouse.llm.jobs import document_languages, read_table
from wardhouse.llm.language import (
    TrainingConfig,
    identify_languages,
    subword_buckets,
    train_language_model,
)

TO_GREEK = str.maketrans("abcdefghij", "αβγδεζηθικ")
ROWS = [(n, prose(n, 12), "latin") for n in range(40)]
ROWS += [(n, prose(n, 12).translate(TO_GREEK), "greek") for n in range(40, 80)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, ROWS), label="source")


def test_held_out_accuracy_and_calibration(spark, samples):
    data_dir = str(samples / "sf0.01")
    labels_df = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    predictions = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in predictions])
    assert accuracy >= 0.98
    assert abs(np.mean([row.score for row in predictions]) - accuracy) < 0.02


def test_subwords_do_not_cross_word_boundaries():
    assert len(subword_buckets("ab", 16)) == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )
    per_word_buckets = np.append(subword_buckets("ab", 16), subword_buckets("c", 16))
    assert sorted(subword_buckets("AB, 12 c", 16)) == sorted(per_word_buckets)


def test_handles_edge_case_texts(spark, model):
    latin_then_mostly_greek = (
        f"{prose(1, 20_000)} {prose(2, 60_000).translate(TO_GREEK)}"
    )
    texts = [None, "", "12 + 3!", "漢字漢字", prose(99), latin_then_mostly_greek]
    input_df = with_conflicting_columns(documents(spark, enumerate(texts))).selectExpr(
        "*", "'' AS score"
    )
    result_df = identify_languages(input_df, model)
    predictions = [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "doc_id", "lang_pred", "score", "rejected"
        )
    ]
    assert predictions[:3] == [("und", 0.0, True)] * 3
    assert predictions[3][0] in model.languages and predictions[3][2]
    assert [(language, rejected) for language, _, rejected in predictions[4:]] == [
        ("latin", False),
        ("greek", False),
    ]
    assert_conflicting_columns_preserved(result_df)


def test_model_depends_only_on_distinct_labelled_texts(spark, model):
    invalid_rows = [
        (None, prose(7), None),
        (None, None, "latin"),
        (None, "123", "digits"),
    ]
    rows = [*reversed(ROWS), *[ROWS[0]] * 50, *invalid_rows]
    retrained_model = train_language_model(
        documents(spark, rows).repartition(5), label="source"
    )
    assert retrained_model.languages == model.languages == ("greek", "latin")
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_is_capped_per_language(spark):
    rows = [(i, chr(0x4E00 + i), "ab"[i % 2]) for i in range(2000)]
    config = TrainingConfig(documents_per_language=10)
    trained_model = train_language_model(documents(spark, rows), config, label="source")
    assert (
        0
        < trained_model.embeddings.any(axis=1).sum()
        <= 2 * 10 * len(subword_buckets("x", 16))
    )


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []), label="source")
    assert (
        identify_languages(documents(spark, [(1, "word")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), empty_model).collect() == []
