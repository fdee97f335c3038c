"""Tests for source mixing: word targets, scheduling and block packing."""

import math
from collections import Counter, defaultdict

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from wardhouse.llm.jobs import source_mix
from wardhouse.llm.mixing import cyclic_weights, fixed_weights, golden_step, mix_sources


def create_sized_documents(spark, sizes_by_source: dict):
    doc_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark, [(i, "w " * size, source) for i, (source, size) in enumerate(doc_sizes)]
    )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    # The weights are 1, 2, 3 and 1. "a" is capped immediately; "é" is capped only after the
    # excess from "a" is redistributed.
    input_df = create_sized_documents(
        spark, {"B": [10] * 49, "a": [10], "é": [30] * 4, None: [80]}
    )
    usage = mix_sources(input_df, cyclic_weights([1, 2, 3])).usage().collect()
    targets = {"B": 155.0, "a": 30.0, "é": 360.0, None: 155.0}
    assert {row.source: row.target for row in usage} == targets
    sampled_words = Counter()
    for row in usage:
        sampled_words[row.source] += row.taken
        assert row.taken <= 3 * row.size
    assert sampled_words == targets


def test_blocks_are_full_and_sources_are_interleaved_proportionally(
    spark, nothing_broadcast
):
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    input_df = create_sized_documents(
        spark, {"a": [7, 93] * 60, "b": [25] * 80, "c": [500] * 3, "unweighted": [500]}
    )
    pieces_df = mix_sources(input_df, fixed_weights(weights), block_words=20).pieces
    slots = defaultdict(list)
    for piece in pieces_df.orderBy("slot", "slot_offset").collect():
        assert piece.slot_offset == sum(
            previous.n_words for previous in slots[piece.slot]
        )
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(500))
    assert {sum(piece.n_words for piece in block) for block in slots.values()} == {20}

    slot_counts, word_usage = Counter(), Counter()
    for slot, block in slots.items():
        slot_counts[block[0].source] += 1
        assert all(
            abs(slot_counts[source] - (slot + 1) * weight) < 4
            for source, weight in weights.items()
        )
        for piece in block:
            word_offsets = range(piece.first_word, piece.first_word + piece.n_words)
            word_usage.update(
                (piece.source, piece.id, offset) for offset in word_offsets
            )
    usage_histogram = Counter(
        (source, count) for (source, _, _), count in word_usage.items()
    )
    assert usage_histogram == {
        ("a", 1): 5000,
        ("b", 1): 1000,
        ("b", 2): 1000,
        ("c", 1): 1000,
        ("c", 2): 500,
    }


@pytest.mark.parametrize("slots", [1, 2, 3, 144, 30030, 10**12])
def test_golden_step_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_step(slots), slots) == 1


def test_whole_documents_handles_edge_case_rows(spark):
    rows = [
        (1, "w " * 120_000, "a"),
        (2, None, "a"),
        (3, "", "b"),
        (None, "w " * 5, None),
    ]
    rows += [(4, "w " * 5, "c")] * 2
    input_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(input_df, cyclic_weights([1, 2, 3])).whole_documents()
    assert mixed_df.columns == input_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 1, 4: 6, None: 3}
    assert_conflicting_columns_preserved(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    usage_df = mix_sources(documents(spark, rows), cyclic_weights([1])).usage()
    assert collect_sorted_rows(usage_df, "size", "target", "taken") == [
        (0, 0.0, 0)
    ] * len(rows)


def test_job_meets_targets_regardless_of_partitioning(spark, samples, request):
    data_dir = str(samples / "sf0.01")
    baseline = collect_sorted_rows(source_mix(spark, data_dir))
    request.getfixturevalue("many_partitions")
    rerun_df = source_mix(spark, data_dir)
    assert collect_sorted_rows(rerun_df) == baseline
    sampled_words = Counter()
    for _, size, _, target, n_words, source, _ in baseline:
        sampled_words[source, target] += n_words
        assert n_words <= 3 * size
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row[1] for row in baseline)
    )
