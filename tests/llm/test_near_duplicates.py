"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_matches_arrow_table, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    run_sql,
    with_conflicting_columns,
)
from wardhouse.llm.components import find_connected_components
from wardhouse.llm.definitions import NEAR_DUPLICATE_DOCUMENTS_SQL
from wardhouse.llm.jobs import near_duplicate_documents
from wardhouse.llm.minhash import MinHash
from wardhouse.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    cluster_near_duplicates,
)

STRICT_MINHASH = MinHash(threshold=Fraction(85, 100))


def reference_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        edge_roots = roots[src], roots[dst]
        roots = {
            node: min(edge_roots) if root in edge_roots else root
            for node, root in roots.items()
        }
    return roots


def brute_force_deduplicate(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + 5]) for start in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 85 * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), roots[i], roots[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate edited copies, many near the similarity threshold, and texts sharing a passage."""
    rng, texts = random.Random(3), [prose(0, 130)]
    for i in range(150):
        words = rng.choice(texts[: 1 + i // 3]).split()
        for edit in range(rng.choice([0, 1, 1, 2, 2, 3])):
            words[rng.randrange(len(words))] = f"edit{i}x{edit}"
        texts.append(" ".join(words))
    texts += [f"{prose(1, 100)} {prose(seed, 20)}" for seed in range(10, 50)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 3000])
def test_clusters_match_brute_force(spark, block_shingles, request):
    if block_shingles < BLOCK_SHINGLES:
        request.getfixturevalue("nothing_broadcast")
    texts = generate_near_duplicate_texts()
    input_df = documents(spark, enumerate(texts))
    clusters_df = cluster_near_duplicates(
        input_df, STRICT_MINHASH, block_shingles=block_shingles
    )
    assert collect_sorted_rows(clusters_df) == brute_force_deduplicate(texts)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words_a = prose(0, 104).split()
    words_b = prose(1, 104).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:89], words_b, words_b[:88])
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    texts += [prose(2, 100_000), prose(2, 99_000)]
    actual = collect_sorted_rows(
        cluster_near_duplicates(documents(spark, enumerate(texts)), STRICT_MINHASH)
    )
    assert [row[2] for row in actual[:4]] == [0, 0, 2, 3]
    assert actual == brute_force_deduplicate(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, prose(0)),
        (3, f"{prose(0)} more"),
        (7, prose(1)),
        (7, prose(1)),
        (8, None),
    ]
    rows += [(None, prose(0)), *((doc_id, prose(2)) for doc_id in range(100, 400))]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (7,),
        (8,),
        (100,),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_agreement_approximates_jaccard_similarity():
    agreement_rates = []
    for seed in range(200):
        words = prose(seed, 104).encode().split()
        signature_a, signature_b = (
            STRICT_MINHASH.minima(STRICT_MINHASH.shingles(b" ".join(w)))
            for w in (words, words[:89])
        )
        assert (
            STRICT_MINHASH.bands(signature_a) == STRICT_MINHASH.bands(signature_b)
        ).any()
        agreement_rates.append((signature_a == signature_b).mean())
    assert np.mean(agreement_rates) == pytest.approx(0.85, abs=0.01)
    assert min(agreement_rates) * STRICT_MINHASH.hashes >= STRICT_MINHASH.min_agreement


@pytest.mark.parametrize("edges_per_file", [1000, 50], ids=["broadcast", "shuffled"])
def test_connected_components_of_long_path_and_large_star(
    spark, monkeypatch, edges_per_file
):
    monkeypatch.setattr("wardhouse.llm.components.EDGES_PER_FILE", edges_per_file)
    path = list(range(-20, 60))
    random.Random(4).shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (5, 5),
        (999, 100),
    ]
    edges_df = spark.createDataFrame([*edges, (None, 1)], "one bigint, other bigint")
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert collect_sorted_rows(find_connected_components(edges_df)) == expected


def test_job_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    expected = run_sql(data_dir, "documents", NEAR_DUPLICATE_DOCUMENTS_SQL)
    assert_matches_arrow_table(near_duplicate_documents(spark, str(data_dir)), expected)
