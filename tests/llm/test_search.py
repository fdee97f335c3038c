"""Test exact top-k vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_arrow_table, collect_sorted_rows
from tests.llm.corpus import run_sql, with_conflicting_columns
from wardhouse.llm.definitions import NEAREST_EMBEDDINGS_SQL
from wardhouse.llm.jobs import nearest_embeddings
from wardhouse.llm.search import (
    SEGMENT_LENGTHS,
    Block,
    BlockSearch,
    Metric,
    quantise,
    segment_statistics,
    top_k,
)


def vectors(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )


@pytest.mark.parametrize("metric", Metric)
@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_block_search_matches_brute_force(spark, metric, kind):
    matrix = np.random.default_rng(0).integers(-3, 4, (600, 21)) * (
        1 if kind == "bigint" else 0.5
    )
    matrix[::3] = matrix[0]
    vectors_df = vectors(spark, list(enumerate(matrix.tolist())), kind)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = top_k(
        queries_df, vectors_df, 7, metric=metric, query_block=256, candidate_block=9600
    )
    expected = []
    for query_id in range(0, 600, 20):
        distances = ((matrix - matrix[query_id]) ** 2).sum(axis=1)
        scores = (
            matrix @ matrix[query_id] if metric is Metric.INNER_PRODUCT else -distances
        )
        ranked_ids = sorted(
            (i for i in range(600) if i != query_id), key=lambda i: -scores[i]
        )
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:7], 1)
        ]
    assert collect_sorted_rows(result_df) == expected


def test_lower_bounds_never_exceed_distance_and_tighten_at_each_level():
    left, right = np.random.default_rng(1).normal(size=(2, 500, 64))
    bounds = [
        (
            (segment_statistics(left, length) - segment_statistics(right, length)) ** 2
        ).sum(axis=1)
        for length in (*SEGMENT_LENGTHS, 1)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert np.allclose(bounds[-1], ((left - right) ** 2).sum(axis=1))


def test_lower_bounds_prune_most_candidates_for_smooth_vectors():
    random_walks = np.random.default_rng(2).normal(size=(400, 64)).cumsum(axis=1)
    block = Block.of(
        pa.table({"id": range(400), "vector": random_walks.tolist()}),
        64,
        SEGMENT_LENGTHS,
    )
    distances = ((random_walks[:, None] - random_walks) ** 2).sum(axis=2)
    search = BlockSearch(5, Metric.EUCLIDEAN, True, SEGMENT_LENGTHS)
    rows, _ = search.survivors(block, block, np.arange(400), -np.sort(distances)[:, 5])
    assert 400 * 5 <= len(rows) < 400 * 10


def test_top_k_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, None),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (0, [1.0, -0.001]),
    ]
    vectors_df = with_conflicting_columns(vectors(spark, rows, "float"))
    vectors_df = vectors_df.withColumn("embedding", quantise("embedding", 256))
    assert vectors_df.first().embedding == [256, -1]
    assert collect_sorted_rows(
        top_k(vectors_df.filter("vec_id != 1"), vectors_df, 5)
    ) == [
        (0, 1, 1, 65536),
        (0, 2, 2, 0),
        (2, 1, 0, 0),
        (2, 2, 1, 0),
    ]
    assert top_k(vectors_df, vectors(spark, []), 5).isEmpty()
    assert top_k(vectors(spark, []), vectors_df, 5).isEmpty()


def test_integer_scores_are_exact_beyond_double_precision(spark):
    large = 1 << 30
    vectors_df = vectors(spark, [(vec_id, [large, vec_id]) for vec_id in range(1, 900)])
    result_df = top_k(vectors_df.filter("vec_id = 1"), vectors_df, 2)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 899, large * large + 899),
        (1, 2, 898, large * large + 898),
    ]


def test_job_matches_sql_definition(spark, samples):
    folder = samples / "sf0.1"
    expected = run_sql(folder, "embeddings", NEAREST_EMBEDDINGS_SQL)
    assert_matches_arrow_table(nearest_embeddings(spark, str(folder)), expected)
