"""Exact top-k vector search with multi-resolution pruning on segment statistics.

For two vectors split into segments of length L, the sum over all segments of
``L * ((mean - mean')**2 + (std - std')**2)`` is a lower bound on their squared distance, and the
bound tightens as L decreases. Pairs whose bound cannot reach a query's current k-th best score are
pruned, from the coarsest level to the finest, and only the remaining pairs are scored exactly.

Queries and candidates are each partitioned into blocks of bounded size, and a task searches one
pair of blocks. Nothing is broadcast, so both sides may be of any size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardhouse.functions import ColumnOrName, as_column
from wardhouse.workers import prepare_workers

SEGMENT_LENGTHS = (32, 8, 2)

_MIN_WIDTH = 32
_CANDIDATE_BATCH_SIZE = 512
_COMPONENT_BATCH_SIZE = 1 << 18
_ROUNDING_TOLERANCE = 1e-9


class Metric(Enum):
    """Similarity metric for a pair of vectors. Higher is better, so distances are negated."""

    INNER_PRODUCT = "inner product"
    EUCLIDEAN = "negated squared distance"


def quantise(vector: ColumnOrName, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null unless all are finite."""
    vector = as_column(vector)
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(_is_finite(vector), quantised)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    metric: Metric = Metric.INNER_PRODUCT,
    skip_own_id: bool = True,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    query_block: int = 1 << 19,
    candidate_block: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``candidate_id`` and ``score``.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns them
    all. Integer vectors are scored in exact 64-bit arithmetic, others as doubles. Shorter vectors
    are zero-padded. Rows with a null id or vector, or a null or non-finite component, are ignored.
    Duplicate rows count once; if different vectors share an id, the best score is used.

    Block sizes are measured in vector components, so they bound task memory at any vector length.
    """
    spark = candidates.sparkSession
    prepare_workers(spark)
    element_types = (
        df.schema[vector].dataType.elementType for df in (queries, candidates)
    )
    sql_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    valid_queries, valid_candidates = (
        df.select(
            F.col(vector_id).cast("bigint").alias("id"),
            F.col(vector).cast(f"array<{sql_type}>").alias("vector"),
        ).where(F.col("id").isNotNull() & _is_finite(F.col("vector")))
        for df in (queries, candidates)
    )
    grid_rows = _blocks_for(valid_queries, query_block)
    min_grid_cols = math.ceil(spark.sparkContext.defaultParallelism / grid_rows)
    grid_cols = max(_blocks_for(valid_candidates, candidate_block), min_grid_cols)
    search = BlockSearch(k, metric, skip_own_id, tuple(segment_lengths))

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return search.best_pairs(query_table, candidate_table)

    by_query = _partition_and_replicate(
        valid_queries, "row", grid_rows, "column", grid_cols
    )
    by_candidate = _partition_and_replicate(
        valid_candidates, "column", grid_cols, "row", grid_rows
    )
    matches = by_query.cogroup(by_candidate).applyInArrow(
        search_tile, f"query_id bigint, candidate_id bigint, score {sql_type}"
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), "candidate_id"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "candidate_id", "score").where(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class Block:
    """Vectors sorted by id, with their squared norms and per-level segment statistics."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, width: int, segment_lengths: Sequence[int]) -> "Block":
        """Build a block from the ``id`` and ``vector`` columns, zero-padded to ``width``."""
        table = table.sort_by("id")
        list_array = table["vector"].combine_chunks()
        values = list_array.flatten().to_numpy()
        vectors = np.zeros((len(list_array), width), values.dtype)
        vectors[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
            values
        )
        norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        levels = [segment_statistics(vectors, length) for length in segment_lengths]
        return cls(table["id"].to_numpy(), vectors, norms, levels)


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound vector distances."""
    segments = vectors.reshape(len(vectors), -1, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


@dataclass(frozen=True)
class BlockSearch:
    """Top-k search of one query block against one candidate block."""

    k: int
    metric: Metric
    skip_own_id: bool
    segment_lengths: tuple[int, ...]

    def best_pairs(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the block's top ``k`` candidates for each query id."""
        dtype = queries.schema.field("vector").type.value_type.to_pandas_dtype()
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)]
        if len(queries) and len(candidates):
            query_block, candidate_block = self._blocks(queries, candidates)
            for batch in _growing_ranges(len(candidates)):
                thresholds = self._kth_best(query_block.ids, best[0], best[2])
                rows, cols = self.survivors(
                    query_block, candidate_block, batch, thresholds
                )
                scores = self._exact_scores(query_block, candidate_block, rows, cols)
                mask = scores >= thresholds[rows]
                matches = (
                    query_block.ids[rows[mask]],
                    candidate_block.ids[cols[mask]],
                    scores[mask],
                )
                best = self._leading(*map(np.concatenate, zip(best, matches)))
        return pa.table(best, names=["query_id", "candidate_id", "score"])

    def survivors(
        self,
        queries: Block,
        candidates: Block,
        cols: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs whose score bound meets the query's threshold at every level."""
        rows = np.arange(len(queries.ids))
        mask = (queries.ids[:, None] != candidates.ids[cols]) | (not self.skip_own_id)
        thresholds = thresholds - _ROUNDING_TOLERANCE * (
            queries.norms + candidates.norms[cols].max()
        )
        for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
            # The statistics preserve norms, so the distance bound upper-bounds the inner product.
            bound = query_stats[rows] @ candidate_stats[cols].T
            if self.metric is Metric.EUCLIDEAN:
                bound = 2 * bound - queries.norms[rows, None] - candidates.norms[cols]
            mask &= bound >= thresholds[rows, None]
            active_rows = mask.any(axis=1)
            active_cols = mask.any(axis=0)
            rows, cols = rows[active_rows], cols[active_cols]
            mask = mask[active_rows][:, active_cols]
        row_idx, col_idx = np.nonzero(mask)
        return rows[row_idx], cols[col_idx]

    def _blocks(self, *tables: pa.Table) -> list[Block]:
        step = math.lcm(*self.segment_lengths)
        lengths = (
            table["vector"].combine_chunks().value_lengths().to_numpy()
            for table in tables
        )
        width = step * max(math.ceil(max(arr.max() for arr in lengths) / step), 1)
        return [Block.of(table, width, self.segment_lengths) for table in tables]

    def _exact_scores(
        self, queries: Block, candidates: Block, rows: np.ndarray, cols: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows), queries.vectors.dtype)
        batch_size = max(_COMPONENT_BATCH_SIZE // queries.vectors.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            left = queries.vectors[rows[batch]]
            right = candidates.vectors[cols[batch]]
            if self.metric is Metric.EUCLIDEAN:
                left, right = left - right, right - left
            scores[batch] = np.einsum("ij,ij->i", left, right)
        return scores

    def _kth_best(
        self, ids: np.ndarray, query_ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return the score threshold for each query in ``ids``, from ``_leading``'s output."""
        last_idx = np.searchsorted(query_ids, ids, "right") - 1
        has_k_matches = last_idx - np.searchsorted(query_ids, ids) + 1 >= max(self.k, 1)
        thresholds = np.full(len(ids), -np.inf)
        thresholds[has_k_matches] = scores[last_idx[has_k_matches]]
        return thresholds

    def _leading(
        self, query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        """Return the top ``k`` distinct candidates per query, sorted by query and rank."""
        order = np.lexsort((-scores, candidate_ids, query_ids))
        is_first = np.ones(len(order), bool)
        is_first[1:] = (np.diff(query_ids[order]) != 0) | (
            np.diff(candidate_ids[order]) != 0
        )
        order = order[is_first]
        order = order[np.lexsort((-scores[order], query_ids[order]))]
        rank = np.arange(len(order)) - np.searchsorted(
            query_ids[order], query_ids[order]
        )
        return [
            values[order[rank < self.k]]
            for values in (query_ids, candidate_ids, scores)
        ]


def _growing_ranges(total: int) -> Iterator[np.ndarray]:
    """Yield index batches that start small, so a pruning threshold is available early."""
    start = 0
    while start < total:
        end = min(start + min(max(start, 32), _CANDIDATE_BATCH_SIZE), total)
        yield np.arange(start, end)
        start = end


def _blocks_for(df: DataFrame, block_size: int) -> int:
    total = df.agg(F.sum(F.greatest(F.size("vector"), F.lit(_MIN_WIDTH)))).first()[0]
    return math.ceil((total or 1) / block_size)


def _partition_and_replicate(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, num_replicas: int
) -> GroupedData:
    """Hash-partition rows by id and replicate each block once per block of the other side."""
    return (
        df.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
        )
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        .groupBy("row", "column")
    )


def _is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
