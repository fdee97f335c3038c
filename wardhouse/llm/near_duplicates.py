"""Near-duplicate clustering with MinHash LSH, verifying every match on the full shingle sets.

1. Compute signatures and band keys in one pass over the texts. Texts with identical shingle sets
   are deduplicated to a single representative for the remaining steps.
2. Choose the most central document in each LSH bucket as its leader, and group the buckets by
   leader. A group that fits in one tile is resolved there. A larger group is hash-partitioned
   into tiles with the leader replicated to each, which connects near copies in linear time.
3. If a bucket in a large group still spans several clusters, compare the documents outside the
   leader's cluster with all the others, block by block. Documents with too many unique shingles to
   reach the threshold, such as pages that only share a passage, are pruned first.

A candidate pair is skipped only if it is already connected or cannot match. Each tile emits only
edges that merge clusters, so the pairs within a bucket are never materialised as rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.components import find_connected_components
from wardhouse.llm.frames import broadcast_if_small, get_unused_column_name
from wardhouse.llm.minhash import MinHash
from wardhouse.operators.joins import join_summary
from wardhouse.scratch import scratch_table
from wardhouse.workers import prepare_workers

BLOCK_SHINGLES = 1 << 20

# Each text counts as at least this many shingles, which also bounds the documents per block.
_MIN_WEIGHT = 256


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    ``block_shingles`` controls memory use per task; each task holds at most two blocks.

    Null texts and texts without words never match. Rows with the same id are treated as one
    document that can match on any of its texts. Rows with a null id have no component and are kept.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select(
        F.col(doc_id).cast("bigint").alias("id"),
        F.col(text).cast("binary").alias("text"),
        F.xxhash64(text).alias("text_hash"),
    )
    sketches = scratch_table(_compute_sketches(texts, minhash))
    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    canonical_ids = eligible.groupBy("digest").agg(F.min("id").alias("first"))
    duplicates = scratch_table(
        join_summary(eligible.select("id", "digest"), canonical_ids, ["digest"]).filter(
            "id != first"
        )
    )
    deduplicated = eligible.join(
        broadcast_if_small(duplicates), ["id", "digest"], "left_anti"
    )
    edges = _find_similarity_edges(deduplicated, texts, minhash, block_shingles).union(
        duplicates.select("id", "first")
    )
    component = F.coalesce("component", "id")
    return _with_components(sketches, edges).select(
        F.col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one document per cluster, with all its columns, and deduplicate rows that share an id."""
    key_col = get_unused_column_name(documents, "key")
    affected_ids = scratch_table(
        cluster_near_duplicates(documents, minhash, doc_id=doc_id, text=text)
        .groupBy(F.col(doc_id).alias(key_col))
        .agg(
            F.struct(F.every("kept").alias("kept"), F.count("*").alias("rows")).alias(
                "found"
            )
        )
        .filter("NOT found.kept OR found.rows > 1")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        join_keys = broadcast_if_small(ids.select(key_col))
        return documents.join(join_keys, F.col(doc_id) == F.col(key_col), how)

    unique_docs = filter_by_ids(affected_ids, "left_anti")
    repeated_ids = affected_ids.filter("found.kept")
    if repeated_ids.isEmpty():
        return unique_docs
    canonical_row = F.max_by(F.struct("*"), F.struct(text)).alias(key_col)
    deduplicated = (
        filter_by_ids(repeated_ids, "left_semi").groupBy(doc_id).agg(canonical_row)
    )
    return unique_docs.union(deduplicated.select(f"{key_col}.*"))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    @F.arrow_udf(
        "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
    )
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = [minhash.shingles(text or b"") for text in batch.to_pylist()]
        minima = [minhash.minima(shingles) for shingles in shingle_sets]
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": pa.array(
                (row.astype(np.uint8).tobytes() for row in minima), pa.binary()
            ),
            "bands": pa.array(map(minhash.bands, minima), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    return texts.withColumn("sketch", sketch_batch("text")).select(
        "id", "text_hash", "sketch.*"
    )


def _with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    components = find_connected_components(edges).withColumnRenamed("node", "id")
    return df.join(broadcast_if_small(components), "id", "left")


def _find_similarity_edges(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return enough edges to transitively connect all similar pairs that share an LSH bucket."""
    doc_bands = sketches.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared_bands = scratch_table(doc_bands.groupBy("band").count().filter("count > 1"))
    candidates = scratch_table(
        doc_bands.join(broadcast_if_small(shared_bands), "band")
        .groupBy("id", "n_shingles")
        .agg(F.collect_set("band").alias("bands"), F.sum("count").alias("centrality"))
    )
    signatures = scratch_table(
        sketches.join(broadcast_if_small(candidates.select("id")), "id", "left_semi")
        .select("id", "text_hash", "signature")
        .distinct()
    )
    candidate_texts = texts.join(
        broadcast_if_small(signatures), ["id", "text_hash"]
    ).distinct()

    members = candidates.select(
        "id", "n_shingles", "centrality", F.explode("bands").alias("band")
    )
    leader = F.min_by("id", F.struct(-F.col("centrality"), "id")).alias("leader")
    leaders = scratch_table(members.groupBy("band").agg(leader))
    buckets = members.join(broadcast_if_small(leaders), "band")
    return _CandidateComparator(
        scratch_table(candidate_texts), minhash, block_shingles
    ).links(buckets)


@dataclass(frozen=True)
class _CandidateComparator:
    """Compares candidate documents in tiles.

    ``suspects`` holds the texts and signatures of documents that share an LSH bucket.
    """

    suspects: DataFrame
    minhash: MinHash
    block_shingles: int

    def links(self, buckets: DataFrame) -> DataFrame:
        """Find the edges in ``buckets`` (columns ``band``, ``leader``, ``id``, ``n_shingles``)."""
        members = scratch_table(buckets.select("leader", "id", "n_shingles").distinct())
        block_counts = members.groupBy("leader").agg(
            self._blocks_for(F.lit(True)).alias("blocks")
        )
        large_groups = scratch_table(block_counts.filter("blocks > 1"))
        n_blocks = F.coalesce("blocks", F.lit(1))
        tiles = F.when(F.col("id") == F.col("leader"), _all_blocks(n_blocks)).otherwise(
            _assigned_block(n_blocks)
        )
        initial_cols = {
            "class": F.col("id"),
            "probe": F.lit(True),
            "target": F.lit(True),
        }
        sized_members = members.join(broadcast_if_small(large_groups), "leader", "left")
        edges = self._in_tiles(
            sized_members.withColumn("tile", F.explode(tiles)).withColumns(initial_cols)
        )
        if large_groups.isEmpty():
            return edges
        edges = scratch_table(edges)
        split_buckets = buckets.join(
            broadcast_if_small(large_groups), "leader", "left_semi"
        )
        return edges.union(
            self._across_blocks(
                self._hopeful(_unresolved_buckets(split_buckets, edges))
            )
        )

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Prune members that share too few shingles with their group to reach the threshold."""
        minhash = self.minhash

        @F.arrow_udf("array<bigint>")
        def compute_shingles(batch: pa.Array) -> pa.Array:
            shingle_sets = (
                minhash.shingles(text).view(np.int64) for text in batch.to_pylist()
            )
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        unshared_counts = (
            members.join(self.suspects, "id")
            .select(
                "leader",
                "id",
                "n_shingles",
                F.explode(compute_shingles("text")).alias("shingle"),
            )
            .groupBy("leader", "shingle")
            .agg(F.count("*").alias("uses"), F.min("id").alias("id"))
            .filter("uses = 1")
            .groupBy("leader", "id")
            .agg(F.count("*").alias("unshared"))
        )
        # The similarity bound only holds for a single text, so never prune ids with several texts.
        text_counts = self.suspects.groupBy("id").agg(F.count("*").alias("texts"))
        size, (numerator, denominator) = (
            F.col("n_shingles"),
            minhash.threshold.as_integer_ratio(),
        )
        can_match = (size - F.zeroifnull("unshared")) * denominator >= size * numerator
        stats = members.join(unshared_counts, ["leader", "id"], "left").join(
            text_counts, "id"
        )
        return scratch_table(
            stats.filter(can_match | (F.col("texts") > 1)).select(members.columns)
        )

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Compare members outside the leader's cluster with all members, one tile per block pair."""
        is_unmatched = F.col("class") != F.col("leader")
        grids = members.groupBy("leader").agg(
            self._blocks_for(is_unmatched).alias("rows"),
            self._blocks_for(F.lit(True)).alias("columns"),
        )
        grid_members = members.join(
            broadcast_if_small(scratch_table(grids.filter("rows > 0"))), "leader"
        )
        n_rows, n_cols = F.col("rows"), F.col("columns")
        probe_tiles = F.transform(
            _all_blocks(n_cols), lambda col: _assigned_block(n_rows)[0] * n_cols + col
        )
        target_tiles = F.transform(
            _all_blocks(n_rows), lambda row: row * n_cols + _assigned_block(n_cols)[0]
        )
        tiles = F.when(
            is_unmatched, F.array_union(probe_tiles, target_tiles)
        ).otherwise(target_tiles)
        roles = {
            "probe": is_unmatched
            & (F.expr("tile div columns") == _assigned_block(n_rows)[0]),
            "target": F.col("tile") % n_cols == _assigned_block(n_cols)[0],
        }
        return self._in_tiles(
            grid_members.withColumn("tile", F.explode(tiles)).withColumns(roles)
        )

    def _blocks_for(self, condition: Column) -> Column:
        weight = F.when(
            condition, F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
        ).otherwise(0)
        return F.least(
            F.ceil(F.sum(weight) / self.block_shingles), F.count_if(condition)
        )

    def _in_tiles(self, tile_members: DataFrame) -> DataFrame:
        minhash = self.minhash

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            # The spanning edges depend on row order, so sort to keep task retries deterministic.
            tile = tile.sort_by([("id", "ascending"), ("text_hash", "ascending")])
            shingle_sets = [minhash.shingles(text) for text in tile["text"].to_pylist()]
            signatures = np.frombuffer(
                b"".join(tile["signature"].to_pylist()), np.uint8
            )
            edges = minhash.spanning_links(
                shingle_sets,
                signatures.reshape(len(shingle_sets), -1),
                tile["class"].to_numpy(),
                *(
                    np.flatnonzero(tile[role].to_numpy())
                    for role in ("probe", "target")
                ),
            )
            endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
            return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})

        return (
            tile_members.select("leader", "tile", "id", "class", "probe", "target")
            .join(self.suspects, "id")
            .groupBy("leader", "tile")
            .applyInArrow(find_tile_edges, "one bigint, other bigint")
        )


def _unresolved_buckets(buckets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with ``leader`` set to the leader's cluster id."""
    clustered = _with_components(buckets, edges).withColumn(
        "class", F.coalesce("component", "id")
    )
    unresolved = scratch_table(
        clustered.groupBy("band")
        .agg(
            F.min(F.when(F.col("id") == F.col("leader"), F.col("class"))).alias(
                "leader"
            ),
            (F.min("class") != F.max("class")).alias("is_open"),
        )
        .filter("is_open")
    )
    members = clustered.drop("leader").join(broadcast_if_small(unresolved), "band")
    return scratch_table(
        members.select("leader", "id", "n_shingles", "class").distinct()
    )


def _assigned_block(n_blocks: Column) -> Column:
    """Hash the document id to a block index, returned as a single-element array."""
    return F.array(F.pmod(F.xxhash64("id"), n_blocks))


def _all_blocks(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)
