"""Test that records are split into shards of roughly equal byte size."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from wardhouse.llm.jobs import document_shards, read_table
from wardhouse.llm.sharding import assign_ranges_to_shards, shard_records, write_shards


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_only_oversized_groups_across_shards(spark):
    rng = random.Random(0)
    texts = [f"{i} " + "x" * rng.randrange(40) for i in range(4000)] * 2
    input_df = documents(
        spark, enumerate([*texts, *["a third of all the rows"] * 4000])
    )
    sharded_df = shard_records(input_df, 8, size=F.length("text"), part_bytes=10_000)
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.doc_id for row in rows) == list(range(12_000))
    assert_contiguous_slots(rows)

    shard_sizes = Counter()
    task_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += len(row.text)
        task_sizes[row.task] += len(row.text)
        shards_by_text[row.text].add(row.shard)
    assert all(
        abs(shard_sizes[shard] * 8 / shard_sizes.total() - 1) <= 0.02
        for shard in range(8)
    )
    assert max(task_sizes.values()) < 11_000
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "a third of all the rows"
    ]

    resharded_df = shard_records(input_df.repartition(7), 8, size=F.length("text"))
    assert collect_sorted_rows(resharded_df) == sorted(row[:-1] for row in rows)


def test_oversized_range_leaves_no_shard_empty():
    assert assign_ranges_to_shards(np.array([1, 1, 100, 1, 1]), 4).tolist() == [
        0,
        0,
        1,
        2,
        3,
    ]
    assert assign_ranges_to_shards(np.array([5, 5]), 4).tolist() == [0, 1]
    assert assign_ranges_to_shards(np.array([5, 5]), 1).tolist() == [0, 0]


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        *[(None, "x")] * 2,
        (3, "long " * 400_000),
        (4, "y"),
        (4, "z"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS shard"
    )
    stored_df = write_shards(
        shard_records(input_df, 40, size=F.length("text")), str(tmp_path / "some")
    )
    assert collect_sorted_rows(stored_df, "doc_id", "text") == collect_sorted_rows(
        input_df, "doc_id", "text"
    )
    assert_contiguous_slots(stored_df.collect())
    assert_conflicting_columns_preserved(stored_df)
    empty_df = shard_records(documents(spark, []), 40, size=F.length("text"))
    assert write_shards(empty_df, str(tmp_path / "none")).collect() == []


def test_job_assigns_all_documents_to_forty_balanced_shards(spark, samples):
    folder = str(samples / "sf0.01")
    rows = document_shards(spark, folder).collect()
    input_rows = read_table(spark, folder, "documents").collect()
    texts = {row.doc_id: row.text.encode() for row in input_rows}
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_contiguous_slots(rows)
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 40
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max(
        row.size for row in rows
    )
