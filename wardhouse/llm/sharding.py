"""Split records into shards of near-equal byte size using sampled range boundaries.

Each record gets a 64-bit key with its group hash in the high bits and its id hash in the low bits,
so a group's records are contiguous and in pseudo-random order. Size-weighted samples of the keys
give quantile boundaries; the resulting ranges are measured, and oversized ones are resampled and
split. Consecutive ranges are merged into shards, and the records are range-partitioned once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions import ColumnOrName, as_column
from wardhouse.llm.expressions import deterministic_uniform
from wardhouse.llm.frames import get_unused_column_name
from wardhouse.scratch import scratch_table
from wardhouse.workers import prepare_workers

SAMPLES_PER_RANGE = 16

_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1


@dataclass(frozen=True)
class KeyRanges:
    """Sorted non-empty key ranges, each with its minimum and maximum key."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    rows: np.ndarray


def shard_records(
    df: DataFrame,
    num_shards: int,
    *,
    size: ColumnOrName,
    group: ColumnOrName = "text",
    record_id: ColumnOrName = "doc_id",
    tolerance: float = 0.02,
    part_bytes: int = 512 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a gapless, zero-based ``slot`` within it to each record.

    Shard sizes deviate from the mean by about ``tolerance``, or by the largest record if that is
    more. A group stays in one shard unless it exceeds that margin, in which case it is split by
    id. Each output partition holds at most about ``part_bytes`` of a single shard, sorted by slot,
    so a shard may be far larger than a task. The driver collects two boundaries per partition or
    per ``tolerance`` of a shard, chosen from ``SAMPLES_PER_RANGE`` sampled keys.

    The result depends only on the rows and the ``seed``. A null size counts as 0, and a null group
    or id is treated as a regular value. Rows with the same group and id get adjacent slots.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    prepare_workers(spark)
    group_hash, id_hash = (
        F.xxhash64(as_column(col), F.lit(seed)) for col in (group, record_id)
    )
    key = group_hash.bitwiseAND(~_ID_MASK).bitwiseOR(id_hash.bitwiseAND(_ID_MASK))
    weight = F.greatest(as_column(size).cast("bigint"), F.lit(0))
    keys = scratch_table(df.select(key.alias("key"), weight.alias("size")))

    ranges = _split_key_ranges(keys, num_shards, tolerance, part_bytes)
    shard_ids = assign_ranges_to_shards(ranges.size, num_shards)
    shard_starts = np.searchsorted(shard_ids, shard_ids)
    byte_offsets, row_offsets = (
        np.cumsum(arr) - arr for arr in (ranges.size, ranges.rows)
    )
    part_in_shard = (byte_offsets - byte_offsets[shard_starts]) // part_bytes
    is_new_part = (np.diff(shard_ids, prepend=-1) != 0) | (
        np.diff(part_in_shard, prepend=-1) != 0
    )
    parts = {
        "shard": shard_ids[is_new_part],
        "first_slot": (row_offsets - row_offsets[shard_starts])[is_new_part],
    }

    part_col = get_unused_column_name(df, "part")
    part_id_col = get_unused_column_name(df, "part_number")
    part_window = Window.partitionBy(part_id_col).orderBy(key, group_hash, id_hash)
    slot = F.col(part_col)["first_slot"] + F.row_number().over(part_window) - 1
    return (
        df.withColumn(
            part_col, _lookup_range(spark, key, ranges.low[is_new_part], **parts)
        )
        .withColumn(part_id_col, F.col(part_col)["number"].cast("int"))
        .repartitionById(max(len(parts["shard"]), 1), part_id_col)
        .withColumns({"shard": F.col(part_col)["shard"].cast("int"), "slot": slot})
        .drop(part_col, part_id_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write sharded records to a new folder, partitioned by shard, and read them back."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def assign_ranges_to_shards(sizes: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign consecutive ranges to shards, giving each a near-equal share of the remaining size."""
    ends = np.cumsum(sizes)
    midpoints = ends - sizes / 2
    boundary_flags = np.zeros(len(sizes), np.int64)
    start = 0
    for remaining_shards in range(num_shards, max(num_shards - len(sizes), 0) + 1, -1):
        offset = ends[start] - sizes[start]
        split_idx = np.searchsorted(
            midpoints, offset + (ends[-1] - offset) / remaining_shards
        )
        start = max(min(split_idx, len(sizes) - remaining_shards + 1), start + 1)
        boundary_flags[start] = 1
    return np.cumsum(boundary_flags)


def _split_key_ranges(
    keys: DataFrame, num_shards: int, tolerance: float, part_bytes: int
) -> KeyRanges:
    """Split key ranges until each fits the size limit, is one small group, or is a single key."""
    total, max_size = keys.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    size_limit = max(min(tolerance * total / num_shards, part_bytes), 1)
    starts = np.array([np.iinfo(np.int64).min])
    while True:
        ranges = _measure_ranges(keys, starts)
        is_single_group = ranges.low >> _ID_BITS == ranges.high >> _ID_BITS
        range_limits = np.where(is_single_group, max(size_limit, max_size), size_limit)
        oversized = (ranges.size > range_limits) & (ranges.low < ranges.high)
        if not oversized.any():
            return ranges
        # Split off the last key or group so an oversized range shrinks regardless of the sample.
        splits = np.append(
            _quantile_keys(keys, ranges, oversized, size_limit), ranges.high[oversized]
        )
        in_group = is_single_group[np.searchsorted(ranges.low, splits, "right") - 1]
        groups, split_counts = np.unique(
            splits[~in_group] & ~_ID_MASK, return_counts=True
        )
        large_group_ends = groups[split_counts > 1] + (_ID_MASK + 1)
        starts = np.unique(
            np.concatenate([ranges.low, splits[in_group], groups, large_group_ends])
        )


def _measure_ranges(keys: DataFrame, starts: np.ndarray) -> KeyRanges:
    totals = keys.groupBy(
        _lookup_range(keys.sparkSession, F.col("key"), starts)["number"]
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
    )
    table = totals.select("low", "high", "size", "rows").toArrow().sort_by("low")
    return KeyRanges(*(column.to_numpy() for column in table.columns))


def _quantile_keys(
    keys: DataFrame, ranges: KeyRanges, oversized: np.ndarray, size_limit: float
) -> np.ndarray:
    """Return split keys about ``size_limit / 2`` bytes apart, from a size-weighted sample."""
    step = size_limit / SAMPLES_PER_RANGE
    range_info = _lookup_range(
        keys.sparkSession, F.col("key"), ranges.low, overfull=oversized
    )
    sample = (
        keys.filter(
            deterministic_uniform("key", F.lit(len(ranges.low))) * step < F.col("size")
        )
        .filter(range_info["overfull"] == 1)
        .groupBy("key")
        .agg(F.greatest(F.sum("size"), F.lit(step)).alias("weight"))
        .toArrow()
        .sort_by("key")
    )
    cumulative_weights = np.cumsum(sample["weight"].to_numpy())
    quantiles = np.arange(
        size_limit / 2, cumulative_weights.max(initial=0), size_limit / 2
    )
    return sample["key"].to_numpy()[np.searchsorted(cumulative_weights[:-1], quantiles)]


def _lookup_range(
    spark: SparkSession, key: Column, starts: np.ndarray, **attrs: np.ndarray
) -> Column:
    """Return a struct with the index (``number``) and ``attrs`` of the range containing ``key``."""
    broadcast_ranges = spark.sparkContext.broadcast((starts, attrs))
    field_names = ["number", *attrs]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in field_names))
    def search(key_batch: pa.Array) -> pa.Array:
        boundaries, range_attrs = broadcast_ranges.value
        indices = np.searchsorted(boundaries, key_batch.to_numpy(), "right") - 1
        columns = [
            indices,
            *(values[indices].astype(np.int64) for values in range_attrs.values()),
        ]
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), names=field_names
        )

    return search(key)
