"""Join helpers for broadcast decisions, skewed keys and Bloom filtering."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import input_size_exceeds

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
SMALL_TABLE_BYTES = 1024 * 1024

# Sizing for ``bloom_filter_by_key``: the maximum number of 64-bit words, and the bits set per key.
FILTER_WORDS = 1 << 21
FILTER_BITS = 4

_KEYS_PER_WORD = 4
_BYTES_PER_FIELD = 16


def fits_broadcast_limit(rows: DataFrame) -> bool:
    """Measure whether ``rows`` take at most ``BROADCAST_LIMIT_BYTES``.

    Adaptive execution would find out too, but only after shuffling the large side of the join.
    Measuring computes ``rows``, so they should be checkpointed or cheap.
    """
    values_sql = ", ".join(f"cast(`{column}` AS string)" for column in rows.columns)
    row_bytes = f"octet_length(concat_ws('', {values_sql})) + {_BYTES_PER_FIELD * len(rows.columns)}"
    return (
        rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= BROADCAST_LIMIT_BYTES
    )


def broadcast_if_fits(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if it passes ``fits_broadcast_limit``."""
    return F.broadcast(rows) if fits_broadcast_limit(rows) else rows


def disable_broadcast_unless_small(table: DataFrame) -> DataFrame:
    """Prevent a stored table from being broadcast unless its files fit in ``SMALL_TABLE_BYTES``.

    Spark estimates a projection's size as a proportional share of the compressed files, which is
    far too low for ID columns. It would collect every ID on the driver even to join a small batch.
    """
    return (
        table.hint("shuffle_hash")
        if input_size_exceeds(table, SMALL_TABLE_BYTES)
        else table
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` just aggregated by ``key``, letting AQE split skewed keys.

    AQE only handles skew when both sides come directly from a shuffle. The summary is already
    partitioned by the join key and would skip that shuffle, so it is rebalanced first.
    """
    return rows.join(summary.hint("rebalance"), list(key), how)


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter over 64-bit key hashes that filters rows without shuffling them.

    It has at most ``FILTER_WORDS`` rows, so it can be broadcast regardless of the key count. The
    false positive rate is about 1% at ten million keys.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, rows: DataFrame, key_hash: Column, key_count: int | None = None
    ) -> "KeyFilter":
        """Build a filter from the key hashes of ``rows``. Pass ``key_count`` to reduce its size."""
        size = (
            FILTER_WORDS
            if key_count is None
            else min(FILTER_WORDS, key_count // _KEYS_PER_WORD + 1)
        )
        word_index, mask = _word_and_mask(key_hash, size)
        return cls(
            rows.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
            size,
        )

    def passed(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the ``rows`` whose key matches the filter, including false positives."""
        return self._join(rows, key_hash, "left_semi")

    def stopped(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the ``rows`` whose key is definitely not in the filter."""
        return self._join(rows, key_hash, "left_anti")

    def _join(self, rows: DataFrame, key_hash: Column, how: str) -> DataFrame:
        word_index, mask = _word_and_mask(key_hash, self.size)
        is_set = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return rows.join(F.broadcast(self.words), is_set, how)


def _word_and_mask(key_hash: Column, size: int) -> tuple[Column, Column]:
    one = F.lit(1).cast("bigint")
    offsets = (
        F.shiftrightunsigned(key_hash, 58 - 6 * n).bitwiseAND(63)
        for n in range(FILTER_BITS)
    )
    bits = (F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    return F.pmod(key_hash, F.lit(size)), reduce(Column.bitwiseOR, bits)


def bloom_filter_by_key(
    rows: DataFrame, batch: DataFrame, key: Sequence[str], batch_size: int | None = None
) -> DataFrame:
    """Filter ``rows`` to the keys in ``batch``, plus false positives, without shuffling ``rows``.

    ``batch_size`` is the number of rows in the batch, if known.
    """
    key_hash = F.xxhash64(*key)
    return KeyFilter.of(batch, key_hash, batch_size).passed(rows, key_hash)


def rows_among(rows: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi join a large table to a batch, using a Bloom filter to minimise the shuffle."""
    batch_keys = batch.select(*key).distinct()
    return join_summary(
        bloom_filter_by_key(rows, batch_keys, key), batch_keys, key, "left_semi"
    )
