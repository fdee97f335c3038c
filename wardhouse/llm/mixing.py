"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled on every pass and concatenated into a word stream, which is
split into fixed-size blocks. The schedule assigns each output slot to a source by mapping
golden-ratio points onto the sources' cumulative weights, so any contiguous range of slots closely
matches the target proportions. A source's k-th slot receives its k-th block.

The text column is scanned once to count words. All later steps are Spark expressions on narrow
rows, and only aggregates are collected to the driver.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.expressions import integer_divide, deterministic_uniform, word_count
from wardhouse.llm.frames import (
    broadcast_if_small,
    get_unused_column_name,
    with_exclusive_prefix_sum,
)
from wardhouse.operators.numbering import number_rows
from wardhouse.scratch import scratch_table

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""

GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights from a mapping. Unlisted sources are excluded from the mix."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        numbered = number_rows(flagged, "number", ["unnamed", "source"])
        weight = F.lit([float(w) for w in weights])[
            (F.col("number") - 1) % len(weights)
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    - ``sizes``: ``id``, ``source`` and ``size`` of every document.
    - ``sources``: ``source``, ``source_size``, ``weight`` and ``target``.
    - ``pieces``: the document segments in the mix. Each row places ``n_words`` words of document
      ``id`` from ``source``, starting at ``first_word``, at ``slot_offset`` within block ``slot``.
    """

    documents: DataFrame
    key: Column
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source statistics and sampled word count (``taken``)."""
        doc_usage = self.pieces.groupBy(F.struct("id", "source").alias("document")).agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return (
            _join_sources(self.sizes, self.sources)
            .join(doc_usage, F.struct("id", "source") == F.col("document"), "left")
            .withColumn("taken", F.zeroifnull("taken"))
            .drop("document")
        )

    def whole_documents(self) -> DataFrame:
        """Return each input row as many times as it is sampled, in no particular order.

        A document truncated at its source's target counts if at least half of it is sampled.
        """
        plan_col = get_unused_column_name(self.documents, "plan")
        n_copies = F.round(F.try_divide("taken", "size")).cast("int")
        plan = F.struct(F.struct("id", "source").alias("key"), n_copies.alias("times"))
        copy_counts = scratch_table(
            self.usage().filter(n_copies > 0).select(plan.alias(plan_col))
        )
        return (
            self.documents.join(
                broadcast_if_small(copy_counts), self.key == F.col(plan_col)["key"]
            )
            .withColumn(
                plan_col, F.explode(F.sequence(F.lit(1), F.col(plan_col)["times"]))
            )
            .drop(plan_col)
        )


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    share: float = 1.0,
    max_passes: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated to the sources by weight.

    Each target is capped at ``max_passes`` times the source size, and the excess is redistributed
    to the other sources by weight. Targets are met to the nearest word, so only a source's last
    block can be partial. The plan is deterministic for the same rows and ``seed``.

    A null source is treated as a regular source. Null and empty texts have size 0 and are never
    sampled. Rows with the same source and id, including a null id, are treated as one document
    and their sizes are summed.
    """
    key = F.struct(F.col(doc_id).alias("id"), F.col(source).alias("source"))
    sizes = scratch_table(
        documents.groupBy(key["id"].alias("id"), key["source"].alias("source")).agg(
            F.sum(word_count(F.col(text))).alias("size")
        )
    )
    weighted = weighting(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_targets(scratch_table(weighted), share, max_passes)
    blocks = _shuffled_blocks(_join_sources(sizes, sources), block_words, seed)
    segments = blocks.join(_build_schedule(sources, block_words), "block").drop("block")
    return MixPlan(documents, key, sizes, sources, segments)


def golden_step(n_slots: int) -> int:
    """Return a step close to ``n_slots`` divided by the golden ratio.

    The step is coprime with ``n_slots``, so its multiples visit every slot exactly once. The
    candidate with the smallest sum of continued-fraction terms is chosen for the most even spread.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, n_slots
        while step:
            total += dividend // step
            dividend, step = step, dividend % step
        return total

    ideal = round(n_slots * GOLDEN_FRACTION)
    candidates = (
        step
        for step in range(max(ideal - 64, 1), ideal + 65)
        if math.gcd(step, n_slots) == 1
    )
    return min(
        candidates,
        key=lambda step: (sum_partial_quotients(step % n_slots), abs(step - ideal)),
    )


def _quota() -> Column:
    return F.round("target").cast("bigint")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = broadcast_if_small(sources.withColumnRenamed("source", "name"))
    return df.join(source_lookup, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _with_targets(sources: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Add ``target`` word counts, iteratively redistributing the excess from capped sources."""
    cap = F.col("source_size") * max_passes
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, cap.cast("double"))
            )
        scale = next_scale


def _shuffled_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and pack their segments into blocks, up to its quota."""
    last_pass = integer_divide(_quota() - 1, F.col("source_size"))
    doc_passes = doc_sizes.filter((F.col("size") > 0) & (_quota() > 0)).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), last_pass))
    )
    doc_offsets = with_exclusive_prefix_sum(
        doc_passes,
        "before",
        F.col("size"),
        group=["source", "pass"],
        place=deterministic_uniform("id", "pass", F.lit(seed)),
        ties=["id"],
    )
    start = F.col("pass") * F.col("source_size") + F.col("before")
    end = F.least(start + F.col("size"), _quota())
    block_ids = F.sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    block_start = F.col("number") * block_words
    segment_start = F.greatest(start, block_start)
    return (
        doc_offsets.filter(start < end)
        .withColumn("number", F.explode(block_ids))
        .select(
            F.struct("source", "number").alias("block"),
            "source",
            "id",
            (segment_start - block_start).alias("slot_offset"),
            (segment_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - segment_start).alias("n_words"),
        )
    )


def _build_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Map each ``slot`` to a ``block``, keyed by source and the slot's rank within that source."""
    n_blocks = integer_divide(_quota() + (block_words - 1), block_words)
    block_counts = sources.select("source", n_blocks.alias("blocks")).filter(
        "blocks > 0"
    )
    n_slots = block_counts.agg(F.sum("blocks")).first()[0] or 1
    intervals = with_exclusive_prefix_sum(
        block_counts,
        "low",
        F.col("blocks"),
        group=[],
        place=deterministic_uniform("source"),
        ties=["source"],
    ).withColumn("high", F.col("low") + F.col("blocks") - 1)

    # Bin the points and intervals to turn the range join into an equi-join.
    bin_size = math.isqrt(n_slots)
    bins = F.sequence(
        integer_divide(F.col("low"), bin_size), integer_divide(F.col("high"), bin_size)
    )
    point = (F.col("id").cast("decimal(19,0)") * golden_step(n_slots) % n_slots).cast(
        "bigint"
    )
    points = sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        integer_divide(point, bin_size).alias("cell"),
    )
    source_bins = broadcast_if_small(
        scratch_table(intervals.withColumn("cell", F.explode(bins)))
    )
    assignments = (
        points.join(source_bins, "cell")
        .filter("point BETWEEN low AND high")
        .select("slot", "source")
    )
    ranked = with_exclusive_prefix_sum(
        assignments,
        "number",
        F.lit(1),
        group=["source"],
        place=F.col("slot") / n_slots,
        ties=["slot"],
    )
    return ranked.select("slot", F.struct("source", "number").alias("block"))
