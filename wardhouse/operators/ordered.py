"""Skew-resistant running aggregates over ordered groups.

A window function processes a whole group in one task, which fails when one patient or class holds
a large share of the table. Here rows are range-partitioned by both the grouping and the ordering
columns, so a large group spans many similarly sized partitions, identified by ``_slice``. Each
partition is scanned independently and combined with the group's aggregate over earlier partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions import ColumnOrName
from wardhouse.scratch import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum, which is 0 if there are no values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum, which is null if there are no values."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum, which is null if there are no values."""
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned by ``build_ordered_groups``.

    Each method adds columns and preserves the partitioning. ``gathered`` holds the rows of
    ``sliced``, repartitioned so that each ``_slice`` is processed by its own task.
    """

    sliced: DataFrame
    gathered: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop("_slice")

    def with_preceding(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add aggregates over the rows of the group that come strictly before each row."""
        preceding_window = (
            Window.partitionBy("_slice", *self.group)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_cols = {
            name: agg.combine(
                agg.aggregate(agg.value).over(preceding_window),
                F.col(f"_carried.{name}"),
            )
            for name, agg in aggregates.items()
        }
        join_condition = (F.col("_slice") == F.col("_into")) & (
            F.struct(*self.group) == F.col("_group")
        )
        # Only a partition's first group can start in an earlier partition, so the broadcast holds
        # at most one row per shuffle partition.
        joined_df = self.gathered.join(
            F.broadcast(self._carried(aggregates)), join_condition, "left"
        )
        return self._with_rows(
            joined_df.withColumns(running_cols).drop("_into", "_group", "_carried")
        )

    def with_previous(self, output_col: str, input_col: str) -> "OrderedGroups":
        """Add the value of ``input_col`` from the group's previous row, like ``lag``."""
        previous_row = running_max(
            F.struct(*self.order, F.col(input_col).alias("_value"))
        )
        df = self.with_preceding(**{output_col: previous_row}).sliced
        return self._with_rows(df.withColumn(output_col, F.col(f"{output_col}._value")))

    def with_run_number(self, output_col: str, is_run_start: Column) -> "OrderedGroups":
        """Number each group's runs of rows from 1; ``is_run_start`` marks each run's first row."""
        start_flag = is_run_start.cast("bigint")
        df = self.with_preceding(**{output_col: running_sum(start_flag)}).sliced
        return self._with_rows(
            df.withColumn(output_col, F.col(output_col) + start_flag)
        )

    def _with_rows(self, df: DataFrame) -> "OrderedGroups":
        return replace(self, sliced=df, gathered=df)

    def _carried(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Aggregate each group's earlier partitions, for every partition after its first."""
        partial_aggs = self.sliced.groupBy(*self.group, "_slice").agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        group_window = Window.partitionBy(*self.group).orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = (
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
        return partial_aggs.select(
            F.when(F.row_number().over(group_window) > 1, F.col("_slice")).alias(
                "_into"
            ),
            F.struct(*self.group).alias("_group"),
            F.struct(*prefix_aggs).alias("_carried"),
        ).filter("_into IS NOT NULL")


def build_ordered_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Partition ``df`` for running aggregates. ``order_cols`` should have no ties within a group.

    Range boundaries are sampled, so the result is checkpointed to give every reader and retried
    task the same partitions. Results do not depend on where the boundaries fall.
    """
    range_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )
    range_df = checkpoint(range_df)
    # Hash partitioning on the window key would send several range partitions to the same task.
    repartitioned_df = range_df.repartitionById(
        max(range_df.rdd.getNumPartitions(), 1), "_slice"
    )
    return OrderedGroups(
        range_df, repartitioned_df, tuple(group_cols), tuple(order_cols)
    )


def distribution(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with their ``count``, ``below`` and ``group_size``.

    ``below`` counts the rows with a smaller value. Null values are skipped, but a null grouping
    key forms its own group. The group size comes from a subtotal row that sorts first in its
    group, which avoids a skewed join on a few large groups.
    """
    has_value = F.col(value_col).isNotNull()
    grouping_sets = [[*group_cols, value_col], list(group_cols)]
    counts = (
        df.filter(has_value).groupingSets(grouping_sets, *group_cols, value_col).count()
    )
    cumulative_counts = build_ordered_groups(
        counts, group_cols, [value_col]
    ).with_preceding(
        group_size=running_sum(F.when(~has_value, F.col("count"))),
        below=running_sum(F.when(has_value, F.col("count"))),
    )
    return cumulative_counts.rows.filter(has_value)


def exact_quantile(value_col: str, fraction: Fraction) -> Column:
    """Aggregate a ``distribution`` to the value at rank ``ceil(fraction * group_size)``."""
    reaches_rank = (
        f"(below + count) * {fraction.denominator} >= group_size * {fraction.numerator}"
    )
    return F.min(F.when(F.expr(reaches_rank), F.col(value_col)))
