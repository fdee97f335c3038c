"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.joins import fits_broadcast_limit

ORDER_BUCKETS = 4096


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any columns with the same names.

    The fields are emitted by a generator, which stops a downstream filter from recomputing them.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    temp_names = [
        get_unused_column_name(df, f"field_{i}") for i in range(len(field_names))
    ]
    expanded = df.select("*", F.inline(F.array(struct_col)).alias(*temp_names))
    return expanded.withColumns(dict(zip(field_names, map(F.col, temp_names)))).drop(
        *temp_names
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a materialised table if its measured size fits the limit; otherwise joins shuffle."""
    return F.broadcast(table) if fits_broadcast_limit(table) else table


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    group: Sequence[str],
    place: Column,
    ties: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, for groups of any size.

    Rows are ordered by ``place``, which must be uniformly distributed over [0, 1), then by
    ``ties``. Each group is split into ``ORDER_BUCKETS`` range buckets over that interval. Each
    bucket is summed independently and offset by the total of the preceding buckets.
    """
    bucket = F.struct(*group, F.floor(place * ORDER_BUCKETS).alias("number"))
    bucketed = df.withColumns({"_stretch": bucket, "_place": place, "_value": value})
    preceding = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(*(F.col("_stretch")[column] for column in group))
        .orderBy("_stretch.number")
        .rowsBetween(*preceding)
    )
    offsets = (
        bucketed.groupBy("_stretch")
        .agg(F.sum("_value").alias("_total"))
        .select(
            "_stretch", F.zeroifnull(F.sum("_total").over(group_window)).alias("_start")
        )
    )
    bucket_window = (
        Window.partitionBy("_stretch").orderBy("_place", *ties).rowsBetween(*preceding)
    )
    prefix_sum = F.col("_start") + F.zeroifnull(F.sum("_value").over(bucket_window))
    return bucketed.join(offsets, "_stretch").select(
        *df.columns, prefix_sum.alias(output_col)
    )
