"""Gap-free surrogate keys without sorting all rows in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.scratch import checkpoint


def number_rows(
    df: DataFrame, output_col: str, order_cols: Sequence[str], after: int = 0
) -> DataFrame:
    """Add row numbers as ``output_col``, ordered by ``order_cols`` and starting at ``after + 1``.

    Rows are sorted across partitions, numbered within each, and offset by the row count of the
    preceding partitions. Only one row per partition is collected. If ``order_cols`` has no ties,
    the numbering is deterministic, and the checkpoint keeps it stable if an executor is lost.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_cols).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_position"), F.count("*")).collect()
    )

    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = after + 1 - first_position
        after += row_count
    offset_sql = f"array({', '.join(map(str, offsets))})[_partition]"
    return sorted_df.selectExpr(
        f"_position + {offset_sql} AS {output_col}", *df.columns
    )
