"""DataFrame helpers for schema conformance, unions, caching and date spines."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.functions import ColumnOrName, as_column
from wardhouse.sources.filesystem import Location

# Above this input size, a few extra jobs or files are cheaper than shuffling full rows.
BULK_BYTES = 8 * 1024 * 1024


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimiser prune the joins and unions that use it."""
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def conform_to_schema(
    rows: DataFrame, schema: StructType, *, keep_others: bool = False
) -> DataFrame:
    """Match columns to ``schema`` by case-insensitive name and cast them to its types.

    A missing column fails immediately. A value that cannot be cast fails the job, whether or not
    the session is in ANSI mode.
    """
    source_fields = {field.name.lower(): field for field in rows.schema}
    columns: list[Column | str] = []
    for field in schema:
        actual = source_fields.pop(field.name.lower(), None)
        if actual is not None and (actual.name, actual.dataType) == (
            field.name,
            field.dataType,
        ):
            columns.append(field.name)
        else:
            columns.append(_cast_or_fail(field.name, field.dataType.simpleString()))
    if keep_others:
        columns.extend(f"`{field.name}`" for field in source_fields.values())
    is_unchanged = (
        all(isinstance(column, str) for column in columns) and columns == rows.columns
    )
    return rows if is_unchanged else rows.select(*columns)


def _cast_or_fail(name: str, type_name: str) -> Column:
    value = F.col(name)
    cast_value = value.try_cast(type_name)
    error_message = F.concat(
        F.lit(f"{name} is not a valid {type_name}: "), value.cast("string")
    )
    cast_error = F.when(value.isNotNull(), F.raise_error(error_message))
    return F.coalesce(cast_value, cast_error).alias(name)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labels(spark: SparkSession, column: str, values: Iterable[str | date]) -> DataFrame:
    """Build a small DataFrame with one row per value, so reports can include empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def input_size_exceeds(rows: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the input files total more than ``threshold_bytes``, without running a job."""
    file_sizes = (
        Location.of_url(rows.sparkSession, url).size for url in rows.inputFiles()
    )
    return any(total > threshold_bytes for total in accumulate(file_sizes))


def is_bulk(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` total more than ``BULK_BYTES``."""
    return input_size_exceeds(rows, BULK_BYTES)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day in ``[start, end]``, or none if the bounds are null or reversed."""
    start, end = as_column(start), as_column(end)
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def build_date_spine(rows: DataFrame, date_col: ColumnOrName) -> DataFrame:
    """Build a ``day`` column with every date from the minimum to the maximum of ``date_col``."""
    bounds = rows.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(explode_date_range("first", "last").alias("day"))


def distinct_days(rows: DataFrame, date_col: ColumnOrName) -> list[date]:
    """Collect the distinct non-null dates in order. The date range bounds the result's size."""
    return sorted(row[0] for row in rows.select(date_col).dropna().distinct().collect())
