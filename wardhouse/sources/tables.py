"""Parquet tables that never expose partial writes to readers.

A table that has not been written yet reads as empty, and its first write creates it.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from wardhouse.days import Days, is_in_days
from wardhouse.operators.frames import (
    conform_to_schema,
    distinct_days,
    empty_frame,
    is_bulk,
    union_by_name,
)
from wardhouse.operators.joins import rows_among
from wardhouse.scratch import scratch_table
from wardhouse.sources.filesystem import Location

# Hexadecimal IDs make up much of every table. Snappy does not compress them; zstd halves their size.
COMPRESSION = "zstd"

# Maximum number of date partitions a task can write before its files become too small.
DAYS_PER_TASK = 128


def can_write_without_shuffle(df: DataFrame, days: Days | None) -> bool:
    """Return whether each task can write one reasonably sized file per day without a shuffle."""
    return days is not None and len(days) <= DAYS_PER_TASK and is_bulk(df)


class DatePartitionedTable:
    """A table partitioned as ``<day_column>=yyyy-MM-dd`` and written in whole partitions.

    Files are sorted by ``sort_by`` to enable data skipping with Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.day_column = day_column
        self.sort_by = sort_by

    def days(self, requested_days: Days | None = None) -> list[date]:
        """List partition dates, optionally limited to ``requested_days``. Partitions may be empty."""
        if requested_days is not None and len(requested_days) == 1:
            return [day for day in requested_days if self._folder(day).exists()]
        stored_days = set(
            map(date.fromisoformat, self.location.partition_values(self.day_column))
        )
        return sorted(
            stored_days
            if requested_days is None
            else stored_days.intersection(requested_days)
        )

    def days_with_rows(self, requested_days: Days | None = None) -> list[date]:
        """List the dates of non-empty partitions, optionally limited to ``requested_days``."""
        stored_days = self.days(requested_days)
        return (
            distinct_days(self.read(stored_days), self.day_column)
            if stored_days
            else []
        )

    def read(self, days: Days | None = None, *, all_columns: bool = False) -> DataFrame:
        """Read the partitions for ``days`` (all if None) without listing files in other partitions.

        ``all_columns`` appends any columns found in the files but not declared in the schema.
        """
        if days is None:
            paths = [self.location.path] if self.location.exists() else []
        else:
            paths = [self._folder(day).path for day in self.days(days)]
        if not paths or (all_columns and not self.days(days)):
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.options(
            basePath=self.location.path, pathGlobFilter="*.parquet"
        )
        if all_columns:
            stored_df = reader.parquet(*paths, mergeSchema=True)
            return conform_to_schema(stored_df, self.schema, keep_others=True)
        return reader.schema(self.schema).parquet(*paths).selectExpr(*self.schema.names)

    def replace(
        self, df: DataFrame, days: Days | None, *, grouped_by_day: bool = False
    ) -> None:
        """Overwrite the partitions for ``days`` (all if None), emptying any with no rows in ``df``.

        Spark stages the files and moves each partition into place once all tasks have finished.
        Inputs that are small or span many days are first rebalanced by day to avoid small files.
        Set ``grouped_by_day`` to skip that shuffle if tasks already hold enough rows per day.
        """
        old_files = {day: self._folder(day).names() for day in self.days(days)}
        df = conform_to_schema(df, self.schema, keep_others=True)
        is_multi_day = days is None or len(days) > 1
        if (
            is_multi_day
            and not grouped_by_day
            and not can_write_without_shuffle(df, days)
        ):
            df = df.hint("rebalance", self.day_column)
        if self.sort_by:
            df = df.sortWithinPartitions(self.day_column, *self.sort_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.day_column).parquet(
            self.location.path, compression=COMPRESSION
        )
        self.clear(
            [
                day
                for day, files in old_files.items()
                if self._folder(day).names() == files
            ]
        )

    def clear(self, days: Days) -> None:
        """Truncate the existing partitions for ``days``."""
        for day in self.days(days) if days else []:
            empty_df = empty_frame(self.spark, self.schema).drop(self.day_column)
            empty_df.write.mode("overwrite").parquet(self._folder(day).path)

    def keep_only(
        self, filter_fn: Callable[[DataFrame], DataFrame], days: Days
    ) -> None:
        """Rewrite the partitions for ``days``, keeping only the rows returned by ``filter_fn``.

        Replacing a partition is not atomic, and these rows may exist nowhere else. They are backed
        up first so that ``finish_removal`` can restore a partition lost during the overwrite.
        """
        if days:
            _write_folder(filter_fn(self.read(days, all_columns=True)), self._set_aside)
            self._put_back(self.spark.read.parquet(self._set_aside.path), days)
        self.finish_removal()

    def finish_removal(self) -> None:
        """Restore any partitions lost by an interrupted ``keep_only``, then clear the backup."""
        if not (self._set_aside / "_SUCCESS").exists():
            return
        backup_df = self.spark.read.parquet(self._set_aside.path)
        if days := distinct_days(backup_df, self.day_column):
            if missing_days := set(days).difference(self.days_with_rows(days)):
                self._put_back(
                    backup_df.filter(is_in_days(self.day_column, missing_days)),
                    missing_days,
                )
            _write_folder(empty_frame(self.spark, self.schema), self._set_aside)

    @property
    def _set_aside(self) -> Location:
        return self.location / "_removal" / "kept"

    def _put_back(self, df: DataFrame, days: Days) -> None:
        self.replace(df, days)

    def _folder(self, day: date) -> Location:
        return self.location / f"{self.day_column}={day}"


class BatchedTable(DatePartitionedTable):
    """A date-partitioned table that is appended to in batches and subpartitioned by batch ID."""

    def add(
        self, df: DataFrame, batch_id: int, *, grouped_by_day: bool = False
    ) -> None:
        """Write a batch idempotently: a replayed batch overwrites its previous output."""
        batch_df = conform_to_schema(df, self.schema).withColumn(
            "batch", F.lit(batch_id)
        )
        if not grouped_by_day:
            batch_df = batch_df.hint("rebalance", self.day_column)
        writer = batch_df.write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.day_column, "batch"
        )
        writer.parquet(self.location.path, compression=COMPRESSION)

    def clear(self, days: Days) -> None:
        """Truncate the partitions for ``days``, including all their batches."""
        empty_df = empty_frame(self.spark, self.schema).withColumn("batch", F.lit(0))
        self._put_back(empty_df, self.days(days))

    def _put_back(self, df: DataFrame, days: Days) -> None:
        for day in days:
            day_df = df.filter(is_in_days(self.day_column, [day])).drop(self.day_column)
            writer = day_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("batch").parquet(
                self._folder(day).path, compression=COMPRESSION
            )


class SnapshotTable:
    """A table written as full snapshots, each in a new ``generation=<number>`` folder.

    Readers use the latest generation that has a ``_SUCCESS`` marker. Replacement is therefore
    atomic, and a new snapshot can be computed from the one it replaces.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema

    def generation(self) -> int | None:
        """Return the latest committed generation number, or None if there is none."""
        return next(_committed_folder_numbers(self.location, "generation"), None)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        generation = self.generation()
        if generation is None:
            return empty_frame(self.spark, self.schema)
        return _read_folder(self.location / f"generation={generation}", self.schema)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a new generation."""
        generation = (
            max(map(int, self.location.partition_values("generation")), default=0) + 1
        )
        _write_folder(
            conform_to_schema(df, self.schema),
            self.location / f"generation={generation}",
        )

    def rewrite_superseded(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``filter_fn`` to each older generation, rewriting it if any rows are removed."""
        for generation in list(_committed_folder_numbers(self.location, "generation"))[
            1:
        ]:
            folder = self.location / f"generation={generation}"
            df = _read_folder(folder, self.schema)
            if filter_fn(df).count() < df.count():
                _write_folder(
                    scratch_table(conform_to_schema(filter_fn(df), self.schema)), folder
                )


class AppendOnlyTable:
    """An append-only table stored in write-once ``batch=<number>`` folders."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema

    def batches(self) -> list[int]:
        """List the committed batch IDs in ascending order."""
        return sorted(_committed_folder_numbers(self.location, "batch"))

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given ``batches``, or all committed batches if None."""
        batch_ids = self.batches() if batches is None else batches
        if not batch_ids:
            return empty_frame(self.spark, self.schema)
        paths = ((self.location / f"batch={batch_id}").path for batch_id in batch_ids)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch atomically, skipping it if ``batch_id`` is already committed."""
        if batch_id not in self.batches():
            _write_folder(
                conform_to_schema(df, self.schema), self.location / f"batch={batch_id}"
            )


class KeyedTable:
    """A merge-on-read table with one row per key, updated by atomic, versioned change sets.

    To avoid rewriting a large table for a small update, change sets are stored as deltas in
    ``changes=<version>`` and merged with the latest base snapshot, ``base=<version>``, on read.
    Once ``fold_after`` deltas have accumulated, the next write compacts them into a new base. Base
    files are range-partitioned by ``cluster_by``, which should colocate rows that change together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_after: int = 16,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.key = list(key)
        self.fold_after = fold_after
        self.cluster_by = cluster_by

    def read(self) -> DataFrame:
        """Read the current rows. Later changes do not affect the returned DataFrame."""
        base_version, delta_versions = self._folders()
        return self._overlay(
            self._read_base(base_version), list(map(self._read_changes, delta_versions))
        )

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``batch_df``.

        Scans the key columns to find matching base files, then reads full rows only from those.
        """
        base_version, delta_versions = self._folders()
        base_df = empty_frame(self.spark, self.schema)
        if base_version >= 0:
            key_files_df = self._read_base(base_version).select(
                *self.key, "_metadata.file_path"
            )
            if (
                urls := rows_among(key_files_df, batch_df, self.key)
                .select("file_path")
                .distinct()
                .collect()
            ):
                files = (Location.of_url(self.spark, url).pattern for (url,) in urls)
                base_df = self.spark.read.schema(self.schema).parquet(*files)
        base_df, *delta_dfs = (
            rows_among(df, batch_df, self.key)
            for df in (base_df, *map(self._read_changes, delta_versions))
        )
        return self._overlay(base_df, delta_dfs)

    def apply(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        *,
        delete: Column | None = None,
    ) -> None:
        """Upsert ``changes_df`` (one row per key), deleting the keys for which ``delete`` is true.

        Streams pass their batch ID as ``version``; an already committed version is skipped.
        """
        base_version, delta_versions = self._folders()
        latest_version = max(delta_versions, default=base_version)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        changes_df = changes_df.withColumn(
            "_deleted", F.lit(False) if delete is None else delete
        )
        changes_df = conform_to_schema(changes_df, self._changes_schema())
        if base_version >= 0 and len(delta_versions) < self.fold_after:
            _write_folder(changes_df, self.location / f"changes={version}")
        else:
            delta_dfs = [*map(self._read_changes, delta_versions), changes_df]
            compacted_df = self._overlay(self._read_base(base_version), delta_dfs)
            if self.cluster_by:
                compacted_df = compacted_df.repartitionByRange(
                    *self.cluster_by, *self.key
                )
            _write_folder(compacted_df, self.location / f"base={version}")

    def _folders(self) -> tuple[int, list[int]]:
        """Return the latest base version (-1 if there is none) and the delta versions after it."""
        base_version = next(_committed_folder_numbers(self.location, "base"), -1)
        delta_versions = takewhile(
            lambda v: v > base_version,
            _committed_folder_numbers(self.location, "changes"),
        )
        return base_version, sorted(delta_versions)

    def _changes_schema(self) -> StructType:
        return StructType([*self.schema, StructField("_deleted", BooleanType())])

    def _read_changes(self, version: int) -> DataFrame:
        return _read_folder(
            self.location / f"changes={version}", self._changes_schema()
        )

    def _read_base(self, version: int) -> DataFrame:
        if version < 0:
            return empty_frame(self.spark, self.schema)
        return _read_folder(self.location / f"base={version}", self.schema)

    def _overlay(self, base_df: DataFrame, delta_dfs: list[DataFrame]) -> DataFrame:
        if not delta_dfs:
            return base_df
        changes_df = union_by_name(
            df.withColumn("_set", F.lit(i)) for i, df in enumerate(delta_dfs)
        )
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        if len(delta_dfs) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_set"))
            )
            changes_df = changes_df.withColumn("_age", recency_rank).filter("_age = 1")
        return union_by_name(
            [unchanged_df, changes_df.filter("NOT _deleted")]
        ).selectExpr(*self.schema.names)


def find_incomplete_writes(table: Location) -> list[str]:
    """List the folders left in a table by interrupted writes. Readers ignore these folders."""
    return [
        (table / name).path
        for name in table.names()
        if name.startswith(".spark-staging-")
        or (name.startswith("generation=") and not (table / name / "_SUCCESS").exists())
    ]


def _committed_folder_numbers(location: Location, prefix: str) -> Iterator[int]:
    """Yield the numbers of the committed ``<prefix>=<number>`` folders, newest first."""
    for number in sorted(map(int, location.partition_values(prefix)), reverse=True):
        if (location / f"{prefix}={number}" / "_SUCCESS").exists():
            yield number


def _read_folder(folder: Location, schema: StructType) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(folder.path)


def _write_folder(df: DataFrame, folder: Location) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.mode("overwrite").parquet(folder.path, compression=COMPRESSION)
