"""Raw data sources: Parquet tables, CSV exports and caller-provided DataFrames."""

from collections.abc import Mapping, Sequence
from copy import copy
from datetime import date
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.days import Days, is_in_days
from wardhouse.errors import WarehouseError
from wardhouse.hospital import Entity, drop_fields
from wardhouse.operators.frames import conform_to_schema, empty_frame, union_by_name
from wardhouse.session import with_defaults
from wardhouse.sources.csv_files import read_csv, write_csv
from wardhouse.sources.filesystem import Location
from wardhouse.sources.tables import SnapshotTable

# Maps the alternative header names used by some exports to canonical column names.
HEADER_ALIASES = {
    "first": "first_name",
    "last": "last_name",
    "name": "payer_name",
    "start": "start_ts",
    "stop": "stop_ts",
}

# Columns that an export may omit, because no silver table depends on them.
OPTIONAL_COLUMNS = ("prefix", "phone", "organization", "received_at")


class Source(Protocol):
    """Interface for reading an entity's raw rows."""

    def read(self, entity: Entity, days: Days | None = None) -> DataFrame:
        """Read raw rows. ``days`` is a file pruning hint, so other days may also be returned."""


class FileMetadataStore(Protocol):
    """Interface for persisting source file metadata, implemented by ``Warehouse``."""

    def file_days_table(self, entity: Entity) -> SnapshotTable:
        """Return the index of event start and stop dates for each source file."""

    def note_unreadable(self, entity: Entity, records: DataFrame) -> None:
        """Quarantine the rejected rows in ``records``, which holds every record of its files."""


class ParquetSource:
    """Source backed by a directory with one Parquet table per entity, ``<entity>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = with_defaults(spark)
        self.folder = folder

    def read(self, entity: Entity, days: Days | None = None) -> DataFrame:
        """Read the full table; downstream filters are pushed down to the scan."""
        path = f"{self.folder}/{entity.name}.parquet"
        return self.spark.read.schema(entity.raw_schema).parquet(path)


class FrameSource:
    """Source backed by caller-provided DataFrames."""

    def __init__(self, frames: Mapping[Entity, DataFrame]):
        self.frames = frames

    def read(self, entity: Entity, days: Days | None = None) -> DataFrame:
        """Return the entity's DataFrame, cast to the types in its raw schema."""
        return conform_to_schema(
            self.frames[entity], entity.raw_schema, keep_others=True
        )


class CsvSource:
    """Source backed by a directory of CSV files with headers.

    Events are stored in ``<entity>/`` or in a single ``<entity>.csv``. Snapshots are stored in
    ``<entity>/export_date=yyyy-MM-dd/``, or in a single ``<entity>.csv`` that is treated as
    the export for every requested day.

    With a metadata store (``keeper``), each event file's dates are indexed once. Later loads read
    only files that are new, have changed, or contain a requested day.
    """

    def __init__(self, spark: SparkSession, folder: str, *, multi_line: bool = True):
        self.spark = spark
        self.location = Location(spark, folder)
        self.multi_line = multi_line
        self.keeper: FileMetadataStore | None = None

    def kept_by(self, metadata_store: FileMetadataStore) -> Self:
        """Return a copy of this source that persists its file metadata in ``metadata_store``."""
        source = copy(self)
        source.keeper = metadata_store
        return source

    def read(self, entity: Entity, days: Days | None = None) -> DataFrame:
        """Read the entity's events, or its snapshot exports for ``days``."""
        folder = self.location / entity.name
        empty_df = empty_frame(self.spark, entity.raw_schema)
        if not folder.exists():
            df = self.read_files(entity, [f"{folder.path}.csv"])
            return self._as_exports_of(df, entity, days) if entity.is_snapshot else df
        if not entity.is_snapshot:
            paths = self._paths_covering(entity, folder, days)
            return self.read_files(entity, paths) if paths else empty_df
        export_paths = [
            f"{folder.path}/export_date={day}"
            for day in folder.partition_values("export_date")
            if days is None or date.fromisoformat(day) in days
        ]
        if not export_paths:
            return empty_df
        export_date = F.regexp_extract("_file", r".*/export_date=([^/]+)/", 1).cast(
            "date"
        )
        df = self.read_files(entity, export_paths, file_column="_file")
        return df.withColumn("export_date", export_date).drop("_file")

    def write(
        self, entity: Entity, df: DataFrame, compression: str | None = None
    ) -> None:
        """Append raw rows using the directory layout that ``read`` expects."""
        partition_cols = ["export_date"] if entity.is_snapshot else []
        write_csv(df, (self.location / entity.name).path, partition_cols, compression)

    def read_files(
        self, entity: Entity, paths: Sequence[str], file_column: str | None = None
    ) -> DataFrame:
        """Read the CSV files in ``paths``; ``file_column`` adds each row's source file URL."""
        return read_csv(
            self.spark,
            paths,
            drop_fields(entity.raw_schema, "export_date"),
            aliases=HEADER_ALIASES,
            optional=OPTIONAL_COLUMNS,
            multi_line=self.multi_line,
            file_column=file_column,
        )

    def _paths_covering(
        self, entity: Entity, folder: Location, days: Days | None
    ) -> list[str]:
        if self.keeper is None or days is None:
            return [folder.path]
        listing = self.spark.read.load(
            folder.path, "binaryFile", recursiveFileLookup=True
        )
        if len(listing.inputFiles()) < 2:
            return [folder.path]

        def collect_paths(files: DataFrame) -> list[str]:
            urls = files.select("file_path").distinct().collect()
            return [Location.of_url(self.spark, url).pattern for (url,) in urls]

        index = self.keeper.file_days_table(entity)
        join_keys = ["file_path", "file_size", "file_modification_time"]
        current_files = listing.select(*(f"_metadata.{column}" for column in join_keys))
        unindexed = current_files.join(index.read(), join_keys, "left_anti")
        if unindexed_paths := collect_paths(unindexed):
            day_expr = "explode(array(to_date(start_ts), to_date(stop_ts))) AS day"
            file_days = self.read_files(entity, unindexed_paths, "_file").selectExpr(
                "_file AS file_path", day_expr
            )
            unchanged = index.read().join(current_files, join_keys, "left_semi")
            index.replace(
                union_by_name(
                    [
                        unchanged,
                        unindexed.join(file_days.distinct(), "file_path", "left"),
                    ]
                )
            )
        return collect_paths(
            current_files.join(
                index.read().filter(is_in_days("day", days)), join_keys, "left_semi"
            )
        )

    @staticmethod
    def _as_exports_of(df: DataFrame, entity: Entity, days: Days | None) -> DataFrame:
        if days is None:
            raise WarehouseError(
                f"{entity.name}.csv has no date; name the days to load it for"
            )
        return df.withColumn(
            "export_date", F.explode(F.lit(sorted(days)).cast("array<date>"))
        )


def read_raw(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read an entity's raw Parquet table from ``folder``."""
    return ParquetSource(spark, folder).read(entity)
