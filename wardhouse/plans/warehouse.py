"""Access to the tables stored in a warehouse folder."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from wardhouse.days import Days
from wardhouse.errors import WarehouseError
from wardhouse.functions.text import clean_text
from wardhouse.hospital import (
    DAILY_SCHEMA,
    DAILY_TABLE,
    DATE,
    DIMENSIONS,
    FACTS,
    LONG,
    TEXT,
    Dimension,
    Entity,
    Fact,
    build_schema,
    drop_fields,
)
from wardhouse.session import with_defaults
from wardhouse.sources.filesystem import Location
from wardhouse.sources.progress import LoadJournal, writer_lease
from wardhouse.sources.tables import BatchedTable, DatePartitionedTable, SnapshotTable

# Delimiters, quotes and line breaks that can surround a field in any CSV dialect.
_FIELD_BOUNDARY = "[,;|\t\"'\r\n]"


class Warehouse:
    """Provides access to the tables under ``folder``. All state is in storage, not in memory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = with_defaults(spark)
        self.location = Location(spark, folder)
        self._writer = threading.local()

    def exists(self) -> bool:
        """Return whether anything has been loaded into the folder."""
        return (self.location / "_journal").exists()

    def stores(self, table: str) -> bool:
        """Return whether loads must materialize ``table``. Always true for a full warehouse."""
        return True

    def note_view(self, table: str) -> None:
        """Mark ``table`` as not materialized, so readers do not mistake it for an empty table."""
        marker = self._view_marker(table)
        if not marker.exists():
            marker.create_marker()

    def bronze_table(self, entity: Entity) -> DatePartitionedTable:
        """Return the table of unmodified source rows, partitioned by load date."""
        return self._dated(entity.bronze_table, entity.bronze_schema, "load_date")

    def silver_table(self, entity: Entity) -> DatePartitionedTable:
        """Return the table of cleaned rows, partitioned by load date."""
        return self._dated(entity.silver_table, entity.silver_schema, "load_date")

    def streamed_table(self, entity: Entity) -> BatchedTable:
        """Return the table of cleaned rows streamed from a landing folder, outside daily runs."""
        path = f"{self.location.path}/streamed_{entity.name}"
        return BatchedTable(self.spark, path, entity.silver_schema, "load_date")

    def dimension_table(self, dimension: Dimension) -> SnapshotTable:
        """Return the table holding all versions of a dimension."""
        return self._snapshot(dimension.table, dimension.schema)

    def fact_table(self, fact: Fact) -> DatePartitionedTable:
        """Return the fact table, partitioned by event completion date."""
        return self._dated(fact.table, fact.schema, "date", *fact.key)

    def daily_table(self) -> DatePartitionedTable:
        """Return the table of totals by day, patient version and payer version."""
        return self._dated(DAILY_TABLE, DAILY_SCHEMA, "date")

    def quarantine_table(self, target: Dimension | Fact) -> DatePartitionedTable:
        """Return the table of silver rows rejected by a gold load on each day, with reasons."""
        partition_column = "date" if isinstance(target, Fact) else "load_date"
        schema = build_schema(
            StructField(partition_column, DATE),
            *drop_fields(target.entity.silver_schema, "load_date"),
            copies=LONG,
            reject_reason=TEXT,
        )
        return self._dated(f"quarantine/{target.table}", schema, partition_column)

    def unreadable_table(self, entity: Entity) -> SnapshotTable:
        """Return the table of malformed raw-text records from files with a detected dialect."""
        schema = build_schema(
            source_file=TEXT, line_no=LONG, raw_text=TEXT, reject_reason=TEXT
        )
        return self._snapshot(f"quarantine/{entity.bronze_table}", schema)

    def file_days_table(self, entity: Entity) -> SnapshotTable:
        """Return the table mapping each source file to the days its events start or stop on."""
        schema = build_schema(
            file_path=TEXT,
            file_size=LONG,
            file_modification_time=TimestampType(),
            day=DATE,
        )
        return self._snapshot(f"_source_files/{entity.name}", schema)

    def recovered_table(self) -> SnapshotTable:
        """Return the table of encounters accepted despite a late-arriving patient record."""
        schema = build_schema(
            encounter_id=TEXT, date=DATE, patient_id=TEXT, payer_id=TEXT
        )
        return self._snapshot("recovered_encounters", schema)

    def merged_table(self) -> SnapshotTable:
        """Return the table mapping each merged patient id to its surviving id."""
        return self._snapshot(
            "merged_patients", build_schema(patient_id=TEXT, survivor_id=TEXT)
        )

    def erased_table(self) -> SnapshotTable:
        """Return the table of erased patient ids, whose rows every load must exclude."""
        return self._snapshot("erased_patients", build_schema(patient_id=TEXT))

    def without_erased(self, df: DataFrame, patient_id: Column) -> DataFrame:
        """Filter out rows whose cleaned ``patient_id`` has been erased."""
        if self.erased_table().generation() is None:
            return df
        erased_df = self.erased_table().read().toDF("_erased")
        return df.join(erased_df, patient_id == F.col("_erased"), "left_anti")

    def naming_erased(self, records_df: DataFrame) -> DataFrame:
        """Return the ``raw_text`` of malformed records in which any field is an erased id."""
        field = F.explode(F.split("raw_text", _FIELD_BOUNDARY)).alias("field")
        is_erased = clean_text("field") == F.col("patient_id")
        fields_df = records_df.select("raw_text", field)
        return fields_df.join(self.erased_table().read(), is_erased, "left_semi").drop(
            "field"
        )

    def note_unreadable(self, entity: Entity, records_df: DataFrame) -> None:
        """Quarantine rejected records, replacing earlier entries for the same source files.

        ``records_df`` must contain all records of those files, not just the rejected ones.
        """
        table = self.unreadable_table(entity)
        files_df = records_df.select("source_file").distinct()
        rejected_df = records_df.filter("reject_reason IS NOT NULL").select(
            table.schema.names
        )
        rejected_df = rejected_df.join(
            self.naming_erased(rejected_df), "raw_text", "left_anti"
        )
        table.replace(
            table.read()
            .join(files_df, "source_file", "left_anti")
            .unionByName(rejected_df)
        )

    def journal(self, table: str) -> LoadJournal:
        """Return the journal that tracks which days of ``table`` are finished or stale."""
        return LoadJournal(self.location / "_journal" / table)

    def outdate_totals(self, is_affected: Callable[[date], bool]) -> None:
        """Mark the affected days of the aggregate as stale."""
        self.journal(DAILY_TABLE).outdate(is_affected)

    def outdate_facts(
        self, facts: Iterable[Fact], is_affected: Callable[[date], bool]
    ) -> None:
        """Mark the affected days of ``facts`` and the downstream aggregate as stale."""
        self.outdate_totals(is_affected)
        for fact in facts:
            self.journal(fact.table).outdate(is_affected)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the exclusive writer lease for the duration of the block. Reentrant per thread."""
        if getattr(self._writer, "has_lease", False):
            yield
            return
        with writer_lease(self.location / "_lease"):
            self._writer.has_lease = True
            try:
                yield
            finally:
                self._writer.has_lease = False

    def drop_export(self, entity: Entity, day: date) -> None:
        """Delete one export from silver. Bronze retains it as a record of what was delivered."""
        self.silver_table(entity).clear([day])
        self.streamed_table(entity).clear([day])

    def bronze(self, entity: Entity, days: Days | None = None) -> DataFrame:
        """Read an entity's unmodified source rows."""
        self._require_stored(entity.bronze_table)
        return self.bronze_table(entity).read(days)

    def silver(self, entity: Entity, days: Days | None = None) -> DataFrame:
        """Read an entity's cleaned rows from both daily batch loads and streaming."""
        self._require_stored(entity.silver_table)
        silver_df = self.silver_table(entity).read(days)
        streamed_table = self.streamed_table(entity)
        return (
            silver_df.unionByName(streamed_table.read(days))
            if streamed_table.location.exists()
            else silver_df
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read a dimension's stored versions."""
        return self.dimension_table(dimension).read()

    def facts(self, fact: Fact, days: Days | None = None) -> DataFrame:
        """Read facts, adding the natural key and start date of each referenced version."""
        return self._with_natural_ids(self.fact_table(fact).read(days), fact.dimensions)

    def daily_totals(
        self, days: Days | None = None, *, version_starts: Sequence[Dimension] = ()
    ) -> DataFrame:
        """Read the daily aggregate with natural keys, plus start dates for ``version_starts``."""
        totals_df = self._with_natural_ids(self.daily_table().read(days), DIMENSIONS)
        return totals_df.drop(
            *(dim.version_start for dim in DIMENSIONS if dim not in version_starts)
        )

    def create_views(self, bronze_entities: Iterable[Entity] = ()) -> None:
        """Register the current state of each gold table as a temp view with the same name.

        Each entity in ``bronze_entities`` also gets a bronze view with all of its source columns.
        """
        for entity in bronze_entities:
            bronze_df = self.bronze_table(entity).read(all_columns=True)
            bronze_df.createOrReplaceTempView(entity.bronze_table)
        for dimension in DIMENSIONS:
            self.dimension(dimension).createOrReplaceTempView(dimension.table)
        for fact in FACTS:
            self.fact_table(fact).read().createOrReplaceTempView(fact.table)
        self.daily_table().read().createOrReplaceTempView(DAILY_TABLE)

    def _with_natural_ids(
        self, df: DataFrame, dimensions: Sequence[Dimension]
    ) -> DataFrame:
        original_columns = df.columns
        for dimension in dimensions:
            versions_df = self.dimension(dimension).select(
                dimension.surrogate_key,
                dimension.natural_key,
                F.col("start_date").alias(dimension.version_start),
            )
            df = df.join(versions_df, dimension.surrogate_key, "left")
        insert_index = original_columns.index(dimensions[-1].surrogate_key) + 1
        return df.selectExpr(
            *original_columns[:insert_index],
            *(dimension.natural_key for dimension in dimensions),
            *(dimension.version_start for dimension in dimensions),
            *original_columns[insert_index:],
        )

    def _view_marker(self, table: str) -> Location:
        return self.location / "_views" / table

    def _require_stored(self, table: str) -> None:
        if self._view_marker(table).exists():
            raise WarehouseError(
                f"{table} is not stored here; open the folder as a LeanWarehouse"
            )

    def _dated(
        self, name: str, schema: StructType, partition_column: str, *sort_by: str
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark,
            f"{self.location.path}/{name}",
            schema,
            partition_column,
            sort_by,
        )

    def _snapshot(self, name: str, schema: StructType) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.location.path}/{name}", schema)
