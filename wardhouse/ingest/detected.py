"""Load CSV files into bronze with automatic dialect detection and no configuration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from wardhouse.days import Days
from wardhouse.functions.records import parse_amount
from wardhouse.hospital import MONEY, TEXT, Entity, build_schema, drop_fields
from wardhouse.ingest.dialects import (
    parse_timestamp_ntz,
    read_csv_records,
    split_detected,
)
from wardhouse.operators.frames import distinct_days, empty_frame, union_by_name
from wardhouse.plans.bronze import explode_load_dates
from wardhouse.plans.runs import load_table_days
from wardhouse.plans.warehouse import Warehouse
from wardhouse.scratch import scratch_table
from wardhouse.sources.raw import HEADER_ALIASES, CsvSource, FrameSource

# Columns added to the declared schema when a file is read with dialect detection.
EXTRA_COLUMNS_SCHEMA = build_schema(extra_fields=ArrayType(TEXT), source_file=TEXT)


class DetectedCsvSource(CsvSource):
    """A source that uses the ``CsvSource`` folder layout and detects each file's dialect.

    Unparseable records are excluded. During a load, they go to the warehouse's quarantine.
    """

    def read_files(
        self, entity: Entity, paths: Sequence[str], file_column: str | None = None
    ) -> DataFrame:
        """Read the valid rows from ``paths``, adding the ``EXTRA_COLUMNS_SCHEMA`` columns."""
        schema = drop_fields(entity.raw_schema, "export_date")
        records = scratch_table(
            parse_typed_records(read_csv_records(self.spark, paths), schema)
        )
        if self.keeper:
            self.keeper.note_unreadable(entity, records)
        file_columns = [F.col("source_file").alias(file_column)] if file_column else []
        return records.filter("reject_reason IS NULL").select(
            *schema.names, *EXTRA_COLUMNS_SCHEMA.names, *file_columns
        )


def parse_typed_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse data records into the columns of ``schema`` and ``EXTRA_COLUMNS_SCHEMA``.

    Header matching is case-insensitive and uses the first occurrence of a duplicate name. Files
    without a header are mapped to ``schema`` by position. Missing and empty fields are null, and
    text is unchanged. ``extra_fields`` lists undeclared fields as sorted ``name=text`` entries.

    ``reject_reason`` is ``malformed`` if a record does not split into its file's field count, and
    ``bad_value`` if a date does not match its column's format or an amount is not a plain number.
    Rejected records keep their ``raw_text``.
    """
    declared_names = F.lit(schema.names)
    aliases = {
        alias: name for alias, name in HEADER_ALIASES.items() if name in schema.names
    }

    def resolve_column_name(header_name: Column, index: Column) -> Column:
        by_alias = (
            F.when(F.lower(header_name) == alias, name)
            for alias, name in aliases.items()
        )
        by_position = F.when(~F.col("has_header"), F.get(declared_names, index))
        return F.coalesce(by_position, *by_alias, F.lower(header_name))

    def get_by_name(array_column: str, name: Column | str) -> Column:
        return F.get(array_column, (F.array_position("names", name) - 1).cast("int"))

    def parse_field(field: StructField) -> Column:
        text = get_by_name("texts", field.name)
        if field.dataType in (TEXT, MONEY):
            return text if field.dataType == TEXT else parse_amount(text)
        return parse_timestamp_ntz(
            text, get_by_name("column_formats", field.name)
        ).cast(field.dataType)

    parse_failures = [
        F.col(name).isNull() & get_by_name("texts", name).isNotNull()
        for name in schema.names
    ]
    reject_reason = F.when(F.col("texts").isNull(), "malformed").when(
        F.greatest(*parse_failures), "bad_value"
    )
    extra_fields = F.transform(
        F.array_except("names", declared_names),
        lambda name: F.concat(name, F.lit("="), get_by_name("texts", name)),
    )
    return (
        split_detected(lines)
        .withColumn("names", F.transform("column_names", resolve_column_name))
        .withColumns({field.name: parse_field(field) for field in schema})
        .withColumn("reject_reason", reject_reason)
        .select(
            *schema.names,
            F.sort_array(F.array_compact(extra_fields)).alias("extra_fields"),
            F.col("source_table").alias("source_file"),
            "line_no",
            F.when(F.col("reject_reason").isNotNull(), F.col("raw_text")).alias(
                "raw_text"
            ),
            "reject_reason",
        )
    )


def load_detected(
    warehouse: Warehouse, entity: Entity, folder: str, days: Days | None = None
) -> DataFrame:
    """Overwrite the bronze events for ``days`` with those from the files in ``folder``.

    ``days`` defaults to every load date in the files. Returns the stored rows for those days with
    all their columns.
    """
    source = DetectedCsvSource(warehouse.spark, folder).kept_by(warehouse)
    with warehouse.writing():
        raw_rows = source.read_files(entity, [folder])
        days = (
            distinct_days(explode_load_dates(raw_rows, entity), "load_date")
            if days is None
            else days
        )
        load_table_days(
            warehouse, entity.bronze_table, days, FrameSource({entity: raw_rows})
        )
    bronze_rows = warehouse.bronze_table(entity).read(days, all_columns=True)
    return union_by_name(
        [bronze_rows, empty_frame(warehouse.spark, EXTRA_COLUMNS_SCHEMA)]
    )
