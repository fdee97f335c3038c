"""Bronze layer: daily source rows, stored unchanged so downstream layers can always be rebuilt."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.days import Days, is_in_days
from wardhouse.functions.temporal import within_days
from wardhouse.functions.text import clean_text
from wardhouse.hospital import RAW_PATIENT_ID_COLUMNS, Entity
from wardhouse.operators.frames import distinct_days, union_by_name
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.raw import CsvSource, Source


def explode_load_dates(
    raw_df: DataFrame, entity: Entity, days: Days | None = None
) -> DataFrame:
    """Explode each raw row into one row per ``load_date``, filtered to ``days`` if given.

    A snapshot row is loaded on its export date. An event is loaded on its start date and its stop
    date, but not on the dates in between.
    """
    if entity.is_snapshot:
        dated_df = raw_df.withColumnRenamed("export_date", "load_date")
    else:
        if days:
            bounds = min(days), max(days)
            raw_df = raw_df.filter(
                within_days("start_ts", *bounds) | within_days("stop_ts", *bounds)
            )
        dates_sql = (
            "array(to_date(stop_ts), nullif(to_date(start_ts), to_date(stop_ts)))"
        )
        dated_df = raw_df.withColumn("load_date", F.explode(F.expr(dates_sql))).filter(
            "load_date IS NOT NULL"
        )
    return dated_df if days is None else dated_df.filter(is_in_days("load_date", days))


def source_days(source: Source, entities: Iterable[Entity]) -> list[date]:
    """Return the load dates on which ``source`` has rows for any of ``entities``."""
    date_dfs = (
        explode_load_dates(source.read(entity), entity).select("load_date")
        for entity in entities
    )
    return distinct_days(union_by_name(date_dfs), "load_date")


def exclude_erased_patients(
    warehouse: Warehouse, raw_df: DataFrame, entity: Entity
) -> DataFrame:
    """Filter out the rows of erased patients, which the warehouse must not store."""
    if entity not in RAW_PATIENT_ID_COLUMNS:
        return raw_df
    return warehouse.without_erased(raw_df, clean_text(RAW_PATIENT_ID_COLUMNS[entity]))


def read_source_as_bronze(
    warehouse: Warehouse, source: Source, entity: Entity, days: Days | None
) -> DataFrame:
    """Read the current source data for ``days`` as bronze rows."""
    if isinstance(source, CsvSource) and warehouse.stores(entity.bronze_table):
        source = source.kept_by(warehouse)
    return exclude_erased_patients(
        warehouse, explode_load_dates(source.read(entity, days), entity, days), entity
    )


def load_bronze(
    warehouse: Warehouse, source: Source, entity: Entity, days: Days
) -> None:
    """Overwrite the bronze partitions for ``days`` with the current source data."""
    warehouse.bronze_table(entity).replace(
        read_source_as_bronze(warehouse, source, entity, days), days
    )
