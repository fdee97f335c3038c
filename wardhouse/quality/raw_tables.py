"""Data profiling for the raw tables before loading. ``folder`` contains their Parquet files."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.money import total_or_zero
from wardhouse.functions.temporal import is_late_arrival
from wardhouse.functions.text import clean_text
from wardhouse.hospital import (
    ENCOUNTERS,
    ENTITIES,
    PATIENTS,
    PAYERS,
    PROCEDURES,
    RAW_AMOUNT_COLUMNS,
    TEXT,
    Entity,
)
from wardhouse.operators.frames import labels, union_by_name
from wardhouse.plans.silver import CLEANED_COLUMNS
from wardhouse.sources.raw import read_raw

# Maps each raw id column to the entity type it identifies.
ID_KINDS = {
    PATIENTS: {"id": "patient"},
    PAYERS: {"id": "payer"},
    ENCOUNTERS: {"id": "encounter", "patient": "patient", "payer": "payer"},
    PROCEDURES: {"patient": "patient", "encounter": "encounter"},
}


def _value_counts(
    spark: SparkSession, folder: str, columns_by_entity: Mapping[Entity, Iterable[str]]
) -> DataFrame:
    """Count occurrences of each value, cast to string, per column, scanning each table once.

    Every column has a row for null, even if its ``count`` is 0.
    """

    def unpivot_columns(entity: Entity, column_names: list[str]) -> DataFrame:
        raw = read_raw(spark, folder, entity)
        stringified = raw.selectExpr(
            "1 AS cell", *(f"string({name}) AS {name}" for name in column_names)
        )
        unpivoted = stringified.unpivot("cell", None, "column_name", "value")
        with_null_rows = union_by_name(
            [unpivoted, labels(spark, "column_name", column_names)]
        )
        return with_null_rows.withColumn("source_table", F.lit(entity.name))

    return (
        union_by_name(
            unpivot_columns(entity, list(names))
            for entity, names in columns_by_entity.items()
        )
        .groupBy("source_table", "column_name", "value")
        .agg(F.count("cell").alias("count"))
    )


def _count_where(condition: str) -> Column:
    """Sum value counts to get the number of source rows that match ``condition``."""
    return F.expr(f"sum(if({condition}, count, 0))")


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column for nulls, blanks, distinct values, skew and length.

    ``top_count`` is the number of rows with the most frequent value. ``blank_count`` and
    ``max_length`` are null for non-string columns.
    """
    text_columns = [
        f"{entity.name}.{field.name}"
        for entity in ENTITIES
        for field in entity.raw_schema
        if field.dataType == TEXT
    ]
    is_text = F.concat_ws(".", "source_table", "column_name").isin(text_columns)
    counts = _value_counts(
        spark, folder, {entity: entity.raw_schema.names for entity in ENTITIES}
    )
    return counts.groupBy("source_table", "column_name").agg(
        F.sum("count").alias("row_count"),
        _count_where("value IS NULL").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.expr("max(if(value IS NULL, 0, count))").alias("top_count"),
        F.when(is_text, _count_where("trim(value) = ''")).alias("blank_count"),
        F.when(is_text, F.max(F.length("value"))).alias("max_length"),
    )


def text_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare removing the first invalid character with removing all of them, per cleaned column.

    This shows the impact of enabling ``remove_all``. Each distinct value is cleaned once,
    regardless of how often it occurs.
    """
    cleaned_columns = {
        entity: columns.values() for entity, columns in CLEANED_COLUMNS.items()
    }
    cleaned_values = _value_counts(spark, folder, cleaned_columns).withColumns(
        {"once": clean_text("value"), "fully": clean_text("value", remove_all=True)}
    )
    return cleaned_values.groupBy("source_table", "column_name").agg(
        _count_where("value IS NOT NULL").alias("value_count"),
        _count_where("once != value").alias("changed_count"),
        _count_where("once != fully").alias("still_dirty_count"),
        _count_where("fully = ''").alias("emptied_count"),
        F.count("value").alias("distinct_raw"),
        F.count_distinct("once").alias("distinct_first"),
        F.count_distinct("fully").alias("distinct_full"),
    )


def cleaned_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find cleaned ids that multiple distinct raw ids map to, and list those raw ids."""

    def extract_ids(entity: Entity) -> DataFrame:
        id_exprs = (f"{column} AS {kind}" for column, kind in ID_KINDS[entity].items())
        ids = read_raw(spark, folder, entity).selectExpr(*id_exprs)
        return ids.unpivot([], None, "id_kind", "spelling")

    id_counts = (
        union_by_name(map(extract_ids, ID_KINDS))
        .dropna()
        .groupBy("id_kind", "spelling")
        .count()
    )
    return (
        id_counts.groupBy("id_kind", clean_text("spelling").alias("cleaned_id"))
        .agg(
            F.sort_array(F.collect_list("spelling")).alias("spellings"),
            F.sum("count").alias("use_count"),
        )
        .filter("size(spellings) > 1")
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the events and amounts that missed each nightly load, to identify days to reload."""
    events = union_by_name(
        read_raw(spark, folder, entity).selectExpr(
            f"'{entity.name}' AS source_table",
            "stop_ts",
            "received_at",
            f"{amount_column} AS amount",
        )
        for entity, amount_column in RAW_AMOUNT_COLUMNS.items()
    )
    is_late = is_late_arrival("stop_ts", "received_at")
    return (
        events.filter("stop_ts IS NOT NULL")
        .withColumn("date", F.to_date("stop_ts"))
        .groupBy("source_table", "date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_count"),
            total_or_zero(F.when(is_late, F.col("amount"))).alias("late_amount"),
            F.max(F.datediff(F.to_date("received_at"), "date")).alias("max_delay_days"),
        )
    )
