"""Data quality checks for gold loads. ``folder`` contains a warehouse or raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.hashing import fingerprint
from wardhouse.functions.temporal import format_day
from wardhouse.hospital import (
    DIMENSIONS,
    ENCOUNTERS,
    ENTITIES,
    FACTS,
    PATIENTS,
    PAYERS,
    PROCEDURES,
    Dimension,
    Entity,
    Fact,
    get_referencing_facts,
)
from wardhouse.operators.frames import build_date_spine, union_by_name
from wardhouse.operators.screening import Screening
from wardhouse.operators.versioning import look_up_version
from wardhouse.plans.contents import dimension_guard_states
from wardhouse.plans.dimensions import screen_snapshots
from wardhouse.plans.facts import IS_DUE, due_events, screen_events
from wardhouse.plans.layers import open_layers
from wardhouse.plans.trials import build_trial_warehouse
from wardhouse.plans.warehouse import Warehouse
from wardhouse.scratch import checkpoint
from wardhouse.session import map_concurrently


def dimension_replay_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Report each dimension's high-water mark after each day and whether that day can be rerun.

    The guard checks stored versions, so raw tables are first loaded into a temporary warehouse.
    If ``refused`` is true, ``load_dimension`` raises ``AlreadyLoadedError`` and writes nothing.
    """
    warehouse = Warehouse(spark, folder)
    if not warehouse.exists():
        warehouse = build_trial_warehouse(
            spark, folder, *(dimension.table for dimension in DIMENSIONS)
        )

    def get_guard_states(dimension: Dimension) -> DataFrame:
        date_spine = build_date_spine(warehouse.silver(dimension.entity), "load_date")
        return dimension_guard_states(
            dimension.name, warehouse.dimension(dimension), date_spine
        )

    return union_by_name(map(get_guard_states, DIMENSIONS))


def required_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls a gold load would reject, per silver table, load date and required column."""
    layers = open_layers(spark, folder)

    def count_nulls(entity: Entity) -> DataFrame:
        null_counts = (
            F.count_if(F.isnull(column)).alias(column) for column in entity.required
        )
        return (
            layers.silver(entity)
            .groupBy(F.lit(entity.silver_table).alias("table_name"), "load_date")
            .agg(F.count("*").alias("row_count"), *null_counts)
            .unpivot(
                ["table_name", "load_date", "row_count"],
                None,
                "column_name",
                "null_count",
            )
        )

    return (
        union_by_name(map(count_nulls, ENTITIES))
        .select("table_name", "load_date", "column_name", "row_count", "null_count")
        .withColumn("passed", F.col("null_count") == 0)
    )


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in silver; ``distinct_rows`` of 1 means harmless exact duplicates.

    Snapshot tables are keyed by id and load date. Event keys must be unique across all dates.
    """
    layers = open_layers(spark, folder)

    def select_keys(entity: Entity, natural_id: str, qualifier: Column) -> DataFrame:
        df = (
            layers.silver(entity)
            if entity.is_snapshot
            else layers.silver(entity).filter(IS_DUE)
        )
        return df.select(
            F.lit(entity.silver_table).alias("table_name"),
            F.col(natural_id).alias("natural_id"),
            qualifier.alias("qualifier"),
            "load_date",
            fingerprint(df.columns).alias("variant"),
        )

    key_dfs = [
        select_keys(PATIENTS, "patient_id", format_day("load_date")),
        select_keys(PAYERS, "payer_id", format_day("load_date")),
        select_keys(ENCOUNTERS, "encounter_id", F.lit("")),
        select_keys(PROCEDURES, "encounter_id", F.col("code")),
    ]
    return (
        union_by_name(key_dfs)
        .groupBy("table_name", "natural_id", "qualifier", "load_date", "variant")
        .count()
        .filter("natural_id IS NOT NULL AND qualifier IS NOT NULL")
        .groupBy("table_name", "natural_id", "qualifier")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("load_date").alias("day_count"),
            F.min("load_date").alias("first_date"),
        )
        .filter("row_count > 1")
    )


def orphan_event_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find patient and payer ids in completed events with no dimension version on the event date.

    ``known_from`` distinguishes late-arriving dimension members from ids that were never registered.
    """
    layers = open_layers(spark, folder)

    def find_orphans(dimension: Dimension) -> DataFrame:
        key = dimension.natural_key
        versions = layers.dimension(dimension)
        references = union_by_name(
            due_events(layers.silver(fact.entity)).select(
                F.lit(fact.entity.silver_table).alias("table_name"), key, "date"
            )
            for fact in get_referencing_facts(dimension)
        )
        daily_reference_counts = references.groupBy("table_name", key, "date").count()
        return (
            look_up_version(daily_reference_counts, "date", versions, dimension)
            .filter(f"{key} IS NOT NULL AND {dimension.surrogate_key} IS NULL")
            .join(
                versions.groupBy(key).agg(F.min("start_date").alias("known_from")),
                key,
                "left",
            )
            .groupBy(
                "table_name",
                F.lit(dimension.name).alias("dimension"),
                F.col(key).alias("natural_id"),
            )
            .agg(
                F.sum("count").alias("row_count"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                F.min("known_from").alias("known_from"),
            )
        )

    return union_by_name(map_concurrently(spark, find_orphans, DIMENSIONS))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's silver rows by outcome: not yet due, duplicate, rejected, unchanged, stored.

    ``strict_pass`` indicates whether the day's load would have succeeded in strict mode.
    """
    layers = open_layers(spark, folder)

    def count_outcomes(screening: Screening, date_column: str) -> DataFrame:
        with screening.split() as split:
            return checkpoint(
                split.rows.groupBy(F.col(date_column).alias("load_date")).agg(
                    F.expr("sum(copies - 1) AS copied"),
                    F.expr("count(reject_reason) AS rejected"),
                    F.expr("count_if(reject_reason IS NULL) AS accepted"),
                )
            )

    def get_row_counts(target: Dimension | Fact) -> DataFrame:
        silver = layers.silver(target.entity)
        if isinstance(target, Dimension):
            validation_counts = count_outcomes(
                screen_snapshots(silver, target), "load_date"
            )
            other_counts = layers.dimension(target).selectExpr(
                "start_date AS load_date", "1 AS stored"
            )
        else:
            versions = {
                dimension: layers.dimension(dimension)
                for dimension in target.dimensions
            }
            validation_counts = count_outcomes(
                screen_events(due_events(silver), target, versions), "date"
            )
            validation_counts = validation_counts.withColumn(
                "stored", F.col("accepted")
            )
            other_counts = silver.filter(f"NOT ({IS_DUE})").selectExpr(
                "load_date", "1 AS not_due"
            )
        return union_by_name([validation_counts, other_counts]).withColumn(
            "table_name", F.lit(target.table)
        )

    return (
        union_by_name(map_concurrently(spark, get_row_counts, [*DIMENSIONS, *FACTS]))
        .fillna(0)
        .groupBy("table_name", "load_date")
        .agg(
            F.expr("sum(not_due + copied + rejected + accepted) AS silver_rows"),
            F.expr("sum(not_due) AS not_due_rows"),
            F.expr("sum(copied) AS copy_rows"),
            F.expr("sum(rejected) AS rejected_rows"),
            F.expr("sum(accepted - stored) AS unchanged_rows"),
            F.expr("sum(stored) AS stored_rows"),
            F.expr("sum(copied + rejected) = 0 AS strict_pass"),
        )
    )
