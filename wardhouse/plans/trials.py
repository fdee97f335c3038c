"""Trial loads: run the real pipeline on raw Parquet tables to preview its output.

Each function takes a folder of ``<entity>.parquet`` tables, loads the tables it needs into a
scratch warehouse, and reads the result back from storage. Use them to validate a new extract or
dry-run a repair without modifying the production warehouse.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.days import day_range
from wardhouse.functions.hashing import row_hash
from wardhouse.functions.text import clean_text
from wardhouse.hospital import (
    DAILY_TABLE,
    DIM_PATIENT,
    DIM_PAYER,
    DIMENSIONS,
    ENCOUNTERS,
    ENTITIES,
    FACT_ENCOUNTER,
    FACT_PROCEDURE,
    PATIENTS,
    PAYERS,
    PROCEDURES,
)
from wardhouse.identity.clusters import patient_identity_clusters
from wardhouse.operators.frames import build_date_spine, union_by_name
from wardhouse.plans.bronze import source_days
from wardhouse.plans.contents import fact_guard_states, table_totals
from wardhouse.plans.erasure import erase_and_report
from wardhouse.plans.lean import LeanWarehouse
from wardhouse.plans.merges import merge_patients
from wardhouse.plans.reloads import rewind_dimension, withdraw_patient_export
from wardhouse.plans.repairs import rebuild_dimensions, recover_late_patients
from wardhouse.plans.runs import (
    STEPS,
    backfill,
    load_days,
    load_table,
    resolve_dependencies,
)
from wardhouse.plans.warehouse import Warehouse
from wardhouse.quality.integrity import audit
from wardhouse.quality.registry import patients_missing_from_export
from wardhouse.scratch import scratch_folder
from wardhouse.sources.raw import ParquetSource, Source, read_raw


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder, kept until the application ends."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def source_days_for_tables(source: Source, tables: Iterable[str]) -> list[date]:
    """Return the days on which ``source`` has rows for any of ``tables``."""
    required_tables = resolve_dependencies(tables)
    return source_days(
        source,
        (entity for entity in ENTITIES if entity.bronze_table in required_tables),
    )


def build_trial_warehouse(spark: SparkSession, folder: str, *tables: str) -> Warehouse:
    """Build a lean scratch warehouse with ``tables`` and their dependencies fully loaded."""
    source = ParquetSource(spark, folder)
    store_silver = any(entity.silver_table in tables for entity in ENTITIES)
    warehouse = _lean_warehouse(spark, source, store_silver=store_silver)
    load_days(warehouse, source, source_days_for_tables(source, tables), tables)
    return warehouse


def fill_table(warehouse: Warehouse, source: Source, table: str) -> Warehouse:
    """Load a table as at go-live: backfill its history in one job, then load the last day."""
    days = source_days_for_tables(source, [table])
    load_days(warehouse, source, days, STEPS[table].needs)
    if days:
        load_days(warehouse, source, days[:-1], [table])
        load_table(warehouse, table, days[-1], source)
    return warehouse


def _lean_warehouse(
    spark: SparkSession, source: Source, *, store_silver: bool
) -> Warehouse:
    folder = scratch_folder(spark, "warehouse")
    return LeanWarehouse(spark, folder, source, store_silver=store_silver)


def _run_trial_load(spark: SparkSession, folder: str, table: str) -> Warehouse:
    """Load ``table`` from materialized direct dependencies; layers further upstream are views."""
    source = ParquetSource(spark, folder)
    dependencies = STEPS[table].needs
    if any(entity.bronze_table in dependencies for entity in ENTITIES):
        return fill_table(scratch_warehouse(spark), source, table)
    reads_silver = any(entity.silver_table in dependencies for entity in ENTITIES)
    return fill_table(
        _lean_warehouse(spark, source, store_silver=reads_silver), source, table
    )


def silver_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return all patient exports, with cleaned ids and addresses, full names and decoded codes."""
    return _run_trial_load(spark, folder, PATIENTS.silver_table).silver(PATIENTS)


def silver_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all payer exports, with cleaned ids and addresses."""
    return _run_trial_load(spark, folder, PAYERS.silver_table).silver(PAYERS)


def silver_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned encounters for each day on which they start or stop."""
    return _run_trial_load(spark, folder, ENCOUNTERS.silver_table).silver(ENCOUNTERS)


def silver_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned procedures for each day on which they start or stop."""
    return _run_trial_load(spark, folder, PROCEDURES.silver_table).silver(PROCEDURES)


def gold_dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Return every patient version, with its surrogate key and validity period."""
    return _run_trial_load(spark, folder, DIM_PATIENT.table).dimension(DIM_PATIENT)


def gold_dim_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return every payer version, with its surrogate key and validity period."""
    return _run_trial_load(spark, folder, DIM_PAYER.table).dimension(DIM_PAYER)


def gold_fact_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed encounters with patient/payer versions, patient pay and length of stay."""
    return _run_trial_load(spark, folder, FACT_ENCOUNTER.table).facts(FACT_ENCOUNTER)


def gold_fact_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed procedures with their patient version and duration in minutes."""
    return _run_trial_load(spark, folder, FACT_PROCEDURE.table).facts(FACT_PROCEDURE)


def gold_daily_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate completed encounters, procedures and amounts paid by day, patient and payer."""
    return _run_trial_load(spark, folder, DAILY_TABLE).daily_totals()


def encounter_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed encounters rejected by the fact load, with reasons, to fix at the source."""
    warehouse = build_trial_warehouse(spark, folder, FACT_ENCOUNTER.table)
    return warehouse.quarantine_table(FACT_ENCOUNTER).read()


def procedure_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed procedures rejected by the fact load, with reasons, to fix at the source."""
    warehouse = build_trial_warehouse(spark, folder, FACT_PROCEDURE.table)
    return warehouse.quarantine_table(FACT_PROCEDURE).read()


def patient_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient export rows rejected by the dimension load, with reasons."""
    return (
        build_trial_warehouse(spark, folder, DIM_PATIENT.table)
        .quarantine_table(DIM_PATIENT)
        .read()
    )


def fact_replay_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether a repeat fact load would be rejected for each encounter arrival date."""
    date_spine_df = build_date_spine(
        read_raw(spark, folder, ENCOUNTERS), F.to_date("received_at")
    )
    return fact_guard_states(
        build_trial_warehouse(spark, folder, DAILY_TABLE), date_spine_df
    )


def warehouse_backfill(
    spark: SparkSession,
    folder: str,
    first: str = "2022-01-13",
    last: str = "2022-03-31",
) -> DataFrame:
    """Backfill a range of missed days in one job and return totals per table and day."""
    warehouse = scratch_warehouse(spark)
    source = ParquetSource(spark, folder)
    backfill_days = day_range(first, last)
    load_days(
        warehouse,
        source,
        [
            day
            for day in source_days_for_tables(source, STEPS)
            if day < backfill_days[0]
        ],
    )
    backfill(warehouse, source, first, last)
    return table_totals(warehouse, backfill_days)


def dimension_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both dimensions from all snapshots at once and return each version with its hash."""
    silver_tables = (dimension.entity.silver_table for dimension in DIMENSIONS)
    warehouse = build_trial_warehouse(spark, folder, *silver_tables)
    rebuild_dimensions(warehouse)
    return union_by_name(
        warehouse.dimension(dimension).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.natural_key).alias("natural_id"),
            "start_date",
            "end_date",
            "is_active",
            F.row_number().over(dimension.timeline()).alias("version_no"),
            row_hash(dimension.tracked).alias("row_hash"),
        )
        for dimension in DIMENSIONS
    )


def dim_patient_rewind(
    spark: SparkSession, folder: str, day: str = "2022-01-10"
) -> DataFrame:
    """Fully load the patient dimension, roll it back to before ``day`` and return it."""
    warehouse = build_trial_warehouse(spark, folder, DIM_PATIENT.table)
    rewind_dimension(warehouse, DIM_PATIENT, day)
    return warehouse.dimension(DIM_PATIENT)


def export_withdrawal(
    spark: SparkSession, folder: str, day: str = "2022-01-06"
) -> DataFrame:
    """Return encounters whose patient version changes if the export for ``day`` is withdrawn."""
    return withdraw_patient_export(
        build_trial_warehouse(spark, folder, DAILY_TABLE), day
    )


def late_patient_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined encounters recovered using late-arriving patient records."""
    return recover_late_patients(
        build_trial_warehouse(spark, folder, FACT_ENCOUNTER.table)
    )


def patient_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Report the deletions per table and day from erasing patients who left the registry."""
    warehouse = scratch_warehouse(spark)
    source = ParquetSource(spark, folder)
    load_days(warehouse, source, source_days_for_tables(source, STEPS))
    missing_patients_df = patients_missing_from_export(spark, folder).filter(
        "returned_on IS NULL"
    )
    return erase_and_report(warehouse, missing_patients_df)


def patient_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily aggregate after merging each identity cluster into a single patient."""
    warehouse = build_trial_warehouse(spark, folder, DAILY_TABLE)
    clusters_df = patient_identity_clusters(spark, folder)
    id_mapping_df = clusters_df.select(clean_text("id"), "cluster_id").toDF(
        "patient_id", "person"
    )
    merge_patients(warehouse, id_mapping_df)
    return warehouse.daily_totals(version_starts=[DIM_PATIENT])


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the keys, referential integrity and totals of the gold tables after a full load."""
    return audit(build_trial_warehouse(spark, folder, DAILY_TABLE))
