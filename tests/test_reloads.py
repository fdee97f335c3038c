"""Tests for reloads, rollbacks, export withdrawals and repairs on a loaded warehouse."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import jan_timestamp, make_encounter, list_data_files, jan
from tests.small_clinic import (
    CLINIC_TABLES,
    assert_same_gold,
    assert_same_warehouse,
    make_clinic_source,
)
from wardhouse.errors import ValidationFailed, WarehouseError
from wardhouse.hospital import DIM_PATIENT, FACT_ENCOUNTER, FACT_PROCEDURE
from wardhouse.plans import reloads, repairs
from wardhouse.plans.lean import LeanWarehouse
from wardhouse.plans.runs import backfill, load_days, load_table, refresh
from wardhouse.quality.integrity import audit
from wardhouse.sources.tables import DatePartitionedTable


def list_partition_files(warehouse, fact, day):
    return list_data_files(f"{warehouse.fact_table(fact).location.path}/date={day}")


def get_failed_audit_rules(warehouse):
    return collect_sorted_rows(
        audit(warehouse).filter("NOT passed"), "table_name", "rule"
    )


def test_late_row_removes_conflicting_fact_and_frees_its_key_for_another_date(
    spark, clinic, warehouse
):
    correction = make_encounter("redated", 1, claim=55, received_at=jan_timestamp(9))
    source = make_clinic_source(
        spark, encounters=[*CLINIC_TABLES["encounters"], correction]
    )
    files_before = list_partition_files(clinic, FACT_PROCEDURE, jan(2))

    assert collect_sorted_rows(reloads.restate_late_days(clinic, source)) == [
        (jan(1), 2, 1, 3, 3, Decimal(150), Decimal(100)),
        (jan(2), 0, 0, 1, 1, None, None),
        (jan(3), 1, 2, 1, 1, Decimal(900), Decimal(950)),
    ]
    assert list_partition_files(clinic, FACT_PROCEDURE, jan(2)) == files_before
    assert not any(
        reloads.reload_late_days(clinic, source, since=jan_timestamp(10)).values()
    )

    reloads.reload_late_days(clinic, source)
    backfill(warehouse, source, jan(1), jan(3))
    assert_same_warehouse(clinic, warehouse)


def test_reload_without_source_rows_clears_partition(spark, clinic):
    remaining_rows = [
        row
        for row in CLINIC_TABLES["encounters"]
        if row["stop_ts"] != jan_timestamp(1, 11)
    ]
    reloads.reload_events(
        clinic, make_clinic_source(spark, encounters=remaining_rows), [jan(1)]
    )
    facts_df = clinic.facts(FACT_ENCOUNTER)
    assert collect_sorted_rows(facts_df, "date", "encounter_id") == [
        (jan(3), "redated"),
        (jan(3), "stay"),
    ]
    assert clinic.daily_table().days_with_rows() == [jan(3)]


def test_date_can_be_reloaded_after_dimension_rollback(clinic, loaded_clinic):
    for _ in range(2):
        reloads.rewind_dimension(clinic, DIM_PATIENT, jan(3))
        versions_df = clinic.dimension(DIM_PATIENT)
        assert collect_sorted_rows(
            versions_df, "dim_patient_key", "city", "is_active"
        ) == [(1, "Ashby", True)]
    load_table(clinic, DIM_PATIENT.table, jan(3))
    assert refresh(clinic)[FACT_ENCOUNTER.table] == [jan(3)]
    assert_same_gold(clinic, loaded_clinic)


def test_gold_after_withdrawal_matches_backfill_without_the_export(
    spark, clinic, warehouse
):
    files_before = list_partition_files(clinic, FACT_ENCOUNTER, jan(1))
    changed_df = reloads.withdraw_patient_export(clinic, jan(3))
    assert collect_sorted_rows(changed_df) == [
        ("stay", jan(3), jan(3), jan(3), jan(1), "Brook", "Ashby")
    ]
    assert list_partition_files(clinic, FACT_ENCOUNTER, jan(1)) == files_before

    remaining_rows = [
        row for row in CLINIC_TABLES["patients"] if row["export_date"] != jan(3)
    ]
    backfill(
        warehouse, make_clinic_source(spark, patients=remaining_rows), jan(1), jan(3)
    )
    assert_same_gold(clinic, warehouse)


def test_withdrawing_date_without_export_is_noop(clinic):
    files_before = list_data_files(clinic.location.path)
    assert collect_sorted_rows(reloads.withdraw_patient_export(clinic, jan(2))) == []
    assert list_data_files(clinic.location.path) == files_before


def test_dimension_rebuild_preserves_versions_and_surrogate_keys(clinic, loaded_clinic):
    repairs.rebuild_dimensions(clinic)
    refresh(clinic)
    assert_same_gold(clinic, loaded_clinic)


def test_rebuild_fails_for_lean_warehouse_without_materialized_silver(spark, warehouse):
    source = make_clinic_source(spark)
    lean_warehouse = LeanWarehouse(spark, warehouse.location.path, source)
    load_days(lean_warehouse, source, [jan(1)], [DIM_PATIENT.table])
    with pytest.raises(WarehouseError, match="silver_patients is not stored"):
        repairs.rebuild_dimensions(warehouse, [DIM_PATIENT])
    assert warehouse.dimension(DIM_PATIENT).count() == 1


def test_repair_closes_superseded_active_versions(clinic, loaded_clinic):
    table = clinic.dimension_table(DIM_PATIENT)
    table.replace(
        table.read().withColumns({"end_date": F.lit(None), "is_active": F.lit(True)})
    )
    assert get_failed_audit_rules(clinic) == [
        (DIM_PATIENT.table, "one_version_at_a_time")
    ]
    repairs.close_unclosed_versions(clinic, DIM_PATIENT)
    assert_same_rows(table.read(), loaded_clinic.dimension(DIM_PATIENT))


def test_repair_fails_on_versions_with_same_start_date(clinic):
    table = clinic.dimension_table(DIM_PATIENT)
    table.replace(table.read().withColumn("start_date", F.lit(jan(1))))
    generation = table.generation()
    with pytest.raises(ValidationFailed, match="cannot be put in order"):
        repairs.close_unclosed_versions(clinic, DIM_PATIENT)
    assert table.generation() == generation


def test_interrupted_recovery_completes_on_retry(clinic, monkeypatch):
    original_replace = DatePartitionedTable.replace

    def fail_on_quarantine(table, df, days):
        if "quarantine" in table.location.path.removeprefix(clinic.location.path):
            raise OSError("power cut")
        original_replace(table, df, days)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DatePartitionedTable, "replace", fail_on_quarantine)
        repairs.recover_late_patients(clinic)

    recovered_df = repairs.recover_late_patients(clinic)
    assert collect_sorted_rows(recovered_df) == [
        ("early", jan(2), "p2", "y1", Decimal(100), jan(3), 1)
    ]
    assert collect_sorted_rows(
        clinic.facts(FACT_ENCOUNTER, [jan(2)]), "encounter_id"
    ) == [("early",)]
    assert clinic.quarantine_table(FACT_ENCOUNTER).days_with_rows() == [jan(3)]
    assert get_failed_audit_rules(clinic) == []

    files_before = list_data_files(clinic.location.path)
    assert repairs.recover_late_patients(clinic).isEmpty()
    assert list_data_files(clinic.location.path) == files_before


def test_audit_detects_corrupted_facts(clinic):
    table = clinic.fact_table(FACT_ENCOUNTER)
    overrides = {"date": F.lit(jan(4)), "encounter_class": F.lit(None)}
    table.replace(table.read([jan(1)]).withColumns(overrides), [jan(4)])
    assert get_failed_audit_rules(clinic) == [
        ("gold_daily_encounter", "agrees_with_facts"),
        ("gold_fact_encounter", "required_values"),
        ("gold_fact_encounter", "unique_key"),
        ("gold_fact_encounter", "valid_patient_version"),
    ]


def test_recovered_encounters_survive_reload_and_only_they_may_predate_a_version(
    spark, clinic
):
    repairs.recover_late_patients(clinic)
    reloads.reload_events(clinic, make_clinic_source(spark), [jan(2)])
    assert collect_sorted_rows(
        clinic.facts(FACT_ENCOUNTER, [jan(2)]), "encounter_id"
    ) == [("early",)]
    assert get_failed_audit_rules(clinic) == []

    table = clinic.fact_table(FACT_ENCOUNTER)
    table.replace(
        table.read([jan(2)]).withColumn("encounter_id", F.lit("unlisted")), [jan(2)]
    )
    assert get_failed_audit_rules(clinic) == [
        ("gold_fact_encounter", "valid_patient_version")
    ]
