"""Tests for daily runs, backfills, restarts, replay guards and strict loads."""

import shutil

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import make_encounter, list_data_files, jan, make_patient
from tests.small_clinic import (
    CLINIC_TABLES,
    DAYS,
    assert_same_gold,
    assert_same_warehouse,
    make_clinic_source,
)
from wardhouse.errors import (
    AlreadyLoadedError,
    RunFailedError,
    ValidationFailed,
    WarehouseLockedError,
)
from wardhouse.hospital import (
    DAILY_TABLE,
    DIM_PATIENT,
    DIM_PAYER,
    ENCOUNTERS,
    ENTITIES,
    FACT_ENCOUNTER,
    FACT_PROCEDURE,
)
from wardhouse.plans.runs import (
    STEPS,
    backfill,
    load_days,
    load_table,
    refresh,
    run_day,
)
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.progress import LoadJournal
from wardhouse.sources.raw import CsvSource
from wardhouse.sources.tables import DatePartitionedTable


def test_stay_is_in_bronze_on_start_and_stop_dates_and_in_gold_on_stop_date(
    loaded_clinic,
):
    bronze_rows = collect_sorted_rows(
        loaded_clinic.bronze(ENCOUNTERS), "id", "load_date"
    )
    assert [day for encounter_id, day in bronze_rows if encounter_id == "stay"] == [
        jan(1),
        jan(3),
    ]
    columns = ["encounter_id", "date", "patient_start_date", "length_of_stay_num"]
    assert collect_sorted_rows(loaded_clinic.facts(FACT_ENCOUNTER), *columns) == [
        ("redated", jan(1), jan(1), 0),
        ("stay", jan(3), jan(3), 2),
        ("visit", jan(1), jan(1), 0),
    ]


def test_stored_facts_use_surrogate_keys_not_natural_keys(spark, loaded_clinic):
    stored_df = spark.read.parquet(
        loaded_clinic.fact_table(FACT_ENCOUNTER).location.path
    )
    assert sorted(stored_df.columns) == sorted(FACT_ENCOUNTER.schema.names)
    assert not {"patient_id", "payer_id"} & set(stored_df.columns)


def test_daily_aggregate_counts_same_day_procedures_and_each_claim_once(loaded_clinic):
    assert collect_sorted_rows(loaded_clinic.daily_table().read()) == [
        (jan(1), 1, 1, 2, 3, 3, 150, 60, 90),
        (jan(3), 2, 1, 1, 1, 1, 900, 30, 870),
    ]


def test_rejected_rows_are_quarantined_with_their_reason(loaded_clinic):
    rejected_df = loaded_clinic.quarantine_table(FACT_ENCOUNTER).read()
    assert collect_sorted_rows(
        rejected_df, "date", "encounter_id", "reject_reason"
    ) == [
        (jan(2), "early", "unknown_patient"),
        (jan(3), "redated", "already_loaded"),
    ]


def test_daily_runs_from_csv_match_single_backfill(
    spark, tmp_path, warehouse, loaded_clinic
):
    csv_source = CsvSource(spark, str(tmp_path / "exports"))
    for entity in ENTITIES:
        csv_source.write(entity, make_clinic_source(spark).read(entity))
    for day in [*DAYS, jan(4)]:
        run_day(warehouse, csv_source, f"{day}T01:00:00")
    assert_same_warehouse(warehouse, loaded_clinic)


def test_repeating_completed_run_is_noop(spark, clinic):
    files_before = list_data_files(clinic.location.path)
    assert run_day(clinic, make_clinic_source(spark), jan(3)) == dict.fromkeys(
        STEPS, []
    )
    assert list_data_files(clinic.location.path) == files_before


def test_run_resumes_from_crash_after_any_write(
    spark, warehouse, loaded_clinic, monkeypatch
):
    original_mark = LoadJournal.mark
    failed_paths = set()

    def fail_once_per_table(journal, days, state):
        if journal.folder.path not in failed_paths:
            failed_paths.add(journal.folder.path)
            raise OSError("power cut")
        original_mark(journal, days, state)

    monkeypatch.setattr(LoadJournal, "mark", fail_once_per_table)
    layers = ["bronze", "silver", "gold_dim", "gold_fact", "gold_daily"]
    for layer in layers:
        with pytest.raises(RunFailedError) as exc_info:
            backfill(warehouse, make_clinic_source(spark), jan(1), jan(3))
        assert all(table.startswith(layer) for table in exc_info.value.failures)

    loaded_days_by_table = backfill(
        warehouse, make_clinic_source(spark), jan(1), jan(3)
    )
    assert [table for table, days in loaded_days_by_table.items() if days] == [
        DAILY_TABLE
    ]
    assert_same_warehouse(warehouse, loaded_clinic)


def test_backfill_range_can_be_split_across_calls(spark, warehouse, loaded_clinic):
    backfill(warehouse, make_clinic_source(spark), "2021-12-30", "2022-01-01")
    backfill(warehouse, make_clinic_source(spark), "2022-01-02", "2022-01-05")
    assert_same_gold(warehouse, loaded_clinic)


@pytest.mark.parametrize(
    "table",
    [DIM_PATIENT.table, FACT_ENCOUNTER.table, FACT_PROCEDURE.table, DAILY_TABLE],
)
def test_gold_table_rejects_already_loaded_date(clinic, table):
    files_before = list_data_files(clinic.location.path)
    with pytest.raises(AlreadyLoadedError, match=f"{table} already .*2022-01-03"):
        load_table(clinic, table, jan(3))
    assert list_data_files(clinic.location.path) == files_before


def test_date_with_no_stored_rows_can_be_reloaded(clinic, loaded_clinic):
    load_table(clinic, DIM_PAYER.table, jan(3))
    load_table(clinic, FACT_ENCOUNTER.table, jan(2))
    assert_same_gold(clinic, loaded_clinic)


def test_run_for_date_before_dimension_history_is_rejected(spark, clinic):
    with pytest.raises(RunFailedError) as exc_info:
        run_day(clinic, make_clinic_source(spark), "2021-12-31")
    assert isinstance(exc_info.value.failures[DIM_PATIENT.table], AlreadyLoadedError)


def test_strict_failure_writes_nothing_and_blocks_only_downstream_tables(
    spark, warehouse
):
    with pytest.raises(RunFailedError, match="1 missing_value") as exc_info:
        run_day(warehouse, make_clinic_source(spark), jan(1), strict=True)
    assert isinstance(exc_info.value.failures[DIM_PATIENT.table], ValidationFailed)
    assert exc_info.value.blocked == [
        FACT_ENCOUNTER.table,
        FACT_PROCEDURE.table,
        DAILY_TABLE,
    ]
    assert not warehouse.dimension_table(DIM_PATIENT).location.exists()
    assert not warehouse.quarantine_table(DIM_PATIENT).location.exists()
    assert warehouse.dimension(DIM_PAYER).count() == 1


def test_strict_load_fails_on_exact_duplicate(spark, warehouse):
    duplicates = [make_encounter("visit", 1)] * 2
    source = make_clinic_source(
        spark, patients=[make_patient("p1", 1)], encounters=duplicates
    )
    with pytest.raises(RunFailedError, match="1 repeated"):
        load_days(warehouse, source, [jan(1)], [FACT_ENCOUNTER.table], strict=True)
    assert not warehouse.fact_table(FACT_ENCOUNTER).location.exists()


def test_write_lock_prevents_concurrent_runs(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.location.path)
    with concurrent_writer.writing(), pytest.raises(WarehouseLockedError):
        run_day(warehouse, make_clinic_source(spark), jan(1))


def test_late_arriving_export_is_loaded_by_next_run(spark, warehouse, loaded_clinic):
    run_day(warehouse, make_clinic_source(spark, patients=[]), jan(1))
    assert warehouse.fact_table(FACT_ENCOUNTER).read().isEmpty()
    backfill(warehouse, make_clinic_source(spark), jan(1), jan(3))
    assert_same_warehouse(warehouse, loaded_clinic)


@pytest.mark.parametrize(
    "withheld",
    [
        {"patients": CLINIC_TABLES["patients"][2:]},
        {"encounters": [make_encounter("redated", 3, claim=50)]},
    ],
    ids=["export", "events"],
)
def test_late_rows_overwrite_gold_only_with_replace_enabled(
    spark, warehouse, tmp_path, withheld
):
    complete_tables = {"encounters": CLINIC_TABLES["encounters"][-2:]}
    backfill(
        warehouse,
        make_clinic_source(spark, **complete_tables | withheld),
        jan(1),
        jan(3),
    )
    source = make_clinic_source(spark, **complete_tables)
    files_before = list_data_files(warehouse.location.path)
    with pytest.raises(
        AlreadyLoadedError, match="already holds 2022-01-03.*allow replacement"
    ):
        run_day(warehouse, source, jan(1))
    assert refresh(warehouse) == dict.fromkeys(STEPS, [])
    assert list_data_files(warehouse.location.path) == files_before

    run_day(warehouse, source, jan(1), replace=True)
    expected_warehouse = Warehouse(spark, str(tmp_path / "undisturbed"))
    backfill(expected_warehouse, source, jan(1), jan(3))
    assert_same_warehouse(warehouse, expected_warehouse)
    assert run_day(warehouse, source, jan(1), replace=True) == dict.fromkeys(STEPS, [])


def test_loading_skipped_date_quarantines_duplicate_keys_on_later_dates(
    spark, warehouse
):
    same_key_rows = [make_encounter("redated", 2), make_encounter("redated", 3)]
    source = make_clinic_source(
        spark, patients=[make_patient("p1", 1)], encounters=same_key_rows
    )
    load_days(warehouse, source, [jan(1), jan(3)])
    assert run_day(warehouse, source, jan(2))[DAILY_TABLE] == [jan(2), jan(3)]
    assert collect_sorted_rows(warehouse.facts(FACT_ENCOUNTER), "date") == [(jan(2),)]
    assert collect_sorted_rows(warehouse.daily_totals(), "date") == [(jan(2),)]
    rejected_df = warehouse.quarantine_table(FACT_ENCOUNTER).read()
    assert collect_sorted_rows(rejected_df, "date", "reject_reason") == [
        (jan(3), "already_loaded")
    ]


def test_rows_without_journal_entry_are_not_overwritten(spark, clinic, tmp_path):
    ignore_journal = shutil.ignore_patterns("_journal")
    copy_path = shutil.copytree(
        clinic.location.path, tmp_path / "copy", ignore=ignore_journal
    )
    restored_warehouse = Warehouse(spark, copy_path)
    with pytest.raises(
        RunFailedError, match="gold_fact_encounter already holds 2022-01-03"
    ):
        run_day(restored_warehouse, make_clinic_source(spark, encounters=[]), jan(3))
    assert restored_warehouse.fact_table(FACT_ENCOUNTER).days_with_rows() == [
        jan(1),
        jan(3),
    ]


def test_overwriting_bronze_partition_marks_downstream_tables_stale(spark, clinic):
    corrected_source = make_clinic_source(
        spark, patients=[make_patient("p1", 1), make_patient("p2", 1)]
    )
    load_table(clinic, "bronze_patients", jan(1), corrected_source)
    assert clinic.journal(DAILY_TABLE).stale() == DAYS
    refresh(clinic)
    assert collect_sorted_rows(
        clinic.facts(FACT_ENCOUNTER, [jan(2)]), "encounter_id"
    ) == [("early",)]


def test_failed_quarantine_write_stores_no_facts_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    source = make_clinic_source(
        spark, encounters=[make_encounter("good", 1), make_encounter(None, 1)]
    )
    load_days(warehouse, source, [jan(1)], STEPS[FACT_ENCOUNTER.table].needs)
    quarantine = warehouse.quarantine_table(FACT_ENCOUNTER)
    original_replace = DatePartitionedTable.replace

    def fail_on_quarantine(table, df, days):
        if table.location.path == quarantine.location.path:
            raise OSError("disk full")
        original_replace(table, df, days)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(DatePartitionedTable, "replace", fail_on_quarantine)
        load_table(warehouse, FACT_ENCOUNTER.table, jan(1))
    assert warehouse.facts(FACT_ENCOUNTER).isEmpty()
    load_table(warehouse, FACT_ENCOUNTER.table, jan(1))
    assert (warehouse.facts(FACT_ENCOUNTER).count(), quarantine.read().count()) == (
        1,
        1,
    )
