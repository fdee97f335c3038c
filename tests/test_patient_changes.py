"""Tests for erasing and merging patients in a loaded warehouse."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import (
    to_arrow_table,
    make_encounter,
    list_data_files,
    jan,
    make_patient,
    make_procedure,
)
from tests.small_clinic import make_clinic_source
from wardhouse.hospital import DIM_PATIENT, ENCOUNTERS, FACT_ENCOUNTER, FACT_PROCEDURE
from wardhouse.ingest.detected import load_detected
from wardhouse.plans.erasure import erase_patients
from wardhouse.plans.merges import merge_patients
from wardhouse.plans.reloads import reload_events
from wardhouse.plans.runs import backfill, run_day
from wardhouse.quality.integrity import audit
from wardhouse.sources.tables import DatePartitionedTable
from wardhouse.streaming.feeds import Feed
from wardhouse.streaming.gold import stream_events_to_facts

# Cleaning turns the raw id "for-gotten" into "forgotten".
ROWS = {
    "patients": [
        make_patient("p1", 1),
        make_patient("for-gotten", 2),
        make_patient("for-gotten", 2, first_name=None),
        make_patient("p1", 3, city="Brook"),
        make_patient("for-gotten", 4, city="Brook"),
    ],
    "encounters": [
        make_encounter("first", 1),
        make_encounter("own", 2),
        make_encounter("theirs", 2, claim=7, patient="for-gotten"),
        make_encounter("later", 3, claim=9, patient="for-gotten"),
        make_encounter(None, 3, patient="for-gotten"),
    ],
    "procedures": [
        make_procedure("own", "a", 2),
        make_procedure("own", "b", 2, patient="for-gotten"),
    ],
}
TOTALS = ("date", "patient_id", "total_procedure_num", "total_claim_amount")


@pytest.fixture
def source(spark):
    return make_clinic_source(spark, **ROWS)


def find_files_containing(root: str, text: str) -> list[Path]:
    contents = {
        file: str(pq.ParquetFile(file).read().to_pylist())
        for file in list_data_files(root)
    }
    return [file for file, content in contents.items() if text in content]


def test_erased_patient_is_purged_and_not_reingested(
    spark, warehouse, source, tmp_path
):
    backfill(warehouse, source, jan(1), jan(2))
    run_day(warehouse, source, jan(3))
    for dir_name in ("landing", "partner"):
        (tmp_path / dir_name).mkdir()
    landing_rows = [
        make_encounter("live", 5),
        make_encounter("gone", 5, patient="for-gotten"),
    ]
    pq.write_table(
        to_arrow_table("encounters", landing_rows), tmp_path / "landing" / "a.parquet"
    )
    stream_events_to_facts(
        warehouse, [Feed(spark, ENCOUNTERS, str(tmp_path / "landing"))]
    )
    (tmp_path / "partner" / "a.csv").write_text(
        "patient;start_ts;ward\np1;2022-01-06;7\nfor-gotten;2022-01-06;8\nfor-gotten;x;9\np1;x;9\n"
    )
    load_detected(warehouse, ENCOUNTERS, str(tmp_path / "partner"))
    root = warehouse.location.path
    ids_df = spark.sql("SELECT 'forgotten' AS patient_id")
    unaffected_files = {
        file for file in list_data_files(root) if "date=2022-01-01" in str(file)
    }

    erase_patients(warehouse, ids_df)
    assert unaffected_files <= list_data_files(root)
    expected = [(jan(1), "p1", 0, 100), (jan(2), "p1", 1, 100), (jan(5), "p1", 0, 100)]
    assert collect_sorted_rows(warehouse.daily_totals(), *TOTALS) == expected
    assert collect_sorted_rows(warehouse.dimension(DIM_PATIENT), "dim_patient_key") == [
        (1,),
        (3,),
    ]
    partner_df = warehouse.bronze_table(ENCOUNTERS).read([jan(6)], all_columns=True)
    assert collect_sorted_rows(partner_df, "patient", "extra_fields") == [
        ("p1", ["ward=7"])
    ]

    files_before = list_data_files(root)
    erase_patients(warehouse, ids_df)
    assert list_data_files(root) == files_before

    reload_events(warehouse, source, [jan(2), jan(3)])
    run_day(warehouse, source, jan(4))
    assert collect_sorted_rows(warehouse.daily_totals(), *TOTALS) == expected
    assert {file.parts[-3] for file in find_files_containing(root, "gotten")} == {
        "erased_patients"
    }


def test_erasure_retry_after_failed_partition_overwrite_preserves_other_rows(
    spark, warehouse, source, monkeypatch
):
    backfill(warehouse, source, jan(1), jan(3))
    original_replace = DatePartitionedTable.replace
    ids_df = spark.sql("SELECT 'forgotten' AS patient_id")

    def clear_partitions_and_fail(table, rows, days):
        if table.location.path.endswith(ENCOUNTERS.bronze_table):
            table.clear(days)
            raise OSError("power cut")
        original_replace(table, rows, days)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DatePartitionedTable, "replace", clear_partitions_and_fail)
        erase_patients(warehouse, ids_df)
    erase_patients(warehouse, ids_df)
    assert collect_sorted_rows(warehouse.bronze(ENCOUNTERS), "id") == [
        ("first",),
        ("own",),
    ]
    assert audit(warehouse).filter("NOT passed").isEmpty()


def test_merged_facts_reference_survivor_versions_after_retry_and_reload(
    spark, warehouse, source, monkeypatch
):
    backfill(warehouse, source, jan(1), jan(3))
    groups = [("forgotten", 1), ("unknown", 1), ("unknown", 2), ("p1", 2), (None, 2)]
    groups_df = spark.createDataFrame(groups, "patient_id string, person int")
    root = warehouse.location.path
    original_replace = DatePartitionedTable.replace
    unaffected_files = {
        file for file in list_data_files(root) if "date=2022-01-01" in str(file)
    }

    def fail_on_procedures(table, rows, days):
        if table.location.path.endswith(FACT_PROCEDURE.table):
            raise OSError("power cut")
        original_replace(table, rows, days)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DatePartitionedTable, "replace", fail_on_procedures)
        merge_patients(warehouse, groups_df)
    merge_patients(warehouse, groups_df)
    assert unaffected_files <= list_data_files(root)
    assert collect_sorted_rows(warehouse.merged_table().read()) == [("forgotten", "p1")]

    files_before = list_data_files(root)
    merge_patients(warehouse, groups_df)
    assert list_data_files(root) == files_before

    reload_events(warehouse, source, [jan(2), jan(3)])
    totals_df = warehouse.daily_totals(version_starts=[DIM_PATIENT])
    assert collect_sorted_rows(totals_df, *TOTALS, "patient_start_date") == [
        (jan(1), "p1", 0, 100, jan(1)),
        (jan(2), "p1", 2, 107, jan(1)),
        (jan(3), "p1", 0, 9, jan(3)),
    ]
    for fact in (FACT_ENCOUNTER, FACT_PROCEDURE):
        assert set(collect_sorted_rows(warehouse.facts(fact), "patient_id")) == {
            ("p1",)
        }
