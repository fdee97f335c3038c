"""Test that bulk loads and repairs limit data movement and match the small-batch results."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.rows import (
    to_arrow_table,
    make_encounter,
    list_data_files,
    jan,
    make_procedure,
)
from tests.small_clinic import assert_same_warehouse, make_clinic_source
from wardhouse.hospital import (
    DATE,
    ENCOUNTERS,
    FACT_ENCOUNTER,
    LONG,
    PROCEDURES,
    build_schema,
)
from wardhouse.operators.joins import rows_among
from wardhouse.operators.screening import Screening, any_null, screen_rows
from wardhouse.operators.versioning import (
    VersioningSpec,
    look_up_version,
    versions_from_history,
    prune_unchanged_snapshots,
)
from wardhouse.plans.erasure import erase_patients
from wardhouse.plans.facts import (
    affected_dates,
    due_events,
    find_possible_key_conflicts,
)
from wardhouse.plans.lean import LeanWarehouse
from wardhouse.plans.relinking import relink_to_survivors
from wardhouse.plans.runs import backfill, run_day
from wardhouse.plans.silver import load_silver
from wardhouse.scratch import scratch_table
from wardhouse.sources.raw import ParquetSource
from wardhouse.sources.tables import DatePartitionedTable
from wardhouse.streaming.feeds import Feed
from wardhouse.streaming.gold import MIN_AVG_ROWS_PER_FILE, stream_events_to_facts

SCHEMA = build_schema(day=DATE, id=LONG)


@pytest.fixture(autouse=True)
def everything_is_bulk(monkeypatch):
    monkeypatch.setattr("wardhouse.operators.frames.BULK_BYTES", 0)


@pytest.fixture
def two_days_in_two_files(spark):
    day_expr = "DATE '2022-01-01' + int(id % 2) AS day"
    return scratch_table(spark.range(100, numPartitions=2).selectExpr(day_expr, "id"))


def get_compression_codecs(folder) -> list[str]:
    file_metadata = map(pq.read_metadata, list_data_files(str(folder)))
    return [metadata.row_group(0).column(0).compression for metadata in file_metadata]


@pytest.mark.parametrize(("days_per_task", "files"), [(2, 4), (1, 2)])
def test_write_skips_shuffle_unless_rows_span_many_days(
    spark, tmp_path, two_days_in_two_files, monkeypatch, days_per_task, files
):
    monkeypatch.setattr("wardhouse.sources.tables.DAYS_PER_TASK", days_per_task)
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA, "day")
    table.replace(two_days_in_two_files, [jan(1), jan(2)])
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        two_days_in_two_files
    )
    assert get_compression_codecs(tmp_path) == ["ZSTD"] * files


def test_erasure_retry_restores_silver_partitions_after_failed_write(
    spark, clinic, monkeypatch
):
    original_replace = DatePartitionedTable.replace
    ids_df = spark.sql("SELECT 'p2' AS patient_id")
    expected = collect_sorted_rows(
        clinic.silver(ENCOUNTERS).filter("patient_id != 'p2'")
    )

    def clear_partitions_and_fail(table, df, days):
        if table.location.path.endswith(ENCOUNTERS.silver_table):
            table.clear(days)
            raise OSError("power cut")
        original_replace(table, df, days)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DatePartitionedTable, "replace", clear_partitions_and_fail)
        erase_patients(clinic, ids_df)
    erase_patients(clinic, ids_df)
    assert collect_sorted_rows(clinic.silver(ENCOUNTERS)) == expected
    assert not (clinic.silver_table(ENCOUNTERS).location / "_removal").exists()


def test_compares_full_rows_only_for_duplicate_keys(spark, monkeypatch):
    rows = [(str(i), 2, "a") for i in range(500)]
    rows += [
        ("0", 2, "a"),
        ("1", 2, "b"),
        ("2", 3, "a"),
        (None, 2, "a"),
        (None, 2, "a"),
    ]
    batch_df = spark.createDataFrame(rows, "key string, day int, value string")
    stored_df = spark.createDataFrame([("3", 1), ("4", 3)], "key string, day int")
    original_compared = Screening._compared
    row_counts = []

    def spy_compared(screening):
        row_counts.append(screening.checked.count())
        return original_compared(screening)

    def collect_screening_results(df):
        screening = screen_rows(df, ["key"], {"missing_value": any_null(["key"])})
        with screening.on_earliest("day").not_among(stored_df).split() as split:
            return collect_sorted_rows(split.rows)

    monkeypatch.setattr(Screening, "_compared", spy_compared)
    assert collect_screening_results(
        scratch_table(batch_df)
    ) == collect_screening_results(batch_df)
    assert row_counts == [10, 505]


def test_prunes_unchanged_snapshots_without_changing_version_history(spark):
    spec = VersioningSpec(surrogate_key="key", natural_key="shop", attributes=("town",))
    rows = [("s", town, jan(day)) for day, town in enumerate("aaabbbaaa", start=1)]
    snapshots_df = spark.createDataFrame(rows, "shop string, town string, day date")
    stored_df = versions_from_history(snapshots_df.filter("day(day) = 1"), "day", spec)
    incoming_df = snapshots_df.filter("day(day) > 1")
    pruned_df = prune_unchanged_snapshots(incoming_df, "day", spec, stored_df)
    assert collect_sorted_rows(pruned_df, "day") == [(jan(4),), (jan(7),)]
    histories = (
        versions_from_history(df, "day", spec, stored_df)
        for df in (pruned_df, incoming_df)
    )
    assert_same_rows(*histories)


def test_streaming_skips_shuffle_for_files_with_enough_rows_per_day(
    spark, clinic, tmp_path
):
    (tmp_path / "landing").mkdir()
    for name in "ab":
        rows = [make_encounter(f"{name}{i}", 5) for i in range(MIN_AVG_ROWS_PER_FILE)]
        pq.write_table(
            to_arrow_table("encounters", rows), tmp_path / "landing" / f"{name}.parquet"
        )
    stream_events_to_facts(clinic, [Feed(spark, ENCOUNTERS, str(tmp_path / "landing"))])
    assert (
        get_compression_codecs(clinic.streamed_table(ENCOUNTERS).location.path)
        == ["ZSTD"] * 2
    )
    assert collect_sorted_rows(
        clinic.daily_totals([jan(5)]), "total_encounter_num"
    ) == [(2 * MIN_AVG_ROWS_PER_FILE,)]


def test_affected_dates_joins_only_keys_present_on_other_dates(
    spark, clinic, monkeypatch
):
    rows = [(key, jan(3)) for key in ("redated", "stay", *map(str, range(200)))]
    changed_df = spark.createDataFrame(rows, "encounter_id string, date date")
    joined_keys = []

    def spy_rows_among(history_df, batch_df, key_columns):
        joined_keys.extend(collect_sorted_rows(batch_df, *key_columns))
        return rows_among(history_df, batch_df, key_columns)

    monkeypatch.setattr("wardhouse.plans.facts.rows_among", spy_rows_among)
    assert affected_dates(clinic, FACT_ENCOUNTER, changed_df) == [jan(1), jan(3)]
    assert joined_keys == [("redated",)]


def test_long_backfill_checks_short_history_without_prefiltering(
    spark, warehouse, loaded_clinic
):
    source = make_clinic_source(spark)
    days = [jan(2), jan(3)]
    run_day(warehouse, source, jan(1))
    due_df = due_events(loaded_clinic.silver(ENCOUNTERS, days))
    conflicts_df = find_possible_key_conflicts(
        warehouse.fact_table(FACT_ENCOUNTER), FACT_ENCOUNTER, due_df, days
    )
    assert "Exchange" not in get_physical_plan(conflicts_df)
    backfill(warehouse, source, *days)
    assert_same_warehouse(warehouse, loaded_clinic)


def test_relinking_looks_up_only_facts_of_merged_patients(spark, clinic, monkeypatch):
    clinic.merged_table().replace(
        spark.sql("SELECT 'p2' AS patient_id, 'p1' AS survivor_id")
    )
    rows = [(1, jan(1)), (2, jan(3)), (3, jan(3)), (None, jan(3))]
    facts_df = spark.createDataFrame(rows, "dim_patient_key long, date date")
    row_counts = []

    def spy_look_up_version(df, *args):
        row_counts.append(df.count())
        return look_up_version(df, *args)

    monkeypatch.setattr(
        "wardhouse.plans.relinking.look_up_version", spy_look_up_version
    )
    relinked_rows = collect_sorted_rows(
        relink_to_survivors(facts_df, clinic), "dim_patient_key"
    )
    assert Counter(key for (key,) in relinked_rows) == {None: 1, 1: 1, 2: 2}
    assert row_counts == [1]


def test_writes_silver_directly_from_large_source(spark, tmp_path):
    table = to_arrow_table(
        "procedures", [make_procedure("visit", "a", day) for day in (1, 2)]
    )
    (tmp_path / "procedures.parquet").mkdir()
    for name in "ab":
        pq.write_table(table, tmp_path / "procedures.parquet" / f"{name}.parquet")
    source = ParquetSource(spark, str(tmp_path))
    lean_warehouse = LeanWarehouse(
        spark, str(tmp_path / "lean"), source, store_silver=True
    )
    load_silver(lean_warehouse, PROCEDURES, [jan(1), jan(2)])
    assert (
        collect_sorted_rows(lean_warehouse.silver(PROCEDURES), "load_date")
        == [(jan(1),)] * 2 + [(jan(2),)] * 2
    )
    assert len(list_data_files(lean_warehouse.location.path)) == 4
