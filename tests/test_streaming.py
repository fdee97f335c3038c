"""Test streaming jobs against plain Python, with out-of-order edge cases, restarts and replays."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_matches_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.odd_hospital import generate_edge_case_tables
from tests.rows import (
    to_arrow_table,
    jan_timestamp,
    make_encounter,
    list_data_files,
    create_raw_df,
    jan,
    make_procedure,
)
from tests.small_clinic import CLINIC_TABLES, assert_same_gold
from wardhouse.definitions import get_definition_sql
from wardhouse.hospital import (
    DIM_PATIENT,
    DIM_PAYER,
    ENCOUNTERS,
    FACT_ENCOUNTER,
    PATIENTS,
    PAYERS,
    PROCEDURES,
)
from wardhouse.plans.reloads import withdraw_export
from wardhouse.plans.repairs import rebuild_dimensions
from wardhouse.plans.upserts import CurrentEncounters
from wardhouse.sources.tables import KeyedTable
from wardhouse.streaming import encounters, procedures
from wardhouse.streaming.feeds import Feed
from wardhouse.streaming.gold import stream_events_to_facts, stream_exports_to_dimension

EDGE_CASE_TABLES = generate_edge_case_tables()


@pytest.fixture
def feed_of(spark, tmp_path):
    def make_feed(entity) -> Feed:
        (tmp_path / entity.name).mkdir()
        return Feed(spark, entity, str(tmp_path / entity.name), files_per_batch=1)

    return make_feed


def write_feed_file(feed: Feed, rows: list[dict]) -> None:
    pq.write_table(
        to_arrow_table(feed.entity.name, rows), f"{feed.folder}/{uuid.uuid4()}.parquet"
    )


def delete_last_commits(root_dir: Path | str) -> None:
    """Delete each stream's last checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in Path(root_dir).rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


def run_with_restart(
    job: Callable, target: Path, *inputs: tuple[Feed, list[dict]]
) -> set[tuple]:
    for offset in (0, 1):
        delete_last_commits(target)
        for feed, rows in inputs:
            write_feed_file(feed, rows[offset::2])
        output_rows = collect_sorted_rows(
            job(*(feed for feed, _ in inputs), str(target))
        )
    assert len(output_rows) == len(set(output_rows))
    return set(output_rows)


def group_rows_by(rows: Iterable[dict], key_func: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def get_non_null_values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def test_procedures_are_deduplicated(feed_of, tmp_path):
    feed_input = feed_of(PROCEDURES), EDGE_CASE_TABLES["procedures"]
    actual = run_with_restart(
        procedures.deduplicate_procedures, tmp_path / "out", feed_input
    )
    columns = PROCEDURES.raw_schema.names[:-1]
    assert actual == {
        tuple(map(row.get, columns)) for row in EDGE_CASE_TABLES["procedures"]
    }


def test_encounter_is_open_until_any_row_has_stop_timestamp(feed_of, tmp_path):
    feed_input = feed_of(ENCOUNTERS), EDGE_CASE_TABLES["encounters"]
    actual = run_with_restart(
        encounters.track_open_encounters, tmp_path / "out", feed_input
    )
    assert actual == {
        (
            encounter_id,
            min(get_non_null_values(rows, "patient"), default=None),
            min(get_non_null_values(rows, "start_ts"), default=None),
            len(rows),
            max(get_non_null_values(rows, "received_at")),
        )
        for encounter_id, rows in group_rows_by(
            EDGE_CASE_TABLES["encounters"], lambda row: row["id"]
        ).items()
        if encounter_id is not None and not get_non_null_values(rows, "stop_ts")
    }


def test_arrivals_count_distinct_ids_per_organization_and_hour(feed_of, tmp_path):
    feed_input = feed_of(ENCOUNTERS), EDGE_CASE_TABLES["encounters"]
    actual = run_with_restart(
        encounters.track_hourly_arrivals, tmp_path / "out", feed_input
    )
    valid_rows = (
        row
        for row in EDGE_CASE_TABLES["encounters"]
        if row["id"] and row["organization"]
    )
    hourly_groups = group_rows_by(
        (row for row in valid_rows if row["start_ts"]),
        lambda row: (row["organization"], row["start_ts"].replace(minute=0, second=0)),
    )
    assert actual == {
        (
            *key,
            len({row["id"] for row in rows}),
            len({row["id"] for row in rows if row["encounterclass"] == "Emergency"}),
        )
        for key, rows in hourly_groups.items()
    }


def test_procedures_join_encounters_regardless_of_arrival_order(feed_of, tmp_path):
    encounter_rows = [
        *EDGE_CASE_TABLES["encounters"],
        make_encounter("endless", 1, stop_ts=datetime(9999, 12, 31)),
    ]
    procedure_rows = [
        *EDGE_CASE_TABLES["procedures"],
        make_procedure("endless", "a", 1),
        make_procedure("endless", "b", 20),
    ]
    inputs = (feed_of(ENCOUNTERS), encounter_rows), (
        feed_of(PROCEDURES),
        procedure_rows,
    )
    assert run_with_restart(procedures.match_procedures, tmp_path / "out", *inputs) == {
        (
            *(
                enc["id"],
                enc["start_ts"],
                enc["stop_ts"],
                proc["code"],
                proc["start_ts"],
            ),
            int((proc["start_ts"] - enc["start_ts"]).total_seconds()),
        )
        for enc in encounter_rows
        for proc in procedure_rows
        if enc["id"] and enc["id"] == proc["encounter"] and proc["code"]
        if enc["start_ts"] and enc["stop_ts"] and proc["start_ts"]
        if enc["start_ts"] <= proc["start_ts"] <= enc["stop_ts"]
    }


def test_correction_retracts_previous_values(
    feed_of, tmp_path, loaded_clinic, monkeypatch
):
    feed = feed_of(ENCOUNTERS)
    payers_df = loaded_clinic.dimension(DIM_PAYER)

    def run_payer_totals() -> list[tuple]:
        totals_df = encounters.track_payer_totals(
            feed, payers_df, str(tmp_path / "out")
        )
        return collect_sorted_rows(totals_df, "date", "encounter_count", "claim_amount")

    write_feed_file(
        feed,
        [
            make_encounter("a", 1),
            make_encounter("b", 2),
            make_encounter("c", 2, claim=None),
        ],
    )
    write_feed_file(
        feed, [make_encounter("d", 2, payer="unknown"), make_encounter(None, 2)]
    )
    assert run_payer_totals() == [(jan(1), 1, 100), (jan(2), 2, 100)]

    stale_row = make_encounter("c", 2, claim=7, received_at=jan_timestamp(1))
    write_feed_file(
        feed,
        [
            make_encounter("a", 3, claim=0),
            make_encounter("b", 3, stop_ts=None),
            stale_row,
        ],
    )
    original_apply = KeyedTable.apply

    def fail_after_totals_write(table, *args, **kwargs):
        if table.key == ["id"]:
            raise OSError("power cut")
        original_apply(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(KeyedTable, "apply", fail_after_totals_write)
        run_payer_totals()
    assert run_payer_totals() == [(jan(2), 1, None), (jan(3), 1, 0)]


def test_upsert_is_idempotent_and_independent_of_batching(spark, odd_tables, tmp_path):
    current = CurrentEncounters(spark, str(tmp_path))
    for offset in (1, 0, 1):
        current.merge(
            create_raw_df(spark, ENCOUNTERS, EDGE_CASE_TABLES["encounters"][offset::2])
        )
    assert_matches_arrow_table(
        current.table.read(),
        run_sql(odd_tables, get_definition_sql("current_encounters")),
    )
    null_id_df = create_raw_df(
        spark,
        ENCOUNTERS,
        [row for row in EDGE_CASE_TABLES["encounters"] if row["id"] is None],
    )
    assert_same_rows(current.quarantine.read().drop("digest"), null_id_df.distinct())


def test_streaming_gold_matches_batch_load(feed_of, warehouse, loaded_clinic):
    patient_feed = feed_of(PATIENTS)
    payer_feed = feed_of(PAYERS)
    write_feed_file(payer_feed, CLINIC_TABLES["payers"])
    stream_exports_to_dimension(warehouse, DIM_PAYER, payer_feed)
    # The last file contains the remaining rows of an export that has already been merged.
    for rows in (CLINIC_TABLES["patients"][:3], CLINIC_TABLES["patients"][3:]):
        write_feed_file(patient_feed, rows)
        stream_exports_to_dimension(warehouse, DIM_PATIENT, patient_feed)
        delete_last_commits(f"{warehouse.location.path}/_progress/patients")

    feeds = [feed_of(ENCOUNTERS), feed_of(PROCEDURES)]
    for offset in (0, 1):
        delete_last_commits(f"{warehouse.location.path}/_progress/encounters")
        for feed in feeds:
            write_feed_file(feed, CLINIC_TABLES[feed.entity.name][offset::2])
        stream_events_to_facts(warehouse, feeds)
    assert_same_gold(warehouse, loaded_clinic)

    files_before = list_data_files(warehouse.fact_table(FACT_ENCOUNTER).location.path)
    write_feed_file(feeds[0], [make_encounter("another", 5)])
    assert stream_events_to_facts(warehouse, feeds)[FACT_ENCOUNTER.table] == [jan(5)]
    assert files_before < list_data_files(
        warehouse.fact_table(FACT_ENCOUNTER).location.path
    )


def test_streamed_exports_support_rebuild_and_withdrawal(
    feed_of, warehouse, loaded_clinic
):
    feed = feed_of(PATIENTS)
    write_feed_file(feed, CLINIC_TABLES["patients"])
    stream_exports_to_dimension(warehouse, DIM_PATIENT, feed)
    rebuild_dimensions(warehouse, [DIM_PATIENT])
    assert_same_rows(
        warehouse.dimension(DIM_PATIENT), loaded_clinic.dimension(DIM_PATIENT)
    )

    withdraw_export(warehouse, DIM_PATIENT, jan(1))
    versions = collect_sorted_rows(
        warehouse.dimension(DIM_PATIENT), "patient_id", "start_date"
    )
    assert versions == [("p1", jan(3)), ("p2", jan(3))]


def test_matching_distributes_skewed_join_key_across_tasks(feed_of, tmp_path):
    encounter_feed = feed_of(ENCOUNTERS)
    procedure_feed = feed_of(PROCEDURES)
    write_feed_file(encounter_feed, [make_encounter("hot", 1)])
    write_feed_file(
        procedure_feed, [make_procedure("hot", str(code), 1) for code in range(900)]
    )
    matched_df = procedures.match_procedures(
        encounter_feed, procedure_feed, str(tmp_path / "out")
    )
    assert sorted(int(row.code) for row in matched_df.collect()) == list(range(900))
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(str(tmp_path / "out"))
    ]
    assert max(rows_per_task) < 450


def test_matching_stores_each_row_once_and_resumes_partially_written_batch(
    feed_of, tmp_path
):
    encounter_feed = feed_of(ENCOUNTERS)
    procedure_feed = feed_of(PROCEDURES)
    target = tmp_path / "out"
    for code in "ab":
        write_feed_file(encounter_feed, [make_encounter("visit", 1)] * 2)
        write_feed_file(
            procedure_feed,
            [make_procedure("visit", "a", 1), make_procedure("visit", code, 1)],
        )
    procedures.match_procedures(encounter_feed, procedure_feed, str(target))
    assert not (target / "_progress" / "state").exists()

    delete_last_commits(target)
    (target / "table" / "batch=1" / "_SUCCESS").unlink()
    matched_df = procedures.match_procedures(
        encounter_feed, procedure_feed, str(target)
    )
    assert collect_sorted_rows(matched_df, "code", "wait_seconds") == [
        ("a", 3600),
        ("b", 3600),
    ]
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_data_files(str(target)))
        == 1 + 2 + 2
    )
