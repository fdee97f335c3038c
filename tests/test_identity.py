"""Tests for probabilistic patient matching. All patient records are synthetic."""

from datetime import date, timedelta
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest

from tests.comparing import collect_sorted_rows, run_sql
from tests.rows import create_raw_df, make_patient
from wardhouse.definitions import get_definition_sql
from wardhouse.hospital import PATIENTS
from wardhouse.identity.matching import match_patients, probable_patient_matches


def make_random_patient(rng: Random, patient_id: str) -> dict:
    def make_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=7))

    return make_patient(
        patient_id,
        1,
        first_name=make_word(),
        last_name=make_word(),
        birthdate=date(1940, 1, 1) + timedelta(days=rng.randrange(25_000)),
        gender=rng.choice("FM"),
        birthplace=f"town {rng.randrange(40)}",
        address=f"{rng.randrange(900)} {make_word()} Street",
    )


@pytest.fixture(scope="module")
def matches(spark) -> set[tuple]:
    rng = Random(13)
    patients = [make_random_patient(rng, f"a{i}") for i in range(400)]
    patients[4]["birthdate"] = date(1980, 5, 6)
    other = make_random_patient(rng, "unused")
    duplicate_overrides = [
        {"first_name": patients[0]["first_name"][1:], "address": None},
        {
            "last_name": "É" + patients[1]["last_name"][1:].upper(),
            "address": other["address"],
        },
        {"last_name": other["last_name"]},
        {"last_name": other["last_name"], "address": other["address"]},
        {"birthdate": date(1980, 5, 7), "address": other["address"]},
        {"birthdate": None},
    ]
    duplicates = [
        patients[i] | overrides | {"id": f"b{i}"}
        for i, overrides in enumerate(duplicate_overrides)
    ]
    non_matches = [
        make_random_patient(rng, "spouse")
        | {key: patients[6][key] for key in ("last_name", "address")},
        make_random_patient(rng, "namesake")
        | {key: patients[7][key] for key in ("first_name", "last_name")},
        patients[8] | {"id": None},
        make_patient("blank", 1, first_name=None, last_name=""),
    ]
    patients_df = create_raw_df(spark, PATIENTS, [*patients, *duplicates, *non_matches])
    return set(collect_sorted_rows(match_patients(patients_df), "id_a", "id_b"))


def test_matches_typos_and_name_or_address_changes_but_not_relatives(matches):
    assert matches == {(f"a{i}", f"b{i}") for i in range(6)}


def test_exact_duplicates_pair_only_with_lowest_id(spark):
    rng = Random(17)
    template = make_random_patient(rng, "unused")
    duplicates = [template | {"id": f"copy{i:03}"} for i in range(300)]
    unrelated = [make_random_patient(rng, f"other{i}") for i in range(600)]
    pairs_df = match_patients(
        create_raw_df(spark, PATIENTS, duplicates + unrelated), min_probability=0
    )
    assert collect_sorted_rows(pairs_df, "id_a", "id_b") == [
        ("copy000", row["id"]) for row in duplicates[1:]
    ]


@pytest.mark.parametrize("tile", [256, 2], ids=["one_tile", "many_tiles"])
def test_finds_true_match_in_block_with_unrelated_patients(spark, monkeypatch, tile):
    monkeypatch.setattr("wardhouse.identity.matching.TILE_RECORDS", tile)
    rng = Random(19)
    patient = make_random_patient(rng, "x")
    moved_patient = make_random_patient(rng, "y")
    blocking_fields = {
        key: patient[key] for key in ("first_name", "birthdate", "birthplace")
    }
    rows = [patient, moved_patient | blocking_fields | {"gender": patient["gender"]}]
    rows += [make_random_patient(rng, f"a{i}") | blocking_fields for i in range(7)]
    unrelated = [make_random_patient(rng, f"other{i}") for i in range(400)]
    pairs_df = match_patients(
        create_raw_df(spark, PATIENTS, rows + unrelated), min_probability=0
    )
    pairs = {(row.id_a, row.id_b): row for row in pairs_df.collect()}
    assert set(pairs) == set(combinations(sorted(row["id"] for row in rows), 2))
    assert pairs["x", "y"].match_probability > 0.9
    assert {row.group_id for row in pairs.values()} == {"a0"}


def test_probable_matches_cover_nearly_all_exactly_linked_ids(spark, samples):
    sample_dir = str(samples / "sf0.1")
    clusters = run_sql(
        sample_dir, get_definition_sql("patient_identity_clusters")
    ).to_pylist()
    linked_ids = {row["id"] for row in clusters if row["cluster_size"] > 1}
    pairs = collect_sorted_rows(
        probable_patient_matches(spark, sample_dir), "id_a", "id_b"
    )
    matched_ids = {patient_id for pair in pairs for patient_id in pair}
    assert len(linked_ids & matched_ids) >= 0.95 * len(linked_ids)
    assert len(matched_ids) <= 0.15 * len(clusters)
