"""Boundary tests for reports and data quality checks, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import (
    jan_timestamp,
    make_encounter,
    jan,
    make_patient,
    make_payer,
    write_tables,
)
from wardhouse.quality import registry
from wardhouse.reports import billing, journeys, spending, stays

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def report(spark, tmp_path):
    """Run a report on the given encounters, with patients p1 and p2 and payers y1 and y2."""

    def run_report(job, encounters: list[dict], *columns: str) -> list[tuple]:
        reference_tables = {
            "patients": [make_patient("p1", 1), make_patient("p2", 1)],
            "payers": [make_payer("y1", 1), make_payer("y2", 1)],
        }
        return collect_sorted_rows(
            job(
                spark, write_tables(tmp_path, encounters=encounters, **reference_tables)
            ),
            *columns,
        )

    return run_report


def make_inpatient_stay(
    encounter_id: str, start: datetime, duration: timedelta = HOUR, **overrides
) -> dict:
    defaults = {
        "start_ts": start,
        "stop_ts": start + duration,
        "encounterclass": "inpatient",
    }
    return make_encounter(encounter_id, 1, **defaults | overrides)


def test_readmission_starts_after_discharge_and_within_720_hours(report):
    discharge_ts = jan_timestamp(2) + HOUR
    rows = [
        make_inpatient_stay("a", jan_timestamp(2)),
        make_inpatient_stay("b", discharge_ts + 720 * HOUR),
        make_inpatient_stay("c", discharge_ts + 721 * HOUR),
    ]
    rows += [
        make_inpatient_stay("x", jan_timestamp(2), patient="p2"),
        make_inpatient_stay("y", discharge_ts + 720 * HOUR + TICK, patient="p2"),
    ]
    actual = report(
        stays.readmissions_30_day, rows, "encounter_id", "readmission_id", "gap_hours"
    )
    assert actual == [("a", "b", 720), *((key, None, None) for key in "bcxy")]


def test_episode_includes_encounters_within_24_hours_of_latest_stop(report):
    rows = [
        make_inpatient_stay("long", jan_timestamp(2), 100 * HOUR),
        make_inpatient_stay("inside", jan_timestamp(3), claim=None, payer="y2"),
    ]
    rows += [
        make_inpatient_stay("joins", jan_timestamp(2) + 124 * HOUR),
        make_inpatient_stay("opens", jan_timestamp(2) + 149 * HOUR + TICK),
    ]
    columns = ["episode_start", "encounter_count", "payer_count", "claim_amount"]
    assert report(journeys.care_episodes, rows, *columns) == [
        (jan_timestamp(2), 3, 2, 200),
        (jan_timestamp(2) + 149 * HOUR + TICK, 1, 1, 100),
    ]


def test_transfer_starts_at_most_two_hours_after_predecessor(report):
    rows = [
        make_inpatient_stay("b", jan_timestamp(2)),
        make_inpatient_stay("a", jan_timestamp(2)),
        make_inpatient_stay("c", jan_timestamp(2, 11), claim=None),
    ]
    rows += [
        make_inpatient_stay("d", jan_timestamp(2, 14)),
        make_inpatient_stay("e", jan_timestamp(2, 17) + TICK),
    ]
    assert report(journeys.transfer_chains, rows) == [
        ("a", None, "a", 0, 100),
        ("b", None, "b", 0, 100),
        ("c", "a", "a", 1, 100),
        ("d", "c", "a", 2, 200),
        ("e", None, "e", 0, 100),
    ]


def test_stay_ending_at_midnight_is_excluded_from_next_day_census(report):
    rows = [
        make_inpatient_stay("a", jan_timestamp(2, 12), 36 * HOUR),
        make_inpatient_stay("b", jan_timestamp(3, 0)),
        make_inpatient_stay("c", jan_timestamp(3, 1)),
    ]
    assert report(stays.daily_census, rows) == [
        ("INPATIENT", jan(2), 1, 1, 0, 1),
        ("INPATIENT", jan(3), 3, 2, 2, 2),
    ]


def test_billing_window_spans_30_days_inclusive(report):
    rows = [
        make_encounter("a", 1),
        make_encounter("b", 30, claim=None),
        make_encounter("c", 31),
    ]
    assert report(billing.billing_windows, rows) == [
        ("p1", 1, jan(1), jan(30), 2, 100, 70),
        ("p1", 2, jan(31), date(2022, 3, 1), 1, 100, 70),
    ]


def test_outlier_is_strictly_above_group_iqr_threshold(report):
    # With five claims, Q1 and Q3 are the second and fourth values, so the outlier threshold is 100.
    claims_by_code = {None: (10, 20, 30, 40, 101), "7": (10, 20, 30, 40, 100, None)}
    rows = [
        make_encounter(f"{code}_{claim}", 2, claim=claim, code=code)
        for code, claims in claims_by_code.items()
        for claim in claims
    ]
    outliers = report(billing.claim_outliers, rows)
    assert outliers == [("None_101", "AMBULATORY", None, 101, 5, 20, 40)]


def test_length_of_stay_percentiles_round_rank_up(report):
    rows = [
        make_inpatient_stay(str(hours), jan_timestamp(2), hours * HOUR)
        for hours in (*range(9), 24, 50)
    ]
    rows.append(
        make_inpatient_stay(
            "almost a day", jan_timestamp(2), 24 * HOUR - TICK, reasoncode="r"
        )
    )
    actual = report(stays.length_of_stay_stats, rows)
    assert actual[0] == ("INPATIENT", None, 11, 2, 3, pytest.approx(10), 5, 24)
    assert actual[1][:5] == ("INPATIENT", "r", 1, 0, 0)


def test_returning_to_payer_starts_new_spell_with_ties_broken_by_id(report):
    rows = [
        make_encounter("c", 2),
        make_encounter("b", 2, payer="y2"),
        make_encounter("a", 2),
        make_encounter("d", 5),
    ]
    assert report(journeys.payer_spells, rows) == [
        ("p1", 1, "y1", None, jan(2), jan(2), 1, 100),
        ("p1", 2, "y2", "y1", jan(2), jan(2), 1, 100),
        ("p1", 3, "y1", "y2", jan(2), jan(5), 2, 200),
    ]


def test_running_pay_skips_nulls_and_resets_each_year(report):
    rows = [
        make_encounter("a", 2),
        make_encounter("b", 4, claim=None),
        make_encounter("c", 4, claim=10),
    ]
    rows.append(make_inpatient_stay("d", datetime(2022, 12, 31, 23)))
    columns = ["encounter_id", "visit_no", "running_pay_amount", "days_since_previous"]
    assert report(billing.patient_running_pay, rows, *columns) == [
        ("a", 1, 70, None),
        ("b", 2, 70, 2),
        ("c", 3, 50, 0),
        ("d", 1, 70, None),
    ]


def test_cost_cube_sums_encounters_and_counts_distinct_patients(report):
    rows = [
        make_encounter("a", 2),
        make_encounter("b", 3),
        make_encounter("c", 3, patient="p2"),
    ]
    rows.append(make_encounter("d", 3, claim=None, payer="y2"))
    actual = report(spending.cost_cube, rows)
    assert len(actual) == 12
    assert actual[:3] == [
        (None, None, None, 4, 2, 300, 120, 210),
        (None, None, "y1", 3, 2, 300, 90, 210),
        (None, None, "y2", 1, 1, None, 30, None),
    ]


def test_gap_length_counts_missed_exports_not_days(spark, tmp_path):
    export_days = {"always": (1, 2, 9, 20), "back": (1, 20), "gone": (2,)}
    patients = [
        make_patient(key, day) for key, days in export_days.items() for day in days
    ]
    gaps_df = registry.patients_missing_from_export(
        spark, write_tables(tmp_path, patients=patients)
    )
    assert collect_sorted_rows(gaps_df) == [
        ("back", jan(2), 2, jan(1), jan(20)),
        ("gone", jan(9), 2, jan(2), None),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_faulty_sample_export_is_first_flagged_at_every_scale(spark, samples, scale):
    flagged_df = registry.export_change_rates(spark, str(samples / scale)).filter(
        "suspect"
    )
    flagged_dates = {row.load_date for row in flagged_df.collect()}
    assert jan(6) in flagged_dates and flagged_dates <= {jan(6), jan(7)}


def test_large_export_with_few_corrections_is_not_flagged(spark, tmp_path):
    patients = [
        make_patient(f"p{i}", day, race="corrected" if day == 4 and i < 25 else "given")
        for i in range(20_000)
        for day in range(1, 5)
    ]
    rates_df = registry.export_change_rates(
        spark, write_tables(tmp_path, patients=patients)
    )
    assert collect_sorted_rows(
        rates_df.filter("changed_count > 0"), "changed_count", "suspect"
    ) == [(25, False)]
