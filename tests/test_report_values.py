"""Tests for quality checks and reports on a small synthetic dataset, with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import (
    jan_timestamp,
    make_encounter,
    jan,
    make_patient,
    make_payer,
    make_procedure,
    write_tables,
)
from wardhouse.catalog import JOBS

# p1 moves on their 30th birthday, p2 dies on January 2, and p3 is registered on January 3.
P1_ATTRIBUTES = {"birthdate": date(1992, 1, 3), "gender": "F"}
HOSPITAL_TABLES = {
    "patients": [
        make_patient("p1", 1, county="North", **P1_ATTRIBUTES),
        make_patient(
            "p2", 1, county="North", birthdate=date(1900, 1, 1), deathdate=jan(2)
        ),
        make_patient("p1", 3, county="South", city="Brook", race="", **P1_ATTRIBUTES),
        make_patient("p3", 3),
        make_patient(None, 3),
    ],
    "payers": [make_payer("y1", 1), make_payer("y1", 3, payer_name="Merged")],
    "encounters": [
        *[make_encounter("e1", 2, base_encounter_cost=Decimal(10))] * 2,
        make_encounter(
            "e2",
            3,
            200,
            start_ts=jan_timestamp(2, 9),
            payer_coverage=Decimal(0),
            received_at=jan_timestamp(4, 1),
        ),
        make_encounter("e-3", 3, 10, patient="p2", received_at=jan_timestamp(4, 0, 59)),
        make_encounter("e4", 2, patient="p3", description="a-b-c"),
        make_encounter("e5", 2, stop_ts=None),
    ],
    "procedures": [
        *(
            make_procedure(encounter_id, "a", 2)
            for encounter_id in ("e1", "e2", "e4", "e5", "e9")
        ),
        make_procedure("e1", "b", 2),
        make_procedure("e3", "a", 3, base_cost=Decimal(-5)),
    ],
}

# For large results, compare only these rows or columns.
REPORT_ROW_FILTERS = {
    "source_column_profile": "column_name IN ('race', 'total_claim_cost')",
    "text_cleaning_audit": "changed_count > 0",
    "required_value_check": "NOT passed",
    "load_reconciliation": "table_name IN ('gold_dim_patient', 'gold_fact_encounter')",
    "dimension_replay_guard": "dimension = 'patient'",
}
REPORT_COLUMNS = {
    "encounter_star_view": (
        "encounter_id",
        "city",
        "current_city",
        "age_years",
        "payer_name",
    ),
}

EXPECTED = {
    "source_column_profile": [
        ("encounters", "total_claim_cost", 6, 0, 3, 4, None, None),
        ("patients", "race", 5, 4, 1, 1, 1, 0),
    ],
    "text_cleaning_audit": [
        ("encounters", "description", 1, 1, 1, 0, 1, 1, 1),
        ("encounters", "id", 6, 1, 0, 0, 5, 5, 5),
    ],
    "cleaned_id_collisions": [("encounter", "e3", ["e-3", "e3"], 2)],
    "late_arrival_report": [
        ("encounters", jan(2), 3, 0, 0, 0),
        ("encounters", jan(3), 2, 1, 200, 1),
        ("procedures", jan(2), 6, 0, 0, 0),
        ("procedures", jan(3), 1, 0, 0, 0),
    ],
    "patient_change_set": [
        ("p1", "changed", jan(1), ["city", "county"]),
        ("p2", "absent", jan(1), []),
        ("p3", "new", None, []),
    ],
    "patient_attribute_changes": [
        ("p1", jan(3), "city", jan(1), "Ashby", "Brook"),
        ("p1", jan(3), "county", jan(1), "North", "South"),
        ("p1", jan(3), "race", jan(1), None, ""),
    ],
    "patient_population_by_day": [
        (jan(1), None, "North", 2, 2, 2),
        (jan(2), None, "North", 2, 1, 0),
        (jan(3), None, None, 1, 1, 1),
        (jan(3), None, "North", 1, 0, 0),
        (jan(3), None, "South", 1, 1, 1),
    ],
    "dimension_replay_guard": [
        ("patient", jan(1), 2, jan(1), True),
        ("patient", jan(2), 2, jan(1), False),
        ("patient", jan(3), 3, jan(3), True),
    ],
    "required_value_check": [("silver_patients", jan(3), "patient_id", 3, 1, False)],
    "unique_key_check": [("silver_encounters", "e1", "", 2, 1, 1, jan(2))],
    "orphan_event_check": [
        ("silver_encounters", "patient", "p3", 1, jan(2), jan(2), jan(3))
    ],
    "load_reconciliation": [
        ("gold_dim_patient", jan(1), 2, 0, 0, 0, 0, 2, True),
        ("gold_dim_patient", jan(3), 3, 0, 0, 1, 0, 2, False),
        ("gold_fact_encounter", jan(2), 5, 2, 1, 1, 0, 1, False),
        ("gold_fact_encounter", jan(3), 2, 0, 0, 0, 0, 2, True),
    ],
    "daily_encounter_joined_totals": [
        (jan(2), "p1", "y1", 200, 60, 140, 100, 100),
        (jan(3), "p1", "y1", 200, 0, 200, 200, 0),
        (jan(3), "p2", "y1", 10, 30, -20, 10, 0),
    ],
    "uncounted_procedures": [
        ("e2", "a", jan(2), 20, "other_day", jan(3)),
        ("e4", "a", jan(2), 20, "rejected", None),
        ("e5", "a", jan(2), 20, "open", None),
        ("e9", "a", jan(2), 20, "unknown", None),
    ],
    "implausible_events": [
        ("encounter", "e3", "", "after_death", "p2", jan(3)),
        ("encounter", "e3", "", "over_covered", "p2", jan(3)),
        ("procedure", "e3", "a", "negative_cost", "p1", jan(3)),
        ("procedure", "e3", "a", "other_patient", "p1", jan(3)),
    ],
    "encounter_star_view": [
        ("e1", "Ashby", "Brook", 29, "Mutual"),
        ("e2", "Brook", "Brook", 30, "Merged"),
        ("e3", "Ashby", "Ashby", 122, "Merged"),
    ],
    "payer_coverage_summary": [
        ("y1", jan(1), "Merged", 3, 2, 1, 310, 60, 250, 60 / 310)
    ],
    "spend_by_demographics": [
        (20, "FEMALE", None, 1, 1, 100, 70, 100),
        (30, "FEMALE", "", 1, 1, 200, 200, 200),
        (90, "(unknown)", None, 1, 1, 10, -20, 10),
    ],
    "county_spend_then_and_now": [
        (None, "North", 2, 110, 1, 10, 1),
        (None, "South", 1, 200, 2, 300, 0),
    ],
    "rolling_payer_totals": [
        ("y1", jan(2), 1, 2, 100, 1, 100, None),
        ("y1", jan(3), 2, 1, 210, 3, 310, None),
    ],
    "top_procedures_by_cost": [
        (jan(1), "a", 1, None, 95, 6, 1, 30),
        (jan(1), "b", 2, None, 20, 1, 1, 30),
    ],
    "encounter_cost_breakdown": [
        ("e1", jan(2), 100, 10, 2, 40, 60, "a", 50),
        ("e2", jan(3), 200, None, 1, 20, 30, "a", None),
        ("e3", jan(3), 10, None, 1, -5, 30, "a", None),
    ],
    "patient_summary": [
        ("p1", "AdaQuill", "Brook", 2, 2, jan(2), jan(3), 300, 270, "y1", 7, 115),
        ("p2", "AdaQuill", "Ashby", 1, 1, jan(3), jan(3), 10, -20, "y1", 0, 0),
        ("p3", "AdaQuill", "Ashby", 1, 0, None, None, 0, 0, None, 0, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tmp_path, name):
    result_df = JOBS[name](spark, write_tables(tmp_path, **HOSPITAL_TABLES))
    filtered_df = result_df.filter(REPORT_ROW_FILTERS.get(name, "true"))
    assert (
        collect_sorted_rows(filtered_df, *REPORT_COLUMNS.get(name, ()))
        == EXPECTED[name]
    )
