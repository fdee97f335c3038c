"""Tests that models produce valid predictions for edge cases and sparse training data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparing import collect_sorted_rows, run_sql
from tests.rows import make_encounter, jan, make_patient, write_tables
from tests.small_clinic import CLINIC_TABLES
from wardhouse.definitions import get_definition_sql
from wardhouse.hospital import FACTS
from wardhouse.models.claims import claim_amount_model
from wardhouse.models.reasons import reason_code_model
from wardhouse.models.segments import patient_segments
from wardhouse.models.stays import length_of_stay_model, readmission_risk_model
from wardhouse.models.volume import daily_volume_forecast
from wardhouse.plans.trials import build_trial_warehouse

FEBRUARY = date(2022, 2, 1)
MARCH = date(2022, 3, 1)


def load_facts(data_dir: str) -> pd.DataFrame:
    facts = run_sql(data_dir, get_definition_sql("gold_fact_encounter")).to_pandas()
    hours = (facts.stop_time - facts.start_time) / pd.Timedelta(hours=1)
    is_stay = (facts.encounter_class == "INPATIENT") & (hours > 0)
    return facts.assign(
        claim=facts.claim_amount.astype(float), hours=hours, is_stay=is_stay
    )


@pytest.fixture(scope="module")
def facts(samples) -> pd.DataFrame:
    return load_facts(str(samples / "sf0.1"))


@pytest.fixture(scope="module")
def folder(spark, samples) -> str:
    tables = (fact.table for fact in FACTS)
    return build_trial_warehouse(spark, str(samples / "sf0.1"), *tables).location.path


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted) - np.log(actual.astype(float))).mean()


@pytest.mark.parametrize(
    ("model", "column", "largest"),
    [
        (readmission_risk_model, "risk", 1),
        (claim_amount_model, "predicted_claim", 1e300),
        (length_of_stay_model, "predicted_hours", 1e300),
    ],
)
@pytest.mark.parametrize(
    "cutoff", ["2022-01-13", "2000-01-01"], ids=["learned", "nothing_learned"]
)
def test_edge_case_predictions_are_in_valid_range(
    spark, odd_warehouse, model, column, largest, cutoff
):
    predictions = model(spark, odd_warehouse, cutoff).toPandas()[column]
    assert len(predictions) > 0
    assert predictions.between(0, largest, inclusive="right").all()


def test_predicted_reason_code_is_null_without_training_data(spark, odd_warehouse):
    predictions = reason_code_model(spark, odd_warehouse, "2000-01-01").toPandas()
    assert len(predictions) > 0 and predictions.predicted_reason_code.isna().all()


def test_forecast_excludes_encounter_class_without_history(spark, tmp_path):
    encounters = [
        make_encounter("a", 3),
        make_encounter("b", 11),
        make_encounter("c", 11, encounterclass="new"),
    ]
    data_dir = write_tables(tmp_path, **CLINIC_TABLES | {"encounters": encounters})
    assert collect_sorted_rows(
        daily_volume_forecast(spark, data_dir, "2022-01-10", days=2)
    ) == [
        ("AMBULATORY", jan(10), 0, 1.0),
        ("AMBULATORY", jan(11), 1, 0.0),
    ]


def test_single_patient_forms_one_segment(spark, loaded_clinic):
    (row,) = patient_segments(spark, loaded_clinic.location.path).collect()
    assert (row.patient_id, row.encounter_count, row.segment) == ("p1", 3, 0)


def test_five_distinct_profiles_form_five_segments_despite_duplicates(spark, tmp_path):
    claims = [1] * 200 + [1000, 1001, 1002, 900_000]
    data_dir = write_tables(
        tmp_path,
        patients=[make_patient(f"p{n}", 1) for n in range(len(claims))],
        payers=CLINIC_TABLES["payers"],
        encounters=[
            make_encounter(f"e{n}", 1, cost, patient=f"p{n}")
            for n, cost in enumerate(claims)
        ],
    )
    actual = collect_sorted_rows(
        patient_segments(spark, data_dir).select("claim_amount", "segment").distinct()
    )
    assert actual == list(zip(claims[-5:], range(5)))
