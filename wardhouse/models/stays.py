"""Length-of-stay and readmission risk models for inpatient stays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.days import business_day
from wardhouse.functions.temporal import age_in_years, hours_between
from wardhouse.hospital import DIM_PATIENT, EMERGENCY, FACT_ENCOUNTER, INPATIENT
from wardhouse.models.linear import AmountModel, RiskModel
from wardhouse.operators.ordered import build_ordered_groups, running_min, running_sum
from wardhouse.plans.layers import open_layers
from wardhouse.reports.star import with_patient
from wardhouse.reports.stays import inpatient_stays, with_readmissions
from wardhouse.scratch import checkpoint, scratch_folder

_AGE = "if(age_years BETWEEN 0 AND 120, (age_years - 50) / 20, 0)"

# Use only features that are available at admission.
LENGTH_OF_STAY = AmountModel(
    numbers=(_AGE, "int(weekday(date(start_time)) >= 5)"),
    categories=("reason_code", "code"),
    penalty=0.001,
)

# Express prior utilisation as a monthly rate, since raw counts grow with the length of the history.
READMISSION = RiskModel(
    numbers=(
        _AGE,
        "ln(stay_hours)",
        *(
            f"log1p(30 * {count_col} / (datediff(date, first_seen) + 14))"
            for count_col in (
                "earlier_encounters",
                "earlier_stays",
                "earlier_emergencies",
            )
        ),
    ),
    categories=("reason_code",),
    penalty=0.02,
)


def length_of_stay_model(
    spark: SparkSession,
    folder: str,
    cutoff: str = "2022-03-01",
    model_path: str | None = None,
) -> DataFrame:
    """Predict at admission how many hours each inpatient stay will last, for bed planning."""
    model_path = model_path or f"{scratch_folder(spark, 'model')}/length_of_stay"
    layers = open_layers(spark, folder, [DIM_PATIENT])
    stays = inpatient_stays(layers.facts(FACT_ENCOUNTER))
    stays = with_patient(stays, layers.dimension(DIM_PATIENT))
    age_at_admission = age_in_years("birth_date", F.to_date("start_time")).alias(
        "age_years"
    )
    feature_cols = ["start_time", age_at_admission, *LENGTH_OF_STAY.categories]
    stay_hours = hours_between("start_time", "stop_time").alias("stay_hours")
    stays = checkpoint(stays.select("encounter_id", "date", stay_hours, *feature_cols))

    is_train = F.col("date") < business_day(cutoff)
    LENGTH_OF_STAY.fit(stays.filter(is_train), "stay_hours", model_path)
    scored = LENGTH_OF_STAY.score(stays.filter(~is_train), model_path)
    return scored.selectExpr(
        "encounter_id", "stay_hours", "prediction AS predicted_hours"
    )


def with_prior_utilisation(encounters: DataFrame) -> DataFrame:
    """Add the counts and earliest date of each patient's prior encounters, ordered by stop time."""

    def flag_class(encounter_class: str) -> Column:
        return (F.col("encounter_class") == encounter_class).cast("int")

    histories = build_ordered_groups(
        encounters, ["patient_id"], ["stop_time", "encounter_id"]
    )
    return histories.with_preceding(
        earlier_encounters=running_sum(F.lit(1)),
        earlier_stays=running_sum(flag_class(INPATIENT)),
        earlier_emergencies=running_sum(flag_class(EMERGENCY)),
        first_seen=running_min("date"),
    ).rows


def readmission_risk_model(
    spark: SparkSession,
    folder: str,
    cutoff: str = "2022-02-01",
    model_path: str | None = None,
) -> DataFrame:
    """Score each inpatient stay's 30-day readmission risk at discharge."""
    model_path = model_path or f"{scratch_folder(spark, 'model')}/readmission"
    layers = open_layers(spark, folder, [DIM_PATIENT])
    encounters = layers.facts(FACT_ENCOUNTER).select(
        "encounter_id",
        "patient_id",
        "dim_patient_key",
        "encounter_class",
        "reason_code",
        "date",
        "start_time",
        "stop_time",
        hours_between("start_time", "stop_time").alias("stay_hours"),
    )
    stays = with_readmissions(inpatient_stays(with_prior_utilisation(encounters)))
    stays = checkpoint(with_patient(stays, layers.dimension(DIM_PATIENT)))

    is_train = F.col("date") < business_day(cutoff)
    READMISSION.fit(stays.filter(is_train), "readmitted", model_path)
    scored = READMISSION.score(stays.filter(~is_train), model_path)
    return scored.selectExpr("encounter_id", "date", "readmitted", "prediction AS risk")
