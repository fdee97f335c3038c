"""Denormalized encounter table that lets reporting tools avoid joining the star schema."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.temporal import age_in_years
from wardhouse.hospital import DIM_PATIENT, DIM_PAYER, FACT_ENCOUNTER
from wardhouse.operators.versioning import with_current_attributes
from wardhouse.plans.layers import Layers, open_layers
from wardhouse.scratch import scratch_folder
from wardhouse.sources.tables import DatePartitionedTable


def with_patient(facts: DataFrame, patients: DataFrame, *attributes: str) -> DataFrame:
    """Add ``attributes`` from each fact's patient version and ``age_years`` as of the fact date."""
    versions = patients.select("dim_patient_key", "birth_date", *attributes)
    age = age_in_years("birth_date", "date")
    return facts.join(versions, "dim_patient_key", "left").withColumn("age_years", age)


def wide_encounters(layers: Layers) -> DataFrame:
    """Join encounter facts to their point-in-time and current patient and payer attributes."""
    patient_cols = [
        "patient_fullname",
        "gender",
        "marital_status",
        "city",
        "state",
        "zip",
    ]
    patients = with_current_attributes(
        layers.dimension(DIM_PATIENT), DIM_PATIENT, "city"
    )
    payers = with_current_attributes(
        layers.dimension(DIM_PAYER), DIM_PAYER, "payer_name"
    )
    payer_names = payers.select("dim_payer_key", "payer_name", "current_payer_name")
    return (
        with_patient(
            layers.facts(FACT_ENCOUNTER), patients, *patient_cols, "current_city"
        )
        .join(payer_names, "dim_payer_key", "left")
        .select(
            "encounter_id",
            "date",
            "patient_id",
            "payer_id",
            "encounter_class",
            "claim_amount",
            "patient_pay_amount",
            *patient_cols,
            "age_years",
            "payer_name",
            "current_city",
            "current_payer_name",
        )
    )


def encounter_star_view(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the date-partitioned wide table to ``target`` or a scratch folder and read it back."""
    wide_df = wide_encounters(open_layers(spark, folder, [DIM_PATIENT, DIM_PAYER]))
    table = DatePartitionedTable(
        spark, target or scratch_folder(spark, "star"), wide_df.schema, "date"
    )
    table.replace(wide_df, days=None)
    return table.read()
