"""Patient reports: per-patient summaries and population counts over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.money import amount_or_zero, sum_amounts
from wardhouse.hospital import DIM_PATIENT, FACT_ENCOUNTER, FACT_PROCEDURE, PATIENTS
from wardhouse.operators.frames import explode_date_range
from wardhouse.plans.layers import open_layers


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's current record, with utilization, cost and main payer over all versions."""
    layers = open_layers(spark, folder, [DIM_PATIENT])
    amount_sums = sum_amounts("claim_amount", "patient_pay_amount")
    encounter_totals = (
        layers.facts(FACT_ENCOUNTER)
        .groupBy("patient_id", "payer_id")
        .agg(
            F.count("*").alias("visits"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *amount_sums,
        )
        .groupBy("patient_id")
        .agg(
            F.sum("visits").alias("encounters"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *amount_sums,
            F.expr("min_by(payer_id, struct(-visits, payer_id)) AS main_payer_id"),
        )
    )
    procedure_totals = (
        layers.facts(FACT_PROCEDURE)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("procedures"),
            F.sum("base_cost_amount").alias("procedure_cost"),
        )
    )
    version_count = F.count("*").over(Window.partitionBy("patient_id"))
    return (
        layers.dimension(DIM_PATIENT)
        .withColumn("version_count", version_count)
        .filter("is_active")
        .join(encounter_totals, "patient_id", "left")
        .join(procedure_totals, "patient_id", "left")
        .select(
            "patient_id",
            "patient_fullname",
            "city",
            "version_count",
            F.zeroifnull("encounters").alias("encounter_count"),
            "first_date",
            "last_date",
            amount_or_zero("claim_amount").alias("claim_amount"),
            amount_or_zero("patient_pay_amount").alias("patient_pay_amount"),
            "main_payer_id",
            F.zeroifnull("procedures").alias("procedure_count"),
            amount_or_zero("procedure_cost").alias("procedure_cost"),
        )
    )


def patient_population_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count registered and living patients per county and day, from the first export to the last.

    A version affects the counts on at most three dates: its start date, its end date and the
    patient's death date. Taking a running sum of these daily deltas avoids exploding each version
    into one row per day.
    """
    layers = open_layers(spark, folder)
    max_date = layers.silver(PATIENTS).agg(F.max("load_date")).scalar()
    deltas = layers.dimension(DIM_PATIENT).selectExpr(
        "state",
        "county",
        """
        stack(3,
              start_date, 1, 1, 1,
              end_date, -1, 0, 0,
              if(death_date < start_date, start_date, least(death_date, end_date)), 0, -1, 0
        ) AS (changed_on, registered, living, opened)
        """,
    )
    daily_deltas = (
        deltas.filter("changed_on IS NOT NULL")
        .groupBy("state", "county", "changed_on")
        .agg(*(F.sum(name).alias(name) for name in ("registered", "living", "opened")))
    )
    county_window = Window.partitionBy("state", "county").orderBy("changed_on")
    running_totals = daily_deltas.withColumns(
        {
            "patient_count": F.sum("registered").over(county_window),
            "living_count": F.sum("living").over(county_window),
            "next_change": F.lead("changed_on").over(county_window),
        }
    )
    return (
        running_totals.filter("patient_count > 0")
        .withColumn("until", F.least(F.date_sub("next_change", 1), max_date))
        .withColumn("day", explode_date_range("changed_on", "until"))
        .selectExpr(
            "day",
            "state",
            "county",
            "patient_count",
            "living_count",
            "if(day = changed_on, opened, 0) AS new_version_count",
        )
    )
