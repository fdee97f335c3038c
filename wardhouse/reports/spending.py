"""Spending reports by payer, encounter class, demographic group and county."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.money import total_or_zero, sum_amounts
from wardhouse.functions.temporal import month_start
from wardhouse.hospital import DIM_PATIENT, DIM_PAYER, FACT_ENCOUNTER, FACT_PROCEDURE
from wardhouse.operators.frames import explode_date_range, union_by_name
from wardhouse.operators.versioning import active_versions, with_current_attributes
from wardhouse.plans.daily import AMOUNTS, daily_totals
from wardhouse.plans.layers import open_layers
from wardhouse.reports.star import with_patient
from wardhouse.scratch import checkpoint

OLDEST_AGE_BAND = 90


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("encounter_count"),
        F.count_distinct("patient_id").alias("patient_count"),
    ]


def payer_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize claims, coverage, out-of-pocket costs and uncovered encounters per payer and month."""
    layers = open_layers(spark, folder, [DIM_PAYER])
    uncovered_count = F.count_if(F.col("coverage_amount") == 0).alias("uncovered_count")
    monthly_totals = (
        layers.facts(FACT_ENCOUNTER)
        .groupBy("payer_id", month_start("date").alias("month"))
        .agg(*_volume_aggregates(), uncovered_count, *sum_amounts(*AMOUNTS))
    )
    payer_names = active_versions(layers.dimension(DIM_PAYER)).select(
        "payer_id", "payer_name"
    )
    return monthly_totals.join(payer_names, "payer_id", "left").selectExpr(
        "payer_id",
        "month",
        "payer_name",
        "encounter_count",
        "patient_count",
        "uncovered_count",
        *AMOUNTS,
        "try_divide(double(coverage_amount), double(claim_amount)) AS coverage_ratio",
    )


def cost_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Cube encounters, patients and amounts by month, class and payer; null marks a subtotal."""
    facts = open_layers(spark, folder).facts(FACT_ENCOUNTER)
    return (
        # Pre-aggregate because the cube expands each input row into eight.
        facts.withColumn("month", month_start("date"))
        .groupBy("month", "encounter_class", "payer_id", "patient_id")
        .agg(F.count("*").alias("encounters"), *sum_amounts(*AMOUNTS))
        .cube("month", "encounter_class", "payer_id")
        .agg(
            F.sum("encounters").alias("encounter_count"),
            F.count_distinct("patient_id").alias("patient_count"),
            *sum_amounts(*AMOUNTS),
        )
    )


def spend_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate utilization and cost by 10-year age band, gender and race as of the encounter date."""
    layers = open_layers(spark, folder, [DIM_PATIENT])
    age = F.col("age_years")
    age_band = F.when(age >= 0, F.least(age - age % 10, F.lit(OLDEST_AGE_BAND)))
    mean_claim = F.try_divide(
        F.sum("claim_amount").cast("double"), F.count("claim_amount")
    )
    return (
        with_patient(
            layers.facts(FACT_ENCOUNTER),
            layers.dimension(DIM_PATIENT),
            "gender",
            "race",
        )
        .groupBy(age_band.alias("age_band"), "gender", "race")
        .agg(
            *_volume_aggregates(),
            *sum_amounts("claim_amount", "patient_pay_amount"),
            mean_claim.alias("mean_claim"),
        )
    )


def county_spend_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate claims by the patient's county as of the encounter date and by current county."""
    layers = open_layers(spark, folder, [DIM_PATIENT])
    version_totals = (
        layers.facts(FACT_ENCOUNTER)
        .groupBy("dim_patient_key")
        .agg(F.count("*").alias("encounters"), F.sum("claim_amount").alias("claims"))
    )
    patient_locations = with_current_attributes(
        layers.dimension(DIM_PATIENT), DIM_PATIENT, "state", "county"
    )
    unpivoted = version_totals.join(patient_locations, "dim_patient_key").selectExpr(
        "stack(2, 'then', state, county, 'now', current_state, current_county)"
        " AS (side, state, county)",
        "encounters",
        "claims",
        "if(state <=> current_state AND county <=> current_county, NULL, patient_id) AS mover",
    )

    def when_side(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    return unpivoted.groupBy("state", "county").agg(
        F.zeroifnull(F.sum(when_side("then", "encounters"))).alias("encounters_then"),
        total_or_zero(when_side("then", "claims")).alias("claim_then"),
        F.zeroifnull(F.sum(when_side("now", "encounters"))).alias("encounters_now"),
        total_or_zero(when_side("now", "claims")).alias("claim_now"),
        F.count_distinct(when_side("then", "mover")).alias("moved_out_patients"),
    )


def rolling_payer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily series per payer with rolling 7-day totals and week-over-week change."""
    layers = open_layers(spark, folder)
    encounters = layers.facts(FACT_ENCOUNTER)
    procedures = layers.facts(FACT_PROCEDURE)
    daily_payer_totals = checkpoint(
        daily_totals(encounters, procedures, ["payer_id", "date"])
    )

    min_date, max_date = (
        daily_payer_totals.agg(agg_fn("date")).scalar() for agg_fn in (F.min, F.max)
    )
    payers = (
        daily_payer_totals.select("payer_id")
        .distinct()
        .withColumns({"first": min_date, "last": max_date})
    )
    date_spine = payers.select(
        "payer_id", explode_date_range("first", "last").alias("date")
    )
    daily_series = (
        union_by_name([daily_payer_totals, date_spine])
        .groupBy("payer_id", F.col("date").alias("day"))
        .agg(
            F.zeroifnull(F.sum("total_encounter_num")).alias("encounter_count"),
            F.zeroifnull(F.sum("total_procedure_num")).alias("procedure_count"),
            total_or_zero("total_claim_amount").alias("claim_amount"),
        )
    )

    payer_window = Window.partitionBy("payer_id").orderBy("day")
    rolling_window = payer_window.rowsBetween(-6, 0)
    return daily_series.select(
        "*",
        F.sum("encounter_count").over(rolling_window).alias("encounters_7d"),
        F.sum("claim_amount").over(rolling_window).alias("claim_7d"),
    ).withColumn(
        "claim_7d_change", F.col("claim_7d") - F.lag("claim_7d", 7).over(payer_window)
    )
