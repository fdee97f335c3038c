"""Billing reports: patient statements, claim cost breakdowns and outlier detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.money import amount_or_zero, total_or_zero
from wardhouse.hospital import FACT_ENCOUNTER, FACT_PROCEDURE
from wardhouse.operators.ordered import (
    distribution,
    exact_quantile,
    running_max,
    build_ordered_groups,
    running_sum,
)
from wardhouse.plans.layers import Layers, open_layers
from wardhouse.scratch import checkpoint, scratch_table

BILLING_WINDOW_DAYS = 30

# A claim is an outlier if it exceeds the upper quartile by this many interquartile ranges.
OUTLIER_IQR_MULTIPLIER = 3


def patient_running_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each patient's year-to-date out-of-pocket total at each encounter."""
    output_columns = ["encounter_id", "patient_id", "date", "patient_pay_amount"]
    facts = open_layers(spark, folder).facts(FACT_ENCOUNTER)
    encounters = facts.select(
        *output_columns, "stop_time", F.year("date").alias("year")
    )
    patient_years = build_ordered_groups(
        encounters, ["patient_id", "year"], ["stop_time", "encounter_id"]
    )
    running_totals = patient_years.with_preceding(
        visits=running_sum(F.lit(1)),
        paid=running_sum("patient_pay_amount"),
        previous=running_max("date"),
    )
    return running_totals.rows.select(
        *output_columns,
        (F.col("visits") + 1).alias("visit_no"),
        (F.col("paid") + amount_or_zero("patient_pay_amount")).alias(
            "running_pay_amount"
        ),
        F.datediff("date", "previous").alias("days_since_previous"),
    )


def encounters_with_procedures(layers: Layers) -> DataFrame:
    """Enrich encounter facts with procedure count, cost, minutes and most expensive code."""
    cost_sort_key = (
        "if(base_cost_amount IS NULL, NULL, struct(-base_cost_amount AS saving, code))"
    )
    procedure_totals = (
        layers.facts(FACT_PROCEDURE)
        .groupBy("encounter_id")
        .agg(
            F.count("*").alias("procedure_count"),
            F.sum("base_cost_amount").alias("procedure_cost"),
            F.sum("duration_minute_num").alias("procedure_minutes"),
            F.expr(f"min({cost_sort_key}).code").alias("costliest_code"),
        )
    )
    return (
        layers.facts(FACT_ENCOUNTER)
        .join(procedure_totals, "encounter_id", "left")
        .fillna(0, ["procedure_count", "procedure_minutes"])
        .withColumn("procedure_cost", amount_or_zero("procedure_cost"))
    )


def encounter_cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Split each claim into base cost, the cost of all its procedures, and the remainder."""
    return encounters_with_procedures(open_layers(spark, folder)).selectExpr(
        "encounter_id",
        "date",
        "claim_amount",
        "base_cost_amount",
        "procedure_count",
        "procedure_cost",
        "procedure_minutes",
        "costliest_code",
        "claim_amount - base_cost_amount - procedure_cost AS unexplained_amount",
    )


def claim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find high claim outliers by the IQR rule, using exact quartiles per encounter class and code."""
    output_columns = ["encounter_id", "encounter_class", "code", "claim_amount"]
    facts = open_layers(spark, folder).facts(FACT_ENCOUNTER)
    claims = checkpoint(
        facts.select(*output_columns).filter("claim_amount IS NOT NULL")
    )
    claims = claims.withColumn("peers", F.struct("encounter_class", "code"))
    quartiles = (
        distribution(claims, ["peers"], "claim_amount")
        .groupBy("peers")
        .agg(
            F.sum("count").alias("peer_count"),
            exact_quantile("claim_amount", Fraction(1, 4)).alias("q1"),
            exact_quantile("claim_amount", Fraction(3, 4)).alias("q3"),
        )
    )
    return (
        claims.join(scratch_table(quartiles), "peers")
        .filter(f"claim_amount > q3 + {OUTLIER_IQR_MULTIPLIER} * (q3 - q1)")
        .select(*output_columns, "peer_count", "q1", "q3")
    )


def billing_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Group each patient's encounters into 30-day billing windows.

    The first encounter after a window ends starts the next one, so each patient's dates must be
    processed sequentially. Facts are pre-aggregated by day to limit this to one step per day.
    """
    daily_totals = (
        open_layers(spark, folder)
        .facts(FACT_ENCOUNTER)
        .groupBy("patient_id", "date")
        .agg(
            F.count("*").alias("encounters"),
            F.sum("claim_amount").alias("claims"),
            F.sum("patient_pay_amount").alias("pay"),
        )
    )
    patient_days = daily_totals.groupBy("patient_id").agg(
        F.sort_array(
            F.collect_list(F.struct("date", "encounters", "claims", "pay"))
        ).alias("days")
    )
    window_starts_sql = f"""
        aggregate(days.date, array(days[0].date), (opened, day) ->
            if(datediff(day, element_at(opened, -1)) < {BILLING_WINDOW_DAYS},
               opened, array_append(opened, day)))
    """
    days_in_window_sql = (
        "filter(days, day -> day.date BETWEEN window_start AND window_end)"
    )
    window_keys = ["patient_id", "window_no", "window_start", "window_end"]
    return (
        patient_days.selectExpr(
            "*", f"posexplode({window_starts_sql}) AS (place, window_start)"
        )
        .withColumn("window_no", F.col("place") + 1)
        .withColumn("window_end", F.date_add("window_start", BILLING_WINDOW_DAYS - 1))
        .selectExpr(*window_keys, f"inline({days_in_window_sql})")
        .groupBy(*window_keys)
        .agg(
            F.sum("encounters").alias("encounter_count"),
            total_or_zero("claims").alias("claim_amount"),
            total_or_zero("pay").alias("patient_pay_amount"),
        )
    )
