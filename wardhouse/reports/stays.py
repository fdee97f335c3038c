"""Length-of-stay, daily census and readmission reports."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.temporal import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
)
from wardhouse.hospital import FACT_ENCOUNTER, INPATIENT
from wardhouse.operators.asof import as_of_join
from wardhouse.operators.frames import explode_date_range
from wardhouse.operators.ordered import (
    distribution,
    exact_quantile,
    build_ordered_groups,
    running_sum,
)
from wardhouse.plans.layers import open_layers
from wardhouse.scratch import checkpoint

READMISSION_DAYS = 30


def inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Filter encounter facts to inpatient stays with a positive duration."""
    return encounters.filter(
        f"encounter_class = '{INPATIENT}' AND start_time < stop_time"
    )


def with_readmissions(stays: DataFrame) -> DataFrame:
    """Flag stays with a 30-day readmission and add its ID and the hours since discharge."""
    stays = checkpoint(stays)
    matched = as_of_join(
        stays,
        stays,
        key="patient_id",
        at="stop_time",
        candidate_at="start_time",
        candidate_id="encounter_id",
        direction="forward",
        inclusive=False,
        within_seconds=READMISSION_DAYS * SECONDS_PER_DAY,
    )
    return matched.selectExpr(
        *stays.columns,
        "match_id IS NOT NULL AS readmitted",
        "match_id AS readmission_id",
        f"int(gap_seconds DIV {SECONDS_PER_HOUR}) AS gap_hours",
    )


def readmissions_30_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each inpatient stay was followed by a readmission within 30 days."""
    stays = inpatient_stays(open_layers(spark, folder).facts(FACT_ENCOUNTER))
    stays = stays.select(
        "encounter_id", "patient_id", "date", "start_time", "stop_time"
    )
    return with_readmissions(stays).drop("start_time", "stop_time")


def length_of_stay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate length of stay by class and reason, with the exact median and 90th percentile."""
    group_cols = ["encounter_class", "reason_code"]
    encounters = (
        open_layers(spark, folder)
        .facts(FACT_ENCOUNTER)
        .filter("start_time <= stop_time")
    )
    durations = encounters.select(
        *group_cols, seconds_between("start_time", "stop_time").alias("seconds")
    )

    def to_hours(seconds: Column) -> Column:
        return seconds.cast("double") / SECONDS_PER_HOUR

    return (
        distribution(durations, group_cols, "seconds")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("encounter_count"),
            F.expr(f"sum(if(seconds >= {SECONDS_PER_DAY}, count, 0))").alias(
                "full_day_count"
            ),
            F.expr(f"sum((seconds DIV {SECONDS_PER_DAY}) * count)").alias("stay_days"),
            (to_hours(F.expr("sum(seconds * count)")) / F.sum("count")).alias(
                "mean_hours"
            ),
            to_hours(exact_quantile("seconds", Fraction(1, 2))).alias("median_hours"),
            to_hours(exact_quantile("seconds", Fraction(9, 10))).alias("p90_hours"),
        )
    )


def daily_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count active and started encounters, and midnight and peak occupancy, per class and day.

    Occupancy is a running sum of start and stop events, so each stay produces two rows regardless
    of its duration. Days without events are forward-filled at the end.
    """
    encounters = (
        open_layers(spark, folder)
        .facts(FACT_ENCOUNTER)
        .filter("start_time < stop_time")
    )
    deltas = (
        encounters.selectExpr(
            "encounter_class", "stack(2, start_time, 1, stop_time, -1) AS (at, step)"
        )
        .groupBy("encounter_class", "at")
        .agg(F.sum("step").alias("net"), F.expr("count_if(step > 0)").alias("starts"))
    )
    occupancy = build_ordered_groups(
        deltas, ["encounter_class"], ["at"]
    ).with_preceding(before=running_sum("net"))
    daily_stats = (
        occupancy.rows.withColumn("eventful_day", F.to_date("at"))
        .withColumn("at_midnight", F.expr("at = cast(eventful_day AS timestamp_ntz)"))
        .groupBy("encounter_class", "eventful_day")
        .agg(
            F.expr("min_by(before + if(at_midnight, net, 0), at) AS opening"),
            F.expr("max_by(before + net, at) AS closing"),
            F.expr("max(before + net) AS highest"),
            F.expr("sum(starts) AS starts"),
            F.expr("sum(if(at_midnight, 0, starts)) AS later_starts"),
        )
    )

    day_window = Window.partitionBy("encounter_class").orderBy("eventful_day")
    fill_end = F.when(
        F.col("closing") > 0, F.date_sub(F.lead("eventful_day").over(day_window), 1)
    )
    return (
        daily_stats.withColumn("until", F.coalesce(fill_end, "eventful_day"))
        .withColumn("day", explode_date_range("eventful_day", "until"))
        .selectExpr(
            "encounter_class",
            "day",
            "if(day = eventful_day, opening + later_starts, closing) AS present_count",
            "if(day = eventful_day, starts, 0) AS started_count",
            "if(day = eventful_day, opening, closing) AS midnight_count",
            "if(day = eventful_day, greatest(opening, highest), closing) AS peak_count",
        )
        .filter("present_count > 0")
    )
