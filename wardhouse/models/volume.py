"""Forecast the daily volume of completed encounters, for staffing."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.days import business_day
from wardhouse.hospital import FACT_ENCOUNTER
from wardhouse.operators.frames import explode_date_range, union_by_name
from wardhouse.plans.layers import open_layers
from wardhouse.scratch import checkpoint

# Half-life of the exponential decay applied to history when estimating the current level.
HALF_LIFE_DAYS = 10


def daily_volume_forecast(
    spark: SparkSession, folder: str, first_day: str = "2022-03-18", days: int = 14
) -> DataFrame:
    """Return forecast and actual daily counts of completed encounters per class from ``first_day``.

    A forecast is the class's mean for that weekday, scaled by the ratio of its recent counts to
    their own weekday means. Only days before ``first_day`` are used, and a class with no facts
    before then gets no forecast.
    """
    start = business_day(first_day)
    end = start + timedelta(days=days - 1)
    facts = open_layers(spark, folder).facts(FACT_ENCOUNTER)
    counts = checkpoint(
        facts.groupBy("encounter_class", F.col("date").alias("day")).count()
    )

    is_history = F.col("day") < start
    classes = counts.filter(is_history).select("encounter_class").distinct()
    date_spine = classes.withColumn("first", counts.agg(F.min("day")).scalar()).select(
        "encounter_class", explode_date_range("first", F.lit(end)).alias("day")
    )
    series = (
        union_by_name([counts.filter(F.col("day") <= end), date_spine])
        .groupBy("encounter_class", "day")
        .agg(F.zeroifnull(F.sum("count")).alias("actual_count"))
        .withColumn("known", F.when(is_history, F.col("actual_count")))
    )

    class_window = Window.partitionBy("encounter_class")
    weekday_window = Window.partitionBy("encounter_class", F.weekday("day"))
    weight = F.when(
        is_history, F.pow(0.5, F.datediff(F.lit(start), "day") / HALF_LIFE_DAYS)
    )
    baseline = F.coalesce(
        F.avg("known").over(weekday_window), F.avg("known").over(class_window)
    )
    level = F.try_divide(
        F.sum(weight * F.col("known")).over(class_window),
        F.sum(weight * F.col("usual")).over(class_window),
    )
    return (
        series.withColumn("usual", baseline)
        .withColumn("forecast_count", F.zeroifnull(level * F.col("usual")))
        .filter(~is_history & F.isnotnull("usual"))
        .select("encounter_class", "day", "actual_count", "forecast_count")
    )
