"""Approximate aggregations using mergeable sketches. ``folder`` contains the raw Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wardhouse.functions.temporal import month_start
from wardhouse.hospital import DATE, ENCOUNTERS, MONEY, PROCEDURES, TEXT, build_schema
from wardhouse.operators.frames import explode_date_range
from wardhouse.scratch import scratch_folder
from wardhouse.session import map_concurrently
from wardhouse.sources.raw import read_raw
from wardhouse.sources.tables import KeyedTable

# HyperLogLog sketches with 2^14 registers use at most 16 KiB and have about 0.8% relative error.
HLL_PRECISION = 14

# KLL sketches of this size have a rank error of about 0.04%.
KLL_SIZE = 8192

ROLLING_DAYS = 30
HEAVY_HITTER_THRESHOLD = 0.01

_SUMMARY_SCHEMA = build_schema(payer=TEXT, day=DATE, sketch=BinaryType())


def daily_patient_sketches(events: DataFrame, key: str) -> DataFrame:
    """Build an HLL ``sketch`` of distinct patients per ``key`` and event stop date (``day``)."""
    # Hash the id first because Spark's HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("patient"), HLL_PRECISION)
    valid_events = events.filter(
        f"{key} IS NOT NULL AND patient IS NOT NULL AND stop_ts IS NOT NULL"
    )
    return valid_events.groupBy(key, F.to_date("stop_ts").alias("day")).agg(
        sketch.alias("sketch")
    )


def _patient_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patient_estimate")


def patients_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct patients per payer by day, month and year."""
    periods_sql = """
        stack(3, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year'))
        AS (grain, period_start)
    """
    period_sketches = sketches.selectExpr("payer", periods_sql, "sketch")
    return period_sketches.groupBy("payer", "grain", "period_start").agg(
        _patient_estimate()
    )


def approx_distinct_patients(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate each payer's distinct patients by day, month and year.

    One sketch per payer and day is upserted into ``target``, or a temporary folder. Previously
    stored days still count when they are no longer in ``folder``, so old encounters can be archived.
    """
    target = target or scratch_folder(spark, "sketches")
    sketch_table = KeyedTable(spark, target, _SUMMARY_SCHEMA, ["payer", "day"])
    sketch_table.apply(
        daily_patient_sketches(read_raw(spark, folder, ENCOUNTERS), "payer")
    )
    return patients_per_period(sketch_table.read())


def approx_rolling_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patients per procedure code and day over a rolling 30-day window."""
    sketches = daily_patient_sketches(read_raw(spark, folder, PROCEDURES), "code")
    max_date = sketches.agg(F.max("day")).scalar()
    return (
        # Each code has one sketch per day. Repartition before exploding so the 30 copies of each
        # sketch are merged within the partition instead of being shuffled.
        sketches.repartition("code")
        .withColumn("until", F.least(F.date_add("day", ROLLING_DAYS - 1), max_date))
        .select("code", explode_date_range("day", "until").alias("day"), "sketch")
        .groupBy("code", "day")
        .agg(_patient_estimate())
    )


def approx_claim_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of claims per encounter class and month.

    Claims are sketched as integer cents, so each estimate is an actual claim amount.
    """
    claims = read_raw(spark, folder, ENCOUNTERS).filter(
        "encounterclass IS NOT NULL AND stop_ts IS NOT NULL AND total_claim_cost IS NOT NULL"
    )
    sketch = F.kll_sketch_agg_bigint(
        (F.col("total_claim_cost") * 100).cast("bigint"), KLL_SIZE
    )
    sketches = claims.groupBy(
        F.upper("encounterclass").alias("encounter_class"),
        month_start("stop_ts").alias("month"),
    ).agg(F.count("*").alias("claim_count"), sketch.alias("sketch"))

    def estimate_percentile(percent: int) -> Column:
        return F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percent / 100)
        ) * F.expr("0.01")

    estimates = {
        f"p{percent}": estimate_percentile(percent).cast(MONEY)
        for percent in (50, 90, 99)
    }
    return sketches.withColumns(estimates).drop("sketch")


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: patients, encounters and codes with at least 1% of all procedures each.

    The first pass finds a few hundred candidates per column, with no false negatives. The second
    counts only those candidates, which avoids shuffling the full set of keys.
    """
    columns = ["patient", "encounter", "code"]
    procedures = read_raw(spark, folder, PROCEDURES)
    candidates = map_concurrently(
        spark, lambda column: _frequent_values(procedures, column), columns
    )
    unpivoted = (
        procedures.select(*columns).unpivot([], None, "column_name", "value").dropna()
    )
    is_candidate = F.col("value").isin(
        [value for values in candidates for value in values]
    )
    grouped = unpivoted.groupBy(
        "column_name", F.when(is_candidate, F.col("value")).alias("key_value")
    )
    return (
        grouped.agg(F.count("*").alias("count_estimate"))
        .withColumn(
            "value_total",
            F.sum("count_estimate").over(Window.partitionBy("column_name")),
        )
        .filter(
            f"key_value IS NOT NULL AND count_estimate >= {HEAVY_HITTER_THRESHOLD} * value_total"
        )
    )


def _frequent_values(df: DataFrame, column: str) -> list[str]:
    """Return up to ``2 / HEAVY_HITTER_THRESHOLD`` column values, including all heavy hitters."""
    return (
        df.select(column)
        .dropna()
        .freqItems([column], HEAVY_HITTER_THRESHOLD / 2)
        .first()[0]
    )
