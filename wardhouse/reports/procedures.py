"""Procedure reports: cost rankings and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.money import total_or_zero
from wardhouse.functions.temporal import month_start
from wardhouse.hospital import FACT_PROCEDURE
from wardhouse.operators.baskets import frequent_pairs
from wardhouse.plans.layers import open_layers
from wardhouse.scratch import checkpoint


def top_procedures_by_cost(
    spark: SparkSession, folder: str, top: int = 10
) -> DataFrame:
    """Return each month's top codes by cost, with volume, mean duration and most common description."""
    facts = open_layers(spark, folder).facts(FACT_PROCEDURE)
    valid_minutes = F.expr("if(duration_minute_num >= 0, duration_minute_num, NULL)")

    # In one scan, group by patient for the patient count and by description for all other metrics.
    grouping_sets = [["month", "code", "patient_id"], ["month", "code", "description"]]
    partial_aggregates = (
        facts.withColumn("month", month_start("date"))
        .groupingSets(grouping_sets, "month", "code", "patient_id", "description")
        .agg(
            F.when(
                F.grouping("patient_id") == 1,
                F.struct(
                    F.count("*").alias("facts"),
                    F.sum("base_cost_amount").alias("cost"),
                    F.sum(valid_minutes).alias("minutes"),
                    F.count(valid_minutes).alias("timed"),
                ),
            ).alias("part")
        )
    )
    frequency_sort_key = (
        "if(description IS NULL, NULL, struct(-part.facts, description))"
    )
    code_totals = partial_aggregates.groupBy("month", "code").agg(
        F.expr(f"min_by(description, {frequency_sort_key})").alias("description"),
        total_or_zero("part.cost").alias("total_cost"),
        F.sum("part.facts").alias("procedure_count"),
        F.count("patient_id").alias("patient_count"),
        F.try_divide(F.sum("part.minutes"), F.sum("part.timed")).alias("mean_minutes"),
    )
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("total_cost"), "code")
    )
    ranked = code_totals.select(
        "month", "code", rank.alias("cost_rank"), *code_totals.columns[2:]
    )
    return ranked.filter(F.col("cost_rank") <= top)


def procedure_pairs(
    spark: SparkSession, folder: str, min_encounters: int = 5
) -> DataFrame:
    """Find code pairs that co-occur in encounters; ``lift`` above 1 means more often than chance."""
    facts = open_layers(spark, folder).facts(FACT_PROCEDURE)
    encounter_codes = checkpoint(facts.select("encounter_id", "code"))
    pairs = frequent_pairs(encounter_codes, "encounter_id", "code", min_encounters)
    return pairs.withColumnsRenamed({"item_a": "code_a", "item_b": "code_b"})
