"""Data quality checks on loaded facts. ``folder`` holds either a warehouse or raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.hospital import DIM_PATIENT, ENCOUNTERS, FACT_ENCOUNTER, FACT_PROCEDURE
from wardhouse.operators.joins import join_summary
from wardhouse.operators.versioning import active_versions
from wardhouse.plans.daily import AMOUNTS, daily_totals
from wardhouse.plans.layers import open_layers
from wardhouse.scratch import checkpoint

# Plausibility rules, each mapped to the SQL condition that indicates a violation.
_EVENT_RULES = {
    "stops_before_start": "stop_time < start_time",
    "after_death": "to_date(start_time) > death_date",
}
ENCOUNTER_RULES = {
    **_EVENT_RULES,
    "negative_cost": "claim_amount < 0",
    "over_covered": "coverage_amount > claim_amount",
}
PROCEDURE_RULES = {
    **_EVENT_RULES,
    "negative_cost": "base_cost_amount < 0",
    "outside_encounter": "start_time < encounter.start_time OR stop_time > encounter.stop_time",
    "other_patient": "patient_id != encounter.patient_id",
}


def daily_encounter_joined_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily totals inflated by join fan-out with the correct claim total.

    Legacy reports summed amounts after joining procedures, counting an encounter once per same-day
    procedure. ``excess_claim_amount`` is the overstatement for each day, patient and payer.
    """
    layers = open_layers(spark, folder)
    group_keys = ["date", "patient_id", "payer_id"]
    encounters_df = layers.facts(FACT_ENCOUNTER)
    procedures_df = layers.facts(FACT_PROCEDURE)
    return daily_totals(
        encounters_df, procedures_df, group_keys, with_joined_amounts=True
    ).selectExpr(
        *group_keys,
        *(f"joined_{amount}" for amount in AMOUNTS),
        "total_claim_amount",
        "joined_claim_amount - total_claim_amount AS excess_claim_amount",
    )


def uncounted_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the procedure facts excluded from the daily aggregate.

    ``cause`` indicates whether the encounter completed on a different day (``other_day``), is
    still ``open``, was ``rejected`` by the encounter load, or is missing from silver (``unknown``).
    """
    layers = open_layers(spark, folder)
    loaded_df = layers.facts(FACT_ENCOUNTER).selectExpr(
        "encounter_id", "date AS encounter_date"
    )
    silver_by_encounter = layers.silver(ENCOUNTERS).groupBy("encounter_id")
    encounters_df = silver_by_encounter.agg(F.count("stop_time").alias("stops"))
    encounters_df = encounters_df.join(loaded_df, "encounter_id", "left")
    cause_expr = """
        CASE WHEN encounter_date IS NOT NULL THEN 'other_day'
             WHEN stops IS NULL THEN 'unknown'
             WHEN stops = 0 THEN 'open'
             ELSE 'rejected'
        END AS cause
    """
    return (
        join_summary(
            layers.facts(FACT_PROCEDURE), encounters_df, ["encounter_id"], "left"
        )
        .filter("encounter_date IS DISTINCT FROM date")
        .selectExpr(
            "encounter_id",
            "code",
            "date",
            "base_cost_amount",
            cause_expr,
            "encounter_date",
        )
    )


def implausible_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per fact and violated plausibility rule, such as care after death."""
    layers = open_layers(spark, folder, [DIM_PATIENT])
    patients_df = active_versions(layers.dimension(DIM_PATIENT))
    deaths_df = patients_df.select("patient_id", "death_date").filter(
        "death_date IS NOT NULL"
    )

    def find_rule_violations(
        facts_df: DataFrame, fact_kind: str, code_expr: str, rules: Mapping[str, str]
    ) -> DataFrame:
        violations_sql = ", ".join(
            f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
        )
        checked_df = facts_df.join(deaths_df, "patient_id", "left").selectExpr(
            f"'{fact_kind}' AS fact_kind",
            "encounter_id",
            f"{code_expr} AS procedure_code",
            f"explode(array({violations_sql})) AS rule",
            "patient_id",
            "date",
        )
        return checked_df.filter("rule IS NOT NULL")

    context_columns = ["patient_id", "start_time", "stop_time"]
    encounter_columns = [
        "encounter_id",
        "date",
        "claim_amount",
        "coverage_amount",
        *context_columns,
    ]
    encounters_df = checkpoint(layers.facts(FACT_ENCOUNTER).select(*encounter_columns))
    encounter_context_df = encounters_df.select(
        "encounter_id", F.struct(*context_columns).alias("encounter")
    )
    procedures_df = layers.facts(FACT_PROCEDURE).join(
        encounter_context_df, "encounter_id", "left"
    )
    return find_rule_violations(
        encounters_df, "encounter", "''", ENCOUNTER_RULES
    ).unionByName(
        find_rule_violations(procedures_df, "procedure", "code", PROCEDURE_RULES)
    )
