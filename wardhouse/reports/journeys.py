"""Patient journey reports: care episodes, payer spells and transfer chains.

A placeholder patient record can cause heavy data skew, so these reports avoid processing all of a
patient's encounters in a single task; see ``operators.ordered``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.money import amount_or_zero, total_or_zero
from wardhouse.functions.temporal import SECONDS_PER_HOUR, seconds_between
from wardhouse.hospital import ACUTE_CLASSES, FACT_ENCOUNTER, INPATIENT
from wardhouse.operators.asof import as_of_join
from wardhouse.operators.graph import trace_to_roots
from wardhouse.operators.ordered import running_max, build_ordered_groups
from wardhouse.plans.layers import open_layers
from wardhouse.scratch import checkpoint

EPISODE_GAP_HOURS = 24
TRANSFER_GAP_HOURS = 2


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each patient's encounters into episodes separated by gaps of over 24 hours."""
    valid_encounters = (
        open_layers(spark, folder)
        .facts(FACT_ENCOUNTER)
        .filter("start_time <= stop_time")
    )
    encounters = valid_encounters.select(
        "patient_id",
        "encounter_id",
        "start_time",
        "stop_time",
        "payer_id",
        "claim_amount",
        (F.col("encounter_class") == INPATIENT).alias("is_inpatient"),
    )
    gap_seconds = seconds_between("in_care_until", "start_time")
    is_new_episode = gap_seconds.isNull() | (
        gap_seconds > EPISODE_GAP_HOURS * SECONDS_PER_HOUR
    )
    numbered = (
        build_ordered_groups(encounters, ["patient_id"], ["start_time", "encounter_id"])
        .with_preceding(in_care_until=running_max("stop_time"))
        .with_run_number("episode_no", is_new_episode)
    )
    episodes = numbered.rows.groupBy("patient_id", "episode_no").agg(
        F.min("start_time").alias("episode_start"),
        F.max("stop_time").alias("episode_stop"),
        F.count("*").alias("encounter_count"),
        F.count_distinct("payer_id").alias("payer_count"),
        total_or_zero("claim_amount").alias("claim_amount"),
        F.bool_or("is_inpatient").alias("has_inpatient"),
    )
    return episodes.drop("episode_no")


def payer_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Group each patient's consecutive same-payer encounters into spells, with the previous payer."""
    facts = open_layers(spark, folder).facts(FACT_ENCOUNTER)
    encounters = facts.select(
        "patient_id", "encounter_id", "stop_time", "payer_id", "claim_amount"
    )
    is_payer_change = F.expr("previous_payer IS DISTINCT FROM payer_id")
    numbered = (
        build_ordered_groups(encounters, ["patient_id"], ["stop_time", "encounter_id"])
        .with_previous("previous_payer", "payer_id")
        .with_run_number("spell_no", is_payer_change)
    )
    return numbered.rows.groupBy("patient_id", "spell_no", "payer_id").agg(
        F.max(F.when(is_payer_change, F.col("previous_payer"))).alias(
            "previous_payer_id"
        ),
        F.to_date(F.min("stop_time")).alias("first_date"),
        F.to_date(F.max("stop_time")).alias("last_date"),
        F.count("*").alias("encounter_count"),
        total_or_zero("claim_amount").alias("claim_amount"),
    )


def transfer_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each acute encounter to the root of its transfer chain, summing claims along the path.

    An encounter's predecessor is the same patient's acute encounter that ended most recently
    within the two hours up to and including its start time.
    """
    valid_encounters = (
        open_layers(spark, folder)
        .facts(FACT_ENCOUNTER)
        .filter("start_time < stop_time")
    )
    acute = valid_encounters.filter(F.col("encounter_class").isin(*ACUTE_CLASSES))
    claim = amount_or_zero("claim_amount").alias("claim")
    acute = checkpoint(
        acute.select("encounter_id", "patient_id", "start_time", "stop_time", claim)
    )
    transfers = as_of_join(
        acute,
        acute,
        key="patient_id",
        at="start_time",
        candidate_at="stop_time",
        candidate_id="encounter_id",
        direction="backward",
        inclusive=True,
        within_seconds=TRANSFER_GAP_HOURS * SECONDS_PER_HOUR,
    )
    return trace_to_roots(transfers, "encounter_id", "match_id", "claim").selectExpr(
        "encounter_id",
        "match_id AS predecessor_id",
        "root AS root_id",
        "depth",
        "path_weight AS path_claim_amount",
    )
