"""Streaming views of the encounter feed. Each job maintains and returns a table under ``target``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.temporal import hour_start
from wardhouse.functions.text import clean_text
from wardhouse.hospital import (
    DATE,
    DIM_PAYER,
    EMERGENCY,
    LONG,
    TEXT,
    TIMESTAMP,
    TOTAL,
    build_schema,
)
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.versioning import look_up_version
from wardhouse.plans.upserts import CurrentEncounters, get_latest_encounters
from wardhouse.scratch import checkpoint
from wardhouse.sources.tables import KeyedTable
from wardhouse.streaming.feeds import (
    Feed,
    for_each_batch,
    for_each_update,
    without_nearby_copies,
)

OPEN_SCHEMA = build_schema(
    id=TEXT,
    patient=TEXT,
    start_ts=TIMESTAMP,
    notice_count=LONG,
    last_received_at=TIMESTAMP,
)
ARRIVALS_SCHEMA = build_schema(
    organization=TEXT, hour_start=TIMESTAMP, arrival_count=LONG, emergency_count=LONG
)
# The last two columns count non-null amounts, so that a sum can revert to null after a retraction.
PAYER_TOTALS_SCHEMA = build_schema(
    date=DATE,
    payer_id=TEXT,
    payer_name=TEXT,
    encounter_count=LONG,
    claim_amount=TOTAL,
    coverage_amount=TOTAL,
    claim_count=LONG,
    coverage_count=LONG,
)


def track_open_encounters(feed: Feed, target: str) -> DataFrame:
    """Track encounters that have started but have no stop time, and so are not in the fact tables.

    A row with a stop time closes its encounter permanently, even if an admission notice arrives
    later. Such rows contribute only the ``closed`` flag to the streaming state.
    """

    def when_open(column: str) -> Column:
        return F.when(F.col("stop_ts").isNull(), F.col(column))

    table = KeyedTable(feed.spark, f"{target}/table", OPEN_SCHEMA, ["id"])
    states_df = (
        feed.read()
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min(when_open("patient")).alias("patient"),
            F.min(when_open("start_ts")).alias("start_ts"),
            F.count(when_open("id")).alias("notice_count"),
            F.max(when_open("received_at")).alias("last_received_at"),
            F.bool_or(F.col("stop_ts").isNotNull()).alias("closed"),
        )
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Skip IDs whose rows all have a stop time (the majority), as they were never inserted.
        table.apply(
            updates_df.filter("notice_count > 0"), batch_id, delete=F.col("closed")
        )

    for_each_update(states_df, upsert_batch, f"{target}/_progress")
    return table.read()


def track_hourly_arrivals(feed: Feed, target: str) -> DataFrame:
    """Count distinct encounters, total and emergency, by organization and start hour."""
    key = ["organization", "hour_start"]
    table = KeyedTable(feed.spark, f"{target}/table", ARRIVALS_SCHEMA, key)
    emergency_flags_sql = (
        f"if(upper(encounterclass) = '{EMERGENCY}', array(false, true), array(false))"
    )
    counts_df = (
        feed.read()
        .dropna(subset=["id", "organization", "start_ts"])
        .withColumn("hour_start", hour_start("start_ts"))
        .selectExpr(*key, "id", f"explode({emergency_flags_sql}) AS as_emergency")
        .transform(without_nearby_copies)
        .dropDuplicates()
        .groupBy(*key)
        .agg(
            F.count_if(~F.col("as_emergency")).alias("arrival_count"),
            F.count_if("as_emergency").alias("emergency_count"),
        )
    )
    for_each_update(counts_df, table.apply, f"{target}/_progress")
    return table.read()


def track_payer_totals(feed: Feed, payers_df: DataFrame, target: str) -> DataFrame:
    """Maintain daily claim totals per payer, with corrections superseding earlier claims.

    Each batch retracts the contributions of its encounters' previous versions and adds those of
    the latest versions, even if the date or payer has changed. ``payers_df`` is the payer
    dimension and must already cover the encounter dates.
    """
    key = ["date", "payer_id"]
    totals_table = KeyedTable(feed.spark, f"{target}/table", PAYER_TOTALS_SCHEMA, key)
    current_encounters = CurrentEncounters(feed.spark, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = current_encounters.stored_for(batch_df)
        latest_df = checkpoint(get_latest_encounters(batch_df, previous_df))
        deltas_df = union_by_name(
            [_contributions(previous_df, -1), _contributions(latest_df, 1)]
        )
        enriched_df = look_up_version(
            _sum_by_key(deltas_df, key), "date", payers_df, DIM_PAYER, "payer_name"
        )
        changes_df = checkpoint(
            enriched_df.filter("dim_payer_key IS NOT NULL").drop("dim_payer_key")
        )
        affected_df = totals_table.read().join(changes_df, key, "left_semi")
        updated_df = _sum_by_key(
            union_by_name([affected_df, changes_df]), [*key, "payer_name"]
        )
        # Write the totals first for idempotency: on replay, either that write is skipped by batch
        # ID or the stored encounters are still in their pre-batch state.
        totals_table.apply(updated_df, batch_id, delete=F.col("encounter_count") == 0)
        current_encounters.table.apply(latest_df, batch_id)

    for_each_batch(feed.read(), upsert_batch, f"{target}/_progress")
    return totals_table.read().drop("claim_count", "coverage_count")


def _contributions(encounters_df: DataFrame, sign: int) -> DataFrame:
    return encounters_df.filter("stop_ts IS NOT NULL").select(
        F.to_date("stop_ts").alias("date"),
        clean_text("payer").alias("payer_id"),
        F.lit(sign).alias("encounter_count"),
        F.expr(f"{sign} * total_claim_cost AS claim_amount"),
        F.expr(f"{sign} * payer_coverage AS coverage_amount"),
        F.expr(f"if(total_claim_cost IS NULL, 0, {sign}) AS claim_count"),
        F.expr(f"if(payer_coverage IS NULL, 0, {sign}) AS coverage_count"),
    )


def _sum_by_key(contributions_df: DataFrame, key: list[str]) -> DataFrame:
    """Sum contributions by ``key``. An amount is null if its sum and non-null count are both 0."""

    def build_sum_expr(name: str) -> str:
        no_amounts_sql = f"sum({name}_count) = 0 AND sum({name}_amount) = 0"
        return f"if({no_amounts_sql}, NULL, sum({name}_amount)) AS {name}_amount"

    return contributions_df.groupBy(*key).agg(
        F.expr(build_sum_expr("claim")),
        F.expr(build_sum_expr("coverage")),
        *(
            F.sum(name).alias(name)
            for name in ("encounter_count", "claim_count", "coverage_count")
        ),
    )
