"""Streaming jobs for the procedure feed. Each appends to a table under ``target`` and returns it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.errors import WarehouseError
from wardhouse.functions.hashing import exact_digest
from wardhouse.functions.temporal import seconds_between
from wardhouse.hospital import PROCEDURES, drop_fields
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.joins import bloom_filter_by_key
from wardhouse.session import run_concurrently
from wardhouse.sources.filesystem import Location
from wardhouse.sources.tables import AppendOnlyTable
from wardhouse.streaming.feeds import (
    Feed,
    append_to_table,
    for_each_batch,
    without_nearby_copies,
)

# Maximum number of day buckets an encounter is exploded into for the range join with procedures.
NUM_JOIN_BUCKETS = 64


def deduplicate_procedures(feed: Feed, target: str) -> DataFrame:
    """Emit each procedure once, regardless of how often or how late duplicates arrive.

    The streaming state holds a 32-byte digest per procedure, not the full row with its descriptions.
    """
    columns = drop_fields(PROCEDURES.raw_schema, "received_at").names
    procedures = (
        without_nearby_copies(feed.read().select(*columns))
        .withColumn("digest", exact_digest(columns))
        .dropDuplicates(["digest"])
    )
    return append_to_table(procedures.drop("digest"), target)


def match_procedures(encounters: Feed, procedures: Feed, target: str) -> DataFrame:
    """Join procedures to the encounter they started in and compute the wait since admission.

    Either side may arrive arbitrarily late, so state can never be evicted. The distinct rows of
    both feeds are therefore kept in Parquet tables, which are much smaller than stream-stream join
    state. Each batch scans these tables but shuffles only the candidate matches.
    """
    spark = encounters.spark
    if (Location(spark, target) / "table" / "_spark_metadata").exists():
        raise WarehouseError(
            f"{target} was written by a stream join; match into a new folder"
        )
    encounters_df = (
        encounters.read()
        .filter("id IS NOT NULL AND start_ts <= stop_ts")
        .selectExpr("id", "start_ts AS encounter_start", "stop_ts AS encounter_stop")
    )
    procedures_df = (
        procedures.read()
        .selectExpr("encounter AS id", "code", "start_ts AS procedure_start")
        .dropna()
    )
    encounters_table = AppendOnlyTable(
        spark, f"{target}/encounters", encounters_df.schema
    )
    procedures_table = AppendOnlyTable(
        spark, f"{target}/procedures", procedures_df.schema
    )
    matches_table = AppendOnlyTable(
        spark,
        f"{target}/table",
        _join_encounters_to_procedures(encounters_df, procedures_df).schema,
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        (old_encounters_df, new_encounters_df), (
            old_procedures_df,
            new_procedures_df,
        ) = run_concurrently(
            spark,
            lambda: _store_new_rows(
                encounters_table, batch_df.filter("code IS NULL"), batch_id
            ),
            lambda: _store_new_rows(
                procedures_table, batch_df.filter("code IS NOT NULL"), batch_id
            ),
        )
        old_encounters_df = bloom_filter_by_key(
            old_encounters_df, new_procedures_df, ["id"], new_procedures_df.count()
        )
        old_procedures_df = bloom_filter_by_key(
            old_procedures_df, new_encounters_df, ["id"], new_encounters_df.count()
        )
        matches_df = _join_encounters_to_procedures(
            union_by_name([old_encounters_df, new_encounters_df]), new_procedures_df
        )
        matches_table.add(
            union_by_name(
                [
                    matches_df,
                    _join_encounters_to_procedures(
                        new_encounters_df, old_procedures_df
                    ),
                ]
            ),
            batch_id,
        )

    for_each_batch(
        union_by_name([encounters_df, procedures_df]), join_batch, f"{target}/_progress"
    )
    return matches_table.read()


def _store_new_rows(
    table: AppendOnlyTable, batch_df: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Append the distinct rows not seen in earlier batches. Return the earlier and the new rows."""
    columns = table.schema.names
    prior_batch_ids = [
        stored_id for stored_id in table.batches() if stored_id < batch_id
    ]
    existing_df = table.read(prior_batch_ids)
    incoming_df = batch_df.select(*columns)
    candidates_df = (
        bloom_filter_by_key(existing_df, incoming_df, columns, incoming_df.count())
        if prior_batch_ids
        else existing_df
    )
    combined_df = union_by_name(
        [
            incoming_df.withColumn("_new", F.lit(True)),
            candidates_df.withColumn("_new", F.lit(False)),
        ]
    )
    # Repartition on all columns to spread a skewed encounter across files and parallelize its join.
    num_partitions = int(table.spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = without_nearby_copies(combined_df).repartition(
        num_partitions, *columns
    )
    table.add(
        repartitioned_df.groupBy(*columns)
        .agg(F.every("_new").alias("_new"))
        .filter("_new"),
        batch_id,
    )
    return existing_df, table.read([batch_id])


def _join_encounters_to_procedures(
    encounters_df: DataFrame, procedures_df: DataFrame
) -> DataFrame:
    """Range join on encounter ID and day bucket (the epoch day modulo ``NUM_JOIN_BUCKETS``).

    Each procedure has one bucket and each encounter is replicated to every bucket it spans, so a
    pair matches exactly once. Rows of an ID used on many days are compared only within a bucket.
    """
    first_day = "unix_date(date(encounter_start))"
    last_day = "unix_date(date(encounter_stop))"
    capped_days_sql = f"sequence({first_day}, least({last_day}, {first_day} + {NUM_JOIN_BUCKETS - 1}))"
    encounters_df = encounters_df.withColumn("cell", F.explode(F.expr(capped_days_sql)))
    procedures_df = procedures_df.withColumn(
        "cell", F.unix_date(F.to_date("procedure_start"))
    )
    encounters_df, procedures_df = (
        df.withColumn("cell", F.pmod("cell", NUM_JOIN_BUCKETS))
        for df in (encounters_df, procedures_df)
    )
    wait_seconds = F.floor(seconds_between("encounter_start", "procedure_start")).cast(
        "bigint"
    )
    return (
        encounters_df.join(procedures_df, ["id", "cell"])
        .filter("procedure_start BETWEEN encounter_start AND encounter_stop")
        .drop("cell")
        .withColumn("wait_seconds", wait_seconds)
    )
