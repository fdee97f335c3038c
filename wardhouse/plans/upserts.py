"""Upsert notices, bills and corrections to maintain one current row per encounter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wardhouse.functions.hashing import exact_digest
from wardhouse.hospital import ENCOUNTERS, TIMESTAMP, build_schema, drop_fields
from wardhouse.sources.tables import KeyedTable

_COLUMNS = ENCOUNTERS.raw_schema.names


class CurrentEncounters:
    """The latest message for each encounter id, stored under ``folder``.

    Messages are ordered by ``received_at``, with ties broken by the greater value, column by
    column. Taking the maximum makes merges idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            f"{folder}/current_encounters",
            build_schema(*ENCOUNTERS.raw_schema, first_received_at=TIMESTAMP),
            ["id"],
            cluster_by=["first_received_at"],
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine/current_encounters",
            build_schema(*ENCOUNTERS.raw_schema, digest=BinaryType()),
            ["digest"],
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Quarantine raw encounters with a null id and atomically upsert the rest."""
        null_id_df = batch_df.filter("id IS NULL").selectExpr(*_COLUMNS).distinct()
        self.quarantine.apply(null_id_df.withColumn("digest", exact_digest(_COLUMNS)))
        self.table.apply(get_latest_encounters(batch_df, self.stored_for(batch_df)))

    def stored_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the existing rows for the ids in ``batch_df``."""
        return self.table.rows_for(batch_df)


def get_latest_encounters(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the latest row per id across a batch of raw encounters and their existing rows."""
    messages_df = batch_df.selectExpr(*_COLUMNS, "received_at AS first_received_at")
    precedence = F.struct(
        "received_at", *drop_fields(ENCOUNTERS.raw_schema, "id", "received_at").names
    )
    return (
        messages_df.filter("id IS NOT NULL")
        .unionByName(existing_df)
        .groupBy("id")
        .agg(
            F.max(precedence).alias("row"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select("id", "row.*", "first_received_at")
    )
