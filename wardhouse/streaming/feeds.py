"""Helpers for reading landing folders as streams and processing all available data."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardhouse.hospital import Entity
from wardhouse.scratch import checkpoint
from wardhouse.session import with_defaults

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Feed:
    """A landing folder for one entity's raw Parquet files, each of which must appear atomically.

    ``files_per_batch`` splits a large backlog into micro-batches; by default it is a single batch.
    """

    spark: SparkSession
    entity: Entity
    folder: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        reader = with_defaults(self.spark).readStream.schema(self.entity.raw_schema)
        # By default Spark ignores a file that is a week older than the newest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


def without_nearby_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication and sends all duplicates of a row to
    one task. This causes severe skew if a source stuck in a loop floods the feed with one row.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def for_each_batch(
    rows: DataFrame, handler: BatchHandler, checkpoint_path: str
) -> None:
    """Call ``handler`` with each new micro-batch and its ID. The last batch may be replayed."""
    _run_available_now(rows.writeStream.foreachBatch(handler), checkpoint_path)


def for_each_update(
    agg_df: DataFrame, handler: BatchHandler, checkpoint_path: str
) -> None:
    """Like ``for_each_batch``, but pass only the updated rows of a streaming aggregation.

    Spark commits aggregation state while computing a batch, so each batch is materialized exactly
    once, whether ``handler`` reads it twice or skips it as a replay.
    """

    def materialize_and_handle(updates_df: DataFrame, batch_id: int) -> None:
        handler(checkpoint(updates_df), batch_id)

    _run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(materialize_and_handle),
        checkpoint_path,
    )


def append_to_table(rows: DataFrame, target: str) -> DataFrame:
    """Append new rows exactly once to a Parquet table under ``target`` and return the full table."""
    table_path = f"{target}/table"
    _run_available_now(
        rows.writeStream.format("parquet").option("path", table_path),
        f"{target}/_progress",
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path)


def _run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
