"""Streaming updates of gold tables from landing folders, as an alternative to nightly runs."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.hospital import DAILY_TABLE, FACTS, Dimension
from wardhouse.operators.frames import distinct_days
from wardhouse.plans.bronze import exclude_erased_patients
from wardhouse.plans.dimensions import load_dimension, roll_back
from wardhouse.plans.facts import affected_dates, due_events
from wardhouse.plans.runs import LoadedDays, refresh
from wardhouse.plans.silver import raw_to_silver
from wardhouse.plans.warehouse import Warehouse
from wardhouse.session import map_concurrently
from wardhouse.sources.progress import FINISHED, STALE
from wardhouse.streaming.feeds import Feed, for_each_batch

# A batch is shuffled by day only if its files would otherwise average fewer rows than this.
MIN_AVG_ROWS_PER_FILE = 500


def stream_exports_to_dimension(
    warehouse: Warehouse, dimension: Dimension, feed: Feed
) -> None:
    """Merge newly landed registry exports into the dimension table in micro-batches.

    Exports normally arrive complete and in order. If a batch contains rows for an already merged
    day, the dimension is rolled back to that day and replayed; a redelivered batch produces the
    same versions and keys. Facts loaded for those days become stale.
    """
    journal = warehouse.journal(dimension.table)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := distinct_days(batch_df, "load_date"):
            warehouse.streamed_table(dimension.entity).add(batch_df, batch_id)
            roll_back(warehouse, dimension, days[0])
            journal.mark(days, STALE)
            stale_days = journal.stale()
            load_dimension(warehouse, dimension, stale_days)
            journal.mark(stale_days, FINISHED)

    with warehouse.writing():
        _for_each_silver_batch(warehouse, feed, merge_batch)


def stream_events_to_facts(warehouse: Warehouse, feeds: Iterable[Feed]) -> LoadedDays:
    """Ingest newly landed events and refresh the fact and aggregate tables.

    Each batch is stored under its ID and marks the dates it affects as stale. Those dates are then
    reloaded from all rows ever received for them, so the result is the same as if all the data
    had arrived at once.
    """

    def ingest_feed(feed: Feed) -> None:
        fact = next(fact for fact in FACTS if fact.entity is feed.entity)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            dates = affected_dates(warehouse, fact, due_events(batch_df))
            streamed_table = warehouse.streamed_table(feed.entity)
            streamed_table.add(
                batch_df, batch_id, grouped_by_day=_should_partition_by_day(batch_df)
            )
            for table in (DAILY_TABLE, fact.table):
                warehouse.journal(table).mark(dates, STALE)

        _for_each_silver_batch(warehouse, feed, write_batch)

    with warehouse.writing():
        map_concurrently(warehouse.spark, ingest_feed, feeds)
        return refresh(warehouse)


def _should_partition_by_day(batch_df: DataFrame) -> bool:
    """Return whether one file per task and day would average at least ``MIN_AVG_ROWS_PER_FILE`` rows."""
    task_days_df = batch_df.select(F.spark_partition_id().alias("task"), "load_date")
    row_counts_df = task_days_df.groupBy("task", "load_date").count()
    return (
        row_counts_df.agg(F.zeroifnull(F.avg("count"))).first()[0]
        >= MIN_AVG_ROWS_PER_FILE
    )


def _for_each_silver_batch(
    warehouse: Warehouse, feed: Feed, handler: Callable[[DataFrame, int], None]
) -> None:
    silver_df = raw_to_silver(
        exclude_erased_patients(warehouse, feed.read(), feed.entity), feed.entity
    )
    for_each_batch(
        silver_df, handler, f"{warehouse.location.path}/_progress/{feed.entity.name}"
    )
