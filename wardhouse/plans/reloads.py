"""Reprocess loaded days to handle late-arriving or corrected events and faulty exports.

Each operation marks the affected days as stale and then refreshes them. If it is interrupted,
rerun it or call ``refresh`` to complete the work.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.days import Days, business_day
from wardhouse.functions.money import total
from wardhouse.functions.temporal import is_late_arrival
from wardhouse.hospital import (
    DIM_PATIENT,
    FACT_ENCOUNTER,
    FACT_PROCEDURE,
    FACTS,
    Dimension,
    Fact,
    get_referencing_facts,
)
from wardhouse.operators.constraints import require_no_violations
from wardhouse.operators.frames import distinct_days, union_by_name
from wardhouse.plans.dimensions import roll_back
from wardhouse.plans.facts import affected_dates, due_events
from wardhouse.plans.relinking import find_invalid_links
from wardhouse.plans.runs import LoadedDays, refresh
from wardhouse.plans.silver import raw_to_silver
from wardhouse.plans.warehouse import Warehouse
from wardhouse.scratch import checkpoint
from wardhouse.session import map_concurrently
from wardhouse.sources.raw import Source


def _mark_events_stale(
    warehouse: Warehouse, fact: Fact, load_dates: Days, fact_dates: Days
) -> None:
    """Mark ``fact_dates`` stale in the fact table, and ``load_dates`` in bronze and silver."""
    warehouse.outdate_facts([fact], lambda day: day in fact_dates)
    for table in (fact.entity.silver_table, fact.entity.bronze_table):
        warehouse.journal(table).outdate(lambda day: day in load_dates)


def reload_events(warehouse: Warehouse, source: Source, days: Days) -> LoadedDays:
    """Replace the encounters and procedures for ``days`` with the current data in ``source``.

    Other dates are reloaded only if they share a key with an added or removed row.
    """

    def mark_stale(fact: Fact) -> None:
        existing = warehouse.fact_table(fact).read(days)
        incoming = raw_to_silver(source.read(fact.entity, days), fact.entity, days)
        fact_dates = affected_dates(
            warehouse, fact, union_by_name([existing, due_events(incoming)])
        )
        _mark_events_stale(warehouse, fact, days, {*fact_dates, *days})

    with warehouse.writing():
        map_concurrently(warehouse.spark, mark_stale, FACTS)
        return refresh(warehouse, source)


def reload_late_days(
    warehouse: Warehouse, source: Source, since: datetime | None = None
) -> LoadedDays:
    """Reload the days affected by rows that arrived after their nightly load.

    Rows received before ``since``, such as those handled by an earlier reload, are ignored.
    """

    def mark_stale(fact: Fact) -> None:
        raw = source.read(fact.entity).filter(is_late_arrival("stop_ts", "received_at"))
        if since is not None:
            raw = raw.filter(f"received_at >= TIMESTAMP_NTZ '{since}'")
        late_events = checkpoint(
            raw_to_silver(raw, fact.entity).select(*fact.key, "stop_time", "load_date")
        )
        fact_dates = affected_dates(warehouse, fact, due_events(late_events))
        _mark_events_stale(
            warehouse, fact, distinct_days(late_events, "load_date"), fact_dates
        )

    with warehouse.writing():
        map_concurrently(warehouse.spark, mark_stale, FACTS)
        return refresh(warehouse, source)


def restate_late_days(
    warehouse: Warehouse, source: Source, since: datetime | None = None
) -> DataFrame:
    """Run ``reload_late_days`` and report daily fact counts and claim totals before and after."""

    def compute_daily_metrics(suffix: str) -> DataFrame:
        combined = union_by_name(
            [
                warehouse.fact_table(FACT_ENCOUNTER)
                .read()
                .selectExpr("date", "1 AS encounter"),
                warehouse.fact_table(FACT_PROCEDURE)
                .read()
                .selectExpr("date", "1 AS procedure"),
                warehouse.daily_table().read().select("date", "total_claim_amount"),
            ]
        )
        return combined.groupBy("date").agg(
            F.count("encounter").alias(f"encounters_{suffix}"),
            F.count("procedure").alias(f"procedures_{suffix}"),
            total("total_claim_amount").alias(f"claim_{suffix}"),
        )

    with warehouse.writing():
        before = checkpoint(compute_daily_metrics("before"))
        reload_late_days(warehouse, source, since)
    count_columns = [
        "encounters_before",
        "encounters_after",
        "procedures_before",
        "procedures_after",
    ]
    comparison = before.join(compute_daily_metrics("after"), "date", "full").fillna(
        0, count_columns
    )
    return comparison.select("date", *count_columns, "claim_before", "claim_after")


def rewind_dimension(
    warehouse: Warehouse, dimension: Dimension, day: str | date
) -> None:
    """Atomically roll a stored dimension back to its state before ``day``.

    Facts from that day onward may reference deleted versions, so their days are marked stale along
    with the dimension's. The next run or ``refresh`` reloads them.
    """
    with warehouse.writing():
        roll_back(warehouse, dimension, business_day(day))


def withdraw_export(
    warehouse: Warehouse, dimension: Dimension, day: str | date
) -> LoadedDays:
    """Restate the warehouse as if the export for ``day`` had never been received.

    Rolls back the dimension, replays later exports and reloads facts from that day onward.
    """
    day = business_day(day)
    with warehouse.writing():
        if not warehouse.silver(dimension.entity, [day]).isEmpty():
            rewind_dimension(warehouse, dimension, day)
            warehouse.drop_export(dimension.entity, day)
        loaded_days = refresh(warehouse)
        facts = get_referencing_facts(dimension)
        invalid_links = union_by_name(
            find_invalid_links(warehouse, fact, dimension) for fact in facts
        )
        require_no_violations(
            invalid_links, f"facts point to no valid version in {dimension.table}"
        )
    return loaded_days


def withdraw_patient_export(warehouse: Warehouse, day: str | date) -> DataFrame:
    """Withdraw a patient export and return the encounters whose date or patient version changed."""
    day = business_day(day)

    def read_patient_links(prefix: str) -> DataFrame:
        table = warehouse.fact_table(FACT_ENCOUNTER)
        facts = table.read().filter(F.col("date") >= day)
        return facts.join(
            warehouse.dimension(DIM_PATIENT), "dim_patient_key", "left"
        ).selectExpr(
            "encounter_id",
            f"date AS {prefix}_date",
            f"start_date AS {prefix}_patient_start_date",
            f"city AS {prefix}_city",
        )

    with warehouse.writing():
        old_links = checkpoint(read_patient_links("old"))
        withdraw_export(warehouse, DIM_PATIENT, day)
    return (
        old_links.join(read_patient_links("new"), "encounter_id", "full")
        .filter(
            "NOT (old_date <=> new_date AND old_patient_start_date <=> new_patient_start_date)"
        )
        .select(
            "encounter_id",
            "old_date",
            "new_date",
            "old_patient_start_date",
            "new_patient_start_date",
            "old_city",
            "new_city",
        )
    )
