"""Find and invalidate loaded days that are affected by late-arriving or changed source data."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from wardhouse.days import Days, is_in_days, format_days
from wardhouse.errors import AlreadyLoadedError
from wardhouse.hospital import (
    DAILY_TABLE,
    DIMENSIONS,
    FACTS,
    Entity,
    get_referencing_facts,
)
from wardhouse.operators.frames import distinct_days, union_by_name
from wardhouse.plans.bronze import read_source_as_bronze
from wardhouse.plans.facts import affected_dates, due_events
from wardhouse.plans.silver import bronze_to_silver
from wardhouse.plans.warehouse import Warehouse
from wardhouse.session import map_concurrently
from wardhouse.sources.raw import Source

# Maps a table name to the loaded days that are out of date with their input.
StaleDays = dict[str, set[date]]


def find_dependent_gold_days(
    warehouse: Warehouse, entity: Entity, days: Days, silver_df: DataFrame
) -> StaleDays:
    """Return the gold days that may change if ``silver_df`` replaces the entity's ``days``.

    A snapshot affects all later dimension versions, and therefore all later facts. Events affect
    their own date and any date with an event that shares their key.
    """
    target = next(model for model in (*DIMENSIONS, *FACTS) if model.entity is entity)
    facts = get_referencing_facts(target) if entity.is_snapshot else []
    tables = (DAILY_TABLE, *(fact.table for fact in facts), target.table)
    candidate_days = {
        table: {day for day in warehouse.journal(table).finished() if day >= min(days)}
        for table in tables
    }
    if candidate_days[target.table].isdisjoint(days):
        return {}
    if entity.is_snapshot:
        return candidate_days
    changed_df = union_by_name(
        [warehouse.fact_table(target).read(days), due_events(silver_df)]
    )
    affected_days = {*days, *affected_dates(warehouse, target, changed_df)}
    return {
        table: loaded_days & affected_days
        for table, loaded_days in candidate_days.items()
    }


def mark_stale(warehouse: Warehouse, stale_days: StaleDays) -> None:
    """Mark days as stale so that the next run or refresh reloads them."""
    for table, days in stale_days.items():
        warehouse.journal(table).outdate(days.__contains__)


def invalidate_late_arrival_days(
    warehouse: Warehouse,
    source: Source,
    entities: Iterable[Entity],
    days: Days,
    *,
    replace: bool,
) -> None:
    """Invalidate days that loaded empty but now have source rows, and their downstream days.

    Unless ``replace`` is set, this raises ``AlreadyLoadedError`` and marks nothing as stale if
    existing gold rows would have to be overwritten.
    """

    def find_stale_days(entity: Entity) -> StaleDays:
        loaded_days = set(
            warehouse.journal(entity.bronze_table).finished()
        ).intersection(days)
        if not loaded_days:
            return {}
        empty_days = loaded_days.difference(
            warehouse.bronze_table(entity).days_with_rows(loaded_days)
        )
        if not empty_days:
            return {}
        bronze_df = read_source_as_bronze(warehouse, source, entity, empty_days)
        late_days = set(distinct_days(bronze_df, "load_date"))
        if not late_days:
            return {}
        gold_days = find_dependent_gold_days(
            warehouse, entity, late_days, bronze_to_silver(bronze_df, entity)
        )
        return gold_days | {
            entity.silver_table: late_days,
            entity.bronze_table: late_days,
        }

    stale_days_per_entity = map_concurrently(warehouse.spark, find_stale_days, entities)
    if not replace:
        for stale_days in stale_days_per_entity:
            _require_no_gold_overwrite(warehouse, stale_days)
    for stale_days in stale_days_per_entity:
        mark_stale(warehouse, stale_days)


def _require_no_gold_overwrite(warehouse: Warehouse, stale_days: StaleDays) -> None:
    partitioned_tables = {fact.table: warehouse.fact_table(fact) for fact in FACTS}
    partitioned_tables[DAILY_TABLE] = warehouse.daily_table()
    dimensions = {dimension.table: dimension for dimension in DIMENSIONS}
    for table, days in reversed(stale_days.items()):
        populated_days = []
        if table in partitioned_tables:
            populated_days = partitioned_tables[table].days_with_rows(days)
        elif table in dimensions:
            versions = warehouse.dimension(dimensions[table]).filter(
                is_in_days("start_date", days)
            )
            populated_days = distinct_days(versions, "start_date")
        if populated_days:
            raise AlreadyLoadedError(
                f"rows have arrived late, and {table} already holds {format_days(populated_days)}; "
                "run again and allow replacement"
            )
