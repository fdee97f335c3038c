"""Gold facts: completed events, joined to the dimension versions valid on their stop date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from wardhouse.days import Days, is_in_days, format_days
from wardhouse.errors import AlreadyLoadedError
from wardhouse.hospital import DIM_PATIENT, FACT_ENCOUNTER, Dimension, Fact
from wardhouse.operators.constraints import require_no_violations_by_label
from wardhouse.operators.frames import cached, conform_to_schema, distinct_days, is_bulk
from wardhouse.operators.joins import (
    rows_among,
    bloom_filter_by_key,
    disable_broadcast_unless_small,
)
from wardhouse.operators.screening import (
    MISSING_VALUE,
    Screening,
    any_null,
    screen_rows,
)
from wardhouse.operators.versioning import look_up_version
from wardhouse.plans.relinking import relink_to_survivors, with_recovered_keys
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.tables import DatePartitionedTable, can_write_without_shuffle

IS_DUE = "to_date(stop_time) <=> load_date"


def unknown_key_reason(dimension: Dimension) -> str:
    """Return the reject reason for an event with no matching dimension version on its date."""
    return f"unknown_{dimension.name}"


def due_events(silver: DataFrame) -> DataFrame:
    """Return the silver rows that stop on their load date, renaming ``load_date`` to ``date``."""
    return silver.filter(IS_DUE).withColumnRenamed("load_date", "date")


def screen_events(
    events: DataFrame,
    fact: Fact,
    versions: Mapping[Dimension, DataFrame],
    recovered: DataFrame | None = None,
) -> Screening:
    """Look up dimension keys for due events and accept each key once, on its earliest valid date.

    Encounters in ``recovered`` are accepted even though they predate their patient's first version.
    """
    checks = {MISSING_VALUE: any_null(fact.entity.required)}
    for dimension in fact.dimensions:
        events = look_up_version(events, "date", versions[dimension], dimension)
        checks[unknown_key_reason(dimension)] = any_null([dimension.surrogate_key])
    if recovered is not None:
        events = with_recovered_keys(events, recovered, versions[DIM_PATIENT])
    return screen_rows(events, fact.key, checks).on_earliest("date")


def affected_dates(
    warehouse: Warehouse, fact: Fact, changed_events: DataFrame
) -> list[date]:
    """Return the fact dates that may change when the given due events are added or removed.

    These are the events' own dates and every other date on which one of their keys occurs,
    because a key is kept only on its earliest conflict-free date. Only keys and stop times are
    read from silver, and the shuffle is mostly limited to keys that do occur on another date.
    """
    changed_dates = distinct_days(changed_events, "date")
    other_events = due_events(warehouse.silver(fact.entity)).filter(
        ~is_in_days("date", changed_dates)
    )
    candidates = bloom_filter_by_key(
        other_events.select(*fact.key, "date"), changed_events, fact.key
    )
    with cached(candidates):
        if not (candidate_count := candidates.count()):
            return changed_dates
        recurring = bloom_filter_by_key(
            changed_events, candidates, fact.key, candidate_count
        )
        return sorted(
            [
                *changed_dates,
                *distinct_days(rows_among(candidates, recurring, fact.key), "date"),
            ]
        )


def find_possible_key_conflicts(
    table: DatePartitionedTable, fact: Fact, events: DataFrame, days: Days
) -> DataFrame:
    """Return the key and ``date`` of facts outside ``days`` whose key may occur in ``events``."""
    existing_keys = (
        table.read().filter(~is_in_days("date", days)).select(*fact.key, "date")
    )
    other_days = set(table.days()).difference(days)
    if (
        len(other_days) < len(days)
        and all(day < min(days) for day in other_days)
        and is_bulk(events)
    ):
        # A Bloom filter over a long backfill costs more than using a short history unfiltered.
        return existing_keys
    return bloom_filter_by_key(existing_keys, events, fact.key)


def to_fact_rows(accepted: DataFrame, fact: Fact) -> DataFrame:
    """Project accepted events to the fact schema, adding measures and dropping natural keys."""
    return accepted.withColumns(fact.measures()).selectExpr(*fact.schema.names)


def require_days_not_loaded(table: DatePartitionedTable, name: str, days: Days) -> None:
    """Raise ``AlreadyLoadedError`` if any of ``days`` has rows. Empty days can be loaded again."""
    if loaded_days := table.days_with_rows(days):
        raise AlreadyLoadedError(
            f"{name} already holds {format_days(loaded_days)}; use a reload to replace it"
        )


def load_facts(
    warehouse: Warehouse,
    fact: Fact,
    days: Days,
    *,
    strict: bool = False,
    replace: bool = False,
) -> None:
    """Load the events that finished on ``days``, writing each partition atomically.

    A non-empty partition raises ``AlreadyLoadedError`` unless ``replace`` is set. Keys that exist
    in an earlier partition are rejected; a later partition containing one of the new keys is marked
    stale and drops that key on reload. Rejected rows are quarantined before any facts are written.
    With ``strict``, any rejected or duplicate row fails the load.
    """
    table = warehouse.fact_table(fact)
    quarantine = warehouse.quarantine_table(fact)
    if not replace:
        require_days_not_loaded(table, fact.table, days)

    events = due_events(
        conform_to_schema(
            warehouse.silver(fact.entity, days), fact.entity.silver_schema
        )
    )
    versions = {
        dimension: warehouse.dimension(dimension) for dimension in fact.dimensions
    }
    if len(days) == 1:
        versions = {
            dimension: disable_broadcast_unless_small(df)
            for dimension, df in versions.items()
        }
    recovered = None
    if fact is FACT_ENCOUNTER and warehouse.recovered_table().generation():
        recovered = warehouse.recovered_table().read().filter(is_in_days("date", days))
    screening = screen_events(events, fact, versions, recovered)
    if other_days := set(table.days()).difference(days):
        screening = screening.not_among(
            find_possible_key_conflicts(table, fact, events, days)
        )

    with screening.split() as split:
        if strict:
            require_no_violations_by_label(
                split.faults, f"{fact.table} cannot take {format_days(days)}"
            )
        if other_days and max(other_days) > min(days):
            later_keys = screening.stored_keys.filter(f"date > DATE '{min(days)}'")
            possible_conflicts = bloom_filter_by_key(
                split.accepted, later_keys, fact.key
            )
            superseded_keys = later_keys.join(
                possible_conflicts, list(fact.key), "left_semi"
            )
            warehouse.outdate_facts(
                [fact], distinct_days(superseded_keys, "date").__contains__
            )
        quarantine.replace(split.rejected.selectExpr(*quarantine.schema.names), days)
        facts = relink_to_survivors(to_fact_rows(split.accepted, fact), warehouse)
        if can_write_without_shuffle(events, days):
            table.replace(facts, days, grouped_by_day=True)
        else:
            table.replace(facts, days)
