"""Pipeline orchestration: load the thirteen tables for a day or date range in dependency order.

A run loads the days that the journal does not show as finished, plus any marked stale, so
restarting a failed or killed run resumes it. Rerunning a finished one is a no-op, unless
late-arriving data has appeared in a source that previously had no rows for the day.
"""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target

from wardhouse.days import Days, business_day, day_range, format_days
from wardhouse.errors import RunFailedError, WarehouseError
from wardhouse.hospital import (
    DAILY_TABLE,
    DIMENSIONS,
    ENTITIES,
    FACTS,
    Dimension,
    Entity,
    Fact,
)
from wardhouse.plans.arrivals import (
    find_dependent_gold_days,
    mark_stale,
    invalidate_late_arrival_days,
)
from wardhouse.plans.bronze import load_bronze
from wardhouse.plans.daily import load_daily_totals
from wardhouse.plans.dimensions import load_dimension, roll_back
from wardhouse.plans.facts import load_facts, require_days_not_loaded
from wardhouse.plans.silver import bronze_to_silver, load_silver
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.progress import FINISHED
from wardhouse.sources.raw import Source
from wardhouse.sources.tables import DatePartitionedTable

log = logging.getLogger(__name__)

# Maps each table in a run to the days that the run loaded into it.
LoadedDays = dict[str, list[date]]


@dataclass(frozen=True)
class RunContext:
    """Resources and options shared by all load steps in a run.

    ``resume`` allows reloading days that are stale or that an earlier run left unfinished.
    ``replace`` allows overwriting any other conflicting gold rows.
    """

    warehouse: Warehouse
    source: Source | None
    strict: bool
    resume: bool
    replace: bool = False


@dataclass(frozen=True)
class LoadStep:
    """A table's load function and upstream dependencies."""

    table: str
    needs: tuple[str, ...]
    load: Callable[[RunContext, Days], None]


def _bronze_step(entity: Entity) -> LoadStep:
    def load(ctx: RunContext, days: Days) -> None:
        if ctx.source is None:
            raise WarehouseError(f"a source is needed to load {entity.bronze_table}")
        load_bronze(ctx.warehouse, ctx.source, entity, days)

    return LoadStep(entity.bronze_table, (), load)


def _silver_step(entity: Entity) -> LoadStep:
    def load(ctx: RunContext, days: Days) -> None:
        load_silver(ctx.warehouse, entity, days)

    return LoadStep(entity.silver_table, (entity.bronze_table,), load)


def _dimension_step(dimension: Dimension) -> LoadStep:
    def load(ctx: RunContext, days: Days) -> None:
        reload_days = (
            days if ctx.replace else ctx.warehouse.journal(dimension.table).stale()
        )
        if ctx.resume and reload_days:
            roll_back(ctx.warehouse, dimension, min(reload_days))
        load_dimension(
            ctx.warehouse, dimension, days, strict=ctx.strict, resume=ctx.resume
        )

    return LoadStep(dimension.table, (dimension.entity.silver_table,), load)


def _check_and_mark_started(
    ctx: RunContext, table: DatePartitionedTable, table_name: str, days: Days
) -> None:
    """Raise if any day has rows this run may not overwrite, then mark the new days as started."""
    journal = ctx.warehouse.journal(table_name)
    new_days = set(days).difference(journal.states())
    if not ctx.replace:
        require_days_not_loaded(table, table_name, new_days if ctx.resume else days)
    journal.begin(new_days)


def _fact_step(fact: Fact) -> LoadStep:
    def load(ctx: RunContext, days: Days) -> None:
        _check_and_mark_started(ctx, ctx.warehouse.fact_table(fact), fact.table, days)
        load_facts(ctx.warehouse, fact, days, strict=ctx.strict, replace=True)

    dimension_tables = (dimension.table for dimension in fact.dimensions)
    return LoadStep(fact.table, (fact.entity.silver_table, *dimension_tables), load)


def _daily_step() -> LoadStep:
    def load(ctx: RunContext, days: Days) -> None:
        _check_and_mark_started(ctx, ctx.warehouse.daily_table(), DAILY_TABLE, days)
        load_daily_totals(ctx.warehouse, days, replace=True)

    return LoadStep(DAILY_TABLE, tuple(fact.table for fact in FACTS), load)


# Topologically sorted: every table comes after its dependencies.
STEPS = {
    step.table: step
    for step in (
        *map(_bronze_step, ENTITIES),
        *map(_silver_step, ENTITIES),
        *map(_dimension_step, DIMENSIONS),
        *map(_fact_step, FACTS),
        _daily_step(),
    )
}


def resolve_dependencies(tables: Iterable[str]) -> list[str]:
    """Return ``tables`` and their transitive dependencies, in load order."""
    required_tables = {STEPS[table].table for table in tables}
    for step in reversed(STEPS.values()):
        if step.table in required_tables:
            required_tables.update(step.needs)
    return [table for table in STEPS if table in required_tables]


def run_day(
    warehouse: Warehouse,
    source: Source,
    run_time: str | date,
    *,
    strict: bool = False,
    replace: bool = False,
) -> LoadedDays:
    """Run the nightly load of all thirteen tables for the business day of ``run_time``.

    Rerun it once a missing export has arrived. If that would overwrite gold rows for this day or
    later ones, it raises ``AlreadyLoadedError`` and changes nothing unless ``replace`` is set.
    """
    return load_days(
        warehouse, source, [business_day(run_time)], strict=strict, replace=replace
    )


def backfill(
    warehouse: Warehouse,
    source: Source,
    first_day: str | date,
    last_day: str | date,
    *,
    strict: bool = False,
    replace: bool = False,
) -> LoadedDays:
    """Load a date range with one job per table, giving the same result as one run per day."""
    return load_days(
        warehouse,
        source,
        day_range(first_day, last_day),
        strict=strict,
        replace=replace,
    )


def load_days(
    warehouse: Warehouse,
    source: Source | None,
    days: Days,
    tables: Iterable[str] = tuple(STEPS),
    *,
    strict: bool = False,
    replace: bool = False,
) -> LoadedDays:
    """Load any unfinished ``days`` into ``tables`` and their upstream dependencies."""
    required_tables = resolve_dependencies(tables)
    materialized_tables = set(filter(warehouse.stores, required_tables))
    with warehouse.writing():
        if source is not None:
            entities = [
                entity
                for entity in ENTITIES
                if entity.bronze_table in materialized_tables
            ]
            invalidate_late_arrival_days(
                warehouse, source, entities, days, replace=replace
            )
        return _load_in_dependency_order(
            RunContext(warehouse, source, strict, True, replace), required_tables, days
        )


def refresh(
    warehouse: Warehouse, source: Source | None = None, *, strict: bool = False
) -> LoadedDays:
    """Reload every day marked stale. ``source`` is only required for stale bronze days."""
    return load_days(warehouse, source, [], strict=strict)


def load_table(
    warehouse: Warehouse,
    table: str,
    run_time: str | date,
    source: Source | None = None,
    *,
    strict: bool = False,
) -> None:
    """Load one day into one table, for an external scheduler that runs each table as a task."""
    load_table_days(warehouse, table, [business_day(run_time)], source, strict=strict)


def load_table_days(
    warehouse: Warehouse,
    table: str,
    days: Days,
    source: Source | None = None,
    *,
    strict: bool = False,
) -> None:
    """Load ``days`` into one table, regardless of its journal state.

    Bronze and silver loads overwrite the partitions and mark downstream data as stale. Gold loads
    raise ``AlreadyLoadedError`` if any of the days is already loaded. Later dates are restated if
    one of their keys moves to these days.
    """
    journal = warehouse.journal(table)
    with warehouse.writing():
        already_stale = journal.stale()
        _run_step(
            RunContext(warehouse, source, strict, resume=False),
            STEPS[table],
            sorted(days),
        )
        if newly_stale := set(journal.stale()).difference(already_stale):
            for restated_table in (table, DAILY_TABLE):
                stale_days = newly_stale.intersection(
                    warehouse.journal(restated_table).stale()
                )
                _run_step(
                    RunContext(warehouse, source, strict, resume=True),
                    STEPS[restated_table],
                    sorted(stale_days),
                )
        for entity in ENTITIES:
            if days and table in (entity.bronze_table, entity.silver_table):
                silver_df = bronze_to_silver(warehouse.bronze(entity, days), entity)
                stale_silver_days = (
                    {entity.silver_table: set(days)}
                    if table == entity.bronze_table
                    else {}
                )
                mark_stale(
                    warehouse,
                    find_dependent_gold_days(warehouse, entity, days, silver_df)
                    | stale_silver_days,
                )


def _run_step(ctx: RunContext, step: LoadStep, days: list[date]) -> None:
    if not days:
        return
    if ctx.warehouse.stores(step.table):
        step.load(ctx, days)
        log.info("%s: loaded %s", step.table, format_days(days))
    else:
        ctx.warehouse.note_view(step.table)
    ctx.warehouse.journal(step.table).mark(days, FINISHED)


class _UpstreamFailed(Exception):
    """Raised when a table load is skipped because an upstream dependency failed."""


def _load_in_dependency_order(
    ctx: RunContext, tables: list[str], days: Days
) -> LoadedDays:
    """Load each table once its dependencies finish, so independent branches run concurrently."""
    futures: dict[str, Future] = {}

    def load_when_ready(step: LoadStep) -> list[date]:
        if any(futures[dependency].exception() for dependency in step.needs):
            raise _UpstreamFailed
        journal = ctx.warehouse.journal(step.table)
        loaded_days = set()
        # Loading a day can make later days of the same table stale.
        while pending_days := sorted({*journal.unfinished(days), *journal.stale()}):
            _run_step(ctx, step, pending_days)
            loaded_days.update(pending_days)
        return sorted(loaded_days)

    with ThreadPoolExecutor(len(STEPS)) as pool:
        for table in tables:
            thread_target = inheritable_thread_target(ctx.warehouse.spark)(
                load_when_ready
            )
            futures[table] = pool.submit(thread_target, STEPS[table])

    errors = {
        table: error
        for table, future in futures.items()
        if (error := future.exception())
    }
    if errors:
        blocked_tables = [
            table
            for table, error in errors.items()
            if isinstance(error, _UpstreamFailed)
        ]
        failures = {
            table: error
            for table, error in errors.items()
            if table not in blocked_tables
        }
        raise RunFailedError(failures, blocked_tables) from next(
            iter(failures.values())
        )
    return {table: future.result() for table, future in futures.items()}
