"""Gold dimensions: merge daily registry snapshots into an SCD Type 2 history."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.days import Days, format_days
from wardhouse.errors import AlreadyLoadedError
from wardhouse.hospital import Dimension, get_referencing_facts
from wardhouse.operators.constraints import require_no_violations_by_label
from wardhouse.operators.frames import conform_to_schema, is_bulk
from wardhouse.operators.joins import disable_broadcast_unless_small
from wardhouse.operators.screening import (
    MISSING_VALUE,
    Screening,
    any_null,
    screen_rows,
)
from wardhouse.operators.versioning import (
    add_versions,
    high_water_mark,
    rewind_versions,
    versions_from_history,
    versions_from_snapshot,
    with_keys,
    prune_unchanged_snapshots,
)
from wardhouse.plans.warehouse import Warehouse
from wardhouse.session import run_concurrently


@dataclass(frozen=True)
class DimensionState:
    """A stored dimension with its high-water mark and highest surrogate key."""

    versions: DataFrame
    high_water: date | None
    last_key: int

    def refuses(self, day: date) -> bool:
        """Return whether loading ``day`` would rewrite history.

        Days after the high-water mark produced no changes, so they can be loaded again.
        """
        return self.high_water is not None and self.high_water >= day


def read_dimension_state(warehouse: Warehouse, dimension: Dimension) -> DimensionState:
    """Read a stored dimension's versions, high-water mark and highest surrogate key."""
    table = warehouse.dimension_table(dimension)
    versions = table.read()
    if table.generation() is None:
        return DimensionState(versions, None, 0)
    high_water, last_key = versions.agg(
        high_water_mark(), F.max(dimension.surrogate_key)
    ).first()
    return DimensionState(versions, high_water, last_key or 0)


def roll_back(warehouse: Warehouse, dimension: Dimension, day: date) -> None:
    """Mark the dimension and its facts stale from ``day`` onward, then drop those versions."""
    warehouse.outdate_facts(
        get_referencing_facts(dimension), lambda load_date: load_date >= day
    )
    warehouse.journal(dimension.table).outdate(lambda load_date: load_date >= day)
    state = read_dimension_state(warehouse, dimension)
    if state.refuses(day):
        warehouse.dimension_table(dimension).replace(
            rewind_versions(state.versions, day)
        )


def screen_snapshots(snapshots: DataFrame, dimension: Dimension) -> Screening:
    """Accept, per day, the natural keys with exactly one distinct row with all required values."""
    checks = {MISSING_VALUE: any_null(dimension.entity.required)}
    return screen_rows(snapshots, [dimension.natural_key, "load_date"], checks)


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    days: Days,
    *,
    strict: bool = False,
    resume: bool = False,
) -> None:
    """Atomically merge the silver snapshots for ``days`` into the stored dimension.

    Days on or before the high-water mark (the latest active start date) raise
    ``AlreadyLoadedError``. With ``resume``, they are skipped instead if an interrupted load wrote
    them without marking them finished. Rejected rows are quarantined; with ``strict``, any
    rejected or duplicate row fails the load.
    """
    state = read_dimension_state(warehouse, dimension)
    if state.refuses(min(days)):
        if not (
            resume and warehouse.journal(dimension.table).unfinished([state.high_water])
        ):
            raise AlreadyLoadedError(
                f"{dimension.table} already has versions from {state.high_water}; "
                f"rewind it, or allow replacement, to load {format_days(days)}"
            )
        days = [day for day in days if not state.refuses(day)]
    if days:
        snapshots = warehouse.silver(dimension.entity, days)
        merge_snapshots(warehouse, dimension, state, snapshots, days, strict=strict)


def merge_snapshots(
    warehouse: Warehouse,
    dimension: Dimension,
    state: DimensionState,
    snapshots: DataFrame,
    days: Days,
    *,
    strict: bool = False,
) -> None:
    """Merge the silver ``snapshots`` for ``days`` into ``state`` and write the result.

    The quarantine is written first, so any day present in the dimension is complete in both tables.
    """
    snapshots = conform_to_schema(snapshots, dimension.entity.silver_schema)
    build_versions = versions_from_snapshot if len(days) == 1 else versions_from_history
    existing = (
        disable_broadcast_unless_small(state.versions)
        if len(days) == 1
        else state.versions
    )
    with screen_snapshots(snapshots, dimension).split() as split:
        if strict:
            require_no_violations_by_label(
                split.faults, f"{dimension.table} cannot take {format_days(days)}"
            )
        accepted = split.accepted
        if len(days) > 1 and is_bulk(snapshots):
            accepted = prune_unchanged_snapshots(
                accepted, "load_date", dimension, existing
            )
        changes = build_versions(accepted, "load_date", dimension, existing)
        new_versions, _ = run_concurrently(
            warehouse.spark,
            lambda: with_keys(changes, dimension, state.last_key),
            lambda: warehouse.quarantine_table(dimension).replace(split.rejected, days),
        )
    if state.high_water is None or not new_versions.isEmpty():
        # Invalidating facts is usually a no-op, since they are loaded after their dimensions.
        first_day = min(days, default=date.min)
        warehouse.outdate_facts(
            get_referencing_facts(dimension), lambda day: day >= first_day
        )
        merged = add_versions(state.versions, new_versions, dimension)
        warehouse.dimension_table(dimension).replace(merged)
