"""Permanently erase patients from every warehouse table."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.days import Days
from wardhouse.functions.text import clean_text
from wardhouse.hospital import DIM_PATIENT, FACTS, RAW_PATIENT_ID_COLUMNS, Fact
from wardhouse.operators.constraints import require_no_violations
from wardhouse.operators.frames import distinct_days, union_by_name
from wardhouse.operators.joins import broadcast_if_fits
from wardhouse.plans.contents import stored_totals
from wardhouse.plans.runs import refresh
from wardhouse.plans.warehouse import Warehouse
from wardhouse.scratch import checkpoint, scratch_table
from wardhouse.session import map_concurrently
from wardhouse.sources.progress import FINISHED, STALE, LoadJournal
from wardhouse.sources.tables import (
    DatePartitionedTable,
    SnapshotTable,
    find_incomplete_writes,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ErasureTarget:
    """A table that may contain erased patients. ``join`` joins its rows to those patients.

    A table with a ``journal`` can be rebuilt from its ``origin`` with identical rows.
    """

    table: DatePartitionedTable | SnapshotTable
    join: Callable[[DataFrame, str], DataFrame]
    fact: Fact | None = None
    journal: LoadJournal | None = None
    origin: DatePartitionedTable | None = None

    def remains(self) -> DataFrame:
        return self.join(self.table.read(), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return self.join(df, "left_anti")

    def remove_from(self, days: Days) -> None:
        """Rewrite the partitions for ``days`` without the erased patients.

        Partitions that a refresh can restore are overwritten directly, without staging.
        """
        restorable_days = set()
        if self.journal:
            restorable_days = set(self.journal.finished()).intersection(
                self.origin.days(days)
            )
        if restorable_days:
            self.journal.mark(restorable_days, STALE)
            retained_rows = self.others(
                self.table.read(restorable_days, all_columns=True)
            )
            self.table.replace(retained_rows, restorable_days)
            self.journal.mark(restorable_days, FINISHED)
        self.table.keep_only(self.others, sorted(set(days) - restorable_days))


def erase_patients(warehouse: Warehouse, patients: DataFrame) -> None:
    """Delete all rows for the cleaned ``patient_id`` values and exclude them from future loads.

    IDs merged with any of them are also erased. Only affected partitions are rewritten, and all
    other rows and keys are preserved, including in superseded copies of the dimension. The IDs are
    recorded first and the dimension versions deleted last, so an interrupted erasure can be rerun.

    Orphaned files from aborted writes belong to no table. They are logged as warnings and left
    in place.
    """
    spark = warehouse.spark
    with warehouse.writing():
        erased_ids = _record_erased_ids(warehouse, patients)
        targets = list(_erasure_targets(warehouse, erased_ids))
        partitioned = [
            target
            for target in targets
            if isinstance(target.table, DatePartitionedTable)
        ]

        def find_affected_days(target: _ErasureTarget) -> list[date]:
            target.table.finish_removal()
            return distinct_days(target.remains(), target.table.day_column)

        affected_days = dict(
            zip(partitioned, map_concurrently(spark, find_affected_days, partitioned))
        )
        for target in filter(lambda target: target.fact, partitioned):
            warehouse.outdate_totals(affected_days[target].__contains__)
        # Finish rewriting upstream tables before any derived partition relies on them for recovery.
        derived = [target for target in partitioned if target.origin]
        for batch in ([target for target in partitioned if not target.origin], derived):
            map_concurrently(
                spark, lambda target: target.remove_from(affected_days[target]), batch
            )
        _verify_erasure(partitioned)

        unpartitioned = [target for target in targets if target not in partitioned]
        for target in unpartitioned:
            if not target.remains().isEmpty():
                target.table.replace(target.others(target.table.read()))
            target.table.rewrite_superseded(target.others)
        _verify_erasure(unpartitioned)

        refresh(warehouse)
        totals = warehouse.daily_table()
        versions = warehouse.dimension(DIM_PATIENT)
        orphaned_totals = totals.read().join(versions, "dim_patient_key", "left_anti")
        require_no_violations(orphaned_totals, "totals of erased patients remain")
        for table in (totals, *(target.table for target in targets)):
            for folder in find_incomplete_writes(table.location):
                log.warning("%s may hold rows of erased patients; delete it", folder)


def erase_and_report(warehouse: Warehouse, patients: DataFrame) -> DataFrame:
    """Run ``erase_patients`` and report removed rows and remaining totals per table and day."""
    with warehouse.writing():
        before = checkpoint(
            stored_totals(warehouse).toDF("table_name", "day", "before", "_amount")
        )
        erase_patients(warehouse, patients)
    comparison = before.join(stored_totals(warehouse), ["table_name", "day"], "left")
    return comparison.fillna(0, ["row_count"]).selectExpr(
        "table_name", "day", "before - row_count AS removed_rows", "row_count", "amount"
    )


def _record_erased_ids(warehouse: Warehouse, patients: DataFrame) -> DataFrame:
    """Add the IDs, and any merged with them, to the erasure table and return all erased IDs."""
    table = warehouse.erased_table()
    survivor_mapping = warehouse.merged_table().read()
    requested = scratch_table(patients.select("patient_id").dropna().distinct())
    with_survivors = requested.union(
        survivor_mapping.join(requested, "patient_id", "left_semi").select(
            "survivor_id"
        )
    )
    aliases = survivor_mapping.join(
        with_survivors.toDF("survivor_id"), "survivor_id", "left_semi"
    )
    new_ids = with_survivors.union(aliases.select("patient_id")).subtract(table.read())
    if not new_ids.isEmpty():
        table.replace(table.read().union(new_ids))
    return table.read()


def _erasure_targets(
    warehouse: Warehouse, erased_ids: DataFrame
) -> Iterator[_ErasureTarget]:
    erased_ids = broadcast_if_fits(erased_ids)
    renamed_ids = erased_ids.toDF("_erased")
    versions = warehouse.dimension(DIM_PATIENT).join(
        erased_ids, "patient_id", "left_semi"
    )
    erased_keys = broadcast_if_fits(scratch_table(versions.select("dim_patient_key")))

    def join_on_id(df: DataFrame, how: str) -> DataFrame:
        return df.join(erased_ids, "patient_id", how)

    def join_on_surrogate_key(df: DataFrame, how: str) -> DataFrame:
        return df.join(erased_keys, "dim_patient_key", how)

    def make_raw_id_join(column: str) -> Callable[[DataFrame, str], DataFrame]:
        return lambda df, how: df.join(
            renamed_ids, clean_text(column) == F.col("_erased"), how
        )

    def join_on_any_field(df: DataFrame, how: str) -> DataFrame:
        return df.join(warehouse.naming_erased(df), "raw_text", how)

    for entity, column in RAW_PATIENT_ID_COLUMNS.items():
        bronze = warehouse.bronze_table(entity)
        journal = warehouse.journal(entity.silver_table)
        yield _ErasureTarget(bronze, make_raw_id_join(column))
        yield _ErasureTarget(
            warehouse.silver_table(entity), join_on_id, journal=journal, origin=bronze
        )
        yield _ErasureTarget(warehouse.streamed_table(entity), join_on_id)
        yield _ErasureTarget(warehouse.unreadable_table(entity), join_on_any_field)
    for fact in FACTS:
        yield _ErasureTarget(warehouse.fact_table(fact), join_on_surrogate_key, fact)
    for gold_model in (DIM_PATIENT, *FACTS):
        yield _ErasureTarget(warehouse.quarantine_table(gold_model), join_on_id)
    yield _ErasureTarget(warehouse.recovered_table(), join_on_id)
    yield _ErasureTarget(warehouse.merged_table(), join_on_id)
    yield _ErasureTarget(warehouse.dimension_table(DIM_PATIENT), join_on_id)


def _verify_erasure(targets: list[_ErasureTarget]) -> None:
    violations = (
        target.remains().select(F.lit(target.table.location.path).alias("table"))
        for target in targets
    )
    require_no_violations(union_by_name(violations), "rows of erased patients remain")
