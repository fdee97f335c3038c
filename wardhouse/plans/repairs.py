"""One-off repairs of stored gold tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.hospital import (
    DIM_PATIENT,
    DIM_PAYER,
    DIMENSIONS,
    FACT_ENCOUNTER,
    Dimension,
)
from wardhouse.operators.constraints import require_no_violations
from wardhouse.operators.frames import distinct_days, empty_frame
from wardhouse.operators.joins import join_summary
from wardhouse.operators.screening import any_null, screen_rows
from wardhouse.operators.versioning import (
    find_timeline_violations,
    chain_versions,
    look_up_version,
)
from wardhouse.plans.dimensions import DimensionState, merge_snapshots
from wardhouse.plans.facts import to_fact_rows, unknown_key_reason
from wardhouse.plans.runs import refresh
from wardhouse.plans.warehouse import Warehouse
from wardhouse.scratch import checkpoint
from wardhouse.session import map_concurrently, run_concurrently
from wardhouse.sources.progress import FINISHED


def rebuild_dimensions(
    warehouse: Warehouse, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Rebuild each dimension's full history from all silver snapshots, in one job per dimension.

    Surrogate keys restart at 1, so all loaded days of the tables that reference them become stale.
    """

    def rebuild(dimension: Dimension) -> None:
        journal = warehouse.journal(dimension.table)
        snapshots = warehouse.silver(dimension.entity)
        days = {*journal.states(), *distinct_days(snapshots, "load_date")}
        empty_state = DimensionState(
            empty_frame(warehouse.spark, dimension.schema), None, 0
        )
        merge_snapshots(warehouse, dimension, empty_state, snapshots, days)
        journal.mark(days, FINISHED)

    with warehouse.writing():
        map_concurrently(warehouse.spark, rebuild, dimensions)


def close_unclosed_versions(warehouse: Warehouse, dimension: Dimension) -> None:
    """Repair a dimension whose loader left superseded versions active.

    Each version is closed where the next one starts. Keys and attributes are preserved, so stored
    facts keep their meaning. Nothing is written if the resulting history would be invalid.
    """
    with warehouse.writing():
        table = warehouse.dimension_table(dimension)
        repaired = chain_versions(table.read(), dimension)
        error_message = f"{dimension.table} has versions that cannot be put in order"
        require_no_violations(
            find_timeline_violations(repaired, dimension), error_message
        )
        table.replace(repaired)


def count_missed_reversions(
    repaired: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Count how often the true ``history`` later reverts to each repaired version's values.

    A loader that leaves old versions active does not detect a reversion as a change, so closing
    versions cannot restore it; use ``rebuild_dimensions`` instead.
    """
    signature = dimension.signature().alias("_signature")
    version_starts = history.select(
        signature, F.col("start_date").alias("_returned_on")
    )
    version_columns = [dimension.natural_key, "start_date", "end_date", "is_active"]
    return (
        repaired.select(*version_columns, signature)
        .join(version_starts, "_signature", "left")
        .groupBy(*version_columns)
        .agg(
            F.count_if(F.col("_returned_on") > F.col("start_date")).alias(
                "lost_returns"
            )
        )
    )


def recover_late_patients(warehouse: Warehouse) -> DataFrame:
    """Load encounters that were quarantined because their patient record arrived late.

    Each is linked to its patient's first version, added to the fact partition for its date and
    removed from quarantine; loaded days of the aggregate are refreshed to match. Recovered
    encounters are recorded so that reloading their date accepts them again. Returns those recovered
    by this call, with ``days_early``, the number of days from the encounter to that first version.
    """
    fact_table = warehouse.fact_table(FACT_ENCOUNTER)
    quarantine = warehouse.quarantine_table(FACT_ENCOUNTER)
    with warehouse.writing():
        # Reload any dates left stale by an interrupted recovery.
        refresh(warehouse)
        recovered = checkpoint(_recoverable_encounters(warehouse))
        if dates := distinct_days(recovered, "date"):
            warehouse.outdate_facts([FACT_ENCOUNTER], lambda day: day in dates)
            join_keys = [
                "encounter_id",
                "date",
                "patient_id",
                "payer_id",
                "encounter_class",
            ]
            updated_facts = fact_table.read(dates).unionByName(
                to_fact_rows(recovered, FACT_ENCOUNTER)
            )
            still_rejected = quarantine.read(dates).join(
                recovered, join_keys, "left_anti"
            )
            run_concurrently(
                warehouse.spark,
                lambda: fact_table.replace(updated_facts, dates),
                lambda: quarantine.replace(still_rejected, dates),
            )
            recovery_log = warehouse.recovered_table()
            recovery_log.replace(
                recovery_log.read()
                .union(recovered.select(recovery_log.schema.names))
                .distinct()
            )
            warehouse.journal(FACT_ENCOUNTER.table).mark(dates, FINISHED)
            refresh(warehouse)
    return recovered.select(
        "encounter_id",
        "date",
        "patient_id",
        "payer_id",
        "claim_amount",
        "patient_start_date",
        F.datediff("patient_start_date", "date").alias("days_early"),
    )


def _recoverable_encounters(warehouse: Warehouse) -> DataFrame:
    """Return quarantined encounters that lack only a patient version and have no key conflict."""
    first_versions = (
        warehouse.dimension(DIM_PATIENT)
        .groupBy("patient_id")
        .agg(
            F.min_by("dim_patient_key", "start_date").alias("dim_patient_key"),
            F.min("start_date").alias("patient_start_date"),
        )
    )
    early_encounters = (
        warehouse.quarantine_table(FACT_ENCOUNTER)
        .read()
        .filter(F.col("reject_reason") == unknown_key_reason(DIM_PATIENT))
        .drop("reject_reason", "copies")
        .transform(join_summary, first_versions, ["patient_id"])
        .filter("date < patient_start_date")
    )
    with_payer_keys = look_up_version(
        early_encounters, "date", warehouse.dimension(DIM_PAYER), DIM_PAYER
    )
    checks = {unknown_key_reason(DIM_PAYER): any_null(["dim_payer_key"])}
    unique_candidates = screen_rows(
        with_payer_keys, FACT_ENCOUNTER.key, checks
    ).accepted()
    existing_facts = warehouse.fact_table(FACT_ENCOUNTER).read()
    return unique_candidates.join(existing_facts, "encounter_id", "left_anti")
