"""Override the point-in-time patient lookup for recovered encounters and merged patients.

Recoveries and merges are recorded in warehouse tables. Every fact load applies them, so reloading
a day does not undo them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.hospital import DIM_PATIENT, FACT_ENCOUNTER, Dimension, Fact
from wardhouse.operators.joins import KeyFilter
from wardhouse.operators.versioning import (
    backdate_first_versions,
    find_dangling_keys,
    look_up_version,
)
from wardhouse.plans.warehouse import Warehouse

_KEY = DIM_PATIENT.surrogate_key


def with_recovered_keys(
    events: DataFrame, recovered: DataFrame, patients: DataFrame
) -> DataFrame:
    """Fill missing patient keys of ``recovered`` encounters from the patient's first version."""
    recovered_keys = look_up_version(
        recovered, "date", backdate_first_versions(patients, DIM_PATIENT), DIM_PATIENT
    )
    return (
        events.join(
            recovered_keys.withColumnRenamed(_KEY, "_first"), recovered.columns, "left"
        )
        .withColumn(_KEY, F.coalesce(_KEY, "_first"))
        .drop("_first")
    )


def merged_versions(warehouse: Warehouse) -> DataFrame:
    """Return the surrogate key and ``survivor_id`` for each version of a merged patient ID."""
    survivor_mapping = warehouse.merged_table().read()
    return (
        warehouse.dimension(DIM_PATIENT)
        .join(survivor_mapping, "patient_id")
        .select(_KEY, "survivor_id")
    )


def relink_to_survivors(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Relink the facts of merged patients to the survivor's version valid on the fact date.

    ``facts`` is scanned twice so that rows for all other patients avoid a shuffle.
    """
    if warehouse.merged_table().generation() is None:
        return facts
    survivors = warehouse.merged_table().read().selectExpr("survivor_id AS patient_id")
    versions = warehouse.dimension(DIM_PATIENT).join(
        survivors, "patient_id", "left_semi"
    )
    merged_keys = merged_versions(warehouse)
    key_hash = F.xxhash64(_KEY)
    key_filter = KeyFilter.of(merged_keys, key_hash)
    candidates = (
        key_filter.passed(facts, key_hash)
        .join(merged_keys, _KEY, "left")
        .withColumnsRenamed({_KEY: "_own", "survivor_id": "patient_id"})
    )
    relinked = look_up_version(
        candidates, "date", backdate_first_versions(versions, DIM_PATIENT), DIM_PATIENT
    )
    relinked = relinked.withColumn(_KEY, F.coalesce(_KEY, "_own")).select(facts.columns)
    return key_filter.stopped(facts, key_hash).unionByName(relinked)


def find_invalid_links(
    warehouse: Warehouse, fact: Fact, dimension: Dimension
) -> DataFrame:
    """Return the keys and dates of stored facts that reference no version valid on their date.

    Only encounters recorded as recovered may predate their patient's first version.
    """
    facts = warehouse.fact_table(fact).read()
    versions = warehouse.dimension(dimension)
    if (fact, dimension) != (FACT_ENCOUNTER, DIM_PATIENT):
        return find_dangling_keys(facts, "date", versions, dimension)
    recovered_facts, other_facts = (
        facts.join(warehouse.recovered_table().read(), ["encounter_id", "date"], how)
        for how in ("left_semi", "left_anti")
    )
    invalid_recovered = find_dangling_keys(
        recovered_facts, "date", backdate_first_versions(versions, dimension), dimension
    )
    return find_dangling_keys(other_facts, "date", versions, dimension).union(
        invalid_recovered
    )
