"""Merge duplicate patient IDs that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.hospital import DIM_PATIENT, FACTS, Fact
from wardhouse.operators.frames import distinct_days, union_by_name
from wardhouse.operators.graph import connected_components, star_edges
from wardhouse.operators.joins import join_summary
from wardhouse.plans.relinking import merged_versions, relink_to_survivors
from wardhouse.plans.runs import refresh
from wardhouse.plans.warehouse import Warehouse
from wardhouse.scratch import scratch_table
from wardhouse.session import map_concurrently
from wardhouse.sources.progress import FINISHED


def merge_patients(warehouse: Warehouse, match_groups: DataFrame) -> None:
    """Relink each person's facts to one surviving patient ID and restate the affected dates.

    ``match_groups`` contains cleaned ``patient_id`` values, grouped by ``person``. Groups that
    share an ID, with each other or with an earlier merge, are treated as one person. The survivor
    is the ID with the earliest start date in the dimension, with ties broken by lowest ID.
    Dimensions are not modified.

    The survivor mapping is written first, and later loads apply it. Rerun an interrupted merge
    to complete it.
    """
    with warehouse.writing():
        refresh(warehouse)
        table = warehouse.merged_table()
        survivor_mapping = scratch_table(
            _build_survivor_mapping(warehouse, match_groups)
        )
        if (
            table.generation() is None
            or not survivor_mapping.exceptAll(table.read()).isEmpty()
        ):
            table.replace(survivor_mapping)
        merged_keys = scratch_table(merged_versions(warehouse))

        def find_affected_dates(fact: Fact) -> set:
            facts = warehouse.fact_table(fact).read()
            return set(
                distinct_days(
                    facts.join(merged_keys, "dim_patient_key", "left_semi"), "date"
                )
            )

        def relink_facts(fact: Fact) -> None:
            fact_table = warehouse.fact_table(fact)
            fact_table.replace(
                relink_to_survivors(fact_table.read(dates[fact]), warehouse),
                dates[fact],
            )
            warehouse.journal(fact.table).mark(dates[fact], FINISHED)

        dates = dict(
            zip(FACTS, map_concurrently(warehouse.spark, find_affected_dates, FACTS))
        )
        for fact in FACTS:
            warehouse.outdate_facts([fact], dates[fact].__contains__)
        map_concurrently(warehouse.spark, relink_facts, filter(dates.get, FACTS))
        refresh(warehouse)


def _build_survivor_mapping(warehouse: Warehouse, match_groups: DataFrame) -> DataFrame:
    """Map each non-surviving ``patient_id`` to its ``survivor_id``."""
    groups = scratch_table(match_groups.select("patient_id", "person").dropna())
    edges = star_edges(groups, "patient_id", "person").union(
        warehouse.merged_table().read()
    )
    components = connected_components(edges).toDF("patient_id", "person")
    members = union_by_name(
        [components, components.selectExpr("person AS patient_id", "person").distinct()]
    )
    first_seen = (
        warehouse.dimension(DIM_PATIENT)
        .join(members, "patient_id")
        .groupBy("person", "patient_id")
        .agg(F.min("start_date").alias("since"))
    )
    survivor_id = F.min_by("patient_id", F.struct("since", "patient_id")).alias(
        "survivor_id"
    )
    mapping = join_summary(
        first_seen, first_seen.groupBy("person").agg(survivor_id), ["person"]
    )
    return mapping.filter("patient_id != survivor_id").select(
        "patient_id", "survivor_id"
    )
