"""Three days of synthetic clinic data, small enough to verify by hand."""

from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_same_rows
from tests.rows import (
    jan_timestamp,
    make_encounter,
    create_raw_df,
    jan,
    make_patient,
    make_payer,
    make_procedure,
)
from wardhouse.hospital import DIMENSIONS, ENTITIES, FACTS
from wardhouse.plans.warehouse import Warehouse
from wardhouse.session import map_concurrently
from wardhouse.sources.raw import FrameSource

DAYS = [jan(1), jan(2), jan(3)]

# There is no snapshot export on day 2. On day 3, p1's city changes and p2 is added.
CLINIC_TABLES = {
    "patients": [
        make_patient("p1", 1),
        make_patient(None, 1),
        make_patient("p1", 3, city="Brook"),
        make_patient("p2", 3),
    ],
    "payers": [make_payer("y1", 1), make_payer("y1", 3)],
    "encounters": [
        make_encounter("visit", 1),
        make_encounter("visit", 1),
        make_encounter("stay", 3, claim=900, start_ts=jan_timestamp(1)),
        make_encounter("open", 2, stop_ts=None),
        make_encounter("early", 2, patient="p2"),
        make_encounter("redated", 1, claim=50),
        make_encounter("redated", 3, claim=50),
    ],
    "procedures": [
        *(make_procedure("visit", code, 1) for code in "abc"),
        make_procedure("stay", "a", 2),
        make_procedure("stay", "b", 3),
        make_procedure("stay", None, 3),
    ],
}


def make_clinic_source(spark: SparkSession, **overrides: list[dict]) -> FrameSource:
    """Build a source from the clinic data, replacing any tables passed in ``overrides``."""
    tables = CLINIC_TABLES | overrides
    return FrameSource(
        {
            entity: create_raw_df(spark, entity, tables[entity.name])
            for entity in ENTITIES
        }
    )


def read_gold_tables(warehouse: Warehouse) -> list[DataFrame]:
    return [
        *map(warehouse.dimension, DIMENSIONS),
        *(warehouse.fact_table(fact).read() for fact in FACTS),
        *(
            warehouse.quarantine_table(gold_table).read()
            for gold_table in (*DIMENSIONS, *FACTS)
        ),
        warehouse.daily_table().read(),
    ]


def read_all_tables(warehouse: Warehouse) -> list[DataFrame]:
    bronze_and_silver_dfs = (
        read(entity)
        for read in (warehouse.bronze, warehouse.silver)
        for entity in ENTITIES
    )
    return [*bronze_and_silver_dfs, *read_gold_tables(warehouse)]


def assert_same_gold(actual: Warehouse, expected: Warehouse) -> None:
    pairs = zip(read_gold_tables(actual), read_gold_tables(expected))
    map_concurrently(actual.spark, lambda pair: assert_same_rows(*pair), pairs)


def assert_same_warehouse(actual: Warehouse, expected: Warehouse) -> None:
    pairs = zip(read_all_tables(actual), read_all_tables(expected))
    map_concurrently(actual.spark, lambda pair: assert_same_rows(*pair), pairs)
