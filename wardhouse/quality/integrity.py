"""Audit the constraints on stored gold tables, which Parquet does not enforce.

The loads maintain all of these constraints. Run the audit after a restore, repair or manual edit.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.hospital import (
    DAILY_KEY,
    DAILY_TABLE,
    DIMENSIONS,
    FACT_ENCOUNTER,
    FACT_PROCEDURE,
    FACTS,
)
from wardhouse.operators.constraints import primary_key_violations
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.screening import any_null
from wardhouse.operators.versioning import find_timeline_violations
from wardhouse.plans.daily import daily_totals
from wardhouse.plans.relinking import find_invalid_links
from wardhouse.plans.warehouse import Warehouse


def audit(warehouse: Warehouse) -> DataFrame:
    """Return one row per gold table and ``rule``, with ``violation_count`` and ``passed``."""
    count_dfs = (
        violations_df.selectExpr(
            f"'{table}' AS table_name",
            f"'{rule}' AS rule",
            "count(*) AS violation_count",
        )
        for table, rule, violations_df in find_violations(warehouse)
    )
    return union_by_name(count_dfs).withColumn("passed", F.col("violation_count") == 0)


def find_violations(warehouse: Warehouse) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield the table name, rule name and violating rows or keys for each gold table rule."""
    dimension_dfs = {
        dimension: warehouse.dimension(dimension) for dimension in DIMENSIONS
    }
    for dimension, df in dimension_dfs.items():
        yield dimension.table, "unique_key", primary_key_violations(
            df, [dimension.surrogate_key]
        )
        yield dimension.table, "required_values", df.filter(
            any_null(dimension.entity.required)
        )
        yield dimension.table, "one_version_at_a_time", find_timeline_violations(
            df, dimension
        )

    fact_dfs = {fact: warehouse.fact_table(fact).read() for fact in FACTS}
    for fact, df in fact_dfs.items():
        required_columns = [
            column for column in fact.entity.required if column in fact.schema.names
        ]
        yield fact.table, "unique_key", primary_key_violations(df, fact.key)
        yield fact.table, "required_values", df.filter(any_null(required_columns))
        for dimension in fact.dimensions:
            invalid_links_df = find_invalid_links(warehouse, fact, dimension)
            yield fact.table, f"valid_{dimension.name}_version", invalid_links_df

    actual_df = warehouse.daily_table().read()
    expected_df = daily_totals(fact_dfs[FACT_ENCOUNTER], fact_dfs[FACT_PROCEDURE])
    combined_df = union_by_name(
        [
            actual_df.withColumn("side", F.lit(1)),
            expected_df.withColumn("side", F.lit(-1)),
        ]
    )
    diff_df = combined_df.groupBy(*actual_df.columns).agg(
        F.sum("side").alias("surplus")
    )
    yield DAILY_TABLE, "unique_key", primary_key_violations(actual_df, DAILY_KEY)
    yield DAILY_TABLE, "agrees_with_facts", diff_df.filter("surplus != 0")
