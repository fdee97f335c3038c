"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.rows import make_encounter, jan, make_patient, make_procedure
from tests.small_clinic import make_clinic_source
from wardhouse.errors import WarehouseError
from wardhouse.hospital import DIM_PATIENT, ENCOUNTERS, FACT_ENCOUNTER, PATIENTS
from wardhouse.operators.constraints import primary_key_violations
from wardhouse.operators.joins import (
    fits_broadcast_limit,
    join_summary,
    bloom_filter_by_key,
)
from wardhouse.operators.versioning import look_up_version
from wardhouse.plans import dimensions as dimension_loads
from wardhouse.plans import facts as fact_loads
from wardhouse.plans.facts import due_events, find_possible_key_conflicts
from wardhouse.plans.layers import open_layers
from wardhouse.plans.runs import run_day
from wardhouse.plans.silver import raw_to_silver
from wardhouse.plans.warehouse import Warehouse
from wardhouse.scratch import shared_folder
from wardhouse.session import with_defaults
from wardhouse.sources.raw import read_raw
from wardhouse.sources.tables import KeyedTable


@pytest.fixture
def at_scale(spark):
    """Return a session that plans joins as it would for very large tables."""
    session = with_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    return session


@pytest.mark.parametrize(
    ("entity", "column"), [(ENCOUNTERS, "stop_ts"), (PATIENTS, "export_date")]
)
def test_daily_load_pushes_down_date_filter_without_shuffle(
    spark, odd_tables, entity, column
):
    silver_df = raw_to_silver(read_raw(spark, odd_tables, entity), entity, [jan(6)])
    assert f"GreaterThanOrEqual({column},2022-01-06" in get_physical_plan(
        silver_df, "formatted"
    )
    assert "Exchange" not in get_physical_plan(silver_df)


def test_reports_prune_unused_fact_columns(loaded_clinic):
    claims_df = (
        loaded_clinic.facts(FACT_ENCOUNTER).groupBy("payer_id").sum("claim_amount")
    )
    assert "description" not in get_physical_plan(claims_df, "formatted")


def test_report_on_raw_tables_does_not_shuffle_unused_columns(spark, odd_tables):
    facts_df = open_layers(spark, odd_tables).facts(FACT_ENCOUNTER)
    plan = get_physical_plan(
        facts_df.groupBy("payer_id").sum("claim_amount"), "formatted"
    )
    assert "max(claim_amount" in plan
    assert "max(description" not in plan


def test_version_lookup_uses_skew_join_for_hot_key(at_scale):
    events_df = at_scale.range(60_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS patient_id",
        "current_date() AS date",
        "uuid()",
    )
    versions_df = at_scale.range(1000).selectExpr(
        "id AS dim_patient_key",
        "string(id) AS patient_id",
        "DATE '2022-01-01' AS start_date",
        "date(NULL) AS end_date",
    )
    joined_df = look_up_version(events_df, "date", versions_df, DIM_PATIENT)
    per_patient_df = joined_df.groupBy("patient_id").agg(
        {"uuid()": "max", "dim_patient_key": "count"}
    )
    assert len(per_patient_df.collect()) == 1000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(per_patient_df)


def test_join_summary_uses_skew_join_for_hot_key(at_scale):
    df = at_scale.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha(string(id))"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_existing_keys_are_filtered_to_batch_keys_before_shuffle(
    at_scale, loaded_clinic
):
    warehouse = Warehouse(at_scale, loaded_clinic.location.path)
    batch_df = due_events(warehouse.silver(ENCOUNTERS, [jan(3)]))
    conflicts_df = find_possible_key_conflicts(
        warehouse.fact_table(FACT_ENCOUNTER), FACT_ENCOUNTER, batch_df, [jan(3)]
    )
    plan_above_scan, _ = get_physical_plan(conflicts_df).split("FileScan", 1)
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    assert collect_sorted_rows(conflicts_df) == [("redated", jan(1))]


def test_small_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("wardhouse.operators.joins.FILTER_WORDS", 1 << 10)
    filtered_df = bloom_filter_by_key(spark.range(100_000), spark.range(5000), ["id"])
    assert filtered_df.filter("id < 5000").count() == 5000
    assert filtered_df.count() < 5000 + 1000


def test_small_batch_lookup_reads_full_rows_only_from_matching_files(
    spark, tmp_path, many_partitions
):
    df = spark.range(8000).selectExpr("string(id) AS key", "id AS arrival")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["key"], cluster_by=["arrival"])
    table.apply(df)
    table.apply(spark.createDataFrame([("7999", -1), ("3", -1)], df.schema))
    matched_df = table.rows_for(
        spark.createDataFrame([("7998",), ("7999",), ("new",)], "key string")
    )
    assert collect_sorted_rows(matched_df) == [("7998", 7998), ("7999", -1)]
    assert sum("base=" in file for file in matched_df.inputFiles()) == 1
    assert sum("base=" in file for file in table.read().inputFiles()) == 8


def test_few_wide_rows_exceed_broadcast_limit(spark):
    assert fits_broadcast_limit(spark.range(100))
    assert not fits_broadcast_limit(
        spark.range(100).selectExpr("repeat(string(id), 500000) AS text")
    )


def test_with_defaults_preserves_user_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(config_key, "false")
    assert with_defaults(session).conf.get(config_key) == "false"


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        shared_folder(spark)


def test_nightly_run_does_not_broadcast_large_dimension(spark, clinic, monkeypatch):
    plans = []

    def capture_join_plans(module, function_name):
        original_join = getattr(module, function_name)

        def spy_join(*args):
            joined_df = original_join(*args)
            if (
                "patient_id" in joined_df.columns
                and "dim_payer_key" not in joined_df.columns
            ):
                plans.append(get_physical_plan(joined_df))
            return joined_df

        monkeypatch.setattr(module, function_name, spy_join)

    capture_join_plans(fact_loads, "look_up_version")
    capture_join_plans(dimension_loads, "versions_from_snapshot")
    monkeypatch.setattr("wardhouse.operators.joins.SMALL_TABLE_BYTES", 0)
    event_rows = {
        "encounters": [make_encounter("next", 4)],
        "procedures": [make_procedure("next", "a", 4)],
    }
    run_day(
        clinic,
        make_clinic_source(spark, patients=[make_patient("p1", 4)], **event_rows),
        jan(4),
    )
    assert [re.search(r"\w+Join", plan)[0] for plan in plans] == [
        "ShuffledHashJoin"
    ] * 3
    assert collect_sorted_rows(
        clinic.facts(FACT_ENCOUNTER, [jan(4)]), "patient_start_date"
    ) == [(jan(4),)]


def test_primary_key_check_filters_out_valid_keys_before_grouping(at_scale):
    df = at_scale.range(1001).selectExpr("nullif(string(id % 1000), '7') AS key")
    violations_df = primary_key_violations(df, ["key"])
    _, plan_below_shuffle = get_physical_plan(violations_df).split(
        "Exchange hashpartitioning(key", 1
    )
    assert "BroadcastHashJoin" in plan_below_shuffle
    assert set(collect_sorted_rows(violations_df)) == {(None, 1), ("0", 2)}
