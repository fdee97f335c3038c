"""Tests for type, required-value and key validation, including rejection reasons."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import jan
from wardhouse.hospital import DATE, TEXT, build_schema
from wardhouse.operators.constraints import enforce_primary_key, primary_key_violations
from wardhouse.operators.frames import conform_to_schema
from wardhouse.operators.screening import any_null, screen_rows


@pytest.fixture
def screening(spark):
    rows = [
        *[("copied", 1, "a", None)] * 3,
        ("shifted", 1, "a", None),
        ("shifted", 1, None, "a"),
        ("shifted", 2, "b", None),
        ("shifted", 3, "c", None),
        ("stored", 1, "a", None),
        *[(None, 1, "a", None)] * 2,
    ]
    batch_df = spark.createDataFrame(rows, "key string, day int, x string, y string")
    existing_keys_df = spark.createDataFrame([("stored",)], "key string")
    screened = screen_rows(batch_df, ["key"], {"missing_value": any_null(["key"])})
    return screened.on_earliest("day").not_among(existing_keys_df)


def test_each_key_is_accepted_once_on_earliest_conflict_free_day(screening):
    assert collect_sorted_rows(screening.accepted()) == [
        ("copied", 1, "a", None),
        ("shifted", 2, "b", None),
    ]


@pytest.mark.parametrize(
    "limit", [1_000_000, 10], ids=["broadcast", "too_large_to_broadcast"]
)
def test_split_returns_distinct_rejected_rows_with_reasons(
    screening, monkeypatch, limit
):
    monkeypatch.setattr("wardhouse.operators.joins.BROADCAST_LIMIT_BYTES", limit)
    with screening.split() as split:
        assert_same_rows(split.accepted, screening.accepted())
        assert collect_sorted_rows(split.rejected) == [
            (None, 1, "a", None, "missing_value", 2),
            ("shifted", 1, None, "a", "conflict", 1),
            ("shifted", 1, "a", None, "conflict", 1),
            ("shifted", 3, "c", None, "already_loaded", 1),
            ("stored", 1, "a", None, "already_loaded", 1),
        ]


def test_conform_to_schema_resolves_columns_by_name_and_keeps_leading_zeros(spark):
    df = spark.createDataFrame([("x", "2022-01-01", "02134")], ["extra", "BORN", "zip"])
    conformed_df = conform_to_schema(df, build_schema(zip=TEXT, born=DATE))
    assert conformed_df.columns == ["zip", "born"]
    assert collect_sorted_rows(conformed_df) == [("02134", jan(1))]


def test_conform_to_schema_fails_on_invalid_cast(spark):
    df = spark.createDataFrame([(None,), ("soon",)], "born string")
    with pytest.raises(SparkRuntimeException, match="born is not a valid date"):
        conform_to_schema(df, build_schema(born=DATE)).collect()


@pytest.mark.parametrize("keys", [[1, 1, 2], [None, 2]])
def test_duplicate_or_null_primary_key_is_detected_and_fails_job(spark, keys):
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    assert collect_sorted_rows(primary_key_violations(df, ["key"]), "key") == [
        (keys[0],)
    ]
    with pytest.raises(SparkRuntimeException, match="bad key"):
        enforce_primary_key(df, ["key"], "bad key").collect()
