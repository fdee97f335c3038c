"""Tests for the SCD Type 2 operators, using a shop dimension independent of the hospital schema."""

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import jan
from wardhouse.operators import versioning
from wardhouse.scratch import checkpoint

SHOP_SPEC = versioning.VersioningSpec(
    surrogate_key="key", natural_key="shop", attributes=("street",)
)
SNAPSHOT_SCHEMA = "shop string, day date, street string"
VERSION_SCHEMA = "key long, shop string, street string, start_date date, end_date date, is_active boolean"


def merge_snapshots(
    dimension_df,
    snapshots_df,
    find_versions=versioning.versions_from_history,
    spec=SHOP_SPEC,
):
    new_versions_df = versioning.with_keys(
        find_versions(snapshots_df, "day", spec, dimension_df),
        spec,
        dimension_df.count(),
    )
    return checkpoint(versioning.add_versions(dimension_df, new_versions_df, spec))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], VERSION_SCHEMA)


@pytest.fixture(scope="module")
def shops(spark, nothing):
    streets = {1: "A", 3: "A", 5: "B", 9: "A"}
    rows = [("mover", jan(day), street) for day, street in streets.items()]
    return merge_snapshots(
        nothing, spark.createDataFrame([*rows, ("gone", jan(1), "C")], SNAPSHOT_SCHEMA)
    )


def test_reverted_values_create_new_version_and_missing_keys_stay_active(shops):
    assert collect_sorted_rows(shops) == [
        (1, "gone", "C", jan(1), None, True),
        (2, "mover", "A", jan(1), jan(5), False),
        (3, "mover", "B", jan(5), jan(9), False),
        (4, "mover", "A", jan(9), None, True),
    ]


def test_point_in_time_lookup_returns_effective_version(spark, shops):
    sales = [("mover", jan(day)) for day in (4, 5, 31)] + [
        ("other", jan(5)),
        (None, jan(5)),
    ]
    sales = spark.createDataFrame(sales, "shop string, day date")
    result_df = versioning.look_up_version(sales, "day", shops, SHOP_SPEC, "street")
    assert collect_sorted_rows(result_df) == [
        (None, jan(5), None, None),
        ("mover", jan(4), 2, "A"),
        ("mover", jan(5), 3, "B"),
        ("mover", jan(31), 4, "A"),
        ("other", jan(5), None, None),
    ]


def test_rewind_reopens_closed_versions_and_is_idempotent(shops):
    rewound_df = versioning.rewind_versions(shops, jan(5))
    assert collect_sorted_rows(rewound_df, "key", "end_date", "is_active") == [
        (1, None, True),
        (2, None, True),
    ]
    assert_same_rows(versioning.rewind_versions(rewound_df, jan(5)), rewound_df)


def test_foreign_keys_without_effective_version_are_dangling(spark, shops):
    references = [(2, jan(4)), (2, jan(5)), (3, jan(4)), (9, jan(4)), (None, jan(4))]
    references.append((1, date(1999, 1, 1)))
    facts_df = spark.createDataFrame(references, "key long, day date")
    dangling_df = versioning.find_dangling_keys(facts_df, "day", shops, SHOP_SPEC)
    assert set(collect_sorted_rows(dangling_df)) == set(references) - {(2, jan(4))}


@pytest.mark.parametrize(("exact", "versions"), [(False, 1), (True, 2)])
def test_only_exact_comparison_distinguishes_null_from_empty_string(
    spark, nothing, exact, versions
):
    snapshots_df = spark.createDataFrame(
        [("s", jan(1), None), ("s", jan(2), "")], SNAPSHOT_SCHEMA
    )
    assert (
        merge_snapshots(
            nothing, snapshots_df, spec=replace(SHOP_SPEC, exact_changes=exact)
        ).count()
        == versions
    )


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("abcdefgh"), st.integers(1, 3)),
        st.sampled_from(["A", "B", "", None]),
        min_size=12,
    )
)
def test_incremental_merge_matches_full_history_merge(spark, nothing, streets):
    rows = [(shop, jan(day), street) for (shop, day), street in streets.items()]
    snapshots_df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    incremental_df = nothing
    for day in map(jan, (1, 2, 3)):
        daily_snapshot_df = snapshots_df.filter(snapshots_df.day == day)
        incremental_df = merge_snapshots(
            incremental_df, daily_snapshot_df, versioning.versions_from_snapshot
        )
    assert_same_rows(incremental_df, merge_snapshots(nothing, snapshots_df))
    assert versioning.find_timeline_violations(incremental_df, SHOP_SPEC).isEmpty()
