"""Test that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import collect_sorted_rows, run_sql
from tests.rows import make_encounter, make_procedure, write_tables
from wardhouse.definitions import get_definition_sql
from wardhouse.reports import estimates


@pytest.fixture(scope="module", params=["odd", "sample", "crowded"])
def folder(request, odd_tables, samples, tmp_path_factory) -> str:
    if request.param != "crowded":
        return odd_tables if request.param == "odd" else str(samples / "sf0.01")
    # Use a per-group cardinality too high for a sketch to represent exactly.
    patient_ids = range(60_000)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        encounters=[
            make_encounter("e", 1 + n % 3, claim=n * n, patient=str(n))
            for n in patient_ids
        ],
        procedures=[
            make_procedure(str(min(n, 59_000)), "c", 1 + n % 3, patient=str(n))
            for n in patient_ids
        ],
    )


def query_exact_values(folder: str, query: str) -> dict:
    rows = (list(row.values()) for row in run_sql(folder, query).to_pylist())
    return {tuple(key): value for *key, value in rows}


def assert_close_counts(estimated_df, expected: dict) -> None:
    actual = {tuple(key): count for *key, count in collect_sorted_rows(estimated_df)}
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= 0.05 * count + 2 for key, count in expected.items()
    )


def test_distinct_patients_per_period(spark, folder):
    query = get_definition_sql("exact_distinct_patients")
    assert_close_counts(
        estimates.approx_distinct_patients(spark, folder),
        query_exact_values(folder, query),
    )


def test_distinct_patients_in_trailing_month(spark, folder):
    query = get_definition_sql("exact_rolling_patients")
    assert_close_counts(
        estimates.approx_rolling_patients(spark, folder),
        query_exact_values(folder, query),
    )


def test_percentiles_are_observed_claims_within_rank_tolerance(spark, folder):
    query = get_definition_sql("sorted_claims")
    claims_by_group = query_exact_values(folder, query)
    rows = collect_sorted_rows(estimates.approx_claim_percentiles(spark, folder))
    assert {row[:3] for row in rows} == {
        (*key, len(claims)) for key, claims in claims_by_group.items()
    }
    for name, month, count, *percentiles in rows:
        claims, tolerance = claims_by_group[name, month], 0.002 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(claims, estimate) + 1
            max_rank = bisect_right(claims, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_heavy_keys_have_at_least_one_percent_of_rows(spark, folder):
    query = get_definition_sql("exact_heavy_keys")
    actual = collect_sorted_rows(estimates.approx_heavy_keys(spark, folder))
    assert {tuple(key): total for *key, total in actual} == query_exact_values(
        folder, query
    )
