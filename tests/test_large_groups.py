"""Tests comparing skew-aware operators with brute-force results on data with a hot key."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from math import ceil
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import jan_timestamp
from wardhouse.operators import ordered
from wardhouse.operators.asof import as_of_join
from wardhouse.operators.baskets import frequent_pairs
from wardhouse.operators.graph import connected_components, star_edges, trace_to_roots
from wardhouse.operators.numbering import number_rows
from wardhouse.scratch import scratch_table

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUPS = ["hot"] * 6 + ["a", "b", "y", "z", None]


@pytest.fixture(scope="module")
def readings(spark):
    rng = Random(3)
    rows = [(rng.choice(GROUPS), n, rng.choice([None, *range(40)])) for n in range(600)]
    return spark.createDataFrame(rows, "grp string, n long, value long")


def test_skewed_group_is_split_into_balanced_slices(readings):
    sliced_df = ordered.build_ordered_groups(readings, ["grp"], ["n"]).sliced
    assert (
        max(
            size for _, size in collect_sorted_rows(sliced_df.groupBy("_slice").count())
        )
        < 600 / 5
    )


def test_running_aggregates_match_window_functions(readings):
    groups = (
        ordered.build_ordered_groups(readings, ["grp"], ["n"])
        .with_preceding(
            total=ordered.running_sum("value"), low=ordered.running_min("value")
        )
        .with_previous("previous", "value")
        .with_run_number("run", F.isnull("value"))
    )
    window = Window.partitionBy("grp").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = {
        "total": F.zeroifnull(F.sum("value").over(preceding_window)),
        "low": F.min("value").over(preceding_window),
        "previous": F.lag("value").over(window),
        "run": F.count_if(F.isnull("value")).over(window),
    }
    assert_same_rows(groups.rows, readings.withColumns(expected))


def test_exact_quantiles_use_nearest_rank(readings):
    fractions = [Fraction(1, 4), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    quantiles = (ordered.exact_quantile("value", fraction) for fraction in fractions)
    quantiles_df = (
        ordered.distribution(readings, ["grp"], "value").groupBy("grp").agg(*quantiles)
    )
    rows = collect_sorted_rows(readings)
    results = collect_sorted_rows(quantiles_df)
    assert len(results) == len(set(GROUPS))
    for group, *actual in results:
        values = sorted(
            value for grp, _, value in rows if grp == group and value is not None
        )
        assert actual == [
            values[ceil(fraction * len(values)) - 1] for fraction in fractions
        ]


def test_rows_are_numbered_in_order_without_gaps(readings):
    numbered_df = number_rows(readings.repartition(5), "number", ["n"], after=2**40)
    assert collect_sorted_rows(numbered_df, "n", "number") == [
        (n, 2**40 + n + 1) for n in range(600)
    ]


@pytest.mark.parametrize(
    ("direction", "inclusive"), [("backward", True), ("forward", False)]
)
def test_as_of_join_finds_nearest_candidate(spark, direction, inclusive):
    rng = Random(5)
    timestamps = [
        None,
        *(jan_timestamp(1) + timedelta(minutes=minute) for minute in range(90)),
    ]
    rows = [
        (row_id, rng.choice(GROUPS), rng.choice(timestamps)) for row_id in range(300)
    ]

    def find_nearest(group, event_ts):
        sign = 1 if direction == "backward" else -1
        candidates = (
            row for row in rows if group and event_ts and row[1] == group and row[2]
        )
        gaps = (
            (sign * (event_ts - candidate_ts).total_seconds(), row_id)
            for row_id, _, candidate_ts in candidates
        )
        within_tolerance = (
            match for match in gaps if (0 if inclusive else 1) <= match[0] <= 180
        )
        return min(within_tolerance, default=(None, None))

    events_df = spark.createDataFrame(rows, "id int, grp string, moment timestamp_ntz")
    joined_df = as_of_join(
        events_df,
        events_df,
        key="grp",
        at="moment",
        candidate_at="moment",
        candidate_id="id",
        direction=direction,
        inclusive=inclusive,
        within_seconds=180,
    )
    expected = [
        (row_id, *find_nearest(group, event_ts)) for row_id, group, event_ts in rows
    ]
    assert collect_sorted_rows(joined_df, "id", "gap_seconds", "match_id") == expected


def test_connected_components_handles_long_path_and_large_group(spark):
    path = list(range(150))
    Random(7).shuffle(path)
    members = [
        (node, link) for link, pair in enumerate(pairwise(path)) for node in pair
    ]
    members += [(node, -1) for node in range(1000, 1400)] + [(5000, -2)]
    edges_df = star_edges(
        spark.createDataFrame(members, "id int, link int"), "id", "link"
    )
    assert edges_df.count() == 149 + 399
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 1000) for node in range(1001, 1400)
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_trace_to_roots_resolves_every_node_in_deep_forest(spark):
    rng = Random(9)
    parents = {node: node - 1 if node else None for node in range(70)}
    parents |= {node: rng.choice([None, *range(node)]) for node in range(70, 200)}

    def get_path_to_root(node):
        return [] if node is None else [node, *get_path_to_root(parents[node])]

    forest = [(node, parent, node) for node, parent in parents.items()]
    forest = spark.createDataFrame(forest, "id long, above_id long, weight long")
    traced_df = trace_to_roots(forest, "id", "above_id", "weight")
    expected = [
        (path[0], path[-1], len(path) - 1, sum(path))
        for path in map(get_path_to_root, parents)
    ]
    assert (
        collect_sorted_rows(traced_df, "id", "root", "depth", "path_weight") == expected
    )


@pytest.mark.parametrize("piece", [128, 2], ids=["whole", "in_pieces"])
def test_frequent_pairs_counts_huge_basket_without_generating_all_pairs(
    spark, monkeypatch, piece
):
    monkeypatch.setattr("wardhouse.operators.baskets.PIECE_ITEMS", piece)
    rng = Random(11)
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 4))) for _ in range(90)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    # Expanding this basket would generate five billion pairs.
    huge_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    rows = spark.createDataFrame(rows, "basket long, item long").unionByName(
        huge_basket_df
    )

    counts = Counter(
        pair for items in [*baskets, range(12)] for pair in combinations(items, 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 5)
    pairs_df = frequent_pairs(rows, "basket", "item", 5)
    assert collect_sorted_rows(pairs_df, "item_a", "item_b", "pair_count") == expected


def test_frequent_pairs_chunks_large_baskets_with_exact_counts(
    spark, monkeypatch, many_partitions
):
    max_array_sizes = []

    def spy_scratch_table(df):
        materialised_df = scratch_table(df)
        if "items" in materialised_df.columns:
            max_array_sizes.append(
                materialised_df.selectExpr("max(size(items))").first()[0]
            )
        return materialised_df

    monkeypatch.setattr("wardhouse.operators.baskets.PIECE_ITEMS", 16)
    monkeypatch.setattr("wardhouse.operators.baskets.scratch_table", spy_scratch_table)
    rng = Random(12)
    baskets = [sorted(rng.sample(range(260), 200)) for _ in range(10)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    rows = spark.createDataFrame(rows, "basket long, item long")
    pairs_df = frequent_pairs(rows, "basket", "item", 5)
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 5)
    assert collect_sorted_rows(pairs_df, "item_a", "item_b", "pair_count") == expected
    assert max(max_array_sizes) < 40
