"""Tests for generic operators against brute-force references, including large-data code paths."""

import math
import random
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.operators import kmeans
from landfall.operators.components import find_connected_components
from landfall.operators.correlation import correlate_series
from landfall.operators.edit_distance import join_by_edit_distance
from landfall.operators.lookup import join_lookup
from landfall.operators.quantiles import exact_quantiles
from landfall.operators.ranking import ranking_order, top_k, top_k_per_group
from landfall.operators.running import with_running_aggregates
from landfall.operators.statistics import summarize
from tests.helpers import make_df, physical_plan, rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_SCHEMA = "key string, id int, value int"


def make_skewed_rows(count: int = 3000) -> list[tuple]:
    """Generate rows with one hot key and many duplicate values."""
    rng = random.Random(1)
    keys = rng.choices(["hot", "warm", "", None], [80, 14, 3, 3], k=count)
    values = [rng.choice([7, rng.randint(-(2**31), 2**31 - 1)]) for _ in keys]
    return list(zip(keys, range(count), values))


def group_rows_by_key(data: list[tuple]) -> dict[str | None, list[tuple]]:
    return {
        key: [row for row in data if row[0] == key] for key in {row[0] for row in data}
    }


@pytest.mark.parametrize("block_bits", [None, 5])
def test_running_aggregates_match_sequential_scan_per_group(spark, block_bits):
    data = make_skewed_rows()
    block = block_bits and F.shiftright("id", block_bits)
    aggregates = {"sum": (F.sum, F.col("value")), "max": (F.max, F.col("value"))}
    result_df = with_running_aggregates(
        make_df(spark, data, SKEWED_SCHEMA), ["key"], [F.col("id")], aggregates, block
    )
    expected = []
    for group in group_rows_by_key(data).values():
        _, ids, values = zip(*group)
        expected += zip(
            ids, accumulate(values), accumulate(values, max), [sum(values)] * len(ids)
        )
    assert rows(result_df.select("id", "sum", "max", "sum_overall")) == sorted(expected)


@pytest.mark.parametrize("data_type", ["int", "double"])
def test_exact_quantiles_match_nearest_rank_values(spark, data_type):
    data = make_skewed_rows()
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    df = make_df(spark, [*data, ("hot", -1, None)], SKEWED_SCHEMA)
    df = df.withColumn("value", F.col("value").cast(data_type))
    actual = {
        key: quantiles
        for key, *quantiles in rows(exact_quantiles(df, ["key"], "value", percentiles))
    }
    for key, group in group_rows_by_key(data).items():
        values = sorted(value for *_, value in group)
        ranks = [
            math.ceil(len(values) * percentile / 100)
            for percentile in percentiles.values()
        ]
        assert actual[key] == [values[rank - 1] for rank in ranks]


def test_rankings_break_ties_by_code_point_and_put_nulls_last(spark):
    data = [("a", None), (None, 5), ("é", 5), ("z", 5), ("b", -1)]
    df = make_df(spark, data, "name string, total int")
    ranked = rows(top_k(df, ranking_order("total", "name"), 9))
    assert ranked == [
        (1, "z", 5),
        (2, "é", 5),
        (3, None, 5),
        (4, "b", -1),
        (5, "a", None),
    ]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_matches_full_sort(spark, k):
    data = make_skewed_rows()
    order = ranking_order("value", "id")
    result_df = top_k_per_group(make_df(spark, data, SKEWED_SCHEMA), ["key"], order, k)
    expected = [
        (row[1], rank)
        for group in group_rows_by_key(data).values()
        for rank, row in enumerate(
            sorted(group, key=lambda row: (-row[2], row[1]))[:k], start=1
        )
    ]
    assert rows(result_df.select("id", "place")) == sorted(expected)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_matches_plain_join_with_and_without_broadcast(spark, how, limit, join):
    df = make_df(spark, make_skewed_rows(), SKEWED_SCHEMA)
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("", 3), (None, 4)], "key string, label int"
    )
    result_df = join_lookup(
        df, lookup_df, ["key"], spread_by="id", how=how, max_broadcast_bytes=limit
    )
    assert join in physical_plan(result_df)
    assert rows(result_df) == rows(df.join(lookup_df, "key", how))


def test_non_broadcast_lookup_distributes_hot_key_across_partitions(spark):
    df = make_df(spark, make_skewed_rows(), SKEWED_SCHEMA)
    lookup_df = make_df(spark, [("hot", 1)], "key string, label int")
    result_df = join_lookup(
        df, lookup_df, ["key"], spread_by="id", max_broadcast_bytes=0
    )
    key_partitions = result_df.select("key", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain = random.Random(2).sample(range(100), 100)
    hub_edges = [(500, spoke) for spoke in range(400, 600)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        (701, 702),
        (702, 700),
        (700, 701),
        (900, 900),
    ]
    result_df = find_connected_components(
        make_df(spark, edges, "a int, b int"), "a", "b"
    )
    components = [range(100), range(400, 600), range(700, 703)]
    assert rows(result_df) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def levenshtein(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_matching_pairs(spark, max_edits):
    rng = random.Random(3)
    words = {"".join(rng.choices("añ😀", k=rng.randint(0, 8))) for _ in range(150)}
    df = make_df(spark, [(word,) for word in words], "probe string")
    result_df = join_by_edit_distance(
        df, "probe", df.toDF("target"), "target", max_edits
    )
    distances = [(a, b, levenshtein(a, b)) for a, b in product(words, repeat=2)]
    assert set(rows(result_df)) == {pair for pair in distances if pair[2] <= max_edits}


def test_correlations_match_numpy_for_large_values_with_gaps(spark):
    rng = random.Random(4)
    series = {
        name: {step: 10**12 + rng.randrange(50) for step in rng.sample(range(20), 13)}
        for name in "abcdefghijñ"
    }
    series["flat"] = dict.fromkeys(range(20), 3)
    points = [
        (name, *point) for name, values in series.items() for point in values.items()
    ]
    df = make_df(spark, points, "name string, step int, value bigint")
    actual = rows(correlate_series(df, "name", "step", "value", 9))

    expected = []
    for a, b in combinations(sorted(series), 2):
        x, y = zip(
            *[
                (value, series[b][step])
                for step, value in series[a].items()
                if step in series[b]
            ]
        )
        if len(x) >= 9:
            correlation = None if "flat" in (a, b) else np.corrcoef(x, y)[0, 1]
            expected.append((a, b, len(x), pytest.approx(correlation, abs=1e-6)))
    assert actual == expected


def test_kmeans_reinitializes_empty_cluster_centroid(spark):
    data = [([0.0], 1), ([2.0], 3), ([100.0], 1), ([50.0], 1)]
    points_df = make_df(spark, data, "point array<double>, weight bigint")
    centroids = kmeans.fit_until_converged(
        points_df, [(1.0,), (-500.0,), (60.0,)], tolerance=1e-9
    )
    assert sorted(centroids) == [(1.5,), (50.0,), (100.0,)]


def test_fixed_iteration_kmeans_leaves_empty_cluster_centroid_unchanged(spark):
    points_df = make_df(
        spark, [([0.0], 1), ([2.0], 1)], "point array<double>, weight bigint"
    )
    assert kmeans.fit_fixed_iterations(points_df, [(5.0,), (5.0,)], iterations=3) == [
        (1.0,),
        (5.0,),
    ]


def test_summarize_handles_numeric_and_string_columns_with_special_character_names(
    spark,
):
    data = [("9", 1), ("10", 2), (None, 3), (None, 4)]
    summary_df = summarize(make_df(spark, data, "`a.b` string, `x y` int"))
    assert rows(summary_df) == [
        ("a.b", 2, *[None] * 7, "10", "9"),
        ("x y", 4, 2.5, pytest.approx(1.2909944), 1, 1, 2, 3, 4, None, None),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_connected_components_merge_high_id_and_low_id_hubs(spark, max_broadcast_bytes):
    high_hub_edges = [(1000, n) for n in range(10, 300)]
    low_hub_edges = [(n, 5) for n in range(299, 600)]
    edges_df = make_df(
        spark,
        [*high_hub_edges, *low_hub_edges, (5, 1), (2001, 2000), (7, 7), (8, None)],
        "a long, b long",
    )
    roots_df = find_connected_components(edges_df, "a", "b", max_broadcast_bytes)
    assert rows(roots_df) == [
        *[(n, 1) for n in (5, *range(10, 600), 1000)],
        (2001, 2000),
    ]
