"""Tests for graph algorithms on edge-case topologies: long chains, hubs, cycles and dangling nodes."""

import random
from itertools import pairwise

import numpy as np
from pyspark.sql.functions import count

from gesso.operators.graphs import nearest_roots, page_rank, with_components
from gesso.sources.scratch import materialize
from tests.support import assert_same_rows, collect_sorted_rows


def create_edge_table(spark, edges):
    return materialize(spark.createDataFrame(edges, "from_id bigint, to_id bigint"))


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = random.Random(4).sample(range(500), 500)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 999)),
        (1000, 1000),
        (998, 999),
    ]
    result_df = with_components(
        spark.range(1002),
        "id",
        create_edge_table(spark, edges),
        count("*").alias("members"),
    )
    expected = [(node, node // 500 * 500, 500) for node in range(1000)] + [
        (1000, 1000, 1),
        (1001, 1001, 1),
    ]
    assert collect_sorted_rows(result_df, "id", "component", "members") == expected


def test_nearest_roots_prefers_fewest_hops_then_lowest_id(spark):
    chain = [*pairwise([5, *range(100, 117)]), (116, 100)]
    tied_paths = [(9, 50), (7, 50)]
    longer_path = [(1, 60), (60, 50)]
    cycle_without_root = [(70, 71), (71, 70), (71, 72)]
    result_df = nearest_roots(
        create_edge_table(spark, chain + tied_paths + longer_path + cycle_without_root)
    )
    expected = [(root, root, 0) for root in (1, 5, 7, 9)] + [(50, 7, 1), (60, 1, 1)]
    assert collect_sorted_rows(result_df, "id", "root", "hops") == expected + [
        (100 + n, 5, n + 1) for n in range(17)
    ]


def test_page_rank_matches_power_iteration(as_if_large):
    rng = random.Random(5)
    edges = sorted(
        {(0, n) for n in range(1, 25)}
        | {(rng.randrange(15), rng.randrange(25)) for _ in range(30)}
    )
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[~adjacency.any(axis=1)] = 1
    scores = np.full(30, 1 / 30)
    for _ in range(7):
        scores = 0.15 / 30 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    result_df = page_rank(
        as_if_large.range(30), create_edge_table(as_if_large, edges), iterations=7
    )
    assert_same_rows(result_df.collect(), enumerate(scores.tolist()))
