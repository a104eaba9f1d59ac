"""Tests for the generic operators, checked against brute-force reference implementations."""

import random
from collections import Counter
from functools import cache
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from gesso.operators import set_similarity
from gesso.operators.cosine import nearest_neighbours
from gesso.operators.edit_distance import build_match_edges, find_min_match_id
from gesso.operators.integrity import find_primary_key_violations, find_orphans
from gesso.operators.itemsets import filter_items, with_pairs
from gesso.operators.joins import salted_join, update_matched
from gesso.operators.numbering import number_rows
from gesso.operators.ranking import keep_first, paginate, with_global_rank
from gesso.operators.running import with_preceding_aggregates
from gesso.operators.set_similarity import match_similar_sets
from gesso.operators.sizing import SMALL_TABLE_SETTING
from gesso.sources.scratch import materialize
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("small_bytes", [0, 10_000, 10_000_000])
def test_row_numbers_are_consecutive_for_skewed_positions(
    spark, small_bytes, partitions
):
    spark = spark.newSession()
    spark.conf.set(SMALL_TABLE_SETTING, small_bytes)
    rng = random.Random(1)
    positions = {
        -(2**63),
        2**63 - 1,
        *range(16_000, 17_000),
        *(rng.getrandbits(63) - 2**62 for _ in range(300)),
    }
    keys = [
        (source, position, tie)
        for position in positions
        for source, tie in [(0, 0), (1, 0), (1, 1)]
    ]
    df = spark.createDataFrame(
        keys, "source int, position bigint, tie int"
    ).repartition(partitions)
    numbered_df = number_rows(
        materialize(df), "id", df.columns, position="position", after=40
    )
    assert collect_sorted_rows(numbered_df) == [
        (*key, number) for number, key in enumerate(sorted(keys), start=41)
    ]


def test_keep_first_treats_null_as_a_group(spark):
    df = spark.createDataFrame(
        [(None, 2), (None, 1), ("a", 4), ("a", 3)], "name string, id int"
    )
    assert collect_sorted_rows(keep_first(df, ["name"], ["id"])) == [
        (None, 1),
        ("a", 3),
    ]


@pytest.mark.parametrize(
    ("ascending", "places"), [(False, [1, 1, 3, 4]), (True, [3, 3, 2, 1])]
)
def test_global_rank_assigns_same_rank_to_ties(spark, ascending, places):
    df = spark.createDataFrame(list(enumerate([9, 9, 5, 1])), "id int, amount bigint")
    assert [
        rank
        for *_, rank in collect_sorted_rows(
            with_global_rank(df, "amount", ascending=ascending)
        )
    ] == places


def test_pagination_has_no_overlaps_or_gaps(spark):
    df = spark.range(10).repartition(3)
    actual = [
        tuple(row)
        for offset in (0, 4, 8, 12)
        for row in paginate(df, [desc("id")], 4, skip=offset).collect()
    ]
    assert actual == [(n + 1, 9 - n) for n in range(10)]


def test_update_matched_overwrites_with_null_and_preserves_unmatched_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, value string"
    )
    updates_df = spark.createDataFrame(
        [(1, None), (3, "x"), (None, "y")], target_df.schema
    )
    assert collect_sorted_rows(update_matched(target_df, updates_df, "key")) == [
        (None, "c"),
        (1, None),
        (2, "b"),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_preserves_rows_and_distributes_hot_keys(as_if_large, how):
    df = as_if_large.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = as_if_large.range(20_000).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = salted_join(df, lookup_df, ["key"], how, row_id="id").withColumn(
        "task", spark_partition_id()
    )
    actual = joined_df.collect()
    assert_same_rows(
        (row[:3] for row in actual), df.join(lookup_df, "key", how).collect()
    )
    for hot_key in [7] if how == "inner" else [7, None]:
        rows_per_partition = Counter(row.task for row in actual if row.key == hot_key)
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_key_checks_return_violations(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 2), (None, 3), (4, None)], "a int, b int"
    )
    assert collect_sorted_rows(find_primary_key_violations(df, ["a", "b"])) == [
        (None, 3, 1),
        (1, 1, 2),
        (4, None, 1),
    ]
    assert collect_sorted_rows(
        find_orphans(df, df.filter("b = 1 OR a IS NULL"), "a")
    ) == [(4, None)]


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_generates_pairs_from_filtered_items(request, session):
    spark = request.getfixturevalue(session)
    itemsets = [
        (1, ["a", "b", "c", "it's"]),
        (2, ["b"]),
        (3, []),
        (4, None),
        (5, ["a", "c"]),
        (6, ["a", "c"]),
    ]
    allowed_df = spark.createDataFrame([("a",), ("c",), ("it's",)], "item string")
    filtered_df = filter_items(
        spark.createDataFrame(itemsets, "id int, items array<string>"),
        "items",
        allowed_df,
    )
    expected = [
        (n, *pair)
        for n, items in itemsets
        for pair in combinations(items or [], 2)
        if "b" not in pair
    ]
    assert (
        collect_sorted_rows(with_pairs(filtered_df, "items", "first", "second"))
        == expected
    )


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    if one[0] == other[0]:
        return edit_distance(one[1:], other[1:])
    return 1 + min(
        edit_distance(one[1:], other),
        edit_distance(one, other[1:]),
        edit_distance(one[1:], other[1:]),
    )


TEXTS = [
    "".join(letters)
    for length in range(7)
    for letters in product("aж🎨", repeat=length)
]


def test_finds_min_match_id_within_edit_distance_one(spark):
    candidates = list(enumerate(random.Random(10).sample(TEXTS, 80)))
    queries_df = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    result_df = find_min_match_id(
        queries_df, spark.createDataFrame(candidates, "id int, text string")
    )
    expected = {
        text: n
        for text in TEXTS
        for n, other in reversed(candidates)
        if edit_distance(text, other) <= 1
    }
    assert dict(result_df.collect()) == expected


def test_match_edges_connect_matches_directly_or_via_common_neighbour(spark):
    rng = random.Random(11)
    rows = [
        (n, *row)
        for n, row in enumerate(rng.sample(list(product(TEXTS, [None, 1, 2, 3])), 300))
    ]
    matches = {
        (row_id, other_id)
        for (row_id, text, variant), (other_id, other_text, other_variant) in product(
            rows, rows
        )
        if (variant == other_variant or None in (variant, other_variant))
        and edit_distance(text, other_text) <= 1
    }
    edges = set(
        collect_sorted_rows(
            build_match_edges(
                spark.createDataFrame(rows, "id int, text string, variant int")
            )
        )
    )
    neighbourhood = {n: {n} | {dst for src, dst in edges if src == n} for n, *_ in rows}
    assert edges <= matches and all(
        neighbourhood[row_id] & neighbourhood[other_id] for row_id, other_id in matches
    )


@pytest.mark.parametrize(
    ("vocabulary", "sizes", "each"),
    [(400, [*range(3, 16), 40, 100, 300], 20), (16, range(3, 9), 110)],
)
def test_similar_sets_match_brute_force_jaccard(spark, vocabulary, sizes, each):
    rng = random.Random(2)
    words = [f"word {n}" for n in range(vocabulary)]
    base_sets = [rng.sample(words, size) for size in sizes for _ in range(each)]

    def perturb(members):
        return sorted(
            {*members[rng.randrange(4) :], *rng.sample(words, rng.randrange(3))}
            or members
        )

    candidates = [
        (n, n % 3, sorted(members)) for n, members in enumerate(base_sets * 2)
    ]
    rows = [
        (n, n % 3 if n % 10 else 9, perturb(members))
        for n, members in enumerate(base_sets * 3)
    ]
    expected = {
        (row_id, candidate_id): similarity
        for (row_id, block, members), (candidate_id, other_block, others) in product(
            rows, candidates
        )
        if block == other_block
        and (similarity := len({*members} & {*others}) / len({*members, *others}))
        >= 0.75
    }
    schema = "id bigint, block int, members array<string>"
    actual = match_similar_sets(
        spark.createDataFrame(rows, schema), spark.createDataFrame(candidates, schema)
    ).collect()

    assert all(
        expected[match.id, match.match_id] == match.similarity for match in actual
    )
    assert len({match.id for match in actual}) == len(actual)
    assert {match.id for match in actual} == {row_id for row_id, _ in expected}


def test_near_misses_in_same_block_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, pair_counts = random.Random(3), []
    original_best_matches = set_similarity._best_matches

    def count_and_verify(pairs_df, **kwargs):
        pair_counts[-1] += pairs_df.count()
        return original_best_matches(pairs_df, **kwargs)

    def make_near_misses(row_count, common_item):
        rows = [
            (n, 0, [*range(8), common_item, *rng.sample(range(100, 130), 3)])
            for n in range(row_count)
        ]
        return materialize(
            spark.createDataFrame(rows, "id bigint, block int, members array<int>")
        )

    monkeypatch.setattr(set_similarity, "_best_matches", count_and_verify)
    for row_count in (500, 2000):
        pair_counts.append(0)
        match_similar_sets(
            make_near_misses(row_count, 98), make_near_misses(row_count, 99)
        )
        assert pair_counts[-1] < 40 * row_count


def test_preceding_aggregates_carry_across_block_boundaries(spark):
    rng, expected = random.Random(4), []
    for group in "ab":
        latest, total = None, 0
        for position in sorted({-(2**63), *rng.sample(range(-(2**23), 2**23), 60)}):
            value = rng.choice([None, None, None, position % 100])
            expected.append((group, position, value, 2, latest, total))
            latest = latest if value is None else value
            total = total + 2
    df = spark.createDataFrame(
        [row[:4] for row in expected], "key string, at bigint, value int, amount int"
    )
    assert (
        collect_sorted_rows(
            with_preceding_aggregates(
                df, "key", "at", latest=["value"], summed=["amount"]
            )
        )
        == expected
    )


def test_nearest_neighbours_across_blocks(spark):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 4, (40, 12)) * (rng.random((40, 12)) < 0.25)
    matrix = matrix[matrix.any(axis=1)]
    matrix[1:8] = matrix[0] * np.arange(1, 8)[:, None]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = []
    for row_id, cosines in enumerate(unit_vectors @ unit_vectors.T):
        ranked = sorted(
            (-round(cosine, 9), n, cosine)
            for n, cosine in enumerate(cosines)
            if n != row_id and cosine
        )
        expected += [
            (row_id, other, float(cosine), rank)
            for rank, (_, other, cosine) in enumerate(ranked[:3], 1)
        ]
    entries = [
        (int(row), int(column), int(matrix[row, column]))
        for row, column in np.argwhere(matrix)
    ]
    weights_df = spark.createDataFrame(
        entries, "id bigint, feature bigint, weight bigint"
    )
    assert_same_rows(
        nearest_neighbours(weights_df, 3, max_block_size=5).collect(), expected
    )
