"""Test SimHash fingerprints, the covering code and near-duplicate groups against brute force."""

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import count, count_if, xxhash64

from gesso.llm import queries
from gesso.llm.covering import (
    COVERING_RADIUS,
    SLICES,
    anchor_masks_by_syndrome,
    replicate_to_anchors,
    find_spanning_edges,
    syndrome,
)
from gesso.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    documents,
    extract_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    to_sorted_tuples,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_fingerprints(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = cluster_fingerprints(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    )

    def get_min_doc_id(group: frozenset) -> int | None:
        return min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in group and doc_id is not None
            ),
            default=None,
        )

    return to_sorted_tuples(
        (doc_id, fingerprint, get_min_doc_id(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_every_value_has_primary_anchor_within_covering_radius():
    for value in random.Random(0).sample(range(1 << 22), 500):
        primary_mask, *other_masks = anchor_masks_by_syndrome(22, 2)[syndrome(value)]
        assert primary_mask.bit_count() <= COVERING_RADIUS
        assert {syndrome(value ^ mask) for mask in (primary_mask, *other_masks)} == {0}


def test_fingerprint_has_primary_anchor_per_slice_and_bounded_replication(spark):
    replicas_df = replicate_to_anchors(
        spark.range(1000).select(xxhash64("id").alias("fingerprint")), 4
    )
    primary_count, total_count = replicas_df.agg(
        count_if("is_home"), count("*")
    ).first()
    assert primary_count == 1000 * len(SLICES) and total_count < 47_000


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(2, 100_000), (4, 100_000), (4, 25), (6, 100_000)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(spark, distance, tile_rows):
    rng, fingerprints = random.Random(distance), {0, UINT64_MASK}
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(5):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5)) for _ in range(400)
    }
    signed_fingerprints = {value - (value >> 63 << 64) for value in fingerprints}

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    edges = (
        find_spanning_edges(fingerprints_df, distance, tile_rows).distinct().collect()
    )
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == cluster_fingerprints(signed_fingerprints, distance)


def test_groups_of_edge_case_and_edited_documents_match_brute_force(spark):
    base = generate_text(1, 3000)
    rows = [
        (1, base),
        (2, base.replace("ba", "BA")),
        (3, base.replace(" ", "\r\n")),
        (4, f"{base} more"),
        (5, "é a"),
    ]
    rows += [
        (6, "É a"),
        (7, "a\xa0b\x1cc"),
        (8, "ha " * 70_000),
        *make_edge_case_documents(),
    ]
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in groups
    ) == brute_force_near_duplicates(rows)
    assert {row.doc_id for row in groups if row.component_id == 1} == {1, 2, 3, 4}


def test_keeps_one_row_per_group(spark):
    rows = [
        (3, generate_text(1, 500)),
        (2, generate_text(1, 500)),
        (None, generate_text(1, 500)),
        *make_edge_case_documents(),
    ]
    duplicates = {rows[0], rows[2], (901, ""), (902, " \n\t\n"), (None, None)}
    assert extract_ids_and_texts(
        drop_near_duplicates(documents(spark, rows))
    ) == to_sorted_tuples(set(rows) - duplicates)


def test_empty_input_returns_no_rows(spark):
    assert extract_ids_and_texts(drop_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample_folder):
    expected = brute_force_near_duplicates(
        read_parquet_rows(sample_folder, "documents", "doc_id", "text")
    )
    result = queries.simhash_groups(spark, sample_folder).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
