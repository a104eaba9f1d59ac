"""Test histogram-sort sharding for balanced byte sizes, contiguous slots and independence from input partitioning."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from gesso.llm import queries
from gesso.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    extract_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    to_sorted_tuples,
)

ROWS = [
    (doc_id, generate_text(doc_id, random.Random(doc_id).randrange(30)))
    for doc_id in range(3000)
]


def size(text: str | None) -> int:
    return len((text or "").encode()) + 16


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int, int]], num_shards: int
) -> None:
    """Assert that shard sizes are balanced and slots are contiguous, given each row's (size, shard, slot)."""
    slots_by_shard = defaultdict(list)
    shard_sizes = [0] * num_shards
    for row_size, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += row_size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = sum(shard_sizes) / num_shards
    tolerance = max(
        0.002 * target_size, max(row_size for row_size, _, _ in assignments) / 2
    )
    assert all(
        abs(cumulative_size - target_size * count) <= tolerance
        for count, cumulative_size in enumerate(accumulate(shard_sizes), start=1)
    )


def test_shards_are_balanced_when_one_third_of_texts_are_duplicates(spark):
    rows = ROWS + [(doc_id, "one very common text") for doc_id in range(5000, 6500)]
    sharded_rows = assign_shards(documents(spark, rows), 12).collect()
    assert_balanced_and_contiguous(
        [(size(row.text), row.shard, row.slot) for row in sharded_rows], 12
    )
    assert (
        len(sharded_rows) == len(rows)
        and len({row.shard for row in sharded_rows if row.doc_id >= 5000}) > 1
    )


def test_small_duplicate_groups_are_not_split_across_shards(spark):
    rows = [(doc_id, generate_text(doc_id // 3, 5)) for doc_id in range(900)] + [
        (-1, generate_text(-1, 40))
    ]
    sharded_rows = assign_shards(documents(spark, rows), 40).collect()
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(
        {text for _, text in rows}
    )


def test_assignment_is_independent_of_row_order_and_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    input_dfs = documents(spark, ROWS), documents(other_session, ROWS[::-1]).coalesce(1)
    expected, actual = (
        to_sorted_tuples(
            assign_shards(docs_df, 7).select("doc_id", "shard", "slot").collect()
        )
        for docs_df in input_dfs
    )
    assert expected == actual


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_slots_to_all_edge_case_rows(spark, shards):
    docs_df = documents(spark, make_edge_case_documents()).selectExpr(
        "*", "'old' AS shard"
    )
    sharded_df = assign_shards(docs_df, shards)
    assert extract_ids_and_texts(sharded_df.drop("shard", "slot")) == to_sorted_tuples(
        make_edge_case_documents()
    )
    assert_balanced_and_contiguous(
        [(size(row.text), row.shard, row.slot) for row in sharded_df.collect()], shards
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_written_shards_contain_each_document_once(spark, tmp_path):
    write_shards(documents(spark, ROWS[:200]), str(tmp_path / "shards"), 3)
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert extract_ids_and_texts(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard", "slot")
    ) == to_sorted_tuples(ROWS[:200])


def test_query_returns_shard_and_metadata_for_each_document(spark, sample_folder):
    result = queries.document_shards(spark, sample_folder).collect()
    rows = read_parquet_rows(sample_folder, "documents", "doc_id", "text")
    expected = [
        (doc_id, size(text), zlib.crc32(text.encode()), "bytes")
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(row[:4] for row in result) == to_sorted_tuples(expected)
    assert_balanced_and_contiguous(
        [(row["size"], row.shard, row.slot) for row in result], queries.SHARDS
    )
