"""Test suffix sorting and substring deduplication against brute force."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gesso.llm import queries, sample_sort, suffix_array
from gesso.llm.arrays import lengths_to_offsets, pack, unpack
from gesso.llm.sample_sort import dense_ranks
from gesso.llm.substring_dedup import remove_repeated_substrings
from gesso.llm.suffix_array import rank_suffixes
from gesso.sources.scratch import Scratch
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    to_sorted_tuples,
)


def windows(data: bytes, length: int) -> list[bytes]:
    return [data[start : start + length] for start in range(len(data) - length + 1)]


def brute_force_substring_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, data in encoded_docs for window in windows(data, min_length)
    )
    results = []
    for doc_id, data in encoded_docs:
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows(data, min_length)):
            if counts[window] > 1:
                removed_mask[start : start + min_length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return to_sorted_tuples(results)


def run_substring_dedup(
    spark, rows: list[tuple], min_length: int, **size_options: int
) -> list[tuple]:
    result = remove_repeated_substrings(
        documents(spark, rows), min_length, **size_options
    ).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**20, 2**40, 2**62])] * 4), max_size=40
    )
)
def test_dense_ranks_follow_lexicographic_order(rows):
    columns = np.array(rows, np.uint64).reshape(-1, 4).T
    assert dense_ranks(columns).tolist() == [
        sorted(set(rows)).index(row) for row in rows
    ]


def test_merge_sorts_duplicate_suffixes_only_once(monkeypatch):
    sorted_row_counts = []
    original_packed_keys = sample_sort._packed_keys

    def count_and_pack(columns, later_bits):
        sorted_row_counts.append(len(columns[0]))
        return original_packed_keys(columns, later_bits)

    monkeypatch.setattr(sample_sort, "_packed_keys", count_and_pack)
    records = np.zeros(
        300,
        [("remainder", "u1"), ("head", "u1", 2), ("ranks", "u4", 2), ("tail", "u1", 2)],
    )
    records["remainder"] = np.arange(300) % 3
    assert suffix_array._rank_merged(records).tolist() == [0] * 300
    assert sum(sorted_row_counts) == 303


def test_suffix_ranks_across_blocks_match_naive_sort(spark):
    rng, depth = random.Random(1), 31
    fragments = [bytes(rng.choices(b"\0ab", k=length)) for length in (1, 2, 7, 20, 33)]
    blocks = [
        [b"".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(6)]
        for _ in range(5)
    ]
    rows = [
        (
            block_id,
            pack(np.frombuffer(b"".join(passages), np.uint8)),
            pack(lengths_to_offsets(list(map(len, passages)))),
        )
        for block_id, passages in enumerate(blocks)
    ]
    total_bytes = sum(len(passage) for passages in blocks for passage in passages)
    with Scratch(spark, "test") as scratch:
        blocks_df = scratch.store(
            spark.createDataFrame(rows, "block long, symbols binary, offsets binary")
        )
        ranked_blocks = sorted(
            rank_suffixes(
                blocks_df, np.uint8, total_bytes, depth, scratch, bucket_records=200
            ).collect()
        )

    prefixes = [
        window
        for passages in blocks
        for passage in passages
        for window in windows(passage, depth)
    ]
    counts = Counter(prefixes)
    encoded_ranks = {
        prefix: 2 * rank + (counts[prefix] > 1)
        for rank, prefix in enumerate(sorted(counts))
    }
    assert np.concatenate(
        [unpack(row.names, np.uint32) for row in ranked_blocks]
    ).tolist() == list(map(encoded_ranks.get, prefixes))


def test_removes_only_duplicate_substrings_of_at_least_200_bytes(spark):
    passage = "".join(random.Random(2).choices("abcdefgh", k=600))
    rows = [
        (1, f"<{passage[:200]}>{generate_text(1, 50)}"),
        (2, f"{generate_text(2, 50)}[{passage[:200]}]"),
        (3, f"<{passage[300:499]}>{generate_text(3, 50)}"),
        (4, f"{generate_text(4, 50)}[{passage[300:499]}]"),
        (5, "x" * 201),
        (6, "y" * 200),
        (7, "né " * 400),
        (8, f"{generate_text(8, 70)} | {generate_text(8, 70)}"),
        (9, generate_text(904, 30_000)[65_000:66_500]),
        *(
            (doc_id, f"{generate_text(doc_id, 20)} {generate_text(0, 80)} {doc_id}")
            for doc_id in range(10, 40)
        ),
        *make_edge_case_documents(),
    ]
    result = run_substring_dedup(spark, rows, 200, block_bytes=8000)
    assert result == brute_force_substring_dedup(rows, 200)
    spans = {doc_id: doc_spans for doc_id, _, doc_spans, _ in result}
    assert (spans[1], spans[3], spans[5], spans[6]) == ([(1, 201)], [], [(0, 201)], [])


@pytest.mark.parametrize("length", [1, 12])
def test_matches_are_exact_across_segments_on_a_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("abé", k=rng.randrange(150))) + chr(70 + n))
        for n in range(25)
    ]
    assert run_substring_dedup(
        spark, rows, length, segment_windows=16, block_bytes=900
    ) == brute_force_substring_dedup(rows, length)


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 200) == []


def test_query_matches_brute_force(spark, sample_folder):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_substring_dedup(
            read_parquet_rows(sample_folder, "documents", "doc_id", "text"), 200
        )
    ]
    assert to_sorted_tuples(
        queries.repeated_substrings(spark, sample_folder).collect()
    ) == to_sorted_tuples(expected)
