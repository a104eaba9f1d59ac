"""Test deduplication of multi-line chunks against a brute-force search."""

import random
import string
from itertools import pairwise

import pytest
from pyspark.sql.functions import split

from gesso.llm import line_dedup, queries
from gesso.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpus import (
    documents,
    extract_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    to_sorted_tuples,
)


def generate_lines(start_seed: int, count: int) -> str:
    return "\n".join(
        generate_text(seed, 6) for seed in range(start_seed, start_seed + count)
    )


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    """Remove every run of 2 to 8 non-blank lines that has an earlier, non-overlapping occurrence."""
    first_end_by_chunk, cleaned = {}, {}
    for rank, (doc_id, text) in enumerate(
        sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0))
    ):
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [
            index for index, line in enumerate(lines) if line.strip(string.whitespace)
        ]
        for position, start in enumerate(non_blank_indices):
            for end in non_blank_indices[position + 1 : position + 8]:
                if first_end_by_chunk.setdefault(
                    tuple(lines[start : end + 1]), (rank, end)
                ) < (rank, start):
                    removed.update(range(start, end + 1))
        cleaned[doc_id, text] = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
    return to_sorted_tuples((row[0], cleaned[row]) for row in rows)


def test_windows_cover_text_and_hashes_are_shift_invariant(spark):
    text = generate_lines(0, 300)
    shifted = f"{generate_lines(1000, 1)}\n{text}"
    with_blank_lines = "\none\n \n\ntwo\n"
    docs_df = documents(
        spark, list(enumerate([text, shifted, with_blank_lines, "", "one", "\n\n"]))
    )
    windows = dict(
        docs_df.select(
            "text", line_dedup.build_line_windows(split("text", "\n"))
        ).collect()
    )
    assert [window[:2] for window in windows[text]] == list(pairwise(range(300)))
    assert [window.hash for window in windows[text]] == [
        window.hash for window in windows[shifted][1:]
    ]
    assert [window[:2] for window in windows[with_blank_lines]] == [(1, 4)]
    assert windows[""] == windows["one"] == windows["\n\n"] == []


@pytest.mark.parametrize("gap", ["\n", "\n\n \n"])
def test_removes_short_duplicate_chunks_regardless_of_context(spark, gap):
    rows, expected = [], []
    for count in range(2, 9):
        for copy_index in range(6):
            doc_id = 10 * count + copy_index
            unique_lines = generate_lines(1000 + 10 * doc_id, 4).split("\n")
            text = "\n".join(
                [
                    *unique_lines[: copy_index % 5],
                    generate_lines(10 * count, count).replace("\n", gap),
                    *unique_lines[copy_index % 5 :],
                ]
            )
            rows.append((doc_id, text))
            expected.append(
                (doc_id, "\n".join(unique_lines), 1)
                if copy_index
                else (doc_id, text, 0)
            )
    result_df = remove_repeated_chunks(documents(spark, rows), count_as="removed")
    assert to_sorted_tuples(
        result_df.select("doc_id", "text", "removed").collect()
    ) == to_sorted_tuples(expected)


def test_overlapping_repeats_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = ["", " ", *generate_lines(0, 25).split("\n")]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(20))))
        for doc_id in range(100)
    ]
    assert extract_ids_and_texts(
        remove_repeated_chunks(documents(spark, rows))
    ) == brute_force_line_dedup(rows)


def test_removes_later_duplicate_chunks_and_keeps_single_lines(spark):
    shared_chunk = generate_lines(100, 30)
    banner = "Accept all cookies"
    rows = [
        (1, f"{generate_lines(0, 3)}\n{shared_chunk}"),
        (2, f"{generate_lines(10, 5)}\n{shared_chunk}\n{generate_lines(20, 4)}"),
        (3, f"{generate_lines(0, 3)}\n{shared_chunk}"),
        (4, f"{generate_lines(200, 20)}\n{generate_lines(200, 20)}"),
        (5, f"{banner}\n{generate_lines(30, 1)}"),
        (6, f"{banner}\n{generate_lines(31, 1)}"),
        (7, f"{banner}\n\n"),
        (8, f"{banner}\n\n"),
        (9, shared_chunk.upper()),
        (10, generate_lines(300, 9)),
        (10, generate_lines(300, 9)),
        (11, generate_lines(400, 9)),
        (None, generate_lines(400, 9)),
        (12, "\n".join([generate_lines(500, 50)] * 400)),
        *make_edge_case_documents(),
    ]
    result = extract_ids_and_texts(remove_repeated_chunks(documents(spark, rows)))
    assert result == brute_force_line_dedup(rows)
    before, after = dict(rows), dict(result)
    assert all(
        after[doc_id] == before[doc_id]
        for doc_id in (1, 5, 6, 7, 8, 9, 10, 900, 901, 904)
    )
    assert after[3] == after[11] == ""
    assert (
        after[2].startswith(generate_lines(10, 5))
        and after[2].endswith(generate_lines(20, 4))
        and after[2].count("\n") < 20
    )
    assert after[4].count("\n") < 30 and after[12].count("\n") < 70


def test_empty_input_returns_no_rows(spark):
    assert extract_ids_and_texts(remove_repeated_chunks(documents(spark, []))) == []


def test_query_matches_brute_force_without_python_udfs(spark, sample_folder):
    result_df = queries.deduplicated_lines(spark, sample_folder)
    rows = read_parquet_rows(sample_folder, "documents", "doc_id", "text")
    result_rows = result_df.collect()
    assert to_sorted_tuples(row[:2] for row in result_rows) == brute_force_line_dedup(
        rows
    )
    assert all((row.n_removed_chunks == 0) == (row[:2] in rows) for row in result_rows)
    assert not any(
        keyword in result_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_run_of_identical_lines_keeps_only_first_two(spark):
    header = generate_lines(0, 2)
    footer = generate_lines(10, 2)
    rows = [
        (1, "same\n" * 50),
        (2, f"{header}\n" + "same\n" * 7 + footer),
        (3, "spaced\n\n" * 51),
        (4, "few\n" * 3),
    ]
    expected = [
        (1, "same\n" * 2),
        (2, f"{header}\n{footer}"),
        (3, "spaced\n\n" * 2 + "\n"),
        (4, "few\n" * 3),
    ]
    assert (
        extract_ids_and_texts(remove_repeated_chunks(documents(spark, rows)))
        == expected
        == brute_force_line_dedup(rows)
    )
