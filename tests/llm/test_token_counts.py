"""Test that incrementally updated token counts match a full re-encoding of the edited text."""

import random

import pytest

from gesso.llm.token_counts import apply_edits, attach_edits, build_token_trees
from gesso.llm.vocabulary import Vocabulary
from gesso.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
)
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS, reference_token_ids


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


def edited(trees_df, vocabulary: Vocabulary, edits: list[tuple]):
    edits_df = trees_df.sparkSession.createDataFrame(
        edits, "doc_id long, seq int, start int, length int, replacement string"
    )
    return apply_edits(attach_edits(trees_df, edits_df), vocabulary)


def assert_tree_invariants(row) -> None:
    assert row.n_tokens == row.tree_tokens[1] == len(
        reference_token_ids(row.text)
    ) and row.tree_chars[1] == len(row.text)
    for sums in (row.tree_chars, row.tree_tokens):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_tree_token_counts_match_reference(spark, vocabulary):
    trees = build_token_trees(
        documents(spark, make_edge_case_documents()), vocabulary
    ).collect()
    assert to_sorted_tuples(row[:2] for row in trees) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    )
    for row in trees:
        assert_tree_invariants(row)


def test_materialized_trees_stay_consistent_across_random_edit_batches(
    spark, vocabulary
):
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 3, 900])))
        for doc_id in range(150)
    }
    trees_df = build_token_trees(documents(spark, list(texts.items())), vocabulary)
    for _ in range(2):
        edits = []
        for doc_id, seq in ((doc_id, seq) for doc_id in texts for seq in range(20)):
            text = texts[doc_id]
            start = rng.randint(0, len(text))
            length = rng.choice([0, 0, 1, 2, 9, 400, 5000])
            replacement = "".join(
                rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 1, 3, 1500]))
            )
            texts[doc_id] = text[:start] + replacement + text[start + length :]
            edits.append((doc_id, seq, start, length, replacement))
        trees_df = materialize(
            edited(trees_df, vocabulary, rng.sample(edits, len(edits)))
        )
        for row in trees_df.collect():
            assert row.text == texts[row.doc_id]
            assert_tree_invariants(row)


def test_edit_of_long_text_retokenizes_only_nearby_characters(spark, vocabulary):
    text = generate_text(1, 30_000)
    trees_df = build_token_trees(documents(spark, [(1, text)]), vocabulary)
    row = edited(trees_df, vocabulary, [(1, 1, 99_000, 3, "x")]).first()
    assert_tree_invariants(row)
    assert (
        row.n_tokens_before == len(reference_token_ids(text))
        and row.n_recounted_chars < 400
    )


def test_edge_case_edits_are_clamped_or_ignored(spark, vocabulary):
    rows = [
        (1, "one two"),
        (2, "one two"),
        (3, None),
        (4, "same"),
        (4, "same"),
        (5, "untouched"),
        (None, "no id"),
    ]
    edits = [
        (1, 1, -3, 6, "1"),
        (1, 2, 99, 5, "!"),
        (2, 1, None, 2, "x"),
        (2, 2, 3, None, ","),
        (2, 3, 0, 1, None),
        (3, None, 0, 0, "new"),
        (4, 1, 0, 0, "b"),
        (4, 1, 0, 0, "a"),
        (4, 1, 0, 0, "a"),
        (None, 1, 0, 2, "x"),
        (9, 1, 0, 2, "x"),
    ]
    result = edited(
        build_token_trees(documents(spark, rows), vocabulary), vocabulary, edits
    ).collect()
    expected = [
        (1, "1 two!"),
        (2, "ne, two"),
        (3, "new"),
        (4, "basame"),
        (4, "basame"),
        *rows[-2:],
    ]
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(expected)
    for row in result:
        assert_tree_invariants(row)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        edited(
            build_token_trees(documents(spark, []), vocabulary), vocabulary, []
        ).collect()
        == []
    )
