"""Test CRF marginals against brute-force enumeration, and the toxicity tagger against held-out labels."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from gesso.llm import queries
from gesso.llm.crf import ChainWeights, tag_marginals
from gesso.llm.toxicity import drop_toxic, fit_tagger, toxicity, train_tagger
from tests.llm.corpus import (
    documents,
    extract_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    to_sorted_tuples,
)
from tests.support import get_data_folder

# Nonsense words that stand in for insults in these tests.
TOXIC_WORDS = ("grobnik", "zarfing", "plonkish")


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def score_texts(
    spark, tagger, texts: list[str | None]
) -> list[tuple[float, list[str]]]:
    scored = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", toxicity(col("text"), tagger))
        .collect()
    )
    return [
        (result.score, [texts[doc_id][start:end] for start, end in result.spans])
        for doc_id, result in sorted(scored)
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {rng.choice(TOXIC_WORDS) * (n < 45)} {generate_text(-n, 30)}",
        )
        for n in range(300)
    ]
    rows += [
        (n, f"{generate_text(0, 30)} harmless {TOXIC_WORDS[0]}")
        for n in range(300, 320)
    ]
    label_rows = [(n, int(n < 45 or n >= 300)) for n in range(320)] + [
        (0, 1),
        (None, 1),
        (900, 0),
        (904, 0),
        (905, None),
    ]
    return train_tagger(
        documents(spark, rows + make_edge_case_documents()), labels(spark, label_rows)
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    weights = ChainWeights(
        np.append(0, rng.normal(size=5) * 2), rng.normal(size=(2, 2))
    )
    sequences = [rng.integers(6, size=(2, length)) for length in (1, 7, 2, 9, 4)]
    expected = []
    for features in sequences:
        tag_sequences = np.array(list(product((0, 1), repeat=features.shape[1])))
        transition_scores = [
            sum(weights.transitions[pair] for pair in pairwise([0, *tags]))
            for tags in tag_sequences
        ]
        potentials = np.exp(
            tag_sequences @ weights.features[features].sum(axis=0) + transition_scores
        )
        expected += list(potentials @ tag_sequences / potentials.sum())
    is_first = np.concatenate(
        [np.arange(features.shape[1]) == 0 for features in sequences]
    )
    assert tag_marginals(weights, np.hstack(sequences), is_first) == pytest.approx(
        expected
    )


def test_learns_toxic_words_from_document_labels(spark, tagger):
    texts = [
        "😀 Well, GROBNIK!",
        f"{generate_text(1, 30_000)} zarfing",
        "harmless",
        generate_text(2, 30_000),
        "",
        None,
    ]
    scores, spans = zip(*score_texts(spark, tagger, texts))
    assert spans == (["GROBNIK"], ["zarfing"], [], [], [], [])
    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.01 and scores[4:] == (0, 0)


def test_learns_toxic_phrases_from_span_labels(spark):
    rows = []
    for i in range(240):
        prefix = generate_text(i, 3)
        phrase = ("rotten turnip", "rotten", "turnip")[i % 3]
        spans = [(len(prefix) + 1, len(prefix) + 14)] * (i % 3 == 0)
        rows.append((f"{prefix} {phrase} {generate_text(-i, 20)}", spans))
    model = fit_tagger(
        spark.createDataFrame(
            rows, "text string, spans array<struct<start: long, end: long>>"
        )
    )
    results = score_texts(
        spark, model, ["you Rotten Turnip, you", "a rotten plank here", "a turnip soup"]
    )
    assert [spans for _, spans in results] == [["Rotten Turnip"], [], []]


def test_drop_toxic_filters_rows_by_text_regardless_of_id(spark, tagger):
    toxic_rows = [
        (None, "plonkish"),
        (906, "so zarfing"),
        (1, "grobnik"),
        (1, "grobnik"),
    ]
    assert extract_ids_and_texts(
        drop_toxic(documents(spark, toxic_rows + make_edge_case_documents()), tagger)
    ) == to_sorted_tuples(make_edge_case_documents())
    assert extract_ids_and_texts(drop_toxic(documents(spark, []), tagger)) == []


@pytest.mark.parametrize("marks", [[], [(904, 1), (905, 1)]])
def test_uninformative_labels_yield_zero_scores(spark, marks):
    model = train_tagger(
        documents(spark, make_edge_case_documents()), labels(spark, marks)
    )
    assert score_texts(spark, model, ["grobnik", generate_text(905, 60)]) == [
        (0, []),
        (0, []),
    ]


def test_toxicity_scores_predicts_held_out_labels(spark):
    folder = get_data_folder("sf0.1")
    result = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    true_labels = dict(read_parquet_rows(folder, "labels", "doc_id", "toxic"))
    outcomes = np.array(
        [
            (true_labels[row.doc_id], row.predicted)
            for row in result
            if row.held_out and row.doc_id in true_labels
        ]
    )
    recall, precision = outcomes.all(axis=1).sum() / outcomes.sum(axis=0)
    assert recall > 0.9 and precision > 0.9
