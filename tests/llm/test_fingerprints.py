"""Test the I-Match lexicon against brute force and check how text edits affect fingerprints."""

import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import avg, col, expr, lit

from gesso.llm.fingerprints import (
    HALVINGS,
    build_lexicon,
    fingerprint_documents,
    likeness,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
)

CORPUS = [
    (doc_id, f"the {generate_text(doc_id, 80)} of unique{doc_id}")
    for doc_id in range(200)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, CORPUS))


def compute_fingerprints(spark, lexicon, texts: list[str | None]) -> list[str]:
    rows = fingerprint_documents(
        documents(spark, list(enumerate(texts))), lexicon
    ).collect()
    return [fingerprint for _, fingerprint in sorted(rows)]


def compute_similarities(spark, fingerprint: str, candidates: list[str]) -> list[float]:
    return list(
        spark.range(1)
        .select(
            *(likeness(lit(fingerprint), lit(candidate)) for candidate in candidates)
        )
        .first()
    )


def get_idf_band_terms() -> set[str]:
    doc_frequencies = Counter(term for _, text in CORPUS for term in set(text.split()))
    return {
        term
        for term, count in doc_frequencies.items()
        if count > 1 and math.log(len(CORPUS) / count) >= math.log(20)
    }


def test_lexicon_contains_terms_in_idf_band(lexicon):
    expected = {
        xxhash.xxh64_intdigest(term.encode(), 42) for term in get_idf_band_terms()
    }
    assert {row.term % 2**64 for row in lexicon.collect()} == expected


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon):
    text = CORPUS[0][1]
    shuffled = " ".join(random.Random(0).sample(text.split(), len(text.split())))
    variants = [
        text,
        text.upper(),
        shuffled,
        f"{text}, {text}!",
        f"{text} tpyo",
        text.replace("the ", "of "),
    ]
    assert len(set(compute_fingerprints(spark, lexicon, variants))) == 1


def test_mean_similarity_decreases_with_edit_size(spark, lexicon):
    terms = sorted(get_idf_band_terms())
    edit_sizes = (0, 1, 20, 80)
    texts = [
        " ".join(terms[start + edit_size :][:80])
        for edit_size in edit_sizes
        for start in range(0, 3000, 100)
    ]
    fingerprints = compute_fingerprints(spark, lexicon, texts)
    pairs_df = spark.createDataFrame(
        [
            (n // 30, fingerprints[n % 30], fingerprint)
            for n, fingerprint in enumerate(fingerprints)
        ],
        ["edit", "a", "b"],
    )
    means = sorted(
        pairs_df.groupBy("edit").agg(avg(likeness(col("a"), col("b")))).collect()
    )
    identical, small_edit, large_edit, unrelated = (mean for _, mean in means)
    assert identical == 1 > small_edit > 0.5 > large_edit > 0.05 > unrelated == 0
    assert all(
        len(fingerprint.split("-")) == len(HALVINGS) for fingerprint in fingerprints
    )


@pytest.mark.parametrize("length", [900, 9000])
def test_long_texts_remain_similar_after_replacing_one_third(spark, length):
    terms = [f"term{term_id}" for term_id in range(20 * length)]
    edit_size = length // 3
    lexicon_df = spark.range(len(terms)).select(
        expr("xxhash64(concat('term', id))").alias("term")
    )
    starts = range(0, len(terms), 2 * length)
    texts = [
        " ".join(terms[start + shift :][:length])
        for shift in (0, edit_size, length)
        for start in starts
    ]
    fingerprints = compute_fingerprints(spark, lexicon_df, texts)
    fingerprints_df = spark.createDataFrame(
        list(zip(fingerprints, fingerprints[10:], fingerprints[20:])),
        ["own", "edited", "unrelated"],
    )
    scores = fingerprints_df.select(
        *(likeness(col("own"), col(column)) for column in ("edited", "unrelated"))
    ).collect()
    assert all(edited > unrelated == 0 for edited, unrelated in scores)


def test_distinguishes_texts_with_few_lexicon_terms(spark, lexicon):
    null_fp, empty_fp, punctuation_fp, short_fp, other_short_fp = compute_fingerprints(
        spark, lexicon, [None, "", "?!", "the xyzzy", "the plugh"]
    )
    assert compute_similarities(
        spark, null_fp, [empty_fp, punctuation_fp, short_fp]
    ) == [1, 1, 0]
    assert compute_similarities(spark, short_fp, [other_short_fp]) == [0]


def test_edge_case_documents_get_one_fingerprint_each_without_python_udfs(spark):
    docs_df = documents(spark, make_edge_case_documents())
    result_df = fingerprint_documents(docs_df, build_lexicon(docs_df))
    assert to_sorted_tuples(
        (doc_id, bool(fingerprint)) for doc_id, fingerprint in result_df.collect()
    ) == to_sorted_tuples(
        (doc_id, True) for doc_id, _ in set(make_edge_case_documents())
    )
    assert "Python" not in result_df._jdf.queryExecution().toString()


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert fingerprint_documents(docs_df, build_lexicon(docs_df)).collect() == []
