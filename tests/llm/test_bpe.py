"""Test word-table BPE encoding and token decoding against the reference tokenizer."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gesso.llm import queries
from gesso.llm.bpe import decode_ids, encode_documents
from gesso.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    documents,
    load_reference_tokenizer,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    to_sorted_tuples,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "\u2028",
    "\u3000",
    "'",
    "'s",
    "'ll",
    "a",
    "B",
    "é",
    "7",
]
EDGE_CASE_FRAGMENTS += [".", "世", "😀", "\0", "<|endoftext|>", "<|", "|>", "the"]
TOKENIZER = load_reference_tokenizer()


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


def reference_token_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)
def test_per_word_encoding_matches_reference(vocabulary, text):
    words, _ = vocabulary.split(pa.array([text]))
    assert vocabulary.encode(words.to_pylist())[0].tolist() == reference_token_ids(text)


def test_documents_round_trip_across_multiple_blocks(spark, vocabulary):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=200)))
        for doc_id in range(200)
    ]
    rows += [
        (300, "x" * 50_000),
        (301, generate_text(1, 100_000)),
        *make_edge_case_documents(),
    ]
    encoded_df = encode_documents(documents(spark, rows), vocabulary, block_bytes=1)
    result = encoded_df.withColumn("text", decode_ids(col("ids"), vocabulary)).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, reference_token_ids(text), text or "") for doc_id, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_no_token_ids(spark, vocabulary, rows):
    assert to_sorted_tuples(
        encode_documents(documents(spark, rows), vocabulary).collect()
    ) == [(row[0], []) for row in rows]


def test_invalid_utf8_is_encoded_as_the_replacement_character(spark, vocabulary):
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert encode_documents(invalid_df, vocabulary).first().ids == reference_token_ids(
        "a\ufffdb"
    )


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary):
    rng = random.Random(1)
    id_lists = [
        rng.choices(range(limit), k=40)
        for limit in (256, 50_257, 60_000)
        for _ in range(30)
    ] + [[], [50_256]]
    ids_df = spark.createDataFrame(
        [*enumerate(id_lists), (-1, None), (-2, [None, -5, 64])],
        "id long, ids array<int>",
    )
    decoded = dict(ids_df.select("id", decode_ids(col("ids"), vocabulary)).collect())
    expected = {
        row_id: TOKENIZER.decode(ids, skip_special_tokens=False)
        for row_id, ids in enumerate(id_lists)
    }
    assert decoded == expected | {-1: "", -2: "a"}


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_digests_match_reference(spark, sample_folder):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := reference_token_ids(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in read_parquet_rows(
            sample_folder, "documents", "doc_id", "text"
        )
    ]
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, sample_folder).collect()
    ) == to_sorted_tuples(expected)
