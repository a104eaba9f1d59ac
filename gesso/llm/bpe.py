"""BPE encoding via a lookup table of distinct words, and decoding via a lookup table of token pieces.

Exploding to one row per word occurrence would shuffle many times the corpus size. Instead, documents
are grouped into blocks, each dictionary-encoded as its distinct words plus an index per occurrence.
Only the distinct words are shuffled to the word table, and the indices are then used to reassemble
the token ids in document order.
"""

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from gesso.llm.arrays import (
    batch_slices,
    unflatten_bytes,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    pack,
    text_batch_slices,
    unpack,
)
from gesso.llm.columns import text_or_empty
from gesso.llm.vocabulary import Vocabulary
from gesso.sources.scratch import Scratch

_BLOCK_SCHEMA = """doc_ids array<long>, word_counts array<long>, positions binary, buckets binary,
    requests array<struct<bucket: long, lengths: binary, letters: binary>>"""
_ITEMS_PER_BATCH = 1 << 17


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, block_bytes: int = 1 << 24
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching the tokenizer's output without added special tokens.

    Every distinct word in the corpus is encoded exactly once. Each block of about `block_bytes` of text
    requests each of its words once, so frequent words do not become hot keys.

    Every input row produces one output row regardless of its id. Null and empty texts produce no ids,
    a special token's string is encoded as that token, and invalid UTF-8 is replaced with U+FFFD.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    pretokenize = partial(
        _pretokenize_blocks,
        vocabulary=vocabulary,
        buckets=buckets,
        block_bytes=block_bytes,
    )
    blocks = _store_bucketed_blocks(
        texts.mapInArrow(pretokenize, _BLOCK_SCHEMA), buckets
    )

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encode_word_requests(batches, vocabulary)

    requests = blocks.select("block", inline("requests")).groupBy("bucket")
    responses = requests.applyInArrow(
        encode_bucket, "block long, bucket long, counts binary, ids binary"
    )
    block_responses = responses.groupBy("block").agg(
        collect_list(struct("bucket", "counts", "ids")).alias("answers")
    )
    joined = blocks.drop("requests").join(block_responses, "block", "left")
    return joined.mapInArrow(_assemble_token_ids, "doc_id long, ids array<int>")


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text using a map-side join with the broadcast table of token pieces.

    Special tokens are included in the output. Null and unknown ids are skipped, a null array decodes to
    an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        texts, lengths = [], pc.list_value_length(id_lists).fill_null(0).to_numpy()
        for batch_slice in batch_slices(lengths, _ITEMS_PER_BATCH):
            flat_ids = id_lists[batch_slice].flatten().fill_null(-1).to_numpy()
            valid_ids = pa.array(
                flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.pieces))
            )
            data, offsets = flatten_bytes(
                vocabulary.pieces.take(valid_ids).fill_null(b"")
            )
            texts += unflatten_bytes(
                data, offsets[lengths_to_offsets(lengths[batch_slice])]
            ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode(ids)


def _store_bucketed_blocks(blocks: DataFrame, buckets: int) -> DataFrame:
    """Assign each block a `block` id and write them bucketed by it, so joins on that key do not shuffle them."""
    spark = blocks.sparkSession
    table_name = f"word_blocks_{uuid.uuid4().hex}"
    writer = blocks.withColumn("block", monotonically_increasing_id()).write.bucketBy(
        buckets, "block"
    )
    writer.saveAsTable(
        table_name, "parquet", path=f"{Scratch(spark, 'words').path}/blocks"
    )
    bucketed_df = spark.table(table_name)
    # Bucketing needs the catalog entry only until the table is resolved. Dropping it keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _pretokenize_blocks(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    buckets: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[batch_slice]
        for batch in batches
        for batch_slice in text_batch_slices(batch["text"])
    )
    for first_chunk in chunks:
        buffer = [first_chunk]
        buffered_bytes = first_chunk.nbytes
        while (
            buffered_bytes < block_bytes and (chunk := next(chunks, None)) is not None
        ):
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
        yield _pretokenize_block(buffer, vocabulary, buckets)
        # Workers are reused across tasks, and Arrow would otherwise retain a block's worth of memory in each.
        buffer.clear()
        pa.default_memory_pool().release_unused()


def _pretokenize_block(
    chunks: list[pa.RecordBatch], vocabulary: Vocabulary, buckets: int
) -> pa.RecordBatch:
    """Build one `_BLOCK_SCHEMA` row. Words are indexed by descending frequency so `positions` compresses well."""
    words, chunk_offsets = zip(*(vocabulary.split(chunk["text"]) for chunk in chunks))
    dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    word_indices = dict_encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
    distinct_words = dict_encoded.dictionary.take(frequency_order)
    word_buckets = (
        np.fromiter(map(zlib.crc32, distinct_words.to_pylist()), np.uint32) % buckets
    )

    bucket_order = np.argsort(word_buckets, kind="stable")
    bucket_ids, bucket_sizes = np.unique(word_buckets, return_counts=True)
    requests = []
    for bucket, (start, end) in zip(
        bucket_ids.tolist(), pairwise(lengths_to_offsets(bucket_sizes))
    ):
        word_bytes, byte_offsets = flatten_bytes(
            distinct_words.take(bucket_order[start:end])
        )
        requests.append(
            (bucket, pack(np.diff(byte_offsets).astype(np.int32)), pack(word_bytes))
        )
    request_type = pa.struct(
        {"bucket": pa.int64(), "lengths": pa.binary(), "letters": pa.binary()}
    )
    return pa.record_batch(
        {
            "doc_ids": pa.array(
                [[id_ for chunk in chunks for id_ in chunk["doc_id"].to_pylist()]],
                pa.list_(pa.int64()),
            ),
            "word_counts": [
                np.concatenate([np.diff(doc_offsets) for doc_offsets in chunk_offsets])
            ],
            "positions": [
                pack(np.argsort(frequency_order).astype(np.int32)[word_indices])
            ],
            "buckets": [pack(word_buckets)],
            "requests": pa.array([requests], pa.list_(request_type)),
        }
    )


def _encode_word_requests(
    requests: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Look up token ids for one bucket's requests, encoding and caching each word on first occurrence."""
    token_cache: dict[bytes, bytes] = {}
    for batch in requests:
        counts, ids = [], []
        for request in batch.to_pylist():
            byte_offsets = lengths_to_offsets(unpack(request["lengths"], np.int32))
            words = unflatten_bytes(
                unpack(request["letters"], np.uint8), byte_offsets
            ).to_pylist()
            new_words = [word for word in words if word not in token_cache]
            new_ids, new_counts = vocabulary.encode(new_words)
            id_bytes, id_offsets = (
                new_ids.tobytes(),
                (lengths_to_offsets(new_counts) * new_ids.itemsize).tolist(),
            )
            token_cache.update(
                zip(
                    new_words,
                    (id_bytes[start:end] for start, end in pairwise(id_offsets)),
                )
            )
            encoded_words = [token_cache[word] for word in words]
            counts.append(
                pack(np.fromiter(map(len, encoded_words), np.int32) // new_ids.itemsize)
            )
            ids.append(pack(np.frombuffer(b"".join(encoded_words), np.int32)))
        yield pa.record_batch(
            {
                "block": batch["block"],
                "bucket": batch["bucket"],
                "counts": counts,
                "ids": ids,
            }
        )


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        responses = sorted(
            block["answers"] or [], key=lambda response: response["bucket"]
        )
        counts, ids = (
            np.concatenate(
                [
                    np.zeros(0, np.int32),
                    *(unpack(response[field], np.int32) for response in responses),
                ]
            )
            for field in ("counts", "ids")
        )
        bucket_order = np.argsort(unpack(block["buckets"], np.uint32), kind="stable")
        ids_by_word = list_array(lengths_to_offsets(counts), ids).take(
            np.argsort(bucket_order)
        )
        word_indices = unpack(block["positions"], np.int32)
        doc_offsets = lengths_to_offsets(block["word_counts"])
        for batch_slice in batch_slices(np.diff(doc_offsets), _ITEMS_PER_BATCH):
            offsets = doc_offsets[batch_slice.start : batch_slice.stop + 1]
            ordered_ids = ids_by_word.take(word_indices[offsets[0] : offsets[-1]])
            ids_by_doc = list_array(
                ordered_ids.offsets.to_numpy()[offsets - offsets[0]], ordered_ids.values
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"][batch_slice], pa.int64()),
                    "ids": ids_by_doc,
                }
            )
