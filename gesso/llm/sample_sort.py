"""Rank billions of small records across blocks with a distributed sample sort that shuffles packed arrays.

Each block sorts and deduplicates its records, then sends each key range to its bucket. Each bucket
merges its sorted runs, compares adjacent records and responds with ranks. A bucket therefore receives
a record at most once per block, regardless of its frequency, and never receives record positions.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from gesso.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    cumulative_count,
    unpack,
)

_SAMPLES_PER_BUCKET = 32
# Caps the sample used to choose splitters at two million records.
_MAX_BUCKETS = 1 << 16
# Blocks have similar distributions, so sampling one in this many is enough, provided a few dozen are sampled.
_MAX_SAMPLE_STRIDE = 8
_MESSAGE_SCHEMA = "block long, bucket long, payload binary"


class SortSpec(NamedTuple):
    """Sort specification: `records` extracts an array of `dtype` from a block, and `rank` computes dense ranks."""

    dtype: np.dtype
    records: Callable[[dict], np.ndarray]
    rank: Callable[[np.ndarray], np.ndarray]


def rank_records(
    blocks: DataFrame, order: SortSpec, total: int, bucket_records: int
) -> DataFrame:
    """Return each `block` with the encoded ranks of its records, packed into the `names` column.

    An encoded rank is twice the record's dense rank, plus one if the record has duplicates. Encoded ranks
    preserve the sort order and have type `rank_dtype(total)`, where `total` is the approximate number of
    records across all blocks.
    """
    splitters = _choose_splitters(
        blocks, order, total, min(-(-total // bucket_records), _MAX_BUCKETS)
    )

    def merge(messages: pa.Table) -> pa.Table:
        return _merge_bucket(messages, order)

    def gather(responses: pa.Table) -> pa.Table:
        return _gather_ranks(responses, rank_dtype(total))

    messages = blocks.mapInArrow(
        partial(_scatter, order=order, splitters=splitters), _MESSAGE_SCHEMA
    )
    responses = messages.groupBy("bucket").applyInArrow(
        merge, f"{_MESSAGE_SCHEMA}, distinct long"
    )
    return responses.groupBy("block").applyInArrow(gather, "block long, names binary")


def rank_dtype(total: int) -> type:
    return np.uint32 if total < 1 << 31 else np.uint64


def dense_ranks(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return zero-based dense ranks for rows of non-negative integers, ordered lexicographically."""
    order, is_group_start = argsort_groups(columns)
    is_group_start[:1] = False
    ranks = np.empty(len(order), np.int32)
    ranks[order] = cumulative_count(is_group_start)
    return ranks


def argsort_groups(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable lexicographic argsort of rows of non-negative integers, and a mask of group starts.

    A group is a run of equal rows. Rows are first sorted by as many leading bits as fit in one word alongside
    the row index, which is several times faster than an argsort. The remaining bits only break ties.
    """
    n_rows = len(columns[0])
    index_bits = n_rows.bit_length()
    keys = _packed_keys(columns, 63 - index_bits)
    packed = next(keys)
    if overflow_bits := max(
        int(packed.max(initial=0)).bit_length() + index_bits - 63, 0
    ):
        keys = chain([packed & (1 << overflow_bits) - 1], keys)
        packed >>= overflow_bits
    order = np.arange(n_rows)
    packed <<= index_bits
    packed |= order
    packed.sort()
    np.bitwise_and(packed, (1 << index_bits) - 1, out=order)
    packed >>= index_bits
    is_group_start = np.ones(n_rows, bool)
    np.not_equal(packed[1:], packed[:-1], out=is_group_start[1:])
    for key in keys:
        key = key.take(order, out=packed, mode="clip")
        inversions = np.flatnonzero((key[1:] < key[:-1]) & ~is_group_start[1:])
        if len(inversions):
            offsets = np.append(np.flatnonzero(is_group_start), n_rows)
            groups = np.searchsorted(offsets, inversions, "right") - 1
            groups = groups[np.diff(groups, prepend=-1) != 0]
            sizes = offsets[groups + 1] - offsets[groups]
            indices = concat_ranges(offsets[groups], sizes)
            reordered = indices[
                np.argsort(
                    np.repeat(groups << 63 - index_bits, sizes) | key[indices],
                    kind="stable",
                )
            ]
            order[indices], key[indices] = order[reordered], key[reordered]
        is_group_start[1:] |= key[1:] != key[:-1]
    return order, is_group_start


def _packed_keys(
    columns: Sequence[np.ndarray], later_bits: int
) -> Iterator[np.ndarray]:
    """Bit-pack adjacent columns into integer keys: up to 63 bits for the first key and `later_bits` for the rest."""
    key, free_bits = None, 63
    for column in map(np.ascontiguousarray, columns):
        bit_width = int(column.max(initial=0)).bit_length()
        if bit_width > later_bits:
            column, bit_width = (
                np.unique(column, return_inverse=True)[1],
                len(column).bit_length(),
            )
        if bit_width > free_bits:
            yield key
            key, free_bits = None, later_bits
        if key is None:
            key = column.astype(np.int64)
        else:
            key <<= bit_width
            np.bitwise_or(key, column, out=key, dtype=np.int64, casting="unsafe")
        free_bits -= bit_width
    yield key


def _choose_splitters(
    blocks: DataFrame, order: SortSpec, total: int, buckets: int
) -> np.ndarray:
    """Return sorted splitters that range-partition the records into `buckets` buckets of roughly equal size."""
    if buckets <= 1:
        return np.zeros(0, order.dtype)
    stride = min(max(buckets // 16, 1), _MAX_SAMPLE_STRIDE)
    sampler = partial(
        _sample_records,
        order=order,
        share=min(_SAMPLES_PER_BUCKET * buckets * stride / total, 1.0),
    )
    sampled_rows = (
        blocks.filter(xxhash64("block") % stride == 0)
        .mapInArrow(sampler, "records binary")
        .collect()
    )
    sample = np.frombuffer(b"".join(row.records for row in sampled_rows), order.dtype)
    step = len(sample) // buckets + 1
    return sample[np.argsort(order.rank(sample))][step::step]


def _sample_records(
    batches: Iterator[pa.RecordBatch], order: SortSpec, share: float
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        records = order.records(block)
        rng = np.random.default_rng(block["block"])
        sample_indices = rng.choice(
            len(records), rng.binomial(len(records), share), replace=False
        )
        yield pa.record_batch({"records": [records[sample_indices].tobytes()]})


def _scatter(
    batches: Iterator[pa.RecordBatch], order: SortSpec, splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Range-partition each block's distinct records into one message per bucket.

    An extra message with a negative bucket ID holds the inverse index from original to distinct records.
    """
    for block in (block for batch in batches for block in batch.to_pylist()):
        records = _concat_records([order.records(block), splitters])
        ranks, splitter_ranks = np.split(
            order.rank(records), [len(records) - len(splitters)]
        )
        index_by_rank = np.full(len(records) + 1, -1, np.int32)
        index_by_rank[ranks] = np.arange(len(ranks), dtype=np.int32)
        has_record = index_by_rank >= 0
        distinct_offsets = cumulative_count(has_record) - has_record
        distinct = as_raw_bytes(records).take(
            index_by_rank.take(np.flatnonzero(has_record))
        )
        boundaries = [0, *distinct_offsets[splitter_ranks], len(distinct)]
        payloads = [
            pack(distinct_offsets.take(ranks)),
            *(pack(distinct[a:b]) for a, b in pairwise(boundaries)),
        ]
        buckets = [-1 - block["block"], *range(len(splitters) + 1)]
        yield pa.record_batch(
            {
                "block": [block["block"]] * len(buckets),
                "bucket": buckets,
                "payload": payloads,
            }
        )


def _merge_bucket(messages: pa.Table, order: SortSpec) -> pa.Table:
    """Return the encoded ranks of each message's records as deltas. Inverse index messages pass through."""
    if messages["bucket"][0].as_py() < 0:
        return messages.append_column("distinct", [[0]])
    runs = [unpack(payload, order.dtype) for payload in messages["payload"].to_pylist()]
    offsets = lengths_to_offsets(list(map(len, runs)))
    records = _concat_records(runs)
    runs.clear()
    ranks = order.rank(records)
    rank_counts = np.bincount(ranks)
    encoded_ranks = 2 * ranks.astype(np.uint32) + (rank_counts > 1).take(ranks)
    deltas = np.diff(encoded_ranks, prepend=np.uint32(0))
    run_starts = offsets[offsets < len(encoded_ranks)]
    deltas[run_starts] = encoded_ranks[run_starts]
    payloads = [pack(deltas[start:end]) for start, end in pairwise(offsets)]
    responses = messages.select(["block", "bucket"]).append_column(
        "payload", [payloads]
    )
    return responses.append_column("distinct", [[len(rank_counts)] * len(payloads)])


def _gather_ranks(responses: pa.Table, dtype: type) -> pa.Table:
    local, *bucket_responses = responses.sort_by("bucket").to_pylist()
    rank_offsets = lengths_to_offsets(
        [response["distinct"] for response in bucket_responses]
    ).astype(dtype)
    ranks = [
        np.cumsum(unpack(response["payload"], np.uint32), dtype=dtype) + 2 * offset
        for response, offset in zip(bucket_responses, rank_offsets)
    ]
    inverse = unpack(local["payload"], np.uint32)
    is_duplicate = np.bincount(inverse) > 1
    return pa.table(
        {
            "block": [local["block"]],
            "names": [pack((np.concatenate(ranks) | is_duplicate).take(inverse))],
        }
    )


def as_raw_bytes(records: np.ndarray) -> np.ndarray:
    """View records as raw bytes, which NumPy copies much faster than it copies field by field."""
    return np.ascontiguousarray(records).view(f"V{records.itemsize}")


def _concat_records(runs: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([as_raw_bytes(run) for run in runs]).view(runs[0].dtype)
