"""Exact substring deduplication using a suffix array (Lee et al., 2022).

Sorting suffixes costs far more per byte than scanning them, so two lossless steps reduce the input.
First, identical texts are deduplicated. Second, byte windows whose minimiser (the lowest-hash n-gram in
the window) is unique in the corpus are filtered out, since a window can only repeat if its minimiser does.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from gesso.llm.arrays import (
    batch_slices,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    pack,
    text_batch_slices,
    unpack,
)
from gesso.llm.columns import document_key, let, materialize_lookup, text_or_empty
from gesso.llm.sample_sort import rank_dtype
from gesso.llm.suffix_array import rank_suffixes, suffix_starts
from gesso.operators.joins import splittable
from gesso.session import shuffles_freed_early
from gesso.sources.scratch import Scratch

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HASH_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    segment_windows: int = 1 << 16,
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (zero-based byte offsets, end exclusive) and the
    `kept` bytes, which may contain partial characters. All occurrences are removed, including the first.
    They may overlap or be in the same document, but never cross document boundaries.

    Texts are processed in overlapping segments of `segment_windows` windows, and a task sorts about
    `block_bytes` suffixes at once; neither affects the result. There is one output row per input row. Null
    text is treated as empty, ids may be null, and duplicate rows count as repeats like any identical texts.
    """
    data = text_or_empty().cast("binary")
    texts = docs.select(document_key(docs).alias("document"), data.alias("data"))
    spans = _find_repeated_spans(texts, min_bytes, segment_windows, block_bytes)
    with_spans = texts.join(spans, "document", "left").withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    gaps = arrays_zip(
        array_prepend("spans.end", 0), array_append("spans.start", F.length("data"))
    )
    kept_bytes = array_join(_pieces(gaps)["data"].cast("array<string>"), "").cast(
        "binary"
    )
    return with_spans.select(
        "document.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, segment_windows: int, block_bytes: int
) -> DataFrame:
    """Return the merged `spans` of repeated bytes for each `document` that has any."""
    spark = texts.sparkSession
    segments = _split_into_segments(texts, min_bytes, segment_windows)
    with Scratch(spark, "substrings") as scratch, shuffles_freed_early(spark):
        locations = scratch.store(segments.drop("data"))
        duplicate_segments = (
            locations.groupBy("segment", "length").count().filter("count > 1")
        )
        repeated_ranges = duplicate_segments.selectExpr(
            "segment", "0 AS start", "length AS end"
        )

        blocks, size = _build_candidate_blocks(
            segments.select("segment", "data"), min_bytes, block_bytes, scratch
        )
        if size:
            symbol_blocks = blocks.select("block", "symbols", "offsets")
            ranks = rank_suffixes(
                symbol_blocks, np.uint8, size, min_bytes, scratch, 2 * block_bytes
            )
            find_ranges = partial(
                _find_repeated_ranges, min_bytes=min_bytes, name=rank_dtype(size)
            )
            matched = (
                blocks.drop("symbols")
                .join(ranks, "block")
                .mapInArrow(find_ranges, "segment binary, start int, end int")
            )
            repeated_ranges = repeated_ranges.union(matched)

        segment_spans = repeated_ranges.groupBy("segment").agg(_merged_spans())
        relative_spans = locations.join(splittable(segment_spans), "segment").select(
            "document", "offset", inline("spans")
        )
        absolute_spans = relative_spans.selectExpr(
            "document", "offset + start AS start", "offset + end AS end"
        )
        return materialize_lookup(
            absolute_spans.groupBy("document").agg(_merged_spans()), F.size("spans")
        )


def _split_into_segments(
    texts: DataFrame, min_bytes: int, segment_windows: int
) -> DataFrame:
    """Split `data` into overlapping segments, with every window in exactly one. `segment` is a 128-bit digest."""
    offsets = sequence(lit(0), F.length("data") - min_bytes, lit(segment_windows))
    slices = _pieces(
        transform(
            offsets,
            lambda offset: struct(offset, offset + segment_windows + min_bytes - 1),
        )
    )
    segments = texts.filter(F.length("data") >= min_bytes).select(
        "document", inline(slices).alias("offset", "data")
    )
    return segments.withColumns(
        {
            "segment": unhex(F.substring(sha2("data", 256), 1, 32)),
            "length": F.length("data"),
        }
    )


def _pieces(spans: Column) -> Column:
    """Return each span's `start` and the corresponding slice of the `data` column."""

    def slice_span(data: Column, span: Column) -> Column:
        substring = F.substring(data, span["start"] + 1, span["end"] - span["start"])
        return struct(span["start"].alias("start"), substring.alias("data"))

    return let(
        col("data"),
        lambda data: transform(
            spans.cast(_SPANS_TYPE), lambda span: slice_span(data, span)
        ),
    )


def _merged_spans() -> Column:
    """Aggregate rows of `start` and `end` into sorted `spans`, merging overlapping and adjacent ranges."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)

    def sort_bounds(spans: Column) -> Column:
        return struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        )

    return let(sort_bounds(collect_set(struct("start", "end"))), merge).alias("spans")


def _build_candidate_blocks(
    segments: DataFrame, min_bytes: int, block_bytes: int, target: Scratch
) -> tuple[DataFrame, int]:
    """Return blocks of passages covering all windows with a repeated minimiser, and their total size in bytes.

    Passages with the same lowest minimiser are colocated, so each block can deduplicate most of its
    suffixes locally before the global sort.
    """
    with Scratch(segments.sparkSession, "minimisers") as scratch:
        schema = "segment binary, start int, end int, minimiser long, recurs boolean"
        runs = scratch.store(
            segments.mapInArrow(partial(_minimiser_runs, min_bytes=min_bytes), schema)
        )
        run_hash = xxhash64("segment", "start")
        repeat_flags = runs.groupBy("minimiser").agg(
            (F.max("recurs") | (F.min(run_hash) != F.max(run_hash))).alias("repeats")
        )
        candidate_runs = runs.join(
            splittable(repeat_flags.filter("repeats")), "minimiser", "left_semi"
        )
        candidate_spans = candidate_runs.groupBy("segment").agg(_merged_spans())

        candidate_segments = segments.join(
            materialize_lookup(candidate_spans, F.size("spans")), "segment"
        )
        passages = candidate_segments.select(
            "segment", inline(_pieces(col("spans")))
        ).distinct()
        keyed_passages = passages.mapInArrow(
            partial(_with_lowest_minimiser, min_bytes=min_bytes),
            "segment binary, start int, data binary, lowest long",
        )
        sort_keys = ["lowest", "segment", "start"]
        sorted_passages = (
            scratch.store(keyed_passages)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        blocks = sorted_passages.mapInArrow(
            partial(_pack_blocks, block_bytes=block_bytes),
            "symbols binary, offsets binary, segments array<binary>, starts array<int>, size long",
        )
        blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
        stored_blocks, metrics = target.measure(blocks_with_id, size=F.sum("size"))
        return stored_blocks, metrics["size"] or 0


def _gram_length(min_bytes: int) -> int:
    """Return the minimiser length: the largest power of two up to half the window size."""
    return 1 << max(min_bytes.bit_length() - 2, 0)


def _gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` bytes by repeated doubling. Collisions only add extra candidates."""
    width = min(length, 8)
    hashes = np.ndarray(len(data) - width + 1, f"u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < length:
        mixed = hashes[:-width] * (_HASH_MULTIPLIER + np.uint64(width << 32))
        mixed ^= mixed >> 29
        mixed += hashes[width:]
        hashes, width = mixed, 2 * width
    return hashes * _HASH_MULTIPLIER


def _minimiser_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte range of each run of windows sharing a minimiser, and whether it `recurs` within the run."""
    gram_length = _gram_length(min_bytes)
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in text_batch_slices(batch["data"], _HASH_BATCH_SIZE)
    ):
        data, offsets = flatten_bytes(rows["data"])
        hashes = _gram_hashes(data, gram_length)
        # Store the position in the low 32 bits to break ties and to locate the minimum.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, min_bytes - gram_length + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        is_boundary = np.ones(len(minima) + 1, bool)
        is_boundary[1:-1] = minima[1:] != minima[:-1]
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - min_bytes + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + min_bytes <= offsets[row_idx + 1]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds]
        row_idx = row_idx[in_bounds]
        minimiser = hashes[minima[starts].astype(np.uint32)].view(np.int64)

        first_idx = np.flatnonzero(
            (np.diff(row_idx, prepend=-1) != 0) | (minimiser != np.roll(minimiser, 1))
        )
        last_idx = np.append(first_idx[1:], len(row_idx)) - 1
        row_offsets = offsets[row_idx[first_idx]]
        yield pa.record_batch(
            {
                "segment": rows["segment"].take(row_idx[first_idx]),
                "start": (starts[first_idx] - row_offsets).astype(np.int32),
                "end": (ends[last_idx] - 1 + min_bytes - row_offsets).astype(np.int32),
                "minimiser": minimiser[first_idx],
                "recurs": last_idx > first_idx,
            }
        )


def _with_lowest_minimiser(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    gram_length = _gram_length(min_bytes)
    for batch in batches:
        min_hashes = [
            _gram_hashes(np.frombuffer(data, np.uint8), gram_length).min()
            for data in batch["data"].to_pylist()
        ]
        yield batch.append_column(
            "lowest", pa.array(np.array(min_hashes, np.uint64).view(np.int64))
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (
            batch[chunk]
            for chunk in batch_slices(
                np.diff(flatten_bytes(batch["data"])[1]), block_bytes
            )
        ):
            data, offsets = flatten_bytes(rows["data"])
            locations = {
                f"{name}s": list_array(lengths_to_offsets([len(rows)]), rows[name])
                for name in ("segment", "start")
            }
            yield pa.record_batch(
                {
                    "symbols": [pack(data)],
                    "offsets": [pack(offsets)],
                    **locations,
                    "size": [len(data)],
                }
            )


def _find_repeated_ranges(
    batches: Iterator[pa.RecordBatch], min_bytes: int, name: type
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges covered by runs of suffixes that share their prefix with a suffix array neighbour."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        offsets = unpack(block["offsets"], np.int64)
        repeat_starts = suffix_starts(offsets, min_bytes)[
            unpack(block["names"], name) & 1 == 1
        ]
        passage_idx = np.searchsorted(offsets, repeat_starts, "right") - 1
        is_run_start = np.diff(repeat_starts + passage_idx, prepend=-2) != 1
        shift = (np.array(block["starts"]) - offsets[:-1])[passage_idx[is_run_start]]
        yield pa.record_batch(
            {
                "segment": pa.array(block["segments"]).take(passage_idx[is_run_start]),
                "start": (repeat_starts[is_run_start] + shift).astype(np.int32),
                "end": (
                    repeat_starts[np.roll(is_run_start, -1)] + min_bytes + shift
                ).astype(np.int32),
            }
        )
