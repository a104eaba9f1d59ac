"""Benchmark decontamination: detect benchmark items in documents using SimHash over sliding windows.

A window is any span of a document with the same word count as an item, or the whole document if it is
shorter. Windows are joined to items on blocks of their fingerprints (multi-index hashing; Norouzi,
Punjani and Fleet, 2012), and candidate pairs within the Hamming radius are verified by the weighted
Jaccard similarity of their shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    bit_count,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
)

from gesso.llm.arrays import batch_slices, list_array, concat_ranges, text_batch_slices
from gesso.llm.columns import document_key, text_or_empty, exclude_documents
from gesso.llm.words import Words
from gesso.operators.joins import splittable
from gesso.sources.scratch import Scratch, materialize

_SKETCH_SCHEMA = "n_words int, fingerprint long, shingles array<long>"
_SHINGLES_PER_BATCH = 1 << 17
# Cap the Bloom filter at 2^28 bits (32 MB). A larger benchmark only raises the false positive rate.
_MAX_BLOOM_HASH_BITS = 28
_BLOOM_BITS_PER_SHINGLE = 128
_LENGTH_STRIDE = 2_654_435_761


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching a document window to a benchmark item.

    shingle_words: words per shingle. A shorter item is a single shingle.
    min_similarity: minimum weighted Jaccard similarity, with shingles weighted by their frequency.
    radius: maximum Hamming distance between fingerprints. At a similarity of 0.8 the distance averages
        ten bits and exceeds 19 for about one pair in 1,500; exact copies always have distance zero.
    blocks: number of indexed blocks per fingerprint. Affects performance only.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19
    blocks: int = 5

    def shingle_size(self, n_words: int) -> int:
        return min(self.shingle_words, n_words)

    def shingle_count(self, n_words: int) -> int:
        return n_words - self.shingle_size(n_words) + 1

    def shared_needed(self, n_words: int) -> int:
        """Return the number of shingles two texts of `n_words` words must share to reach `min_similarity`."""
        min_overlap = 2 * self.min_similarity / (1 + self.min_similarity)
        return max(math.ceil(round(min_overlap * self.shingle_count(n_words), 9)), 1)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per `document` (with its `doc_id`) and benchmark `item_id` found in it.

    `similarity` is the score of the best-matching window, which spans the zero-based code point range
    [`start`, `end`). Ties go to the earliest window. Case, punctuation and whitespace are ignored. Null texts
    and texts without words never match. A document with fewer words than the item is compared as a whole.
    IDs may be null, and rows with the same ID and text are treated as one document.
    """
    with Scratch(docs.sparkSession, "leaks") as scratch:
        texts = benchmark.select(
            col("item_id").cast("long"), text_or_empty().alias("text")
        )
        items, metrics = scratch.measure(
            texts.mapInArrow(
                partial(_sketch_items, settings=settings),
                f"item_id long, {_SKETCH_SCHEMA}",
            ),
            lengths=collect_set("n_words"),
            shingles=F.sum(F.size("shingles")),
        )
        bloom_filter = _build_bloom_filter(items, metrics["shingles"] or 0)
        scan = partial(
            _sketch_windows,
            lengths=sorted(metrics["lengths"]),
            sieve=bloom_filter,
            settings=settings,
        )
        texts = docs.select(
            document_key(docs).alias("document"), text_or_empty().alias("text")
        )
        key_type = texts.schema["document"].dataType.simpleString()
        windows = scratch.store(
            texts.mapInArrow(
                scan, f"document {key_type}, start long, end long, {_SKETCH_SCHEMA}"
            )
        )

        candidates = join_within_radius(windows, items, settings).withColumnRenamed(
            "shingles", "item_shingles"
        )
        overlap = F.size(array_intersect("shingles", "item_shingles"))
        scored = windows.join(splittable(candidates), ["n_words", "fingerprint"])
        scored = scored.withColumn(
            "similarity",
            overlap / (F.size("shingles") + F.size("item_shingles") - overlap),
        )
        best = F.min(struct(-col("similarity"), "start", "end", "similarity")).alias(
            "best"
        )
        leaks = (
            scored.filter(col("similarity") >= settings.min_similarity)
            .groupBy("document", "item_id")
            .agg(best)
        )
        return materialize(
            leaks.select(
                "document",
                "document.doc_id",
                "item_id",
                "best.similarity",
                "best.start",
                "best.end",
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a benchmark item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, settings))


def join_within_radius(
    windows: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Join each distinct window `fingerprint` to all items with the same `n_words` within the Hamming radius.

    A matching pair differs by at most radius // blocks bits in at least one block. Items are indexed under
    every value within that distance of their blocks, so an equi-join finds all pairs. Pairs are deduplicated
    by keeping only their first matching block.
    """
    boundaries = [64 * block // settings.blocks for block in range(settings.blocks + 1)]
    blocks = [(low, high - low) for low, high in zip(boundaries, boundaries[1:])]
    block_radius = settings.radius // settings.blocks

    def extract_blocks(bits: Column) -> Column:
        return array(
            *(
                shiftrightunsigned(shiftleft(bits, 64 - low - size), 64 - size)
                for low, size in blocks
            )
        )

    def build_flip_masks(size: int) -> list[int]:
        return [
            sum(1 << bit for bit in bits)
            for n in range(block_radius + 1)
            for bits in combinations(range(size), n)
        ]

    exploded_blocks = posexplode(extract_blocks(col("fingerprint"))).alias(
        "block", "value"
    )
    probes = (
        windows.select("n_words", "fingerprint").distinct().select("*", exploded_blocks)
    )
    flip_masks = from_json(
        lit(str([build_flip_masks(size) for _, size in blocks])), "array<array<long>>"
    )
    index = (
        items.select("n_words", "fingerprint")
        .distinct()
        .select("n_words", col("fingerprint").alias("item_print"), exploded_blocks)
        .withColumn("flip", explode(flip_masks[col("block")]))
        .selectExpr("n_words", "item_print", "block", "value ^ flip AS value")
    )
    diff = col("fingerprint").bitwiseXOR(col("item_print"))
    first_match = array_position(
        transform(extract_blocks(diff), lambda x: bit_count(x) <= block_radius), True
    )
    # Force a sort-merge join: Spark estimates the index as no larger than the items and would broadcast it too readily.
    candidates = probes.join(index.hint("merge"), ["n_words", "block", "value"])
    matches = candidates.filter(
        (bit_count(diff) <= settings.radius) & (first_match == col("block") + 1)
    )
    pairs = matches.select("n_words", "fingerprint", "item_print")
    return pairs.join(
        items.withColumnRenamed("fingerprint", "item_print"), ["n_words", "item_print"]
    )


def _build_sketch_columns(hashes: np.ndarray, n_words: int) -> dict[str, pa.Array]:
    """Build the `_SKETCH_SCHEMA` columns from a matrix with one row of shingle hashes per window.

    The k-th repeat of a shingle is stored as its hash plus k, so the size of a plain set intersection
    equals that of the multiset intersection (the sum of the minimum counts per shingle).
    """
    n_windows, width = hashes.shape
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(n_windows, width, 64)
        .sum(axis=1, dtype=np.int32)
    )
    ordered = np.sort(hashes)
    pos = np.arange(width, dtype=np.uint64)
    run_starts = np.maximum.accumulate(
        pos * (ordered != np.roll(ordered, 1, axis=1)), axis=1
    )
    return {
        "n_words": pa.array(np.full(n_windows, n_words, np.int32)),
        "fingerprint": pa.array(np.packbits(2 * bit_counts > width).view(np.int64)),
        "shingles": list_array(
            np.arange(n_windows + 1) * width,
            (ordered + pos - run_starts).view(np.int64).ravel(),
        ),
    }


def _sketch_items(
    batches: Iterator[pa.RecordBatch], settings: MatchSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            if words := Words(batch["text"][i : i + 1]):
                hashes = words.shingle_hashes(settings.shingle_size(len(words)))
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"][i : i + 1],
                        **_build_sketch_columns(hashes[None], len(words)),
                    }
                )


def _build_bloom_filter(items: DataFrame, n_shingles: int) -> Broadcast:
    """Build and broadcast a Bloom filter of item shingles, each added both alone and salted with the item's length."""
    mask = (
        1
        << min(
            (_BLOOM_BITS_PER_SHINGLE * (n_shingles + 1)).bit_length(),
            _MAX_BLOOM_HASH_BITS,
        )
    ) - 1
    keys = items.select(
        explode("shingles").alias("hash"),
        explode(array(lit(0), "n_words")).alias("length"),
    )
    bits = keys.selectExpr(
        f"((hash & {mask}) + length * {_LENGTH_STRIDE}L) & {mask} AS bit"
    )
    bitmap_words = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bloom_filter = np.zeros((mask + 1) // 64, np.int64)
    bloom_filter[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return items.sparkSession.sparkContext.broadcast(bloom_filter)


def _in_bloom_filter(
    sieve: np.ndarray, hashes: np.ndarray, n_words: int = 0
) -> np.ndarray:
    bit_index = (hashes.view(np.int64) + n_words * _LENGTH_STRIDE) & (
        64 * len(sieve) - 1
    )
    return (sieve[bit_index >> 6] >> (bit_index & 63) & 1).astype(bool)


def _sketch_windows(
    batches: Iterator[pa.RecordBatch],
    lengths: list[int],
    sieve: Broadcast,
    settings: MatchSettings,
) -> Iterator[pa.RecordBatch]:
    """Sketch the windows for each item length, pruning those with too few Bloom filter (`sieve`) hits to match.

    A window's `n_words` is a join key: it holds the item length, even if the window itself is shorter.
    """
    for rows in (
        batch[chunk] for batch in batches for chunk in text_batch_slices(batch["text"])
    ):
        words = Words(rows["text"])
        shingles = {
            size: words.shingle_hashes(size)
            for size in set(map(settings.shingle_size, lengths))
        }
        candidates = {
            size: np.flatnonzero(_in_bloom_filter(sieve.value, hashes))
            for size, hashes in shingles.items()
        }
        for n_words in lengths:
            size, width = settings.shingle_size(n_words), settings.shingle_count(
                n_words
            )
            hits = candidates[size][
                _in_bloom_filter(sieve.value, shingles[size][candidates[size]], n_words)
            ]
            window_starts = _find_candidate_windows(
                hits, settings.shared_needed(n_words), width, len(shingles[size])
            )
            window_starts = window_starts[
                words.text[window_starts] == words.text[window_starts + n_words - 1]
            ]
            for count, starts in [
                (width, window_starts),
                *_find_short_text_candidates(words, hits, n_words, settings),
            ]:
                for offsets in (
                    starts[s]
                    for s in batch_slices(
                        np.full(len(starts), count), _SHINGLES_PER_BATCH
                    )
                ):
                    location = {
                        "document": rows["document"].take(words.text[offsets]),
                        "start": words.starts[offsets],
                        "end": words.ends[offsets + count + size - 2],
                    }
                    yield pa.record_batch(
                        location
                        | _build_sketch_columns(
                            shingles[size][offsets[:, None] + np.arange(count)], n_words
                        )
                    )


def _find_short_text_candidates(
    words: Words, hits: np.ndarray, n_words: int, settings: MatchSettings
) -> list[tuple[int, np.ndarray]]:
    """Find texts shorter than `n_words` words that contain enough of the sorted `hits` to match.

    Returns their starting word offsets, grouped by shingle count.
    """
    width = settings.shingle_count(n_words)
    counts = np.diff(words.offsets) - settings.shingle_size(n_words) + 1
    is_short = (counts > 0) & (counts < width)
    starts, counts = words.offsets[:-1][is_short], counts[is_short]
    hit_counts = np.searchsorted(hits, starts + counts) - np.searchsorted(hits, starts)
    is_candidate = hit_counts / (counts + width - hit_counts) >= settings.min_similarity
    return [
        (count, starts[is_candidate & (counts == count)])
        for count in set(counts[is_candidate].tolist())
    ]


def _find_candidate_windows(
    hits: np.ndarray, min_hits: int, width: int, n_shingles: int
) -> np.ndarray:
    """Return the start offsets of all windows of `width` shingles with at least `min_hits` of the sorted `hits`."""
    last_hits = hits[min_hits - 1 :]
    earliest = np.maximum(last_hits - width + 1, 0)
    latest = np.minimum(hits[: len(last_hits)], n_shingles - width)
    earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
    return concat_ranges(earliest, np.maximum(latest - earliest + 1, 0))
