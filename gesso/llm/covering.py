"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2014).

The anchors are the codewords of a covering code. Every value has a home anchor within the covering
radius, so all its matches lie within that radius plus the threshold of the same anchor and are
replicated to it. The fingerprints replicated to an anchor are called its visitors.

A code over all 64 bits would need tens of thousands of replicas per fingerprint, so the bits are split
into three slices, each with its own code. On at least one slice, two matching fingerprints differ by at
most a third of the threshold, so no match is missed. A distance of 4 has a replication factor of 45.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    posexplode,
    shiftrightunsigned,
)

from gesso.llm.arrays import batch_slices, concat_ranges, mix64
from gesso.operators.joins import union_all

# The bit offset and width of each slice.
SLICES = ((0, 21), (21, 21), (42, 22))
# Each slice uses the perfect Hamming code on its 15 lowest bits; the remaining bits are unconstrained.
_HAMMING_BITS = 15
COVERING_RADIUS = 1

_TILE_COLUMNS = ["anchor", "home_part", "visitor_part"]
_PAIRS_PER_BATCH = 1 << 20


def syndrome(value: int) -> int:
    """Return the Hamming syndrome: 0 for a codeword, otherwise the 1-based position of the bit to correct."""
    return reduce(xor, (bit + 1 for bit in range(_HAMMING_BITS) if value >> bit & 1), 0)


def anchor_masks_by_syndrome(width: int, radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of up to `radius` bits that yield a codeword, nearest first."""
    masks = [[] for _ in range(_HAMMING_BITS + 1)]
    for distance in range(radius + 1):
        for bits in combinations(range(width), distance):
            mask = sum(1 << bit for bit in bits)
            masks[syndrome(mask)].append(mask)
    return masks


def _syndrome_column(value: Column) -> Column:
    weights = [1 << parity_bit for parity_bit in range(_HAMMING_BITS.bit_length())]
    parity_masks = {
        weight: sum(1 << bit for bit in range(_HAMMING_BITS) if (bit + 1) & weight)
        for weight in weights
    }
    return sum(
        bit_count(value.bitwiseAND(mask)) % 2 * weight
        for weight, mask in parity_masks.items()
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each `fingerprint` to every `anchor` in the search radius; `is_home` flags its home anchors."""
    radius = COVERING_RADIUS + max_distance // len(SLICES)

    def replicate_slice(slice_idx: int, bit_offset: int, width: int) -> DataFrame:
        value = (
            shiftrightunsigned("fingerprint", bit_offset)
            .bitwiseAND((1 << width) - 1)
            .cast("int")
        )
        masks = from_json(
            lit(str(anchor_masks_by_syndrome(width, radius))), "array<array<int>>"
        )
        replicas = fingerprints.select(
            "fingerprint",
            posexplode(masks[_syndrome_column(value)]).alias("rank", "flip"),
        )
        anchor = value.bitwiseXOR(col("flip")) * len(SLICES) + slice_idx
        return replicas.select(
            anchor.alias("anchor"), "fingerprint", (col("rank") == 0).alias("is_home")
        )

    return union_all(
        replicate_slice(slice_idx, *slice_spec)
        for slice_idx, slice_spec in enumerate(SLICES)
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 100_000
) -> DataFrame:
    """Return edges (`from_id`, `to_id`) spanning each connected component of distinct matching fingerprints.

    Tasks emit a spanning forest of their matches, so a dense cluster yields few edges. An anchor with
    more than `tile_rows` fingerprints is split into tiles of about that size for comparison.
    """
    tiles = _assign_tiles(replicate_to_anchors(fingerprints, max_distance), tile_rows)
    sorted_tiles = tiles.repartition(*_TILE_COLUMNS).sortWithinPartitions(
        *_TILE_COLUMNS
    )
    return sorted_tiles.mapInArrow(
        partial(_find_tile_edges, max_distance=max_distance), "from_id long, to_id long"
    )


def _assign_tiles(replicas: DataFrame, tile_rows: int) -> DataFrame:
    """Assign replicas to tiles so that each (home, visitor) pair of an anchor is compared in one tile."""
    part_counts = replicas.groupBy("anchor").agg(
        greatest(ceil(count_if("is_home") / tile_rows), lit(1))
        .cast("int")
        .alias("home_parts"),
        ceil(count("*") / tile_rows).cast("int").alias("visitor_parts"),
    )
    # The three codes have 2^19 codewords in total, which bounds the size of this broadcast.
    with_part_counts = replicas.join(
        broadcast(part_counts.filter("visitor_parts > 1")), "anchor", "left"
    )
    tiles_sql = """
        CASE WHEN visitor_parts IS NULL THEN array(struct(0, 0, is_home AS col3, true)) ELSE concat(
            transform(sequence(0, home_parts - 1),
                part -> struct(part AS col1, pmod(hash(fingerprint), visitor_parts), false, true)),
            transform(if(is_home, sequence(0, visitor_parts - 1), array()),
                part -> struct(pmod(hash(fingerprint), home_parts), part AS col2, true, false))
        ) END"""
    tile_cols = inline(expr(tiles_sql)).alias(
        "home_part", "visitor_part", "is_home", "is_visitor"
    )
    return with_part_counts.select("anchor", "fingerprint", tile_cols)


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tile(batches):
        fingerprints, node_ids = np.unique(
            rows["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for home_idx, visitor_idx in _find_close_pairs(rows, max_distance):
            roots = _merge_components(roots, node_ids[home_idx], node_ids[visitor_idx])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "from_id": fingerprints[roots[non_roots]],
                "to_id": fingerprints[non_roots],
            }
        )


def _tile_ids(rows: pa.Table) -> np.ndarray:
    key_changes = [
        np.diff(rows[name].to_numpy(), prepend=-1) != 0 for name in _TILE_COLUMNS
    ]
    return np.cumsum(np.logical_or.reduce(key_changes))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    buffer = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffer, batch])
        tile_ids = _tile_ids(rows)
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        buffer = rows.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_close_pairs(
    rows: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of (home, visitor) pairs that share a tile and are within `max_distance`.

    Matching fingerprints agree on at least one of `max_distance` + 1 interleaved sets of bits. Each set
    is used as a blocking key, which avoids comparing all pairs that share the anchor.
    """
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    tile_hashes = mix64(_tile_ids(rows).astype(np.uint64))
    home_idx, visitor_idx = (
        np.flatnonzero(rows[flag].to_numpy()) for flag in ("is_home", "is_visitor")
    )
    for first_bit in range(max_distance + 1):
        keys = tile_hashes ^ (
            fingerprints
            & np.uint64(sum(1 << bit for bit in range(first_bit, 64, max_distance + 1)))
        )
        sorted_idx = visitor_idx[np.argsort(keys[visitor_idx])]
        starts = np.searchsorted(keys[sorted_idx], keys[home_idx])
        counts = np.searchsorted(keys[sorted_idx], keys[home_idx], "right") - starts
        for batch in batch_slices(counts, _PAIRS_PER_BATCH):
            src = np.repeat(home_idx[batch], counts[batch])
            dst = sorted_idx[concat_ranges(starts[batch], counts[batch])]
            is_match = (
                np.bitwise_count(fingerprints[src] ^ fingerprints[dst]) <= max_distance
            )
            yield src[is_match], dst[is_match]


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the (`src`, `dst`) edges using union-find and return the lowest node in each node's component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
