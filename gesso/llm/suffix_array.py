"""Distributed suffix sorting by the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

DC3 sorts the triples at positions not divisible by 3 (the sample) and replaces them with their ranks.
Recursively sorting the suffixes of this reduced string orders the sample suffixes. Any two suffixes both
reach a sample position within two steps, so a few symbols and one sample rank suffice to merge in the rest.

The input is a table of blocks: `block`, packed `symbols`, and the packed `offsets` of the block's
passages. Each sort is global across blocks. Suffixes are ordered by their first `depth` symbols, which
limits the recursion to a few levels. Suffixes with fewer symbols left in their passage are excluded.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gesso.llm.arrays import pack, concat_ranges, cumulative_count, unpack
from gesso.llm.sample_sort import (
    SortSpec,
    dense_ranks,
    rank_records,
    rank_dtype,
    as_raw_bytes,
    argsort_groups,
)
from gesso.sources.scratch import Scratch

# Up to this depth, sort directly by prefix: the key is no longer than a merge key would be.
_DIRECT_DEPTH = 7
# For each position modulo 3, the two offsets in 0..2 that lead to a sample position.
_STEPS_TO_SAMPLE = ((1, 2), (0, 1), (0, 2))
_LAYOUT_SCHEMA = "block long, offsets binary, size long"


def suffix_starts(offsets: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions in a block with at least `depth` symbols left in their passage."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - depth + 1, 0))


def rank_suffixes(
    blocks: DataFrame,
    symbol: type,
    size: int,
    depth: int,
    target: Scratch,
    bucket_records: int,
) -> DataFrame:
    """Compute the inverse suffix array of materialised blocks totalling `size` symbols and store it in `target`.

    For each `block`, `names` holds the ranks of its `suffix_starts`, as defined by `rank_records`: a rank
    is odd if and only if a neighbour in the suffix array has the same first `depth` symbols.
    """
    if depth <= _DIRECT_DEPTH:
        prefix_spec = SortSpec(
            _gram_dtype(symbol, depth),
            partial(_extract_suffix_prefixes, symbol=symbol, depth=depth),
            _rank_grams,
        )
        return target.store(rank_records(blocks, prefix_spec, size, bucket_records))

    spark = blocks.sparkSession
    sample_depth = (depth - 2) // 3
    with Scratch(spark, "sample-ranks") as rank_scratch:
        with Scratch(spark, "sample-names") as reduced_scratch:
            triple_spec = SortSpec(
                _gram_dtype(symbol, 3),
                partial(_sample_triples, symbol=symbol),
                _rank_grams,
            )
            triple_ranks = rank_records(
                blocks, triple_spec, 2 * size // 3, bucket_records
            ).withColumnRenamed("names", "symbols")
            layouts = blocks.select("block", "offsets").mapInArrow(
                _reduced_layouts, _LAYOUT_SCHEMA
            )
            reduced, metrics = reduced_scratch.measure(
                triple_ranks.join(layouts, "block"), size=F.sum("size")
            )
            sample_size = metrics["size"]
            sample_ranks = rank_suffixes(
                reduced,
                rank_dtype(size),
                sample_size,
                sample_depth,
                rank_scratch,
                bucket_records,
            )

        tail_length = depth - 3 * sample_depth
        record_dtype = np.dtype(
            [
                ("remainder", np.uint8),
                ("head", symbol, 2),
                ("ranks", rank_dtype(sample_size), 2),
                ("tail", symbol, tail_length),
            ]
        )
        merge_spec = SortSpec(
            record_dtype,
            partial(_build_merge_records, record=record_dtype, depth=depth),
            _rank_merged,
        )
        return target.store(
            rank_records(
                blocks.join(sample_ranks, "block"), merge_spec, size, bucket_records
            )
        )


def _gram_dtype(symbol: type, length: int) -> np.dtype:
    return np.dtype([("symbols", symbol, (length,))])


def _extract_grams(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    grams = np.stack([symbols[step:].take(starts) for step in range(length)], axis=1)
    return grams.ravel().view(_gram_dtype(symbols.dtype, length))


def _rank_grams(records: np.ndarray) -> np.ndarray:
    return dense_ranks(records["symbols"].T)


def _extract_suffix_prefixes(block: dict, symbol: type, depth: int) -> np.ndarray:
    return _extract_grams(
        unpack(block["symbols"], symbol),
        suffix_starts(unpack(block["offsets"], np.int64), depth),
        depth,
    )


def _sample_positions(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions congruent to 1 and to 2 modulo 3 at which a complete triple starts."""
    return np.arange(1, size - 2, 3), np.arange(2, size - 2, 3)


def _sample_triples(block: dict, symbol: type) -> np.ndarray:
    symbols = unpack(block["symbols"], symbol)
    return _extract_grams(symbols, np.concatenate(_sample_positions(len(symbols))), 3)


def _reduced_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return passage offsets in the reduced string, where each passage appears twice: for remainders 1 and 2."""
    mod1, mod2 = _sample_positions(offsets[-1])
    return np.concatenate(
        [np.searchsorted(mod1, offsets), len(mod1) + np.searchsorted(mod2, offsets[1:])]
    )


def _reduced_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reduced = [
            _reduced_offsets(unpack(offsets, np.int64))
            for offsets in batch["offsets"].to_pylist()
        ]
        layout = {
            "offsets": list(map(pack, reduced)),
            "size": [offsets[-1] for offsets in reduced],
        }
        yield pa.record_batch({"block": batch["block"], **layout})


def _build_merge_records(block: dict, record: np.dtype, depth: int) -> np.ndarray:
    """Build one record per suffix with the fields needed to compare it with any other suffix.

    Sample ranks cover a multiple of three symbols. Adding the `tail` of remaining symbols makes every
    comparison span exactly `depth` symbols, regardless of the step used. If both ranks of a suffix are
    unique, no tie-breaker is needed and its tail is zeroed.
    """
    symbols = unpack(block["symbols"], record["head"].base)
    offsets = unpack(block["offsets"], np.int64)
    ranked_depth = depth - record["tail"].shape[0]
    ranked_positions = np.concatenate(_sample_positions(len(symbols)))[
        suffix_starts(_reduced_offsets(offsets), ranked_depth // 3)
    ]
    rank_by_position = np.zeros(len(symbols), record["ranks"].base)
    rank_by_position[ranked_positions] = unpack(block["names"], rank_by_position.dtype)

    starts = suffix_starts(offsets, depth)
    records = np.empty(len(starts), record)
    records["remainder"] = remainders = starts - starts // 3 * 3
    for i, steps in enumerate(np.transpose(_STEPS_TO_SAMPLE)):
        records["head"][:, i] = symbols[i:].take(starts)
        records["ranks"][:, i] = rank_by_position.take(starts + steps.take(remainders))
    may_tie = ((records["ranks"][:, 0] | records["ranks"][:, 1]) & 1).astype(bool)
    for i in range(depth - ranked_depth):
        records["tail"][:, i] = symbols[ranked_depth + i :].take(starts) * may_tie
    return records


def _rank_merged(records: np.ndarray) -> np.ndarray:
    """Rank suffixes across the three residue classes by counting the smaller suffixes in each class.

    Each class is in two pairwise sorts. The first leaves it sorted and deduplicated for the second.
    """
    remainders = np.ascontiguousarray(records["remainder"])
    class_rows = [np.flatnonzero(remainders == remainder) for remainder in range(3)]
    class_records = [
        as_raw_bytes(records).take(rows).view(records.dtype) for rows in class_rows
    ]
    n_smaller, inverse_idx = {}, {}
    for pair in ((1, 2), (0, 1), (0, 2)):
        (step,) = set(_STEPS_TO_SAMPLE[pair[0]]) & set(_STEPS_TO_SAMPLE[pair[1]])
        keys = [
            _merge_key(class_records[remainder], remainder, step) for remainder in pair
        ]
        order, is_group_start = argsort_groups(
            [np.concatenate(columns) for columns in zip(*keys)]
        )
        split = len(class_records[pair[0]])
        is_second = order >= split
        is_distinct = is_group_start.copy()
        is_distinct[1:] |= is_second[1:] != is_second[:-1]
        distinct_idx = np.flatnonzero(is_distinct)
        # The sort is stable, so at most two suffixes remain per group: one from each class.
        pair_ranks = np.arange(
            len(distinct_idx), dtype=np.int32
        ) - ~is_group_start.take(distinct_idx)
        for remainder, in_class, offset in zip(
            pair, (~is_second, is_second), (0, split)
        ):
            class_idx = np.flatnonzero(in_class.take(distinct_idx))
            if remainder in n_smaller:
                n_smaller[remainder] += pair_ranks.take(class_idx) - np.arange(
                    len(class_idx), dtype=np.int32
                )
                continue
            n_smaller[remainder], class_positions = pair_ranks.take(
                class_idx
            ), np.flatnonzero(in_class)
            unique_rows = order.take(distinct_idx.take(class_idx)) - offset
            class_records[remainder] = (
                as_raw_bytes(class_records[remainder])
                .take(unique_rows)
                .view(records.dtype)
            )
            class_rows[remainder] = class_rows[remainder].take(
                order.take(class_positions) - offset
            )
            inverse_idx[remainder] = (
                cumulative_count(is_distinct.take(class_positions)) - 1
            )
    is_occupied = np.zeros(sum(map(len, class_records)), bool)
    for positions in n_smaller.values():
        is_occupied[positions] = True
    rank_by_position = cumulative_count(is_occupied) - 1
    ranks = np.empty(len(records), np.int32)
    for remainder, positions in n_smaller.items():
        ranks[class_rows[remainder]] = rank_by_position.take(positions).take(
            inverse_idx[remainder]
        )
    return ranks


def _merge_key(records: np.ndarray, remainder: int, step: int) -> list[np.ndarray]:
    rank = records["ranks"][:, _STEPS_TO_SAMPLE[remainder].index(step)]
    return [*records["head"].T[:step], rank, *records["tail"].T]
