"""Partition documents into size-balanced shards using histogram sort (Kalé and Krishnan, 1993).

Splitters are computed on a narrow table of keys and sizes by iteratively refining histograms of exact
byte counts. The full documents are then shuffled only once.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    get,
    left,
    lit,
    octet_length,
    row_number,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from gesso.llm.columns import hex_digits, text_or_empty
from gesso.sources.scratch import Scratch

ROW_OVERHEAD_BYTES = 16
_TEXT_DIGITS = 16
# Each refinement extends an unresolved prefix by two hex digits, giving 256 probes.
_PROBE_DIGITS = 2


class Splitter(NamedTuple):
    """A key boundary, with the exact byte and row counts below it."""

    key: str
    bytes_below: int
    rows_below: int


class SplitTarget(NamedTuple):
    """The target byte count below a splitter, and the allowed deviation in bytes."""

    bytes_below: float
    slack: float


def stored_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text (zero for null) plus a fixed overhead."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def _sort_key() -> Column:
    """Return a hex sort key that orders the corpus pseudo-randomly while keeping identical texts adjacent."""
    return concat(hex_digits(xxhash64(text_or_empty())), hex_digits(xxhash64("doc_id")))


def assign_shards(
    docs: DataFrame, n_shards: int, *, tolerance: float = 0.002
) -> DataFrame:
    """Add each row's `shard` and its consecutive `slot` within that shard, both zero-based and in sort key order.

    Each boundary deviates from an even byte split by at most `tolerance` times the shard size or half the
    largest document, whichever is greater. Identical texts share a shard unless that would exceed this bound.
    Each shard is sorted as multiple ranges, so shard size does not limit parallelism.

    All rows and columns are preserved; an existing `shard` or `slot` column is replaced. Null texts are treated
    as empty and null IDs as equal. Rows with the same ID and text get adjacent slots in the same shard,
    even if that exceeds the bound. If there are fewer documents than shards, some shards are empty.
    """
    spark = docs.sparkSession
    with Scratch(spark, "sharding") as scratch:
        keys = docs.select(_sort_key().alias("key"), stored_size().alias("size"))
        keys, metrics = scratch.measure(
            keys, total=F.sum("size"), largest=F.max("size")
        )
        total_bytes = metrics["total"] or 0
        max_doc_bytes = metrics["largest"] or 0
        shard_targets = _even_split_targets(total_bytes, n_shards, tolerance)
        task_targets = _even_split_targets(
            total_bytes, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 0.5
        )
        splitters = find_splitters(
            keys, shard_targets + task_targets, whole_group_bytes=max_doc_bytes
        )

    lower_bound = Splitter("", 0, 0)
    shard_starts = [lower_bound, *sorted(splitters[: len(shard_targets)])]
    range_starts = sorted({lower_bound, *splitters})
    shard_by_range = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        s.rows_below - shard_starts[shard].rows_below
        for s, shard in zip(range_starts, shard_by_range)
    ]

    rows = docs.select(struct("*").alias("row"), _sort_key().alias("key"))
    rows = rows.withColumn(
        "range", _search_boundaries([start.key for start in range_starts], col("key"))
    )
    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return rows.select(
        *(col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns),
        _array_literal(shard_by_range, "int")[col("range")].alias("shard"),
        (_array_literal(slot_offsets, "long")[col("range")] + index_in_range).alias(
            "slot"
        ),
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents to a new directory as Parquet, partitioned into `shard=N` subdirectories."""
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _even_split_targets(
    total: int, n_parts: int, tolerance: float
) -> list[SplitTarget]:
    return [
        SplitTarget(total * part / n_parts, total * tolerance / n_parts)
        for part in range(1, n_parts)
        if total
    ]


def find_splitters(
    keys: DataFrame, targets: Sequence[SplitTarget], whole_group_bytes: int
) -> list[Splitter]:
    """Find a splitter for each target, given a DataFrame with `key` and `size` columns.

    Each refinement runs one aggregation for all pending targets. A target resolves to the nearest edge of
    its bin once that edge is within tolerance or the bin is indivisible: a single key, or identical texts
    totalling at most `whole_group_bytes`. Otherwise the bin is refined in the next iteration.
    """
    resolved: dict[int, Splitter] = {}
    pending = dict.fromkeys(range(len(targets)), Splitter("", 0, 0))
    while pending:
        histograms = _collect_histograms(
            keys, {start.key for start in pending.values()}
        )
        edges = {
            start: _bin_edges(start, histograms[start.key])
            for start in set(pending.values())
        }
        for target_index, start in list(pending.items()):
            target = targets[target_index]
            bin_index = (
                bisect_left(
                    edges[start], target.bytes_below, key=lambda edge: edge.bytes_below
                )
                - 1
            )
            lower, upper = edges[start][bin_index : bin_index + 2]
            nearest = min(
                lower,
                upper,
                key=lambda edge: abs(edge.bytes_below - target.bytes_below),
            )
            row = histograms[start.key][bin_index]
            prefix = commonprefix([row.lowest, row.highest])
            indivisible = row.lowest == row.highest or (
                len(prefix) >= _TEXT_DIGITS and row.bytes <= whole_group_bytes
            )
            if (
                indivisible
                or abs(nearest.bytes_below - target.bytes_below) <= target.slack
            ):
                resolved[target_index] = nearest
                del pending[target_index]
            else:
                pending[target_index] = lower._replace(key=prefix)
    return [resolved[target_index] for target_index in range(len(targets))]


def _collect_histograms(
    keys: DataFrame, prefixes: Collection[str]
) -> dict[str, list[Row]]:
    """Collect the non-empty bins (at most 256) for each of the disjoint prefixes, in key order."""
    by_length = defaultdict(list)
    for prefix in prefixes:
        by_length[len(prefix)].append(prefix)
    prefix_columns = {length: substring("key", 1, length) for length in by_length}
    prefix = coalesce(
        *(
            when(column.isin(by_length[length]), column)
            for length, column in prefix_columns.items()
        )
    )
    matching_keys = keys.withColumn("prefix", prefix).filter("prefix IS NOT NULL")
    bins = matching_keys.groupBy(
        "prefix", left("key", F.length("prefix") + _PROBE_DIGITS)
    ).agg(
        F.sum("size").alias("bytes"),
        count("*").alias("rows"),
        F.min("key").alias("lowest"),
        F.max("key").alias("highest"),
    )
    histograms = defaultdict(list)
    for row in sorted(bins.collect(), key=lambda row: row.lowest):
        histograms[row.prefix].append(row)
    return histograms


def _bin_edges(start: Splitter, bins: Sequence[Row]) -> list[Splitter]:
    """Return `start` followed by the exclusive upper boundary of each bin."""

    def get_upper_edge(lower: Splitter, row: Row) -> Splitter:
        return Splitter(
            row.highest + "0",
            lower.bytes_below + row.bytes,
            lower.rows_below + row.rows,
        )

    return list(accumulate(bins, get_upper_edge, initial=start))


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is passed to Spark as a single string, regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def _search_boundaries(boundaries: Sequence[str], key: Column) -> Column:
    """Binary search for the range containing `key`. Boundaries must be sorted, with the first below all keys."""
    bounds = _array_literal(boundaries, "string")
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda i, step: i + when(get(bounds, i + step) <= key, step).otherwise(0),
    )
