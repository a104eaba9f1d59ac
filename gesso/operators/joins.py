"""Unions, keyed updates and skew-aware joins."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gesso.operators.buckets import Arrange, left_to_spark
from gesso.operators.sizing import estimated_bytes, is_small

# A key is hot if it holds at least this fraction of the rows, so there are at most 100 hot keys.
_HOT_SHARE = 0.01
_SAMPLED_BYTES = 1024 * 1024
_MIN_SAMPLED_SHARE = 1e-5
# Salts hash to arbitrary partitions, so use several per partition's worth of rows to balance the load.
_SALTS_PER_PARTITION = 16


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_labelled(label_column: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a column that holds each row's source table label."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in tables.items()
    )


def update_matched(rows: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite columns with the values, including nulls, from the row of `updates` with the same key.

    `updates` must have at most one row per key. Unmatched rows are left unchanged.
    """
    columns = [name for name in updates.columns if name != key]
    joined = rows.join(updates.select(key, struct(*columns).alias("_new")), key, "left")
    update_exprs = {
        name: expr(f"if(_new IS NULL, {name}, _new.{name})") for name in columns
    }
    return joined.withColumns(update_exprs).select(*rows.columns)


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in `batch` before a shuffle, if the batch is small.

    A small batch filters the table during the scan. With a large batch the semi join would need its
    own shuffle, so the table is returned unfiltered.
    """
    return table.join(batch.select(key), key, "left_semi") if is_small(batch) else table


def splittable(lookup: DataFrame) -> DataFrame:
    """Prepare a lookup that was just aggregated by its join key for a skewed join.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle. Rebalancing adds that shuffle and also gives Spark the lookup's actual size.
    """
    return lookup.hint("rebalance")


class HotKeys:
    """Detects a table's skewed join keys and salts them to spread their rows over several tasks.

    Each hot key gets salts in proportion to its share of the rows; null is treated like any other key.
    A row's salt is a hash of its `row_id` column, so partitioning is deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], row_id: str):
        self._keys = list(keys)
        self._row_id = row_id
        self._is_small = is_small(rows)
        self._salts = {} if self._is_small else self._count_salts(rows)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str,
        arrange: Arrange = left_to_spark,
    ) -> DataFrame:
        """Inner or left join the original rows, or rows derived from them, with `lookup`.

        Only lookup rows with hot keys are replicated, once per salt. Spark still broadcasts the lookup
        if it is small enough, and AQE handles skew in keys below the salting threshold. If `arrange`
        buckets the rows, each unsalted key stays in one task, but holds at most about 1% of the rows.
        """
        if not self._salts:
            return arrange(rows, self._keys).join(
                lookup if self._is_small else splittable(lookup), self._keys, how
            )
        cases = " ".join(
            f"WHEN {key_hash}L THEN {count}" for key_hash, count in self._salts.items()
        )
        num_salts = expr(f"CASE xxhash64({', '.join(self._keys)}) {cases} ELSE 1 END")
        salted = rows.withColumn("_salt", pmod(F.hash(self._row_id), num_salts))
        replicated_lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        join_keys = [*self._keys, "_salt"]
        return (
            arrange(salted, join_keys)
            .join(replicated_lookup, join_keys, how)
            .drop("_salt")
        )

    def _count_salts(self, rows: DataFrame) -> dict[int, int]:
        """Return a mapping from each hot key's hash to its number of salts."""
        # Estimate key frequencies from a sample. Unlike `sample`, a filter is pushed below the key computation.
        fraction = min(
            max(_SAMPLED_BYTES / estimated_bytes(rows), _MIN_SAMPLED_SHARE), 1.0
        )
        sample = rows.filter(xxhash64(self._row_id) / 2.0**64 + 0.5 <= fraction)
        key_counts = sample.groupBy(xxhash64(*self._keys).alias("key_hash")).count()
        share = col("count") / key_counts.agg(F.sum("count")).scalar()
        hot_keys = (
            key_counts.withColumn("share", share)
            .filter(col("share") >= _HOT_SHARE)
            .collect()
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return {
            row.key_hash: math.ceil(_SALTS_PER_PARTITION * num_partitions * row.share)
            for row in hot_keys
        }


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, *, row_id: str
) -> DataFrame:
    """Join `rows` with `lookup`, salting hot keys. `rows` may be sampled first, so it should be cheap to scan."""
    return HotKeys(rows, keys, row_id).join(rows, lookup, how)
