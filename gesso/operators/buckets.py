"""Bucketed Parquet tables as an alternative to shuffles.

Joins, windows and aggregations on a table's bucket keys need no shuffle, however often they run.
Compressed columnar text also uses a fraction of the disk space of the equivalent shuffle files.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from gesso.operators.sizing import estimated_bytes, is_small
from gesso.sources.scratch import Scratch

# A partitioning strategy for a join, window or aggregation on the given keys. The data is unchanged.
Arrange = Callable[[DataFrame, Sequence[str]], DataFrame]

_BUCKET_BYTES = 32 * 1024 * 1024
# Every task writes one file per bucket, so more buckets than this produce too many small files.
_MAX_BUCKETS = 512
_SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def bucket_count(table: DataFrame, bucket_bytes: int = _BUCKET_BYTES) -> int:
    """Choose a bucket count that uses all cores and puts at most `bucket_bytes` of a stored table in each bucket.

    Falls back to the session's shuffle partition count if that needs too many buckets or the size is unknown.
    """
    spark = table.sparkSession
    needed = math.ceil(estimated_bytes(table) / bucket_bytes)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        partitions
        if needed > _MAX_BUCKETS
        else max(needed, min(partitions, spark.sparkContext.defaultParallelism))
    )


def store_bucketed(
    rows: DataFrame, keys: Sequence[str], count: int, scratch: Scratch
) -> DataFrame:
    """Write rows to `scratch` in `count` buckets by `keys` and return the table, leaving no catalog entry.

    Each task sorts its entire output, and Spark's default input splits decompress to gigabytes of rows. To
    avoid spills, this also lowers the session's split size, unless it has been set explicitly.
    """
    spark = rows.sparkSession
    name = f"buckets_{uuid.uuid4().hex}"
    if spark.conf.get(_SPLIT_BYTES_SETTING, None) is None:
        spark.conf.set(_SPLIT_BYTES_SETTING, _BUCKET_BYTES)
    writer = (
        rows.write.bucketBy(count, *keys)
        .sortBy(*keys)
        .option("parquet.writer.version", "v2")
    )
    writer.saveAsTable(
        name, "parquet", path=f"{scratch.qualified()}/{name}", compression="zstd"
    )
    try:
        return spark.table(name).select("*")
    finally:
        spark.sql(f"DROP TABLE {name}")


def left_to_spark(rows: DataFrame, _keys: Sequence[str]) -> DataFrame:
    """Return `rows` unchanged. This no-op `Arrange` lets Spark shuffle as needed."""
    return rows


@contextmanager
def bucketing(table: DataFrame) -> Iterator[Arrange]:
    """Yield a partitioning strategy for a stored table, or data derived from it, valid within the `with` block.

    Falls back to shuffling if the table is too small to justify extra jobs or too large for a file per task and bucket.
    """
    if is_small(table) or estimated_bytes(table) > _MAX_BUCKETS * _BUCKET_BYTES:
        yield left_to_spark
    else:
        with Scratch(table.sparkSession, "buckets") as scratch:
            yield partial(store_bucketed, count=bucket_count(table), scratch=scratch)
