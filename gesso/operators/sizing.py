"""Table size estimates and the partitioning decisions based on them."""

from pyspark.sql import DataFrame

# A table below this size is read by a few tasks at most, and key skew cannot overload any of them.
# This config key overrides the threshold per session. It affects query plans but not results.
SMALL_TABLE_SETTING = "spark.gesso.smallTableBytes"
_SMALL_TABLE_BYTES = 16 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based estimate of a table's size, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether the table is known to be small. A table of unknown size is treated as large."""
    return estimated_bytes(rows) <= _small_table_threshold(rows)


def is_tiny(rows: DataFrame) -> bool:
    """Return whether the table is so small that processing it in one task is faster than scheduling a shuffle."""
    return estimated_bytes(rows) <= _small_table_threshold(rows) // 8


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce a tiny table to one partition so that Spark can group and sort it without a shuffle."""
    return rows.coalesce(1) if is_tiny(rows) else rows


def _small_table_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SMALL_TABLE_SETTING, str(_SMALL_TABLE_BYTES)))


def repartition_if_small(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition a small table across all cores before work that costs far more per row than a shuffle.

    Spark sizes tasks by input bytes, so it would otherwise run that work in one or two tasks. A large
    table already has enough partitions and isn't shuffled.
    """
    if not is_small(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, row_id)
