"""Gapless surrogate ids in a given order, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, shiftright

from gesso.operators.buckets import Arrange, left_to_spark
from gesso.operators.sizing import is_small, is_tiny

# Consecutive positions are grouped into blocks, blocks into regions, and regions recursively into larger ones.
_BLOCK_BITS = 12
_REGION_BITS = 18


def number_rows(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str],
    *,
    position: str | None = None,
    after: int = 0,
    arrange: Arrange = left_to_spark,
) -> DataFrame:
    """Add the sequential id column `name`, starting at `after + 1` and ordered by the unique key `order_by`.

    `position` is the key column used for partitioning, the first by default. It must be a high-cardinality
    integer, such as a row id. Columns before it should have low cardinality.

    Rows are numbered within blocks of consecutive positions, and each block is offset by the number of
    preceding rows. The rows are repartitioned once, by `arrange` or a shuffle. The ids depend only on
    row values, so they are deterministic across task retries and file layouts.
    """
    if is_tiny(rows):
        return rows.withColumn(
            name, row_number().over(Window.orderBy(*order_by)).cast("bigint") + after
        )
    position = position or order_by[0]
    prefix = list(order_by[: order_by.index(position)])
    block_key = [*prefix, "_block"]
    partitioned = arrange(
        rows.withColumn("_block", shiftright(position, _BLOCK_BITS)), block_key
    )
    return (
        partitioned.withColumn(
            name, row_number().over(Window.partitionBy(block_key).orderBy(*order_by))
        )
        .join(
            _block_offsets(partitioned.groupBy(block_key).count(), prefix),
            block_key,
            "left",
        )
        .withColumn(name, expr(f"{name} + _offset + {after}L"))
        .drop("_block", "_offset")
    )


def _block_offsets(
    blocks: DataFrame, prefix: Sequence[str], bits: int = 64 - _BLOCK_BITS
) -> DataFrame:
    """Compute the number of rows preceding each block. `bits` is the bit width of the block ids.

    When there are many blocks, counts are summed within regions and then across regions, so no window
    holds more than 2^18 totals per `prefix` value, regardless of how the positions are distributed.
    """
    block_key = [*prefix, "_block"]
    region_key = [*prefix, "_region"]
    if bits <= _REGION_BITS or is_small(blocks):
        return blocks.select(*block_key, _rows_before([], block_key).alias("_offset"))
    with_region = blocks.withColumn("_region", shiftright("_block", _REGION_BITS))
    regions = with_region.groupBy(region_key).sum("count").toDF(*block_key, "count")
    return (
        with_region.withColumn("_in_region", _rows_before(region_key, ["_block"]))
        .join(
            _block_offsets(regions, prefix, bits - _REGION_BITS).toDF(
                *region_key, "_before_region"
            ),
            region_key,
            "left",
        )
        .selectExpr(*block_key, "_before_region + _in_region AS _offset")
    )


def _rows_before(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    ) - col("count")
