"""Running aggregates over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

_BLOCK_BITS = 20


def with_preceding_aggregates(
    rows: DataFrame,
    group_by: str,
    position: str,
    *,
    latest: Sequence[str] = (),
    summed: Sequence[str] = (),
) -> DataFrame:
    """Add `earlier_NAME` columns that aggregate the preceding rows of each group, ordered by `position`.

    Columns in `latest` yield the last non-null value, and those in `summed` a running sum starting at 0.
    `position` must be an integer that is unique within its group. Groups are split into blocks of consecutive
    positions, so the group-wide window needs only one row per block to compute the values carried into each.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        sums = {name: coalesce(F.sum(name).over(frame), lit(0)) for name in summed}
        return sums | {
            name: last(name, ignorenulls=True).over(frame) for name in latest
        }

    with_block = rows.withColumn("_block", shiftright(position, _BLOCK_BITS))
    block_totals = with_block.groupBy(group_by, "_block").agg(
        *(
            max_by(name, when(isnotnull(name), col(position))).alias(name)
            for name in latest
        ),
        *(F.sum(name).alias(name) for name in summed),
    )
    across_blocks = aggregate_preceding(Window.partitionBy(group_by).orderBy("_block"))
    carry_in = block_totals.withColumns(across_blocks).select(
        group_by, "_block", struct(*across_blocks).alias("_in")
    )
    within_block = aggregate_preceding(
        Window.partitionBy(group_by, "_block").orderBy(position)
    )
    aggregates = {
        f"earlier_{name}": coalesce(within_block[name], f"_in.{name}")
        for name in latest
    }
    aggregates |= {
        f"earlier_{name}": within_block[name] + col(f"_in.{name}") for name in summed
    }
    return (
        with_block.join(carry_in, [group_by, "_block"])
        .withColumns(aggregates)
        .drop("_block", "_in")
    )
