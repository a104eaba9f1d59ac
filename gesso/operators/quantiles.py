"""Exact quantiles of low-cardinality values, such as years, computed from a histogram."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def with_cumulative_counts(
    histogram: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add the group `total` and running total `so_far` to a histogram with a `count` per group and value."""
    window = Window.partitionBy(*group_by)
    return histogram.withColumns(
        {
            "total": F.sum("count").over(window),
            "so_far": F.sum("count").over(window.orderBy(value_column)),
        }
    )


def quantile(value_column: str, percent: int) -> Column:
    """Build an aggregate that returns the lowest value whose cumulative frequency reaches `percent`.

    Apply it to the grouped output of `with_cumulative_counts`.
    """
    return expr(f"min({value_column}) FILTER (WHERE 100 * so_far >= {percent} * total)")
