"""Top-N selection, ranking and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, expr, row_number


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in `row_no`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `count` rows per task.
    """
    row_no = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = rows.withColumn("row_no", row_no).filter(f"row_no <= {count}")
    return top_rows.withColumn("row_no", expr("bigint(row_no)"))


def keep_first(
    rows: DataFrame, group_by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by keeping the first row of each group. Null keys form a group like any other."""
    return top_per_group(rows, group_by, order_by, 1).drop("row_no")


def with_group_rank(rows: DataFrame, group_by: str, value_column: str) -> DataFrame:
    """Add `place`, the rank within each group by descending `value_column`. Intended for aggregated rows."""
    rank = F.rank().over(Window.partitionBy(group_by).orderBy(desc(value_column)))
    return rows.withColumn("place", rank.cast("bigint"))


def with_global_rank(
    rows: DataFrame, count_column: str, *, ascending: bool = False
) -> DataFrame:
    """Add `place`, the global rank by `count_column` (descending by default), with gaps after ties.

    Only the distinct counts are ranked. Counts that sum to n have fewer than sqrt(2n) distinct values
    (1.4 million for a trillion), so they are safe to sort in one task and to broadcast.
    """
    order = asc(count_column) if ascending else desc(count_column)
    tie_counts = rows.groupBy(count_column).agg(F.count("*").alias("tied"))
    rank = F.sum("tied").over(Window.orderBy(order)) - col("tied") + 1
    ranks = tie_counts.select(count_column, rank.alias("place"))
    return rows.join(broadcast(ranks), count_column, "left").select(
        *rows.columns, "place"
    )


def paginate(
    rows: DataFrame, order_by: Sequence[Column | str], page_size: int, *, skip: int = 0
) -> DataFrame:
    """Return `page_size` rows at offset `skip`, with their overall position as `row_no`.

    `order_by` must define a total order. Each task keeps only its top `skip + page_size` rows, which
    avoids a global sort.
    """
    row_no = row_number().over(Window.orderBy(*order_by)).cast("bigint") + skip
    return (
        rows.orderBy(*order_by)
        .offset(skip)
        .limit(page_size)
        .select(row_no.alias("row_no"), "*")
    )
