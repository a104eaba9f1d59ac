"""Build a dimension from a text column and link rows to it with equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, posexplode, struct

from gesso.functions.lists import item_keys, items
from gesso.functions.names import fold_name, name_key
from gesso.operators.numbering import number_rows
from gesso.operators.sizing import is_small
from gesso.schemas import Dimension


def is_stop_name(dimension: Dimension, key: Column) -> Column:
    """Return whether the stop list excludes the name with this key from the bulk build."""
    is_excluded = key.isin([fold_name(name) for name in dimension.stop_names])
    for fragment in dimension.stop_fragments:
        is_excluded |= key.contains(fold_name(fragment))
    return is_excluded


def distinct_names(
    rows: DataFrame, dimension: Dimension, order_by: Sequence[str], *, bulk: bool
) -> DataFrame:
    """Return one row per name in the dimension's source column, with its key, first spelling and first occurrence.

    `order_by` defines the order of `rows` and must end in an integer column. Values are deduplicated
    before splitting, so each distinct value is parsed only once. `bulk` applies the position limit and
    the stop list.
    """
    *leading, position = order_by
    deduplicated = rows.groupBy(dimension.cell, *leading).agg(
        F.min(position).alias(position)
    )
    if dimension.link_table:
        names = items(dimension.cell, limit=dimension.bulk_items if bulk else None)
    else:
        names = array_compact(array(dimension.cell))
    mentions = deduplicated.select(
        *order_by, posexplode(names).alias("item_no", dimension.name)
    )
    first_mention = F.min(struct(*order_by, "item_no", dimension.name)).alias(
        dimension.first
    )
    unique_names = mentions.groupBy(name_key(dimension.name).alias(dimension.key)).agg(
        first_mention
    )
    unique_names = unique_names.select("*", f"{dimension.first}.{dimension.name}")
    return (
        unique_names.filter(~is_stop_name(dimension, col(dimension.key)))
        if bulk
        else unique_names
    )


def assign_name_ids(
    names: DataFrame, dimension: Dimension, after: int = 0
) -> DataFrame:
    """Assign ids to the output of `distinct_names` in order of first occurrence."""
    if is_small(names):
        row_number = F.row_number().over(Window.orderBy(dimension.first))
        numbered = names.withColumn(dimension.id, row_number.cast("bigint") + after)
    else:
        mentions = names.select(dimension.key, f"{dimension.first}.*")
        *leading, position, item_no = mentions.drop(
            dimension.key, dimension.name
        ).columns
        numbered = number_rows(
            mentions,
            dimension.id,
            [*leading, position, item_no],
            position=position,
            after=after,
        )
    return numbered.select(dimension.id, dimension.name, dimension.key)


def with_name_keys(
    rows: DataFrame, dimension: Dimension, *, trim: bool = False
) -> DataFrame:
    """Add the join key for the dimension's source column, exploding lists to one row per distinct item.

    The bulk build doesn't trim items, so 'A, B' links only A. Inserts set `trim`.
    """
    if not dimension.link_table:
        return rows.withColumn(dimension.key, name_key(dimension.cell))
    return rows.withColumn(dimension.key, explode(item_keys(dimension.cell, trim=trim)))


def with_dimension_key(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Add each name's join key to a dimension table."""
    return table.withColumn(dimension.key, name_key(dimension.name))


def join_dimension(
    rows: DataFrame, table: DataFrame, dimension: Dimension, *, trim: bool = False
) -> DataFrame:
    """Join `rows` to the dimension `table`, adding the id and name of each match.

    List columns produce one row per link. For single-valued columns, unmatched rows are kept with nulls.
    """
    names = with_dimension_key(table, dimension).select(
        dimension.key, dimension.id, dimension.name
    )
    how = "inner" if dimension.link_table else "left"
    return (
        with_name_keys(rows, dimension, trim=trim)
        .join(names, dimension.key, how)
        .drop(dimension.key)
    )
