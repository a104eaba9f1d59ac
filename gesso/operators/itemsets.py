"""Helpers for counting item co-occurrences within each row's array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    expr,
    posexplode_outer,
    sort_array,
)

from gesso.functions.literals import sql_string
from gesso.operators.joins import splittable

# Up to this many allowed items are inlined as literals; larger sets use a join.
MAX_INLINED_ITEMS = 20_000


def filter_items(
    baskets: DataFrame, items_col: str, allowed_items: DataFrame
) -> DataFrame:
    """Filter each sorted array in `items_col` to the values in the single column of `allowed_items`.

    A pair is never more frequent than its rarer item, so pruning rare items first keeps the counts
    of frequent pairs exact while generating far fewer pairs.
    """
    inlined = [row[0] for row in allowed_items.limit(MAX_INLINED_ITEMS + 1).collect()]
    if len(inlined) <= MAX_INLINED_ITEMS:
        in_list = ", ".join(map(sql_string, inlined)) or "NULL"
        return baskets.withColumn(
            items_col, expr(f"filter({items_col}, item -> item IN ({in_list}))")
        )
    exploded = (
        baskets.select(items_col).distinct().withColumn("_item", explode(items_col))
    )
    matched = exploded.join(allowed_items.toDF("_item"), "_item", "left_semi")
    filtered = matched.groupBy(items_col).agg(
        sort_array(collect_list("_item")).alias("_kept")
    )
    joined = baskets.join(splittable(filtered), items_col, "left")
    return joined.withColumn(
        items_col, coalesce("_kept", F.slice(items_col, 1, 0))
    ).select(*baskets.columns)


def with_pairs(
    baskets: DataFrame, items_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode each sorted array to one row per item pair, with the lower item in `first_col`.

    Pairs are generated one at a time and are meant to be counted in the same stage, so only their
    partial counts are ever shuffled.
    """
    exploded = baskets.select(
        "*", posexplode_outer(items_col).alias("_position", first_col)
    )
    subsequent_items = expr(
        f"explode(slice({items_col}, _position + 2, size({items_col})))"
    )
    return exploded.withColumn(second_col, subsequent_items).drop(
        "_position", items_col
    )
