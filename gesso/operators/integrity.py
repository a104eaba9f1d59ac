"""Queries that find primary and foreign key violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count


def find_primary_key_violations(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return primary key values that are duplicated or contain a null, with their `occurrences`.

    Any extra `aggregates` are computed over the rows of each violating key.
    """
    key_counts = rows.groupBy(*key).agg(count("*").alias("occurrences"), *aggregates)
    return key_counts.filter(
        " OR ".join(["occurrences > 1", *(f"{column} IS NULL" for column in key)])
    )


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent.

    If the key may be heavily skewed, aggregate the children by it first.
    """
    return children.filter(f"{key} IS NOT NULL").join(
        parents.select(key), key, "left_anti"
    )
