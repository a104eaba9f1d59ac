"""Data quality reports for validating the warehouse after a load or subsequent inserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from gesso.operators.integrity import find_primary_key_violations, find_orphans
from gesso.operators.joins import union_labelled
from gesso.operators.ranking import paginate
from gesso.schemas import (
    ANALYTICS_KEY,
    DIMENSIONS,
    FOREIGN_KEYS,
    ID_COLUMNS,
    PRIMARY_KEYS,
)
from gesso.sources.warehouse import Snapshot

# Maps each `table_summary` metric to the tables it applies to and the column that must be non-null.
_COMPLETENESS_COLUMNS = {
    "linked_rows": {"artists": "movement_id", "paintings": "artist_id"},
    "dated_rows": {"movements": "period_start", "styles": "first_date"},
    "located_rows": {dimension.table: "origin" for dimension in DIMENSIONS},
}
_LABEL_COLUMNS = {
    "artists": "artist_name",
    "paintings": "artist_name",
    **{dimension.table: dimension.name for dimension in DIMENSIONS},
}


class IntegrityError(Exception):
    """Raised when stored tables violate a primary or foreign key constraint."""


def key_violations(snapshot: Snapshot) -> DataFrame:
    """Return one row per violated primary or foreign key constraint, with the number of offending rows."""
    tables = {name: snapshot.table(name) for name in PRIMARY_KEYS}
    violations = {
        f"primary key of {name}": find_primary_key_violations(tables[name], key)
        for name, key in PRIMARY_KEYS.items()
    }
    for child, column, parent in FOREIGN_KEYS:
        reference_counts = (
            tables[child].groupBy(column).agg(F.count("*").alias("occurrences"))
        )
        violations[f"foreign key {child}.{column}"] = find_orphans(
            reference_counts, tables[parent], column
        )
    counts = union_labelled(
        "rule", {rule: rows.select("occurrences") for rule, rows in violations.items()}
    )
    return counts.groupBy("rule").agg(F.sum("occurrences").alias("offending_rows"))


def check_keys(snapshot: Snapshot) -> None:
    """Raise `IntegrityError` on any key violation. Inside a transaction, this prevents the commit."""
    violations = key_violations(snapshot).collect()
    if violations:
        raise IntegrityError(
            "; ".join(sorted(f"{rule}: {count} rows" for rule, count in violations))
        )


def table_summary(snapshot: Snapshot) -> DataFrame:
    """Return each operational table's row count and its non-null foreign key, year and origin counts."""

    def summarise(table: str) -> DataFrame:
        completeness_exprs = (
            (
                f"count({columns[table]}) AS {name}"
                if table in columns
                else f"bigint(NULL) AS {name}"
            )
            for name, columns in _COMPLETENESS_COLUMNS.items()
        )
        return snapshot.table(table).selectExpr(
            "count(*) AS row_count", *completeness_exprs
        )

    return union_labelled(
        "table_name", {table: summarise(table) for table in PRIMARY_KEYS}
    )


def key_summary(snapshot: Snapshot) -> DataFrame:
    """Return the row count, distinct key count and maximum id of each table, including analytics.

    A lost or duplicated batch shows up as a mismatch between these values.
    """

    def summarise(table: str, key: tuple[str, ...]) -> DataFrame:
        max_id_expr = (
            f"max({ID_COLUMNS[table]})" if table in ID_COLUMNS else "bigint(NULL)"
        )
        key_counts = snapshot.table(table).groupBy(*key).count()
        return key_counts.selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS distinct_keys",
            f"{max_id_expr} AS max_id",
        )

    keys = {**PRIMARY_KEYS, "analytics": ANALYTICS_KEY}
    return union_labelled(
        "table_name", {table: summarise(table, key) for table, key in keys.items()}
    )


def head_and_tail_rows(
    snapshot: Snapshot, head_size: int = 100, tail_size: int = 5
) -> DataFrame:
    """Return the keys and names of the first and last rows of every operational table, by primary key."""

    def get_head_and_tail(table: str, key: tuple[str, ...]) -> DataFrame:
        rows = snapshot.table(table)
        samples = {
            "first": paginate(rows, key, head_size),
            "newest": paginate(rows, [desc(column) for column in key], tail_size),
        }
        return union_labelled("side", samples).selectExpr(
            "side",
            "row_no",
            f"{key[0]} AS first_id",
            f"{key[1] if len(key) > 1 else 'bigint(NULL)'} AS second_id",
            f"{_LABEL_COLUMNS.get(table, 'string(NULL)')} AS label",
        )

    return union_labelled(
        "table_name",
        {table: get_head_and_tail(table, key) for table, key in PRIMARY_KEYS.items()},
    )


def head_and_tail_analytics(
    snapshot: Snapshot, head_size: int = 20, tail_size: int = 5
) -> DataFrame:
    """Return the first and last rows of the analytics table by key, with names in code point order."""
    rows = snapshot.table("analytics")
    descending = [desc(column) for column in ANALYTICS_KEY]
    return union_labelled(
        "side",
        {
            "first": paginate(rows, ANALYTICS_KEY, head_size),
            "newest": paginate(rows, descending, tail_size),
        },
    )
