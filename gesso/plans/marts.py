"""The seven data marts built on the analytics table.

Six of them rank counts. The marts are published as SQL views; reports can also rank counts computed
directly from the sources, without an analytics table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gesso.functions.lists import sorted_list_sql
from gesso.functions.names import NAME_COLLATION, fold_sql
from gesso.operators.ranking import paginate, with_global_rank, with_group_rank
from gesso.schemas import PRIMARY_KEYS
from gesso.sources.warehouse import Warehouse

PUBLISHED_TABLES = (*PRIMARY_KEYS, "analytics")

_PAINTING_COLUMNS = (
    "painting_id",
    "artist",
    "gender",
    "birth_year",
    "nationality",
    "citizenship",
    "movement",
    "earliest_year_of_movement",
    "movement_origin",
)
_LISTED_COLUMNS = ("institution", "institution_location", "style", "style_origin")
GROUPED_COLUMNS = (
    *_PAINTING_COLUMNS,
    *(f"{name}s" for name in _LISTED_COLUMNS),
    "tags_of_painting",
)


class CountingMart(NamedTuple):
    """A mart of counts (`amount`) grouped by the `names` columns, ranked (`place`) within `group` or globally.

    Single-column marts count distinct paintings. Two-column marts count analytics rows, excluding
    movement/style pairs with the same name, which are uninformative.
    """

    names: tuple[str, ...]
    group: str | None = None
    ascending: bool = False

    @property
    def order(self) -> list[str]:
        """SQL sort expressions for a deterministic output order: by group, then rank, then name."""
        sort_columns = [
            *([self.group] if self.group else []),
            "place",
            *(name for name in self.names if name != self.group),
        ]
        sort_keys = (
            [name] if name == "place" else [f"{name} COLLATE {NAME_COLLATION}", name]
            for name in sort_columns
        )
        return [key for column_keys in sort_keys for key in column_keys]

    def present(self, counts: DataFrame) -> DataFrame:
        """Rank and sort a DataFrame containing the mart's `names` columns and `amount`."""
        counts = counts.select(*self.names, "amount")
        if self.group:
            ranked = with_group_rank(counts, self.group, "amount")
        else:
            ranked = with_global_rank(counts, "amount", ascending=self.ascending)
        return ranked.orderBy(*map(expr, self.order))

    def opening_rows(self, ranked: DataFrame, count: int) -> DataFrame:
        """Return the first `count` rows in the mart's sort order, numbered in `row_no`."""
        return paginate(ranked, list(map(expr, self.order)), count)

    def statement(self, analytics: str) -> str:
        """Build the mart's SQL for the given table. Global ranks use distinct amounts, as in `with_global_rank`."""
        columns = ", ".join(self.names)
        not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in self.names)
        source = (
            analytics
            if len(self.names) > 1
            else f"(SELECT DISTINCT painting_id, {columns} FROM {analytics})"
        )
        counts_sql = f"SELECT {columns}, count(*) AS amount FROM {source} WHERE {not_null_filter} GROUP BY {columns}"
        if {"movement", "style"} == set(self.names):
            # Referencing an aggregate prevents predicate pushdown, so names are folded only on the few aggregated rows.
            counts_sql += f" HAVING {fold_sql('movement')} <> {fold_sql('if(count(*) > 0, style, NULL)')}"
        order_by = "amount" if self.ascending else "amount DESC"
        if self.group:
            rank_sql = f"bigint(rank() OVER (PARTITION BY {self.group} ORDER BY {order_by})) AS place FROM counts"
        else:
            amount_ranks_sql = f"sum(count(*)) OVER (ORDER BY {order_by}) - count(*) + 1 AS place FROM counts GROUP BY amount"
            rank_sql = f"place FROM counts JOIN (SELECT amount, {amount_ranks_sql}) places USING (amount)"
        hint = "" if self.group else "/*+ BROADCAST(places) */"
        return f"WITH counts AS ({counts_sql}) SELECT {hint} {columns}, amount, {rank_sql} ORDER BY {', '.join(self.order)}"


COUNTING_MARTS = {
    "styles_per_institution": CountingMart(
        ("institution", "style"), group="institution"
    ),
    "styles_per_movement": CountingMart(("movement", "style"), group="movement"),
    "movements_per_style": CountingMart(("movement", "style"), group="style"),
    "movement_style_pairs": CountingMart(("style", "movement")),
    "paintings_per_artist": CountingMart(("artist",)),
    "paintings_per_movement": CountingMart(("movement",), ascending=True),
}
MARTS = ("grouped_paintings", *COUNTING_MARTS)


def collect_sorted_lists(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Group by `key` and collect each column's distinct values into a sorted list, under its plural name."""
    return rows.groupBy(key).agg(*(expr(_list_agg_sql(name)) for name in columns))


def count_rows(analytics: DataFrame, *columns: str) -> DataFrame:
    """Count analytics rows as `amount`, grouped by `columns`, excluding rows where any of them is null."""
    non_null_rows = analytics.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )
    return non_null_rows.groupBy(*columns).agg(F.count("*").alias("amount"))


def publish(warehouse: Warehouse, database: str | None = None) -> str:
    """Register the eight tables and seven marts in a Spark catalog database, and return the database name.

    Any session sharing the catalog can query them by name. The marts are views and store no data.
    """
    database = database or warehouse.database
    warehouse.register(PUBLISHED_TABLES, database)
    sql_builders = {name: mart.statement for name, mart in COUNTING_MARTS.items()} | {
        "grouped_paintings": _grouped_paintings_sql
    }
    for name, build_sql in sql_builders.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {build_sql(f'{database}.analytics')}"
        )
    return database


def refresh_published_tables(spark: SparkSession, database: str) -> None:
    """Invalidate the session's cached file listings for the published tables, so it sees other sessions' changes."""
    for name in PUBLISHED_TABLES:
        spark.catalog.refreshTable(f"{database}.{name}")


def _list_agg_sql(name: str) -> str:
    return f"{sorted_list_sql(f'collect_set({name})')} AS {name}s"


def _grouped_paintings_sql(analytics: str) -> str:
    """Build SQL for one row per painting. Attributes use `first` rather than GROUP BY, so Spark can prune them."""
    columns = {name: f"first({name}) AS {name}" for name in GROUPED_COLUMNS}
    columns |= {
        "painting_id": "painting_id",
        **{f"{name}s": _list_agg_sql(name) for name in _LISTED_COLUMNS},
    }
    return f"SELECT {', '.join(columns.values())} FROM {analytics} GROUP BY painting_id"
