"""End-to-end warehouse jobs that run from the sources and report on the tables they wrote."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gesso.operators.joins import union_all, union_labelled
from gesso.plans import lifecycle
from gesso.plans.catalogue import Catalogue
from gesso.plans.inserts import CASCADE_STEPS, apply_inserts, extend_catalogue
from gesso.plans.inspection import (
    head_and_tail_analytics,
    head_and_tail_rows,
    table_summary,
)
from gesso.plans.marts import (
    COUNTING_MARTS,
    MARTS,
    PUBLISHED_TABLES,
    refresh_published_tables,
    publish,
)
from gesso.queries.common import (
    create_loaded_warehouse,
    csv_copy,
    read_recorded_feeds,
    create_temp_warehouse,
)
from gesso.sources.scratch import Scratch, materialize

_REPORTING_MARTS = (
    "styles_per_institution",
    "styles_per_movement",
    "paintings_per_artist",
    "paintings_per_movement",
)


def _union_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Union several counting marts, renaming each one's institution, movement or artist column to `subject`."""
    column_renames = dict.fromkeys(("institution", "movement", "artist"), "subject")
    return union_labelled(
        "mart",
        {name: df.withColumnsRenamed(column_renames) for name, df in marts.items()},
    )


def _collect_table_metrics(
    reader: SparkSession, database: str, names: tuple[str, ...], moment: str
) -> DataFrame:
    """Snapshot the row counts and `amount` totals of published tables and views, as seen by the `reader` session."""

    def compute_metrics(name: str) -> DataFrame:
        amount_expr = (
            "coalesce(sum(amount), 0)" if name in COUNTING_MARTS else "bigint(NULL)"
        )
        metric_exprs = (
            f"'{name}' AS name",
            f"count(*) AS rows_{moment}",
            f"{amount_expr} AS amount_{moment}",
        )
        return reader.table(f"{database}.{name}").selectExpr(*metric_exprs)

    refresh_published_tables(reader, database)
    return materialize(union_all(map(compute_metrics, names)))


def run_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV sources, apply both feeds, and return the union of the published reporting marts."""
    with csv_copy(spark, folder) as sources:
        warehouse = lifecycle.run(
            spark,
            sources,
            Scratch(spark, "warehouse").path,
            read_recorded_feeds(spark, folder),
        )
    marts = {
        mart: spark.table(f"{warehouse.database}.{mart}") for mart in _REPORTING_MARTS
    }
    return _union_marts(marts).select("mart", "subject", "style", "amount")


def build_operational_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build and validate the seven operational tables from CSV, and return summary counts for each."""
    warehouse = create_temp_warehouse(spark)
    with csv_copy(spark, folder) as sources, lifecycle.csv_catalogue(
        spark, sources
    ) as catalogue:
        lifecycle.build(warehouse, catalogue, analytics=False, check=True)
    return table_summary(warehouse.snapshot())


def build_analytics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bulk build and return the stored analytics table: one row per painting, institution and style."""
    return create_loaded_warehouse(spark, folder).table("analytics")


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the analytics table from the sources and all inserts, using the bulk build rules."""
    warehouse = create_temp_warehouse(spark)
    apply_inserts(warehouse, read_recorded_feeds(spark, folder), steps=())
    lifecycle.refresh(warehouse, Catalogue.open(spark, folder))
    return warehouse.table("analytics")


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven marts once, and collect each view's metrics before and after applying the painting feed."""
    warehouse = create_loaded_warehouse(spark, folder)
    collect_metrics = partial(_collect_table_metrics, spark, publish(warehouse), MARTS)
    metrics_before = collect_metrics("before")
    apply_inserts(
        warehouse, read_recorded_feeds(spark, folder, "painting_inserts"), CASCADE_STEPS
    )
    return metrics_before.join(collect_metrics("after"), "name").selectExpr(
        "name AS view_name",
        "rows_before",
        "rows_after",
        "amount_before",
        "amount_after",
    )


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables and marts, and collect metrics from another session after the build, both feeds and a rebuild."""
    warehouse = create_loaded_warehouse(spark, folder)
    collect_metrics = partial(
        _collect_table_metrics,
        spark.newSession(),
        publish(warehouse),
        (*PUBLISHED_TABLES, *MARTS),
    )
    metrics = collect_metrics("built")
    apply_inserts(warehouse, read_recorded_feeds(spark, folder), CASCADE_STEPS)
    metrics = metrics.join(collect_metrics("inserted"), "name")
    lifecycle.refresh(warehouse, Catalogue.open(spark, folder))
    return metrics.join(collect_metrics("rebuilt"), "name").selectExpr(
        "name AS object_name",
        f"if(name IN {MARTS}, 'view', 'table') AS kind",
        *(
            f"{metric}_{stage}"
            for metric in ("rows", "amount")
            for stage in ("built", "inserted", "rebuilt")
        ),
    )


def preview_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 and latest 5 rows of each operational table, after the bulk load and both feeds."""
    warehouse = create_loaded_warehouse(spark, folder, analytics=False)
    apply_inserts(warehouse, read_recorded_feeds(spark, folder), [extend_catalogue])
    return head_and_tail_rows(warehouse.snapshot())


def preview_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 and latest 5 rows of the analytics table, after the bulk load and both feeds."""
    warehouse = create_loaded_warehouse(spark, folder)
    apply_inserts(warehouse, read_recorded_feeds(spark, folder), CASCADE_STEPS)
    return head_and_tail_analytics(warehouse.snapshot())


def preview_marts(spark: SparkSession, folder: str, *, count: int = 20) -> DataFrame:
    """Return the first `count` rows of each published counting mart, numbered in the mart's sort order."""
    database = publish(create_loaded_warehouse(spark, folder))
    previews = {
        name: mart.opening_rows(spark.table(f"{database}.{name}"), count)
        for name, mart in COUNTING_MARTS.items()
    }
    return _union_marts(previews).select("mart", "row_no", "subject", "style", "amount")
