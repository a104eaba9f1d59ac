"""Streaming queries that replay the recorded feeds in micro-batches, with a restart between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gesso.plans.catalogue import Catalogue
from gesso.plans.inserts import CASCADE_STEPS
from gesso.queries.common import (
    create_loaded_warehouse,
    read_recorded_feeds,
    create_temp_warehouse,
)
from gesso.sources.warehouse import Warehouse
from gesso.streaming import monitors
from gesso.streaming.feeds import replay


def stream_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both feeds into the warehouse, and return the appended analytics rows."""
    warehouse = create_loaded_warehouse(spark, folder)
    last_loaded_id = warehouse.snapshot().last_id("paintings")
    replay(warehouse, read_recorded_feeds(spark, folder), CASCADE_STEPS)
    return warehouse.table("analytics").filter(col("painting_id") > last_loaded_id)


def stream_styles_per_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the style counts per institution, and update them incrementally from the painting feed."""
    warehouse = create_loaded_warehouse(spark, folder)
    with warehouse.change() as txn:
        monitors.store_style_counts(txn)
    replay(
        warehouse,
        read_recorded_feeds(spark, folder, "painting_inserts"),
        [*CASCADE_STEPS, monitors.update_style_counts],
    )
    return warehouse.table("style_counts")


def stream_artist_year_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known artists in the painting feed, with their active year ranges extended to cover its dates."""
    warehouse = create_temp_warehouse(
        spark, artists=Catalogue.open(spark, folder).artists
    )
    steps = [monitors.record_painter_activity, monitors.widen_artist_years]
    replay(warehouse, read_recorded_feeds(spark, folder, "painting_inserts"), steps)
    active_artists = warehouse.table("artists").join(
        monitors.aggregate_painter_activity(warehouse.table("painter_activity")),
        "artist_key",
    )
    return active_artists.select(
        "artist_id", "new_paintings", "first_year", "last_year"
    )


def stream_daily_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily data quality metrics for the painting feed: inserts, missing and unknown artists, and missing dates."""
    warehouse = _create_artist_name_warehouse(spark, folder)
    replay(
        warehouse,
        read_recorded_feeds(spark, folder, "painting_inserts"),
        [monitors.count_daily_inserts],
    )
    return warehouse.table("daily_inserts")


def stream_late_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Find paintings by an unknown artist whose record arrived up to a week later, leaving two artist rows."""
    warehouse = _create_artist_name_warehouse(spark, folder)
    replay(warehouse, read_recorded_feeds(spark, folder), [monitors.flag_late_artists])
    return warehouse.table("late_artists")


def _create_artist_name_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return create_temp_warehouse(
        spark,
        artists=Catalogue.open(spark, folder).artists.select(
            "artist_id", "artist_name"
        ),
    )
