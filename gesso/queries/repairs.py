"""Queries that run each repair on freshly written tables and report what it changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gesso.operators.dimensions import join_dimension
from gesso.operators.joins import salted_join
from gesso.plans import repairs
from gesso.plans.analytics import refresh_artist_analytics
from gesso.plans.catalogue import Catalogue
from gesso.plans.duplicates import purge
from gesso.plans.history import record_history, init_history
from gesso.plans.inserts import append_new_feed_rows, apply_inserts, build_new_artists
from gesso.plans.operational import attributed_paintings
from gesso.queries.common import (
    create_loaded_warehouse,
    read_recorded_feeds,
    create_temp_warehouse,
)
from gesso.schemas import (
    ANALYTICS_KEY,
    ARTIST_FEED_FIELDS,
    INSTITUTION,
    MOVEMENT,
    STYLE,
)
from gesso.sources.inputs import read_input
from gesso.sources.warehouse import Warehouse


def backfill_style_links(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the style links that the bulk build misses in values like 'A, B'."""
    catalogue = Catalogue.open(spark, folder)
    paintings = catalogue.numbered_paintings.select("painting_id", "style")
    warehouse = create_temp_warehouse(
        spark, paintings=paintings, styles=catalogue.dimension(STYLE)
    )
    styles = warehouse.table("styles")
    with warehouse.change() as txn:
        txn.replace(
            "painting_styles", join_dimension(txn.table("paintings"), styles, STYLE)
        )
        new_links = repairs.link_padded_styles(txn)
    return new_links.join(styles, "style_id").select(
        "painting_id", "style_id", "style_name"
    )


def relink_orphan_paintings(spark: SparkSession, folder: str) -> DataFrame:
    """Link bulk-loaded paintings to late-arriving artists from the artist feed, and return those links."""
    catalogue = Catalogue.open(spark, folder)
    warehouse = create_temp_warehouse(
        spark, artists=catalogue.artists, paintings=attributed_paintings(catalogue)
    )
    with warehouse.change() as txn:
        append_new_feed_rows(txn, read_recorded_feeds(spark, folder, "artist_inserts"))
        new_artists = txn.append("artists", build_new_artists(txn))
        relinked = repairs.relink_orphans(txn)
    links = salted_join(
        relinked, new_artists, ["artist_id"], "inner", row_id="painting_id"
    )
    return links.selectExpr("painting_id", "artist_id", "seq", "artist_name AS artist")


def _create_artist_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse with the source artists, their movements and their institutions, but no paintings."""
    catalogue = Catalogue.open(spark, folder)
    warehouse = create_temp_warehouse(
        spark,
        **{dim.table: catalogue.dimension(dim) for dim in (MOVEMENT, INSTITUTION)}
    )
    with warehouse.change() as txn:
        txn.replace(
            "artists",
            join_dimension(catalogue.artists, txn.table("movements"), MOVEMENT),
        )
        txn.replace(
            "artist_institutions",
            join_dimension(
                txn.table("artists"), txn.table("institutions"), INSTITUTION
            ),
        )
    return warehouse


def merge_artist_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the artist feed by name to avoid duplicates, and return the resulting artists."""
    with _create_artist_warehouse(spark, folder).change() as txn:
        append_new_feed_rows(txn, read_recorded_feeds(spark, folder, "artist_inserts"))
        feed_records = txn.added("artist_inserts")
        repairs.merge_artists(txn, feed_records)
    insert_counts = feed_records.groupBy("artist_key").agg(count("*").alias("inserts"))
    return (
        txn.table("artists")
        .join(insert_counts, "artist_key", "left")
        .selectExpr(
            "artist_id",
            *ARTIST_FEED_FIELDS,
            "seq IS NOT NULL AS is_new",
            "coalesce(inserts, 0) AS inserts"
        )
    )


def propagate_artist_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the artist feed into a loaded warehouse, and return the inserted, updated and deleted analytics rows."""
    with create_loaded_warehouse(spark, folder).change() as txn:
        updated_artists = repairs.merge_artists(
            txn, read_input(spark, folder, "artist_inserts")
        )
        return refresh_artist_analytics(txn, updated_artists)


def artist_history(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feeds and return every artist version (SCD Type 2), with the paintings submitted while it was current."""
    warehouse = create_temp_warehouse(spark)
    with warehouse.change() as txn:
        init_history(txn, Catalogue.open(spark, folder).artists)
    apply_inserts(warehouse, read_recorded_feeds(spark, folder), [record_history])
    return warehouse.table("artist_versions").drop("artist_key")


def apply_origin_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the origin corrections, and return the analytics rows in which an origin changed."""
    with create_loaded_warehouse(spark, folder).change() as txn:
        changed_rows = repairs.correct_origins(
            txn, read_input(spark, folder, "origin_changes")
        )
    return changed_rows.select(*ANALYTICS_KEY, *repairs.ORIGIN_COLUMNS.values())


def purge_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Delete duplicate paintings, merge duplicate artists, and return the resulting analytics table."""
    with create_loaded_warehouse(spark, folder).change() as txn:
        purge(txn)
    return txn.table("analytics")
