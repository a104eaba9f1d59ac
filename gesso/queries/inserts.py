"""Batch ingestion of insert feeds: the full cascade, or individual steps on only the tables they need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, posexplode

from gesso.functions.lists import item_keys
from gesso.operators.dimensions import with_dimension_key, join_dimension
from gesso.plans.catalogue import Catalogue
from gesso.plans.inserts import (
    CASCADE_STEPS,
    append_new_feed_rows,
    add_links,
    apply_inserts,
    build_new_artists,
    build_new_paintings,
    extend_dimension,
    find_existing_painters,
)
from gesso.queries.common import (
    create_loaded_warehouse,
    read_recorded_feeds,
    create_temp_warehouse,
)
from gesso.schemas import INSTITUTION, MOVEMENT, STYLE, Dimension
from gesso.sources.scratch import materialize
from gesso.sources.warehouse import Transaction


def ingest_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the artist feed and return each new artist with their linked movement and institutions."""
    warehouse = create_loaded_warehouse(spark, folder, analytics=False)
    txn = apply_inserts(
        warehouse, read_recorded_feeds(spark, folder, "artist_inserts"), CASCADE_STEPS
    )
    artists = txn.added("artists")
    institution_positions = artists.select(
        "artist_id",
        posexplode(item_keys("painting_school")).alias("position", INSTITUTION.key),
    )
    links = txn.added("artist_institutions").join(
        with_dimension_key(txn.table("institutions"), INSTITUTION), INSTITUTION.id
    )
    by_artist = links.join(
        institution_positions, ["artist_id", INSTITUTION.key]
    ).groupBy("artist_id")
    institution_names = by_artist.agg(
        expr(
            "listagg(institution_name, ', ') WITHIN GROUP (ORDER BY position) AS institutions"
        )
    )
    return (
        artists.join(txn.table("movements"), "movement_id", "left")
        .join(institution_names, "artist_id", "left")
        .selectExpr(
            "seq",
            "artist_id",
            "artist_name",
            "movement_name AS movement",
            "institutions",
        )
    )


def ingest_paintings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the painting feed with all cascading inserts and return the appended analytics rows."""
    feeds = read_recorded_feeds(spark, folder, "painting_inserts")
    return apply_inserts(
        create_loaded_warehouse(spark, folder), feeds, CASCADE_STEPS
    ).added("analytics")


def infer_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a record for each unknown artist in the painting feed, inferred from their first painting."""
    warehouse = create_temp_warehouse(
        spark, artists=Catalogue.open(spark, folder).artists
    )
    with warehouse.change() as txn:
        append_new_feed_rows(
            txn, read_recorded_feeds(spark, folder, "painting_inserts")
        )
        inferred_artists = materialize(
            build_new_artists(txn, find_existing_painters(txn))
        )
        txn.append("artists", inferred_artists)
    return inferred_artists.select(
        "artist_id",
        "seq",
        "artist_name",
        "nationality",
        "movement",
        "painting_school",
        "styles",
        "first_year",
        "last_year",
    )


def upsert_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert movements from the artist feed and return all movements with `is_new` and new artist counts."""
    warehouse = create_temp_warehouse(
        spark, movements=Catalogue.open(spark, folder).dimension(MOVEMENT)
    )
    with warehouse.change() as txn:
        append_new_feed_rows(txn, read_recorded_feeds(spark, folder, "artist_inserts"))
        artists = txn.added("artist_inserts")
        links = join_dimension(
            artists, extend_dimension(txn, MOVEMENT, artists, "seq"), MOVEMENT
        )
    return _summarize_dimension_changes(txn, MOVEMENT, links)


def upsert_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert institutions from the artist feed and return all institutions with `is_new` and new link counts."""
    catalogue = Catalogue.open(spark, folder)
    warehouse = create_temp_warehouse(
        spark,
        artists=catalogue.artists.select("artist_id"),
        institutions=catalogue.dimension(INSTITUTION),
    )
    with warehouse.change() as txn:
        append_new_feed_rows(txn, read_recorded_feeds(spark, folder, "artist_inserts"))
        links = add_links(
            txn, INSTITUTION, txn.append("artists", build_new_artists(txn))
        )
    return _summarize_dimension_changes(txn, INSTITUTION, links)


def upsert_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert styles from the painting feed and return all styles with `is_new` and new link counts."""
    catalogue = Catalogue.open(spark, folder)
    warehouse = create_temp_warehouse(
        spark,
        paintings=catalogue.numbered_paintings.select("painting_id"),
        styles=catalogue.dimension(STYLE),
    )
    with warehouse.change() as txn:
        append_new_feed_rows(
            txn, read_recorded_feeds(spark, folder, "painting_inserts")
        )
        links = add_links(txn, STYLE, txn.append("paintings", build_new_paintings(txn)))
    return _summarize_dimension_changes(txn, STYLE, links)


def _summarize_dimension_changes(
    txn: Transaction, dimension: Dimension, links: DataFrame
) -> DataFrame:
    existing = txn.earlier(dimension.table).selectExpr(
        dimension.id, dimension.name, "false AS is_new"
    )
    inserted = txn.added(dimension.table).selectExpr(
        dimension.id, dimension.name, "true AS is_new"
    )
    link_counts = links.groupBy(dimension.id).agg(count("*").alias("new_links"))
    return (
        existing.unionByName(inserted)
        .join(link_counts, dimension.id, "left")
        .fillna(0, ["new_links"])
    )
