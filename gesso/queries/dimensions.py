"""Queries for the individual bulk load steps: dimensions, link tables, year ranges and origins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, transform

from gesso.functions.lists import items
from gesso.functions.names import name_key
from gesso.functions.numbers import known_year
from gesso.operators.dimensions import join_dimension
from gesso.operators.joins import union_all
from gesso.plans.catalogue import Catalogue
from gesso.plans.operational import join_artists
from gesso.schemas import DIMENSIONS, INSTITUTION, MOVEMENT, STYLE
from gesso.sources.scratch import materialize


def dim_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Build the movement dimension, with IDs in order of first occurrence and an artist count per movement."""
    catalogue = Catalogue.open(spark, folder)
    artists = join_dimension(
        catalogue.artists, materialize(catalogue.dimension(MOVEMENT)), MOVEMENT
    )
    matched_artists = artists.filter("movement_id IS NOT NULL")
    return matched_artists.groupBy("movement_id", "movement_name").agg(
        count("*").alias("artists")
    )


def dim_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the style dimension from the first three items in each painting's style list."""
    return Catalogue.open(spark, folder).dimension(STYLE).drop(STYLE.key)


def dim_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the institution dimension from each artist's first six schools, excluding known citation fragments."""
    return Catalogue.open(spark, folder).dimension(INSTITUTION).drop(INSTITUTION.key)


def link_painting_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Join each painting to its artist by name and add the artist's movement. Unmatched paintings get nulls."""
    catalogue = Catalogue.open(spark, folder)
    artists = join_dimension(
        catalogue.artists, materialize(catalogue.dimension(MOVEMENT)), MOVEMENT
    ).selectExpr(
        "artist_key",
        "artist_id",
        "artist_name AS artist",
        "movement_id",
        "movement_name",
    )
    return join_artists(catalogue, artists).selectExpr(
        "painting_id", "artist_id", "artist", "movement_id", "movement_name AS movement"
    )


def link_painting_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the painting-style link table. List items are not trimmed, so 'A, B' links only to A."""
    catalogue = Catalogue.open(spark, folder)
    links = join_dimension(
        catalogue.numbered_paintings, materialize(catalogue.dimension(STYLE)), STYLE
    )
    return links.select("painting_id", "style_id", "style_name")


def link_artist_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the artist-institution link table from each artist's school list. List items are not trimmed."""
    catalogue = Catalogue.open(spark, folder)
    links = join_dimension(
        catalogue.artists, materialize(catalogue.dimension(INSTITUTION)), INSTITUTION
    )
    return links.select("artist_id", "institution_id", "institution_name")


def style_year_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each style's earliest and latest year, parsed from the free-text dates of its paintings."""
    catalogue = Catalogue.open(spark, folder)
    return catalogue.with_style_years(catalogue.names(STYLE)).select(
        "style_name", "first_date", "last_date"
    )


def movement_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movement's earliest and latest year, parsed from the dates of its artists' paintings."""
    catalogue = Catalogue.open(spark, folder)
    periods = catalogue.with_movement_years(catalogue.names(MOVEMENT))
    return periods.select("movement_name", "period_start", "period_end")


def merge_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Return every style, movement and institution with its origin country from the lookup table, if any."""
    catalogue = Catalogue.open(spark, folder)
    return union_all(
        catalogue.with_origin(catalogue.names(dimension), dimension).selectExpr(
            f"'{dimension.kind}' AS kind",
            f"{dimension.name} AS entry_name",
            "origin",
            "matched",
        )
        for dimension in DIMENSIONS
    )


def dim_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dimension of painting locations and artist birthplaces, with counts and painting year ranges."""
    catalogue = Catalogue.open(spark, folder)
    location_lists = (
        catalogue.archive.filter("locations <> ''")
        .select("locations", known_year("date_year").alias("year"))
        .groupBy("locations")
        .agg(
            count("*").alias("copies"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    places = location_lists.withColumn("places", items("locations")).withColumn(
        "keys", transform("places", name_key)
    )
    # Count each place once per list, but keep every spelling as a candidate for the canonical name.
    painting_locations = places.selectExpr(
        "*", "posexplode_outer(places) AS (position, place)"
    ).selectExpr(
        "place",
        "if(array_position(keys, keys[position]) = position + 1, copies, 0) AS paintings",
        "0L AS artists_born",
        "first_year",
        "last_year",
    )
    birthplaces = catalogue.artists.selectExpr(
        "trim(birth_place) AS place", "0L AS paintings", "1L AS artists_born"
    )
    by_place = (
        union_all([painting_locations, birthplaces])
        .filter("place <> ''")
        .groupBy(name_key("place").alias("place_key"))
    )
    return by_place.agg(
        F.min("place").alias("place_name"),
        F.sum("paintings").alias("paintings"),
        F.sum("artists_born").alias("artists_born"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ).drop("place_key")
