"""Queries on the geographic origins of styles, movements and their artists."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode

from gesso.functions.lists import parse_lowercase_items, parse_lowercase_value
from gesso.operators.dimensions import with_name_keys
from gesso.operators.joins import union_all
from gesso.operators.ranking import with_group_rank
from gesso.plans.catalogue import Catalogue
from gesso.schemas import INSTITUTION, MOVEMENT, STYLE, Dimension


def _with_country(artists: DataFrame) -> DataFrame:
    return artists.withColumn("country", parse_lowercase_value("citizenship")).filter(
        "country IS NOT NULL"
    )


def nationalities_per_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Rank nationalities by artist count within each movement. An artist may have multiple nationalities."""
    catalogue = Catalogue.open(spark, folder)
    nationalities = posexplode(parse_lowercase_items("nationality")).alias(
        "position", "nationality"
    )
    # `listed_first` counts each artist only once, so its sum gives the movement's artist count.
    counts = (
        catalogue.artists.select(MOVEMENT.key, nationalities)
        .groupBy(MOVEMENT.key, "nationality")
        .agg(
            count("*").alias("artists"), expr("count_if(position = 0) AS listed_first")
        )
    )
    ranked = with_group_rank(catalogue.named(counts, MOVEMENT), MOVEMENT.key, "artists")
    share = col("artists") / F.sum("listed_first").over(
        Window.partitionBy(MOVEMENT.key)
    )
    return ranked.withColumn("share", share).selectExpr(
        "movement_name AS movement", "nationality", "artists", "share", "place"
    )


def style_spread_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of each style's paintings by artist country, flagging the style's origin."""
    catalogue = Catalogue.open(spark, folder)
    artist_styles = catalogue.with_artist(catalogue.artist_style_counts, "citizenship")
    counts = (
        _with_country(artist_styles)
        .groupBy(STYLE.key, "country")
        .agg(F.sum("count").alias("paintings"), count("*").alias("artists"))
    )
    return counts.join(
        catalogue.with_origin(catalogue.names(STYLE), STYLE), STYLE.key
    ).selectExpr(
        "style_name AS style",
        "country",
        "paintings",
        "artists",
        "paintings / sum(paintings) OVER (PARTITION BY style_key) AS share",
        "country = nullif(lower(origin), '') AS is_origin",
    )


def suggest_missing_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most common artist country for each style, movement and institution with no known origin."""
    catalogue = Catalogue.open(spark, folder)
    artists_by_dimension = {
        STYLE: catalogue.with_artist(catalogue.artist_style_counts, "citizenship"),
        MOVEMENT: catalogue.artists,
        INSTITUTION: with_name_keys(catalogue.artists, INSTITUTION),
    }

    def suggest_origins(dimension: Dimension) -> DataFrame:
        country_counts = (
            _with_country(artists_by_dimension[dimension])
            .groupBy(dimension.key, "country")
            .count()
        )
        top_countries = country_counts.groupBy(dimension.key).agg(
            expr("min_by(country, struct(-count, country)) AS suggested_country"),
            F.max("count").alias("votes"),
            F.sum("count").alias("voters"),
        )
        entries = catalogue.with_origin(catalogue.names(dimension), dimension)
        missing_origins = entries.filter(
            "coalesce(lower(origin), '') IN ('', 'unknown')"
        )
        return missing_origins.join(top_countries, dimension.key, "left").selectExpr(
            f"'{dimension.kind}' AS kind",
            f"{dimension.name} AS entry_name",
            "suggested_country",
            "votes",
            "voters",
        )

    return union_all(map(suggest_origins, artists_by_dimension)).fillna(
        0, ["votes", "voters"]
    )
