"""The marts as ad hoc reports, computed directly from the sources.

None of them builds the analytics table. The count reports pre-aggregate paintings by artist and style
before fanning out to the artist's institutions, which also limits skew by reducing a prolific artist
to a few rows before any join.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from gesso.functions.names import name_sort_key
from gesso.operators.dimensions import with_name_keys
from gesso.operators.joins import HotKeys
from gesso.operators.ranking import paginate
from gesso.plans.catalogue import Catalogue, AggregatedCatalogue
from gesso.plans.marts import COUNTING_MARTS, GROUPED_COLUMNS, collect_sorted_lists
from gesso.schemas import INSTITUTION, MOVEMENT, STYLE
from gesso.session import run_in_parallel
from gesso.sources.scratch import materialize


def count_by_institution_and_style(catalogue: Catalogue) -> DataFrame:
    """Count paintings by the artist's institution and the painting's style, as `amount`."""
    catalogue = AggregatedCatalogue(catalogue, INSTITUTION.cell)
    members = catalogue.memberships.selectExpr(
        "artist_key", "institution_name AS institution"
    )
    member_paintings = catalogue.styled_paintings.join(members, "artist_key")
    counts = member_paintings.groupBy("institution", STYLE.key).agg(
        F.sum("count").alias("amount")
    )
    return catalogue.named(counts, STYLE).selectExpr(
        "institution", "style_name AS style", "amount"
    )


def _count_by_movement_and_style(catalogue: Catalogue) -> DataFrame:
    catalogue = AggregatedCatalogue(
        catalogue, INSTITUTION.cell, MOVEMENT.cell, MOVEMENT.key
    )
    # These marts count analytics rows, and a painting has one for each of its artist's institutions.
    institution_counts = catalogue.memberships.groupBy("artist_key").agg(
        F.count("*").alias("schools")
    )
    counts = (
        catalogue.with_artist(catalogue.styled_paintings, MOVEMENT.key)
        .filter(col(MOVEMENT.key) != col(STYLE.key))
        .join(institution_counts, "artist_key", "left")
        .groupBy(MOVEMENT.key, STYLE.key)
        .agg(expr("sum(count * coalesce(schools, 1)) AS amount"))
    )
    named_counts = catalogue.named(catalogue.named(counts, MOVEMENT), STYLE)
    return named_counts.selectExpr(
        "movement_name AS movement", "style_name AS style", "amount"
    )


def _count_by_artist(catalogue: Catalogue) -> DataFrame:
    counts = (
        catalogue.counts_per_spelling()
        .groupBy("artist_key")
        .agg(F.sum("count").alias("amount"))
    )
    return catalogue.with_artist(counts, "artist_name").selectExpr(
        "artist_name AS artist", "amount"
    )


def _build_style_lists(catalogue: Catalogue, styles: DataFrame) -> DataFrame:
    """Build the `styles` and `style_origins` lists for each distinct raw `style` value."""
    links = with_name_keys(catalogue.paintings.select("style").distinct(), STYLE).join(
        styles, STYLE.key
    )
    values = links.selectExpr(
        "style AS cell", "style_name AS style", "origin AS style_origin"
    )
    return collect_sorted_lists(
        values, "cell", ["style", "style_origin"]
    ).withColumnRenamed("cell", "style")


def _get_artist_attributes(
    catalogue: Catalogue, movements: DataFrame, institutions: DataFrame
) -> DataFrame:
    """Return the artist columns of `grouped_paintings`, keyed by `artist_key`."""
    links = with_name_keys(catalogue.artists, INSTITUTION).join(
        institutions, INSTITUTION.key
    )
    memberships = links.selectExpr(
        "artist_key",
        "institution_name AS institution",
        "origin AS institution_location",
    )
    artists = catalogue.artists.join(movements, MOVEMENT.key, "left").selectExpr(
        "artist_key",
        "artist_name AS artist",
        "gender",
        "birth_year",
        "nationality",
        "citizenship",
        "movement_name AS movement",
        "period_start AS earliest_year_of_movement",
        "origin AS movement_origin",
    )
    institution_lists = collect_sorted_lists(
        memberships, "artist_key", ["institution", "institution_location"]
    )
    return artists.join(institution_lists, "artist_key", "left")


def grouped_paintings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per painting, with its institutions, styles and their origins as sorted lists.

    The lists are built once per artist and once per distinct `style` value, so paintings never fan out.
    """
    catalogue = Catalogue.open(spark, folder)
    dimensions = (
        catalogue.with_origin(catalogue.names(STYLE), STYLE),
        catalogue.with_origin(
            catalogue.with_movement_years(catalogue.names(MOVEMENT)), MOVEMENT
        ),
        catalogue.with_origin(catalogue.names(INSTITUTION), INSTITUTION),
    )
    styles, movements, institutions = run_in_parallel(
        spark, *(partial(materialize, df) for df in dimensions)
    )
    lookups = {
        "style": _build_style_lists(catalogue, styles),
        "artist_key": _get_artist_attributes(catalogue, movements, institutions),
    }
    paintings = catalogue.numbered_paintings.selectExpr(
        "painting_id", "row_id", *lookups, "tags AS tags_of_painting"
    )
    for join_key, lookup in lookups.items():
        paintings = HotKeys(catalogue.paintings, [join_key], "row_id").join(
            paintings, lookup, "left"
        )
    return paintings.select(*GROUPED_COLUMNS)


def multi_style_paintings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of `grouped_paintings` that have multiple styles."""
    return grouped_paintings(spark, folder).filter(col("styles").contains(","))


def styles_per_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Report the most common styles at each institution."""
    return COUNTING_MARTS["styles_per_institution"].present(
        count_by_institution_and_style(Catalogue.open(spark, folder))
    )


def styles_per_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Report the most common styles in each movement, excluding the style of the same name."""
    return COUNTING_MARTS["styles_per_movement"].present(
        _count_by_movement_and_style(Catalogue.open(spark, folder))
    )


def movements_per_style(spark: SparkSession, folder: str) -> DataFrame:
    """Report the movements that use each style most, excluding the movement of the same name."""
    return COUNTING_MARTS["movements_per_style"].present(
        _count_by_movement_and_style(Catalogue.open(spark, folder))
    )


def movement_style_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all (movement, style) pairs whose names differ, most frequent first."""
    return COUNTING_MARTS["movement_style_pairs"].present(
        _count_by_movement_and_style(Catalogue.open(spark, folder))
    )


def paintings_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Which painters have the most paintings?"""
    return COUNTING_MARTS["paintings_per_artist"].present(
        _count_by_artist(Catalogue.open(spark, folder))
    )


def paintings_per_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Count paintings by their artist's movement, lowest count first."""
    catalogue = Catalogue.open(spark, folder)
    artist_counts = catalogue.with_artist(catalogue.counts_per_spelling(), MOVEMENT.key)
    counts = catalogue.named(
        artist_counts.groupBy(MOVEMENT.key).agg(F.sum("count").alias("amount")),
        MOVEMENT,
    )
    return COUNTING_MARTS["paintings_per_movement"].present(
        counts.withColumnRenamed(MOVEMENT.name, "movement")
    )


def page_styles_per_institution(
    spark: SparkSession, folder: str, *, skip: int = 35, size: int = 20
) -> DataFrame:
    """Return one page of styles per institution. A total ordering prevents overlaps and gaps between pages."""
    counts = count_by_institution_and_style(Catalogue.open(spark, folder))
    order_by = [
        name_sort_key("institution"),
        "institution",
        desc("amount"),
        name_sort_key("style"),
        "style",
    ]
    return paginate(counts, order_by, size, skip=skip)


def top_artists(spark: SparkSession, folder: str, *, count: int = 20) -> DataFrame:
    """Return the artists with the most paintings, breaking ties by name."""
    order_by = [desc("amount"), name_sort_key("artist"), "artist"]
    return paginate(_count_by_artist(Catalogue.open(spark, folder)), order_by, count)
