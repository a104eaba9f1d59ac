"""Missing value imputation, clustering and topic modelling for the catalogue.

The three prediction queries hold out labelled rows whose ID is divisible by five and return them with
the unlabelled rows, so accuracy can be evaluated from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullif,
    substring_index,
    trim,
)

from gesso.functions.lists import item_keys, parse_lowercase_value, tag_set
from gesso.functions.names import fold_column
from gesso.functions.numbers import known_year, period_start
from gesso.operators.clues import classify, clue, features_from_array, estimate
from gesso.operators.clustering import cluster_profiles
from gesso.operators.dimensions import with_name_keys
from gesso.operators.joins import splittable
from gesso.operators.sizing import repartition_if_small
from gesso.operators.topics import assign_topics
from gesso.plans.catalogue import Catalogue
from gesso.schemas import MOVEMENT, STYLE
from gesso.sources.scratch import materialize

# Approximate maximum number of years between two paintings by the same artist.
_CAREER_YEARS = 60


def predict_painting_style(spark: SparkSession, folder: str) -> DataFrame:
    """Predict missing or unknown styles of archive paintings from artist, date, movement and tags."""
    paintings = Catalogue.open(spark, folder).archive.filter(
        "style IS NULL OR NOT contains(style, ',')"
    )
    features = [
        clue("painter", "artist_key"),
        clue(
            "painter in decade", "artist_key", period_start(known_year("date_year"), 10)
        ),
        clue("movement", _normalize_value("movement")),
        features_from_array("tag", tag_set("tags")),
    ]
    label = nullif(_normalize_value("style"), lit("unknown"))
    predictions = classify(
        *_split_training_and_prediction(paintings, "row_id", label, features)
    )
    return predictions.selectExpr(
        "id AS row_id", "target AS actual_style", "prediction AS predicted_style"
    )


def estimate_painting_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate missing or unparseable years of archive paintings from artist, style, movement and school."""
    paintings = Catalogue.open(spark, folder).archive
    features = [
        clue("painter", "artist_key"),
        clue(
            "painter in style",
            "artist_key",
            _normalize_value(substring_index("style", ",", 1)),
        ),
        clue("movement", _normalize_value("movement")),
        _extract_item_features("style"),
        _extract_item_features("painting_school"),
    ]
    training_set, prediction_set = _split_training_and_prediction(
        paintings, "row_id", known_year("date_year"), features
    )
    predictions = estimate(training_set, prediction_set, lone_spread=_CAREER_YEARS)
    return predictions.selectExpr(
        "id AS row_id", "target AS actual_year", "prediction AS estimated_year"
    )


def predict_artist_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Predict missing artist movements. The movement marts exclude paintings whose artist has no movement."""
    catalogue = Catalogue.open(spark, folder)
    main_styles = (
        with_name_keys(catalogue.paintings, STYLE, trim=True)
        .filter("style_key NOT IN ('', 'unknown')")
        .groupBy("artist_key", STYLE.key)
        .count()
        .groupBy("artist_key")
        .agg(expr("min_by(style_key, struct(-count, style_key)) AS main_style"))
    )
    era = expr("coalesce(first_year, birth_year + 20L) DIV 25")
    features = [
        clue("main style", "main_style"),
        clue("first listed style", _normalize_value(substring_index("styles", ",", 1))),
        clue("era", era),
        clue("country in era", _normalize_value("citizenship"), era),
        _extract_item_features("styles"),
        _extract_item_features("painting_school"),
    ]
    artists = catalogue.artists.join(main_styles, "artist_key", "left")
    movement_names = splittable(
        catalogue.names(MOVEMENT).select(MOVEMENT.key, MOVEMENT.name)
    )
    return (
        classify(
            *_split_training_and_prediction(
                artists, "artist_id", col(MOVEMENT.key), features
            )
        )
        .join(movement_names.toDF("target", "actual_movement"), "target", "left")
        .join(
            movement_names.toDF("prediction", "predicted_movement"),
            "prediction",
            "left",
        )
        .selectExpr("id AS artist_id", "actual_movement", "predicted_movement")
    )


def cluster_artists_by_style(
    spark: SparkSession, folder: str, *, clusters: int = 20
) -> DataFrame:
    """Cluster artists with k-means on the style distribution of their paintings."""
    catalogue = Catalogue.open(spark, folder)
    matched_counts = catalogue.artist_style_counts.join(
        splittable(catalogue.names(STYLE)), STYLE.key, "left_semi"
    )
    style_counts = catalogue.with_artist(matched_counts, "artist_id").selectExpr(
        "artist_id AS id",
        "style_key AS feature",
        "count",
        "sum(count) OVER (PARTITION BY artist_key) AS style_links",
    )
    shares = materialize(
        style_counts.selectExpr(
            "id", "feature", "count / style_links AS share", "style_links"
        )
    )
    artists = shares.select("id", "style_links").distinct()
    return artists.join(cluster_profiles(shares, clusters), "id").withColumnRenamed(
        "id", "artist_id"
    )


def discover_tag_themes(
    spark: SparkSession, folder: str, *, themes: int = 20
) -> DataFrame:
    """Fit a topic model on tags and genres, and assign each painting its dominant theme.

    Returns `painting_id`, `theme`, the theme's `weight` in the painting and its top `theme_terms`.
    The last three are null for paintings with neither tags nor a genre.
    """
    paintings = Catalogue.open(spark, folder).numbered_paintings
    genre = array_compact(array(concat(lit("genre: "), parse_lowercase_value("genre"))))
    terms = concat(coalesce(tag_set("tags"), array()), genre)
    assignments = assign_topics(
        paintings.select("painting_id", terms.alias("terms")), "painting_id", themes
    )
    return assignments.selectExpr(
        "painting_id", "topic AS theme", "weight", "topic_terms AS theme_terms"
    )


def _normalize_value(column: Column | str) -> Column:
    return nullif(fold_column(trim(column)), lit(""))


def _extract_item_features(column: str) -> Column:
    return features_from_array(column, array_remove(item_keys(column), ""))


def _split_training_and_prediction(
    rows: DataFrame, id_col: str, target: Column, features: list[Column]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into a training set and a prediction set of unlabelled and held-out rows."""
    columns = (
        col(id_col).alias("id"),
        target.alias("target"),
        concat(*features).alias("clues"),
    )
    examples = materialize(repartition_if_small(rows, id_col).select(*columns))
    is_training = expr("target IS NOT NULL AND id % 5 <> 0")
    return examples.filter(is_training), examples.filter(~is_training)
