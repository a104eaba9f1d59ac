"""Fuzzy matching and entity resolution for likely duplicates that exact matching misses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from gesso.functions.lists import tag_set
from gesso.functions.names import clean_name
from gesso.operators.edit_distance import find_min_match_id
from gesso.operators.integrity import find_orphans
from gesso.operators.set_similarity import match_similar_sets
from gesso.operators.sizing import repartition_if_small
from gesso.plans.catalogue import Catalogue, with_artist_key
from gesso.plans.duplicates import resolve_artist_identities, artists_with_clean_names
from gesso.session import run_in_parallel
from gesso.sources.scratch import materialize

# Paintings with fewer tags carry too little information to be matched as duplicates.
MIN_TAGS = 3


def near_duplicate_paintings(spark: SparkSession, folder: str) -> DataFrame:
    """Find archive paintings with a likely gallery duplicate: same artist and at least 75% of tags shared."""
    catalogue = Catalogue.open(spark, folder)

    def build_tag_sets(paintings: DataFrame) -> DataFrame:
        attributed = repartition_if_small(
            paintings.filter("artist_name <> ''").select(
                "row_id", "artist_key", "tags"
            ),
            "row_id",
        )
        tag_sets = attributed.withColumn("tags", tag_set("tags")).toDF(
            "id", "block", "members"
        )
        return materialize(tag_sets).filter(size("members") >= MIN_TAGS)

    join_inputs = run_in_parallel(
        spark,
        partial(build_tag_sets, catalogue.archive),
        partial(build_tag_sets, catalogue.gallery),
    )
    matches = match_similar_sets(*join_inputs)
    return matches.selectExpr(
        "id AS archive_row_id", "match_id AS gallery_row_id", "similarity"
    )


def match_orphan_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the likely artist, if any, for each unmatched artist name in the paintings.

    Names are normalized for extra whitespace and 'last, first' order. An exact match is preferred,
    with a fallback to a match at edit distance 1.
    """
    catalogue = Catalogue.open(spark, folder)
    name_counts = with_artist_key(catalogue.paintings.groupBy("artist_name").count())
    unmatched = find_orphans(name_counts, catalogue.artists, "artist_key").withColumn(
        "text", clean_name("artist_key")
    )
    orphan_names = materialize(
        unmatched.selectExpr("artist_name AS orphan_name", "count AS paintings", "text")
    )

    artists = artists_with_clean_names(catalogue.artists)
    exact_matches = artists.groupBy("text").agg(F.min("id").alias("equal_id"))
    # Fuzzy matches include exact matches, so names without any match never reach the join on ids.
    best_matches = (
        find_min_match_id(orphan_names.filter("text <> ''"), artists)
        .join(exact_matches, "text", "left")
        .selectExpr(
            "text",
            "coalesce(equal_id, id) AS artist_id",
            "if(equal_id IS NULL, 1, 0) AS edits",
        )
    )
    named_matches = best_matches.join(
        artists.selectExpr("id AS artist_id", "artist_name AS artist"), "artist_id"
    )
    return orphan_names.join(named_matches, "text", "left").select(
        "orphan_name", "paintings", "artist_id", "artist", "edits"
    )


def merge_artist_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Group artist records that refer to the same person under slightly different names.

    Two records match if their cleaned names are within edit distance 1 and their birth years don't
    conflict. Each connected component of the match graph is one identity.
    """
    return resolve_artist_identities(Catalogue.open(spark, folder).artists)
