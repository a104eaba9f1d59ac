"""Entity resolution for artists listed under several names, and deduplication of the stored warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gesso.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from gesso.functions.names import clean_name
from gesso.operators.edit_distance import build_match_edges
from gesso.operators.graphs import with_components
from gesso.operators.joins import salted_join, splittable, update_matched
from gesso.plans.analytics import refresh_painting_analytics
from gesso.plans.inspection import check_keys
from gesso.schemas import PAINTING_FIELDS
from gesso.session import run_in_parallel
from gesso.sources.scratch import Scratch, materialize
from gesso.sources.warehouse import Transaction


def artists_with_clean_names(artists: DataFrame) -> DataFrame:
    """Return artists with a non-empty cleaned name as `text`, and their birth year as `born` (0 if unknown)."""
    cleaned = artists.withColumn("text", clean_name("artist_key"))
    projected = cleaned.selectExpr(
        "artist_id AS id", "artist_name", "text", "coalesce(birth_year, 0) AS born"
    )
    return materialize(projected).filter("text <> ''")


def resolve_artist_identities(artists: DataFrame) -> DataFrame:
    """Map each `artist_id` to the lowest id of the same person (`identity_id`) and the cluster size (`members`).

    Two artists match if their cleaned names are at most one edit apart and their birth years don't
    conflict. An identity is a connected component of the match graph.
    """
    cleaned = artists_with_clean_names(artists)
    representatives = cleaned.groupBy("text", "born").agg(F.min("id").alias("first_id"))
    exact_matches = salted_join(
        cleaned, representatives, ["text", "born"], "inner", row_id="id"
    )
    fuzzy_matches = build_match_edges(
        representatives.selectExpr(
            "first_id AS id", "text", "nullif(born, 0) AS variant"
        )
    )
    edges = exact_matches.selectExpr("id AS from_id", "first_id AS to_id").unionByName(
        fuzzy_matches
    )
    identities = with_components(
        artists.select("artist_id"), "artist_id", edges, count("*").alias("members")
    )
    return identities.selectExpr("artist_id", "component AS identity_id", "members")


def purge(change: Transaction) -> None:
    """Deduplicate paintings within each source and merge duplicate artists, keeping the lowest id in both cases.

    The surviving artist's record is unchanged, and the duplicates' paintings and institutions are reassigned to it.
    Links and analytics rows are updated and the keys are validated. Ids and the three dimensions are unchanged.
    """
    spark = change.spark
    paintings = change.table("paintings")
    with Scratch(spark, "purge") as scratch:
        duplicate_paintings, cluster_members = run_in_parallel(
            spark,
            partial(scratch.store, _find_duplicate_paintings(paintings)),
            lambda: scratch.store(
                resolve_artist_identities(change.table("artists")).filter("members > 1")
            ),
        )
        duplicate_artists = cluster_members.filter("artist_id <> identity_id")
        cluster_paintings = salted_join(
            paintings, cluster_members, ["artist_id"], "inner", row_id="painting_id"
        )
        cluster_paintings = scratch.store(
            cluster_paintings.select("painting_id", "artist_id", "identity_id")
        )
        reassigned = cluster_paintings.filter("artist_id <> identity_id").selectExpr(
            "painting_id", "identity_id AS artist_id"
        )

        def filter_affected(rows: DataFrame) -> DataFrame:
            return rows.join(
                duplicate_paintings.union(reassigned.select("painting_id")),
                "painting_id",
                "left_semi",
            )

        def apply_changes(rows: DataFrame) -> DataFrame:
            return update_matched(
                rows.join(duplicate_paintings, "painting_id", "left_anti"),
                reassigned,
                "painting_id",
            )

        run_in_parallel(
            spark,
            partial(change.rewrite, "paintings", filter_affected, apply_changes),
            partial(change.delete, "painting_styles", duplicate_paintings),
            partial(change.delete, "artists", duplicate_artists.select("artist_id")),
            partial(_reassign_institution_links, change, duplicate_artists),
        )
        refresh_painting_analytics(
            change,
            scratch.store(
                duplicate_paintings.union(cluster_paintings.select("painting_id"))
            ),
        )
    check_keys(change)


def _find_duplicate_paintings(paintings: DataFrame) -> DataFrame:
    fingerprints = paintings.select(
        "painting_id", *fingerprint("source", *PAINTING_FIELDS)
    )
    groups = fingerprints.groupBy(FINGERPRINT_COLUMNS).agg(
        F.min("painting_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = fingerprints.join(
        splittable(groups.filter("copies > 1")), FINGERPRINT_COLUMNS
    )
    return duplicates.filter("painting_id > first_id").select("painting_id")


def _reassign_institution_links(change: Transaction, heirs: DataFrame) -> None:
    links = change.table("artist_institutions")
    reassigned = links.join(heirs, "artist_id").selectExpr(
        "identity_id AS artist_id", "institution_id"
    )
    change.delete("artist_institutions", heirs.select("artist_id"))
    change.append("artist_institutions", reassigned.subtract(links))
