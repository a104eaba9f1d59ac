"""Graph queries over artist relations: influence, teaching, friendship and shared institutions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr

from gesso.functions.lists import item_keys
from gesso.operators.graphs import nearest_roots, page_rank, with_components
from gesso.operators.joins import salted_join
from gesso.plans.catalogue import Catalogue
from gesso.schemas import MOVEMENT
from gesso.sources.scratch import materialize

INFLUENCE_ITERATIONS = 20

# List column -> (relation type, SQL predicate for whether the row's artist is the edge source).
_RELATION_COLUMNS = {
    "influenced_on": ("influence", "true"),
    "influenced_by": ("influence", "false"),
    "pupils": ("teaching", "true"),
    "teachers": ("teaching", "false"),
    "friends_and_coworkers": ("friend", "artist_id < other_id"),
}


def build_relation_edges(catalogue: Catalogue, *relation_types: str) -> DataFrame:
    """Build the distinct edges of the given relation types, regardless of which artist records them."""
    column_specs = {
        name: spec
        for name, spec in _RELATION_COLUMNS.items()
        if spec[0] in relation_types
    }
    unpivoted = catalogue.artists.unpivot(
        "artist_id", list(column_specs), "list", "cell"
    ).filter("cell <> ''")
    mentions = unpivoted.select(
        "artist_id", "list", explode(item_keys("cell")).alias("artist_key")
    )
    artist_lookup = catalogue.artists.filter("artist_name <> ''").selectExpr(
        "artist_key", "artist_id AS other_id"
    )
    matched = salted_join(
        mentions, artist_lookup, ["artist_key"], "inner", row_id="artist_id"
    )

    relation_cases = " ".join(
        f"WHEN '{name}' THEN '{relation}'"
        for name, (relation, _) in column_specs.items()
    )
    outgoing_cases = " ".join(
        f"WHEN '{name}' THEN {predicate}"
        for name, (_, predicate) in column_specs.items()
    )
    edges = matched.filter("artist_id <> other_id").selectExpr(
        f"CASE list {relation_cases} END AS relation",
        f"CASE list {outgoing_cases} END AS outgoing",
        "if(outgoing, artist_id, other_id) AS from_id",
        "if(outgoing, other_id, artist_id) AS to_id",
    )
    return edges.groupBy("relation", "from_id", "to_id").agg(
        expr("min(outgoing) <> max(outgoing) AS both_sides")
    )


def artist_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the five artist relation columns into one edge table.

    The edge source is the influencer for influence, the teacher for teaching, and the lower id for friendship.
    """
    return build_relation_edges(
        Catalogue.open(spark, folder), "influence", "teaching", "friend"
    )


def influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each artist's direct and transitive influence with PageRank, reversing edges to point at influencers."""
    catalogue = Catalogue.open(spark, folder)
    reversed_edges = materialize(
        build_relation_edges(catalogue, "influence").selectExpr(
            "to_id AS from_id", "from_id AS to_id"
        )
    )
    scores = page_rank(
        catalogue.artists.selectExpr("artist_id AS id"),
        reversed_edges,
        INFLUENCE_ITERATIONS,
    )
    follower_counts = reversed_edges.groupBy(col("to_id").alias("id")).agg(
        count("*").alias("followers")
    )
    return (
        scores.join(follower_counts, "id", "left")
        .fillna(0, ["followers"])
        .withColumnRenamed("id", "artist_id")
    )


def teacher_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest founder of each teacher and pupil. A founder is a root: a teacher who had no teacher."""
    edges = materialize(
        build_relation_edges(Catalogue.open(spark, folder), "teaching").select(
            "from_id", "to_id"
        )
    )
    endpoints = edges.selectExpr("stack(2, from_id, 1L, to_id, 0L) AS (id, pupils)")
    artists = endpoints.groupBy("id").agg(F.sum("pupils").alias("direct_pupils"))
    return artists.join(nearest_roots(edges), "id", "left").selectExpr(
        "id AS artist_id", "root AS founder_id", "hops AS generation", "direct_pupils"
    )


def artist_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each artist's connected component in the friendship graph, with its member and movement counts."""
    catalogue = Catalogue.open(spark, folder)
    components = with_components(
        catalogue.artists.select("artist_id", MOVEMENT.key),
        "artist_id",
        build_relation_edges(catalogue, "friend"),
        count("*").alias("members"),
        count_distinct(MOVEMENT.key).alias("movements"),
    )
    return components.selectExpr(
        "artist_id", "component AS circle_id", "members", "movements"
    )


def artist_contemporaries(spark: SparkSession, folder: str) -> DataFrame:
    """For each institution member, count the other members whose careers overlapped or preceded theirs.

    To avoid a pairwise self-join, this computes running totals of career starts and ends per year,
    then joins each member to the totals for their first and last year.
    """
    valid_memberships = Catalogue.open(spark, folder).memberships.filter(
        "first_year <= last_year"
    )
    members = materialize(
        valid_memberships.selectExpr(
            "artist_id", "institution_name AS institution", "first_year", "last_year"
        )
    )
    events = members.selectExpr(
        "institution",
        "stack(2, first_year, 1, 0, last_year, 0, 1) AS (year, begins, ends)",
    )
    yearly_counts = events.groupBy("institution", "year").agg(
        F.sum("begins").alias("begins"), F.sum("ends").alias("ends")
    )
    window = Window.partitionBy("institution").orderBy("year")
    running_totals = yearly_counts.withColumns(
        {
            "begun": F.sum("begins").over(window),
            "predecessors": F.sum("ends").over(window) - col("ends"),
        }
    )
    first_year_totals = running_totals.selectExpr(
        "institution", "year AS first_year", "predecessors"
    )
    last_year_totals = running_totals.selectExpr(
        "institution", "year AS last_year", "begun"
    )
    return (
        members.join(first_year_totals, ["institution", "first_year"])
        .join(last_year_totals, ["institution", "last_year"])
        .selectExpr(
            "artist_id",
            "institution",
            "begun - predecessors - 1 AS contemporaries",
            "predecessors",
        )
    )
