"""K-means for profiles of feature shares, implemented with joins and aggregations.

Most profiles are dominated by one feature, and most features are rare. MLlib's random initialisation
wastes clusters on rare features, and how many depends on the partitioning. Here the highest-weight
features seed the clusters, so the result is tighter and deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from gesso.operators.ranking import paginate
from gesso.sources.scratch import Scratch, materialize

# Clustering has converged when at most this fraction of profiles is closer to another centroid.
_TOLERANCE = 0.01


def cluster_profiles(
    shares: DataFrame, num_clusters: int, *, max_iterations: int = 1000
) -> DataFrame:
    """Assign each `id` a zero-based `cluster`.

    `shares` is a stored table with one row per `id` and `feature`, whose `share` sums to 1 for each id.
    Raises RuntimeError if the clusters haven't converged after `max_iterations`.
    """
    with Scratch(shares.sparkSession, "k-means") as scratch:
        assignments, num_profiles = scratch.store_counted(
            _init_clusters(shares, num_clusters)
        )
        if not num_profiles:
            return materialize(assignments)
        for _ in range(max_iterations):
            members = shares.join(assignments, "id")
            sums, nearest = _compute_centroids(members, num_clusters, scratch)
            reassigned = (
                members.join(sums, "feature")
                .groupBy("id", col("cluster").alias("previous"))
                .agg(nearest)
            )
            reassigned, stats = scratch.measure(
                reassigned, moved=expr("count_if(cluster <> previous)")
            )
            if stats["moved"] <= _TOLERANCE * num_profiles:
                return materialize(assignments)
            assignments = reassigned.drop("previous")
    raise RuntimeError(
        f"The clusters haven't settled after {max_iterations} iterations."
    )


def _init_clusters(shares: DataFrame, num_clusters: int) -> DataFrame:
    """Seed one cluster per top-weighted feature with the profiles it dominates, and put the rest in cluster 0."""
    weights = shares.groupBy("feature").agg(
        expr("round(sum(share * share), 6) AS weight")
    )
    seeds = paginate(weights, [desc("weight"), "feature"], num_clusters - 1)
    dominant_features = shares.groupBy("id").agg(
        expr("max(struct(share, feature)).feature AS feature")
    )
    return dominant_features.join(seeds, "feature", "left").selectExpr(
        "id", "int(coalesce(row_no, 0)) AS cluster"
    )


def _compute_centroids(
    members: DataFrame, num_clusters: int, scratch: Scratch
) -> tuple[DataFrame, Column]:
    """Return per-cluster feature sums and an aggregate that finds the nearest cluster of a profile joined to them."""
    columns = {f"sum_{n}": n for n in range(num_clusters)}
    sums = members.groupBy("feature").agg(
        *(
            expr(f"sum(if(cluster = {n}, share, 0)) AS {name}")
            for name, n in columns.items()
        )
    )
    # Each profile's shares sum to 1, so a cluster's sums add up to its size.
    sizes = {f"size_{n}": F.sum(name) for name, n in columns.items()}
    squared_norms = {
        f"square_{n}": expr(f"sum({name} * {name})") for name, n in columns.items()
    }
    sums, stats = scratch.measure(sums, **sizes, **squared_norms)

    # Squared distance, omitting the profile's own squared norm, which is the same for all centroids.
    distances = [
        f"struct(bigint(1e9 * ({stats[f'square_{n}'] / size**2}D - {2 / size}D * sum(share * {name}))), {n})"
        for name, n in columns.items()
        if (size := stats[f"size_{n}"])
    ]
    return sums, expr(f"array_min(array({', '.join(distances)})).col2 AS cluster")
