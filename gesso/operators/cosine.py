"""Exact nearest neighbours by cosine similarity, using block matrix multiplication with pruning.

Joining profiles on their features would emit a row for every pair that shares a popular feature.
Instead, similar profiles are grouped into blocks, and each profile is first compared with its own block.
It then probes only the blocks that could contain a better neighbour than its current ones. Tasks compute
similarities with NumPy and emit only the top-k neighbours of each profile.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from gesso.operators.joins import splittable
from gesso.operators.numbering import number_rows
from gesso.operators.ranking import top_per_group
from gesso.sources.scratch import Scratch

# Similarities equal to this many decimal places are ties, broken by the lower id.
_TIE_DECIMALS = 9
_FEATURES_PER_PRODUCT = 2048
_MIN_BLOCKS = 4


def nearest_neighbours(
    weights: DataFrame, count: int, max_block_size: int = 1024
) -> DataFrame:
    """For each `id`, find the `count` most similar other ids that share a feature with it.

    `weights` has one row per integer `id` and integer `feature`, with a positive `weight`. Returns `id`,
    `neighbour_id`, `similarity` and `row_no`.
    """
    scratch = Scratch(weights.sparkSession, "neighbours")
    vectors = scratch.store(
        _blocked_unit_vectors(scratch.store(weights), max_block_size, scratch)
    )
    own_blocks = vectors.selectExpr("id", "block", "block AS visited").distinct()
    local = scratch.store(
        _top_neighbours(_score_block_neighbours(vectors, own_blocks, count), count)
    )

    # A block's maximum weight per feature gives an upper bound on the similarity to any of its members.
    max_weights = vectors.groupBy("feature", col("block").alias("visited")).agg(
        F.max("weight").alias("ceiling")
    )
    bounds = (
        vectors.join(splittable(max_weights), "feature")
        .where("visited <> block")
        .groupBy("id", "block", "visited")
        .agg(expr("sum(weight * ceiling) AS bound"))
    )
    thresholds = local.where(col("row_no") == count).select("id", "similarity")
    is_candidate = col("bound") + 2 * 10.0**-_TIE_DECIMALS >= coalesce(
        "similarity", lit(0)
    )
    probes = scratch.store(
        bounds.join(thresholds, "id", "left")
        .where(is_candidate)
        .select("id", "block", "visited")
    )
    return _top_neighbours(
        local.drop("row_no").unionByName(
            _score_block_neighbours(vectors, probes, count)
        ),
        count,
    )


def _blocked_unit_vectors(
    weights: DataFrame, max_block_size: int, scratch: Scratch
) -> DataFrame:
    """L2-normalise each profile and assign it a `block`, ordered by its dominant feature and that feature's weight."""
    summaries = weights.groupBy("id").agg(
        expr("sqrt(sum(double(weight) * weight)) AS length"),
        expr("max(struct(weight, feature)).feature AS leader"),
        F.max("weight").alias("lead"),
    )
    profiles, num_profiles = scratch.store_counted(
        summaries.withColumn("lead", expr("lead / length"))
    )
    block_size = min(math.ceil(num_profiles / _MIN_BLOCKS) or 1, max_block_size)
    numbered = number_rows(profiles, "place", ["leader", "lead", "id"], after=-1)
    return weights.join(numbered, "id").selectExpr(
        "id", "feature", "weight / length AS weight", f"place DIV {block_size} AS block"
    )


def _score_block_neighbours(
    vectors: DataFrame, probes: DataFrame, count: int
) -> DataFrame:
    """Find each profile's top neighbours in every block it probes, processing one pair of blocks at a time."""

    # Nested so that Spark pickles it by value, and executors don't need to import this package.
    def score_tile(tile: pd.DataFrame) -> pd.DataFrame:
        def to_dense(
            pdf: pd.DataFrame, ids: np.ndarray, features: np.ndarray
        ) -> np.ndarray:
            entries = pdf[pdf.feature.isin(features)]
            matrix = np.zeros((len(ids), len(features)))
            matrix[
                ids.searchsorted(entries.id), features.searchsorted(entries.feature)
            ] = entries.weight
            return matrix

        queries = tile[tile.is_guest]
        targets = tile[~tile.is_guest]
        query_ids = np.unique(queries.id)
        target_ids = np.unique(targets.id)
        shared_features = np.intersect1d(queries.feature, targets.feature)
        similarities = np.zeros((len(query_ids), len(target_ids)))
        for start in range(0, len(shared_features), _FEATURES_PER_PRODUCT):
            features = shared_features[start : start + _FEATURES_PER_PRODUCT]
            similarities += (
                to_dense(queries, query_ids, features)
                @ to_dense(targets, target_ids, features).T
            )
        similarities[np.equal.outer(query_ids, target_ids)] = 0
        top_indices = np.argsort(
            -similarities.round(_TIE_DECIMALS), axis=1, kind="stable"
        )[:, :count]
        return pd.DataFrame(
            {
                "id": query_ids.repeat(top_indices.shape[1]),
                "neighbour_id": target_ids[top_indices].ravel(),
                "similarity": np.take_along_axis(
                    similarities, top_indices, axis=1
                ).ravel(),
            }
        )

    query_df = vectors.join(probes, ["id", "block"]).withColumn("is_guest", lit(True))
    tiles = probes.select("block", "visited").distinct()
    target_df = (
        vectors.withColumnRenamed("block", "visited")
        .join(tiles, "visited")
        .withColumn("is_guest", lit(False))
    )
    per_tile = query_df.unionByName(target_df).groupBy("block", "visited")
    scored = per_tile.applyInPandas(
        score_tile, "id bigint, neighbour_id bigint, similarity double"
    )
    return scored.where("similarity > 0")


def _top_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        pairs,
        ["id"],
        [F.round("similarity", _TIE_DECIMALS).desc(), "neighbour_id"],
        count,
    )
