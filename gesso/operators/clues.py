"""Classification and regression on categorical features, with models stored as tables rather than in memory.

A feature is a field value, or a cross such as painter and decade. Cardinality grows with the number of
painters, which is too high for a model with one coefficient per feature and class. Here training is
an aggregation per feature and prediction is a join, so neither is limited to one machine.

Examples have an integer `id`, a `target` and a feature array `clues`, built with `clue` and `features_from_array`.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    transform,
    when,
    xxhash64,
)

from gesso.operators.joins import salted_join
from gesso.operators.quantiles import with_cumulative_counts, quantile
from gesso.sources.scratch import materialize

# A feature votes for a label only if at least this fraction of its examples have that label.
_MIN_SHARE = 0.1
# Pseudo-count of misclassified examples added to every feature, to down-weight rare features.
_SMOOTHING = 1.5


def clue(namespace: str, *values: Column | str) -> Column:
    """Hash the combination of `values` into a single-feature array, or an empty array if any value is null."""
    all_non_null = reduce(operator.and_, map(isnotnull, values))
    return when(all_non_null, array(xxhash64(lit(namespace), *values))).otherwise(
        array()
    )


def features_from_array(namespace: str, values: Column) -> Column:
    """Return an array with one hashed feature per element of the array `values`."""
    return coalesce(
        transform(values, lambda value: xxhash64(lit(namespace), value)), array()
    )


def classify(training: DataFrame, df: DataFrame) -> DataFrame:
    """Add the most likely training target to each row of `df` as `prediction`.

    Each feature votes for a label with the squared fraction of its examples that have it. Votes combine
    as independent probabilities (noisy-OR), so one strong feature outweighs many weak ones. Rows with no
    known features get the most common label.
    """
    share = col("count") / (
        F.sum("count").over(Window.partitionBy("clue")) + _SMOOTHING
    )
    shares = (
        _count_targets_per_feature(training)
        .withColumn("share", share)
        .filter(col("share") >= _MIN_SHARE)
    )
    # Integer sums are order-independent, which keeps ties, and therefore predictions, deterministic.
    model = shares.selectExpr(
        "clue", "target", "bigint(-1e9 * ln(1 - share * share)) AS vote"
    )

    argmax = expr("max(struct(count, target)).target AS prediction")
    votes = (
        _join_model(df, model).groupBy("id", "target").agg(F.sum("vote").alias("count"))
    )
    return _with_predictions(
        df,
        votes.groupBy("id").agg(argmax),
        training.groupBy("target").count().agg(argmax),
    )


def estimate(training: DataFrame, df: DataFrame, *, lone_spread: int) -> DataFrame:
    """Add an estimate of the integer target to each row of `df` as `prediction`.

    Each feature predicts its median target, with more weight for a narrower interquartile range, so the result
    is robust to outliers. `lone_spread` is the range assumed for a feature with one example. The estimate
    is the weighted mean of these medians, or the global median for rows with no known features.
    """
    quartiles = (
        with_cumulative_counts(_count_targets_per_feature(training), ["clue"], "target")
        .groupBy("clue", "total")
        .agg(
            quantile("target", 50).alias("median"),
            (quantile("target", 75) - quantile("target", 25)).alias("spread"),
        )
    )
    model = quartiles.selectExpr(
        "clue", "median", f"pow(1 + spread + {lone_spread} / total, -4) AS trust"
    )

    # Round twice so that a mean ending in exactly .5 doesn't depend on summation order.
    weighted_mean = expr(
        "int(round(round(sum(median * trust) / sum(trust), 6))) AS prediction"
    )
    fallback = with_cumulative_counts(
        training.groupBy("target").count(), [], "target"
    ).agg(quantile("target", 50))
    return _with_predictions(
        df, _join_model(df, model).groupBy("id").agg(weighted_mean), fallback
    )


def _count_targets_per_feature(training: DataFrame) -> DataFrame:
    return (
        training.select(explode("clues").alias("clue"), "target")
        .groupBy("clue", "target")
        .count()
    )


def _join_model(df: DataFrame, model: DataFrame) -> DataFrame:
    """Join each row's features to the model, with salting because a feature such as a painter can be a hot key."""
    features = df.select("id", explode("clues").alias("clue"))
    return salted_join(features, materialize(model), ["clue"], "inner", row_id="id")


def _with_predictions(
    df: DataFrame, predictions: DataFrame, fallback: DataFrame
) -> DataFrame:
    predicted = df.join(predictions, "id", "left")
    return predicted.withColumn("prediction", coalesce("prediction", fallback.scalar()))
