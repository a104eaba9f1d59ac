"""Fuzzy matching within edit distance 1, using equi-joins instead of pairwise comparison.

Each text expands to patterns with one wildcard, which either replaces a character or is inserted. Two texts
share a pattern if and only if they are equal or differ by one insertion, deletion or substitution. All texts
with the same pattern therefore match each other, and can be aggregated to the best match before any join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from gesso.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from gesso.operators.sizing import repartition_if_small


def find_min_match_id(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each distinct `text` in `queries`, find the lowest `id` in `candidates` whose `text` is within one edit."""
    min_ids = (
        _with_wildcard_patterns(candidates)
        .groupBy(FINGERPRINT_COLUMNS)
        .agg(F.min("id").alias("id"))
    )
    patterns = _with_wildcard_patterns(queries.select("text").distinct())
    # Force a sort-merge join: Spark estimates the patterns as no larger than their texts and broadcasts too readily.
    return (
        patterns.join(min_ids.hint("merge"), FINGERPRINT_COLUMNS)
        .groupBy("text")
        .agg(F.min("id").alias("id"))
    )


def build_match_edges(rows: DataFrame) -> DataFrame:
    """Build edges connecting rows whose `text` is within one edit and whose `variant` is equal or null.

    `rows` has one `id` per text and variant. Connectivity doesn't require an edge for every match: each row gets
    one per pattern, to a representative that all other rows with that pattern and variant also match.
    """
    # A pattern has at most one row per wildcard value and variant, so these window partitions are small.
    null_variant = expr("min(if(variant IS NULL, id, NULL))").over(
        Window.partitionBy(FINGERPRINT_COLUMNS)
    )
    same_variant = F.min("id").over(Window.partitionBy(*FINGERPRINT_COLUMNS, "variant"))
    edges = (
        _with_wildcard_patterns(rows)
        .select("id", coalesce(null_variant, same_variant))
        .toDF("from_id", "to_id")
    )
    return edges.filter("from_id <> to_id")


def _with_wildcard_patterns(rows: DataFrame) -> DataFrame:
    """Explode to one row per wildcard position in `text`, with a fingerprint of the prefix and suffix around it."""
    slots = repartition_if_small(rows, "text").withColumn(
        "slot", expr("explode(sequence(0, 2 * length(text)))")
    )
    prefix = expr("substring(text, 1, shiftright(slot, 1))")
    suffix = expr("substring(text, shiftright(slot + 1, 1) + 1)")
    return slots.select(*rows.columns, *fingerprint(prefix, suffix))
