"""Co-occurrence, association rule and similarity queries over styles, tags and institutions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    sort_array,
    substring_index,
)

from gesso.functions.lists import item_keys, tag_set
from gesso.operators.cosine import nearest_neighbours
from gesso.operators.dimensions import with_name_keys
from gesso.operators.itemsets import filter_items, with_pairs
from gesso.operators.ranking import top_per_group
from gesso.operators.sizing import repartition_if_small
from gesso.plans.catalogue import Catalogue
from gesso.queries.marts import count_by_institution_and_style
from gesso.schemas import INSTITUTION, STYLE
from gesso.sources.scratch import Scratch, materialize

# A tag pair is reported if its support is at least 1 / PAIR_SUPPORT_DIVISOR.
PAIR_SUPPORT_DIVISOR = 1000

# Association rule thresholds: minimum painting count, support (1 / RULE_SUPPORT_DIVISOR) and confidence.
RULE_MIN_PAINTINGS = 5
RULE_SUPPORT_DIVISOR = 5000
RULE_MIN_CONFIDENCE = 0.5


def _select_tags_and_styles(catalogue: Catalogue) -> DataFrame:
    """Select the row ID, tags and style of every painting."""
    return repartition_if_small(
        catalogue.paintings.select("row_id", "tags", "style"), "row_id"
    )


def style_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return style pairs that co-occur in paintings, with their lift and Jaccard similarity."""
    catalogue = Catalogue.open(spark, folder)
    styles = materialize(catalogue.dimension(STYLE))
    links = with_name_keys(catalogue.paintings.groupBy("style").count(), STYLE).join(
        styles, STYLE.key
    )
    # Identical style lists produce identical pairs, so generate pairs once per distinct list.
    ids_per_list = links.groupBy("style", "count").agg(
        sort_array(collect_list("style_id")).alias("ids")
    )
    style_lists, metrics = Scratch(spark, "style-cells").measure(
        ids_per_list.drop("style"), paintings=F.sum("count")
    )

    style_counts = (
        style_lists.withColumn("style_id", explode("ids"))
        .groupBy("style_id")
        .agg(F.sum("count").alias("uses"))
    )
    totals = style_counts.join(styles, "style_id")
    pairs = (
        with_pairs(style_lists, "ids", "id_a", "id_b")
        .groupBy("id_a", "id_b")
        .agg(F.sum("count").alias("paintings"))
    )
    for side in "ab":
        side_totals = totals.selectExpr(
            f"style_id AS id_{side}",
            f"style_name AS style_{side}",
            f"double(uses) AS {side}",
        )
        pairs = pairs.join(side_totals, f"id_{side}")
    return pairs.selectExpr(
        "style_a",
        "style_b",
        "paintings",
        f"double(paintings) * {metrics['paintings'] or 0} / (a * b) AS lift",
        "paintings / (a + b - paintings) AS jaccard",
    )


def top_tags_per_style(
    spark: SparkSession, folder: str, *, count: int = 10
) -> DataFrame:
    """Return the most frequent tags for each style, with their share of all paintings in that style."""
    catalogue = Catalogue.open(spark, folder)
    style_tags = with_name_keys(_select_tags_and_styles(catalogue), STYLE).withColumn(
        "tag", explode(tag_set("tags"))
    )
    counts = style_tags.groupBy(STYLE.key, "tag").agg(F.count("*").alias("paintings"))
    top_tags = top_per_group(counts, [STYLE.key], [desc("paintings"), "tag"], count)
    totals = catalogue.named(
        catalogue.styled_paintings.groupBy(STYLE.key).count(), STYLE
    )
    return top_tags.join(totals, STYLE.key).selectExpr(
        "style_name AS style",
        "row_no",
        "tag",
        "paintings",
        "paintings / count AS share",
    )


def approx_frequent_tag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return tag pairs that occur in at least 0.1% of paintings.

    A pair can only be frequent if both its tags are. Pruning infrequent tags leaves few enough
    candidate pairs to count exactly.
    """
    painting_tags = _select_tags_and_styles(Catalogue.open(spark, folder)).select(
        tag_set("tags").alias("tags")
    )
    baskets, painting_count = Scratch(spark, "tags").store_counted(painting_tags)
    is_frequent = f"count * {PAIR_SUPPORT_DIVISOR} >= {painting_count}"
    frequent_tags = (
        baskets.select(explode("tags").alias("tag"))
        .groupBy("tag")
        .count()
        .filter(is_frequent)
    )
    pairs = with_pairs(
        filter_items(baskets, "tags", frequent_tags.select("tag")),
        "tags",
        "tag_a",
        "tag_b",
    )
    return (
        pairs.groupBy("tag_a", "tag_b")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "paintings")
    )


def _get_style_tag_baskets(
    catalogue: Catalogue, styles: DataFrame
) -> tuple[DataFrame, int]:
    """Return the `tags` and linked `styles` keys of paintings that have both, and the count of those paintings."""
    baskets = _select_tags_and_styles(catalogue).select(
        tag_set("tags").alias("tags"), item_keys("style", trim=False).alias("styles")
    )
    linked_baskets = filter_items(baskets, "styles", styles.select(STYLE.key))
    has_tags_and_styles = expr("size(tags) > 0 AND size(styles) > 0")
    materialized, metrics = Scratch(styles.sparkSession, "tags").measure(
        linked_baskets, paintings=count_if(has_tags_and_styles)
    )
    return materialized.filter(has_tags_and_styles), metrics["paintings"]


def _count_tag_sets_per_style(
    style_baskets: DataFrame, frequent_tags: DataFrame
) -> DataFrame:
    """Count itemsets of one or two frequent tags per style. `tag_b` is empty for single-tag itemsets."""
    # Styles and tags never contain commas, so 'style,tag' is an unambiguous composite key.
    items = style_baskets.selectExpr(
        STYLE.key, "transform(tags, tag -> concat(style_key, ',', tag)) AS tags"
    )
    frequent_items = filter_items(
        items, "tags", frequent_tags.selectExpr("concat(style_key, ',', tag)")
    )
    counts = _with_tag_sets(frequent_items).groupBy("tag_a", "tag_b", STYLE.key).count()
    return counts.withColumns(
        {column: substring_index(column, ",", -1) for column in ("tag_a", "tag_b")}
    )


def _count_paintings_per_tag_set(
    baskets: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count paintings across all styles for each (`tag_a`, `tag_b`) in the materialized `candidates` table."""
    tags = candidates.select(explode(array("tag_a", "tag_b"))).distinct()
    tag_sets = _with_tag_sets(filter_items(baskets.select("tags"), "tags", tags)).join(
        candidates, ["tag_a", "tag_b"], "semi"
    )
    return tag_sets.groupBy("tag_a", "tag_b").agg(F.count("*").alias("in_any_style"))


def _with_tag_sets(baskets: DataFrame) -> DataFrame:
    return with_pairs(
        baskets.withColumn("tags", array_append("tags", "")), "tags", "tag_a", "tag_b"
    )


def tag_style_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules with one or two tags as the antecedent and a style as the consequent.

    Only tags that are frequent within a style can appear in its rules, so only those are paired,
    and only frequent itemsets are counted across all styles. The support threshold is relative,
    so the number of counters does not grow with the number of paintings.
    """
    catalogue = Catalogue.open(spark, folder)
    styles = materialize(catalogue.names(STYLE))
    baskets, painting_count = _get_style_tag_baskets(catalogue, styles)
    is_frequent = f"count >= {RULE_MIN_PAINTINGS} AND count * {RULE_SUPPORT_DIVISOR} >= {painting_count}"

    style_baskets = baskets.withColumn(STYLE.key, explode("styles"))
    style_totals = (
        style_baskets.groupBy(STYLE.key)
        .agg(F.count("*").alias("in_style"))
        .join(styles, STYLE.key)
    )
    frequent_tags = (
        style_baskets.withColumn("tag", explode("tags"))
        .groupBy("tag", STYLE.key)
        .count()
        .filter(is_frequent)
    )
    counts = materialize(
        _count_tag_sets_per_style(style_baskets, frequent_tags).filter(is_frequent)
    )
    return (
        counts.join(_count_paintings_per_tag_set(baskets, counts), ["tag_a", "tag_b"])
        .withColumn("confidence", col("count") / col("in_any_style"))
        .filter(col("confidence") >= RULE_MIN_CONFIDENCE)
        .join(style_totals, STYLE.key)
        .selectExpr(
            "concat_ws(', ', tag_a, nullif(tag_b, '')) AS tag_set",
            "style_name AS style",
            "count AS paintings",
            "confidence",
            f"confidence * {painting_count} / in_style AS lift",
        )
    )


def similar_institutions(
    spark: SparkSession, folder: str, *, count: int = 5
) -> DataFrame:
    """Return each institution's nearest neighbours by cosine similarity of their style counts."""
    catalogue = Catalogue.open(spark, folder)
    names = materialize(catalogue.dimension(INSTITUTION).drop(INSTITUTION.key)).toDF(
        "id", "institution"
    )
    counts = count_by_institution_and_style(catalogue).join(names, "institution")
    neighbours = nearest_neighbours(
        counts.selectExpr("id", "xxhash64(style) AS feature", "amount AS weight"), count
    )
    with_names = neighbours.join(names, "id").join(
        names.toDF("neighbour_id", "neighbour"), "neighbour_id"
    )
    return with_names.select("institution", "row_no", "neighbour", "similarity")
