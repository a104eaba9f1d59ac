"""Trends in styles, movements and careers over time. A painting with year 0 is treated as undated here."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    row_number,
    when,
)

from gesso.functions.lists import parse_lowercase_value
from gesso.functions.numbers import known_year, period_start
from gesso.operators.dimensions import with_name_keys
from gesso.operators.quantiles import with_cumulative_counts, quantile
from gesso.plans.catalogue import Catalogue
from gesso.schemas import MOVEMENT, STYLE
from gesso.sources.scratch import materialize

# 2^14 registers per sketch give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _decade() -> Column:
    return period_start(known_year("date_year"), 10).alias("decade")


def _century() -> Column:
    return period_start(known_year("date_year"), 100).alias("century_start")


def _count_styles_by_decade(catalogue: Catalogue, *group_cols: str) -> DataFrame:
    """Count paintings by `group_cols`, decade, raw `style` value and linked style.

    `counted_once` equals `count` for one style of each raw value and 0 for the others, so summing it
    gives the number of distinct paintings without a distinct count.
    """
    partition_cols = (*group_cols, "decade", "style")
    counts = (
        catalogue.archive.groupBy(*group_cols, _decade(), "style")
        .count()
        .filter("decade IS NOT NULL")
    )
    style_counts = with_name_keys(counts, STYLE).join(
        materialize(catalogue.names(STYLE)), STYLE.key
    )
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy(STYLE.key)) == 1
    )
    return style_counts.withColumn(
        "counted_once", when(is_first, col("count")).otherwise(0)
    )


def _sums() -> tuple[Column, Column]:
    return F.sum("count").alias("count"), F.sum("counted_once").alias("counted_once")


def institution_focus_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Return each institution's top style per decade, and whether it changed from the previous decade."""
    catalogue = Catalogue.open(spark, folder)
    members = catalogue.memberships.selectExpr(
        "artist_key", "institution_name AS institution"
    )
    previous_style = lag("top_style").over(
        Window.partitionBy("institution").orderBy("decade")
    )
    return (
        _count_styles_by_decade(catalogue, "artist_key")
        .join(members, "artist_key")
        .groupBy("institution", "decade", STYLE.name, STYLE.first)
        .agg(*_sums())
        .groupBy("institution", "decade")
        .agg(
            F.sum("counted_once").alias("paintings"),
            expr("min_by(style_name, struct(-count, style_first)) AS top_style"),
            F.max("count").alias("top_paintings"),
        )
        .withColumn("previous_style", previous_style)
        .withColumn("changed", expr("coalesce(previous_style <> top_style, false)"))
    )


def style_share_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each style's share of every decade's paintings, and its running total."""
    counts = (
        _count_styles_by_decade(Catalogue.open(spark, folder))
        .groupBy(STYLE.name, "decade")
        .agg(*_sums())
    )
    return counts.selectExpr(
        "style_name AS style",
        "decade",
        "count AS paintings",
        "count / sum(counted_once) OVER (PARTITION BY decade) AS share",
        "sum(count) OVER (PARTITION BY style_name ORDER BY decade) AS running_paintings",
    )


def _build_movement_year_histogram(catalogue: Catalogue) -> DataFrame:
    """Build a cumulative histogram of each movement's paintings by year.

    Years have four digits, so a movement has under 10,000 rows regardless of its painting count.
    """
    year_counts = catalogue.archive.groupBy(
        "artist_key", known_year("date_year").alias("year")
    ).count()
    attributed = catalogue.with_artist(
        year_counts.filter("year IS NOT NULL"), MOVEMENT.key
    )
    histogram = attributed.groupBy(MOVEMENT.key, "year").agg(
        F.sum("count").alias("count")
    )
    named_histogram = catalogue.named(histogram, MOVEMENT).selectExpr(
        "movement_name AS movement", "year", "count"
    )
    return with_cumulative_counts(named_histogram, ["movement"], "year")


def movement_peak_decades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movement's peak decade by painting count, and its median year."""
    histogram = _build_movement_year_histogram(
        Catalogue.open(spark, folder)
    ).withColumn("decade", period_start(col("year"), 10))
    with_decade_totals = histogram.withColumn(
        "in_decade", F.sum("count").over(Window.partitionBy("movement", "decade"))
    )
    return with_decade_totals.groupBy("movement").agg(
        F.sum("count").alias("dated_paintings"),
        expr("min_by(decade, struct(-in_decade, decade)) AS peak_decade"),
        F.max("in_decade").alias("peak_paintings"),
        quantile("year", 50).alias("median_year"),
    )


def approx_movement_year_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each movement's core period as year quantiles, which are robust to outlier dates.

    The year histogram is as small as a sketch would be, so the quantiles are in fact exact.
    """
    quantiles = (
        quantile("year", percentile).alias(f"year_p{percentile:02}")
        for percentile in (5, 50, 95)
    )
    by_movement = _build_movement_year_histogram(Catalogue.open(spark, folder)).groupBy(
        "movement"
    )
    return by_movement.agg(F.sum("count").alias("dated_paintings"), *quantiles)


def approx_artists_per_style(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct artist count of each style, per century and overall (a null century).

    Each style's total comes from the union of its per-century HyperLogLog sketches.
    """
    catalogue = Catalogue.open(spark, folder)
    painting_counts = catalogue.styled_paintings.groupBy(
        "artist_key", STYLE.key, _century()
    ).count()
    sketches = (
        catalogue.with_artist(painting_counts, "artist_id")
        .groupBy(STYLE.key, "century_start")
        .agg(
            F.sum("count").alias("paintings"),
            hll_sketch_agg("artist_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    exploded = sketches.withColumn(
        "century_start", expr("explode(array_distinct(array(century_start, NULL)))")
    )
    totals = exploded.groupBy(STYLE.key, "century_start").agg(
        F.sum("paintings").alias("paintings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("artists"),
    )
    return catalogue.named(totals, STYLE).selectExpr(
        "style_name AS style", "century_start", "paintings", "artists"
    )


def painting_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count paintings and artists by movement, gender and century, with all subtotals.

    `rolled_up` is the grouping ID bitmask of the rolled-up dimensions: movement 4, gender 2, century 1.
    """
    catalogue = Catalogue.open(spark, folder)
    painting_counts = catalogue.paintings.groupBy("artist_key", _century()).count()
    attributed = catalogue.with_artist(
        painting_counts, "artist_id", MOVEMENT.key, "gender", how="left"
    )
    # An artist has one movement and one gender, so double counting is only possible across centuries.
    is_first_century = (
        row_number().over(Window.partitionBy("artist_key").orderBy("century_start"))
        == 1
    )
    flagged = attributed.withColumns(
        {"gender": parse_lowercase_value("gender"), "is_first": is_first_century}
    )
    cube_cols = (MOVEMENT.key, "gender", "century_start")
    base_counts = flagged.groupBy(*cube_cols).agg(
        expr("sum(count) AS paintings"),
        expr("count(artist_id) AS artists"),
        expr("count(artist_id) FILTER (WHERE is_first) AS newcomers"),
    )
    cube = base_counts.cube(*cube_cols).agg(
        expr("int(grouping_id()) AS rolled_up"),
        expr("sum(paintings) AS paintings"),
        expr(
            "if(grouping(century_start) = 1, sum(newcomers), sum(artists)) AS artists"
        ),
    )
    return catalogue.named(cube, MOVEMENT, "left").selectExpr(
        "rolled_up",
        "movement_name AS movement",
        "gender",
        "century_start",
        "paintings",
        "artists",
    )


def artist_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each artist's painting count, year range, and main, earliest and latest style."""
    catalogue = Catalogue.open(spark, folder)
    paintings = catalogue.paintings.withColumn("year", known_year("date_year"))
    career_aggs = (
        count("*").alias("paintings"),
        F.min("year").alias("first_painted"),
        F.max("year").alias("last_painted"),
    )
    style_stats = (
        with_name_keys(paintings, STYLE)
        .groupBy("artist_key", STYLE.key)
        .agg(*career_aggs)
    )

    def pick_style_by_min(sort_expr: str) -> Column:
        return expr(
            f"min_by(style_name, struct({sort_expr}, style_first)) FILTER (WHERE {sort_expr} IS NOT NULL)"
        )

    artist_styles = (
        style_stats.join(materialize(catalogue.names(STYLE)), STYLE.key)
        .groupBy("artist_key")
        .agg(
            count("*").alias("styles"),
            pick_style_by_min("-paintings").alias("main_style"),
            pick_style_by_min("first_painted").alias("early_style"),
            pick_style_by_min("-last_painted").alias("late_style"),
        )
    )
    return (
        catalogue.artists.selectExpr("artist_key", "artist_id", "artist_name AS artist")
        .join(paintings.groupBy("artist_key").agg(*career_aggs), "artist_key", "left")
        .join(artist_styles, "artist_key", "left")
        .fillna(0, ["paintings", "styles"])
        .drop("artist_key")
    )
