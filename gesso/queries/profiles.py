"""Data profiling of the raw sources, to check whether the bulk build's rules still fit the data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
)

from gesso.functions.lists import item_count, items
from gesso.functions.names import name_key
from gesso.functions.numbers import (
    YEAR_PATTERN,
    known_year,
    positional_year,
    written_year,
)
from gesso.operators.dimensions import is_stop_name, with_name_keys
from gesso.operators.joins import union_all
from gesso.plans.catalogue import PAINTING_ORDER, Catalogue
from gesso.schemas import INSTITUTION, SOURCE_FIELDS, STYLE, Dimension
from gesso.sources.inputs import read_input


def _select_list_cells(catalogue: Catalogue, dimension: Dimension) -> DataFrame:
    source_df = catalogue.paintings if dimension is STYLE else catalogue.artists
    cells = source_df.selectExpr(
        f"'{dimension.cell}' AS list_name", f"{dimension.cell} AS cell"
    )
    return cells.filter("cell IS NOT NULL")


def list_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile style and institution list lengths against the bulk build's limits of three and six items."""
    catalogue = Catalogue.open(spark, folder)

    def count_by_length(dimension: Dimension) -> DataFrame:
        grouped = _select_list_cells(catalogue, dimension).groupBy(
            "list_name", item_count("cell").alias("items")
        )
        return grouped.agg(count("*").alias("cells")).withColumn(
            "over_limit", col("items") > dimension.bulk_items
        )

    max_items = F.max("items").over(Window.partitionBy("list_name")).alias("max_items")
    return union_all(map(count_by_length, (STYLE, INSTITUTION))).select(
        "list_name", "items", "cells", max_items, "over_limit"
    )


def lost_list_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the style and institution items that the bulk build leaves unlinked, with the reason.

    An item is unlinked if it is on the stop list, has surrounding spaces, or only appears past the item limit.
    """
    catalogue = Catalogue.open(spark, folder)

    def find_unlinked_items(dimension: Dimension) -> DataFrame:
        cells = _select_list_cells(catalogue, dimension)
        raw_items = cells.withColumn("written", explode(items("cell", trim=False)))
        item_counts = (
            raw_items.groupBy("list_name", "written")
            .count()
            .withColumn("item", trim("written"))
        )
        joined = catalogue.named(
            item_counts.withColumn(dimension.key, name_key("item")), dimension, "left"
        )
        key = col(dimension.key)
        is_known = isnotnull(dimension.name)
        reason = (
            when(is_stop_name(dimension, key), "stop_list")
            .when(is_known, "spaces")
            .otherwise("beyond_limit")
        )
        unlinked = joined.filter(~is_known | (name_key("written") != key))
        grouped = unlinked.groupBy("list_name", reason.alias("reason"), key)
        return grouped.agg(
            F.min("item").alias("item"), F.sum("count").alias("occurrences")
        ).drop(dimension.key)

    return union_all(map(find_unlinked_items, (STYLE, INSTITUTION)))


def multi_style_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct `style` value containing a comma, with the items the build reads (up to three)."""
    multi_style = Catalogue.open(spark, folder).paintings.filter(
        col("style").contains(",")
    )
    spellings = multi_style.groupBy("style", "source_no").agg(
        F.min("row_id").alias("row_id")
    )
    cells = spellings.groupBy(name_key("style").alias("cell_key")).agg(
        min_by("style", struct(*PAINTING_ORDER)).alias("style_cell")
    )
    exploded = cells.select(
        "*",
        posexplode(items("style_cell", limit=STYLE.bulk_items)).alias(
            "position", "item"
        ),
    )
    grouped = exploded.groupBy(
        "cell_key", "style_cell", name_key("item").alias("item_key")
    )
    return grouped.agg(min_by("item", "position").alias("item")).select(
        "style_cell", "item"
    )


def style_first_year_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each style's first year under positional and regex-based date parsing."""
    catalogue = Catalogue.open(spark, folder)
    dated_paintings = catalogue.archive.filter(col("date_year").rlike(YEAR_PATTERN))
    first_years = (
        with_name_keys(dated_paintings, STYLE)
        .groupBy(STYLE.key)
        .agg(
            F.min(positional_year("date_year")).alias("positional_year"),
            F.min(written_year("date_year")).alias("pattern_year"),
        )
    )
    return catalogue.named(first_years, STYLE).select(
        "style_name", "positional_year", "pattern_year"
    )


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the date formats in the archive and the years parsed from each.

    The format mask replaces each digit with 9 and each word with a, so 'c. 1590' becomes 'a. 9999'. Implausible
    years reveal formats whose first four digits are something else, such as an inventory number.
    """
    date_counts = (
        Catalogue.open(spark, folder)
        .archive.filter("date_year IS NOT NULL")
        .groupBy("date_year")
        .count()
    )
    format_mask = regexp_replace(
        regexp_replace("date_year", "[0-9]", "9"), r"\p{L}+", "a"
    )
    return (
        date_counts.withColumn("year", known_year("date_year"))
        .groupBy(format_mask.alias("shape"))
        .agg(
            F.sum("count").alias("paintings"),
            expr("sum(if(year IS NULL, 0, count)) AS with_year"),
            F.min("year").alias("earliest"),
            F.max("year").alias("latest"),
            F.min("date_year").alias("example"),
        )
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report null, empty, 'unknown' and distinct counts and the maximum length of each source text column.

    Each table is scanned once to count rows per distinct value, and all metrics derive from those counts.
    """

    def profile_table(table: str) -> DataFrame:
        df = read_input(spark, folder, table).withColumn("weight", lit(1))
        # Add an all-null row with zero weight so that an empty table's columns are still reported.
        padded = union_all(
            [df, spark.range(1, numPartitions=1).selectExpr("0 AS weight")]
        )
        unpivoted = padded.unpivot(
            "weight", list(SOURCE_FIELDS[table]), "column_name", "value"
        )
        value_counts = unpivoted.groupBy("column_name", "value").agg(
            F.sum("weight").alias("cells")
        )
        return value_counts.groupBy(lit(table).alias("table_name"), "column_name").agg(
            expr("sum(cells) AS row_count"),
            expr("sum(if(value IS NULL, cells, 0)) AS null_count"),
            expr("sum(if(value = '', cells, 0)) AS empty_count"),
            expr("sum(if(lower(value) = 'unknown', cells, 0)) AS unknown_count"),
            expr("count(value) AS distinct_count"),
            expr("max(char_length(value)) AS max_chars"),
        )

    return union_all(
        map(profile_table, ("raw_artists", "gallery_paintings", "archive_paintings"))
    )
