"""Data quality audits for key violations, column overflows and records that would distort the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    count_distinct,
    explode,
    min_by,
    trim,
    when,
)

from gesso.functions.hashing import fingerprint
from gesso.functions.lists import items
from gesso.functions.names import name_key
from gesso.functions.numbers import is_number, known_year
from gesso.operators.integrity import find_primary_key_violations, find_orphans
from gesso.operators.joins import salted_join, union_labelled
from gesso.plans.analytics import drift
from gesso.plans.catalogue import Catalogue
from gesso.plans.inserts import CASCADE_STEPS, apply_inserts
from gesso.queries.common import create_loaded_warehouse, read_recorded_feeds
from gesso.queries.warehouse import refresh_warehouse
from gesso.schemas import (
    ARCHIVE_FIELDS,
    ARTIST_NUMBER_FIELDS,
    DIMENSIONS,
    FEED_SCHEMAS,
    INSTITUTION,
    MOVEMENT,
    STYLE,
    Dimension,
)
from gesso.session import run_in_parallel

SHORT_TEXT_CHARS = 255
# Source fields declared as short text in a relational copy of the catalogue.
SHORT_TEXT_FIELDS = {
    "raw_artists": (
        "artist_name",
        "nationality",
        "citizenship",
        "gender",
        "movement",
        "birth_place",
        "death_place",
        "contemporary",
        "occupation_type",
    ),
    "gallery_paintings": ("artist_name", "style", "genre", "movement"),
    "archive_paintings": ARCHIVE_FIELDS,
}

_FEED_LINK_DIMENSIONS = {"artist_inserts": INSTITUTION, "painting_inserts": STYLE}


def _find_null_or_duplicate_names(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Find `name` values that are null or duplicated within `group_cols`, comparing normalized names."""
    keyed = rows.withColumn("key", name_key("name"))
    return find_primary_key_violations(
        keyed, [*group_cols, "key"], F.min("name").alias("key_name")
    )


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate keys in the feeds, the lookup tables and the links derived from the feeds."""
    catalogue = Catalogue.open(spark, folder)
    checks = {
        feed: find_primary_key_violations(catalogue.read(feed), ["seq"])
        for feed in FEED_SCHEMAS
    }
    for dimension in DIMENSIONS:
        entries = catalogue.lookup(dimension).withColumnRenamed("entry_name", "name")
        checks[f"{dimension.kind}_origins"] = _find_null_or_duplicate_names(entries)
    for feed, dimension in _FEED_LINK_DIMENSIONS.items():
        multi_value_rows = (
            catalogue.read(feed)
            .filter(col(dimension.cell).contains(","))
            .select("seq", dimension.cell)
        )
        links = multi_value_rows.distinct().withColumn(
            "name", explode(items(dimension.cell))
        )
        checks[dimension.link_table] = _find_null_or_duplicate_names(links, "seq")
    return union_labelled("check_name", checks).selectExpr(
        "check_name", "seq AS key_id", "key_name", "occurrences"
    )


def _find_unmatched_names(
    child_values: DataFrame, parent_keys: DataFrame, *, is_list: bool = False
) -> DataFrame:
    """Find names in the single-column `child_values` with no parent key, and count the rows referencing each."""
    value_counts = child_values.toDF("cell").groupBy("cell").count()
    references = value_counts.withColumn(
        "name", explode(items("cell")) if is_list else col("cell")
    )
    deduplicated = references.groupBy(
        "cell", "count", name_key("name").alias("key")
    ).agg(F.min("name").alias("name"))
    reference_counts = deduplicated.groupBy("key").agg(
        F.min("name").alias("missing_name"), F.sum("count").alias("referring_rows")
    )
    return find_orphans(reference_counts, parent_keys.toDF("key"), "key").drop("key")


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find names in paintings and feeds that have no matching record in the bulk-loaded warehouse."""
    catalogue = Catalogue.open(spark, folder)
    artist_keys = catalogue.artists.select("artist_key")

    def read_feed_column(feed: str, column: str) -> DataFrame:
        return catalogue.read(feed).select("seq", column).distinct().drop("seq")

    checks = {
        "painting_artist": _find_unmatched_names(
            catalogue.paintings.select("artist_name"), artist_keys
        ),
        "insert_artist": _find_unmatched_names(
            read_feed_column("painting_inserts", "artist_name"), artist_keys
        ),
    }
    for feed, dimension in [
        ("artist_inserts", MOVEMENT),
        *_FEED_LINK_DIMENSIONS.items(),
    ]:
        child_values = read_feed_column(feed, dimension.cell)
        parent_keys = catalogue.names(dimension).select(dimension.key)
        checks[f"insert_{dimension.kind}"] = _find_unmatched_names(
            child_values, parent_keys, is_list=bool(dimension.link_table)
        )
    return union_labelled("check_name", checks)


def audit_field_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Find source values that exceed the short text limit or, in numeric fields, cannot be parsed."""
    catalogue = Catalogue.open(spark, folder)
    violations = {}
    for table, text_fields in SHORT_TEXT_FIELDS.items():
        numeric_fields = ARTIST_NUMBER_FIELDS if table == "raw_artists" else ()
        unpivoted = catalogue.read(table).unpivot(
            "row_id", [*text_fields, *numeric_fields], "column_name", "cell"
        )
        is_numeric = col("column_name").isin(*numeric_fields)
        is_unparseable = (trim("cell") != "") & ~is_number("cell")
        is_invalid = when(is_numeric, is_unparseable).otherwise(
            char_length("cell") > SHORT_TEXT_CHARS
        )
        violation_type = when(is_numeric, "not_a_number").otherwise("too_long")
        violations[table] = unpivoted.filter(is_invalid).select(
            "row_id",
            "column_name",
            violation_type.alias("problem"),
            char_length("cell").alias("chars"),
        )
    return union_labelled("table_name", violations)


def audit_analytics_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find paintings whose analytics rows differ from a full rebuild after both feeds are applied."""

    def build_incremental_analytics() -> DataFrame:
        feeds = read_recorded_feeds(spark, folder)
        return apply_inserts(
            create_loaded_warehouse(spark, folder), feeds, CASCADE_STEPS
        ).table("analytics")

    return drift(
        *run_in_parallel(
            spark, build_incremental_analytics, lambda: refresh_warehouse(spark, folder)
        )
    )


def duplicate_artist_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate names in the artist file, with the record that deduplication retains on load."""
    artists = (
        Catalogue.open(spark, folder)
        .read("raw_artists")
        .filter("artist_name IS NOT NULL")
    )
    spellings = artists.groupBy("artist_name").agg(
        F.min("row_id").alias("row_id"), count("*").alias("records")
    )
    name_counts = spellings.groupBy(name_key("artist_name").alias("artist_key")).agg(
        F.min("row_id").alias("kept_row_id"),
        min_by("artist_name", "row_id").alias("artist_name"),
        F.sum("records").alias("occurrences"),
        count("*").alias("spellings"),
    )
    return name_counts.filter("occurrences > 1").drop("artist_key")


def repeated_paintings(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of duplicate painting records within each source. The marts count every duplicate."""
    catalogue = Catalogue.open(spark, folder)

    def find_duplicates(records: DataFrame, artist_col: str) -> DataFrame:
        groups = records.groupBy(
            artist_col, *fingerprint(*records.drop("row_id").columns)
        ).agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            count("*").alias("copies"),
        )
        duplicates = groups.filter("copies > 1")
        return duplicates.selectExpr(
            "first_row_id", "last_row_id", "copies", f"{artist_col} AS artist_name"
        )

    duplicates_by_source = {
        "gallery": find_duplicates(catalogue.read("gallery_paintings"), "artist_name"),
        "archive": find_duplicates(catalogue.read("archive_paintings"), "author_name"),
    }
    return union_labelled("source", duplicates_by_source)


def dates_outside_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """Find paintings dated before their artist's birth or after their death. These inflate the year ranges."""
    catalogue = Catalogue.open(spark, folder)
    paintings = catalogue.archive.select(
        "row_id", "artist_key", known_year("date_year").alias("painted_year")
    )
    lifespans = catalogue.artists.select(
        "artist_key", "artist_id", "birth_year", "death_year"
    )
    joined = salted_join(paintings, lifespans, ["artist_key"], "inner", row_id="row_id")
    is_before_birth = "painted_year < birth_year"
    return joined.filter(f"{is_before_birth} OR painted_year > death_year").selectExpr(
        "row_id",
        "artist_id",
        "painted_year",
        f"if({is_before_birth}, 'before_birth', 'after_death') AS problem",
        f"abs(bigint(painted_year) - if({is_before_birth}, birth_year, death_year)) AS years_off",
    )


def audit_picture_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Find artists whose `picture_count` in the artist file differs from their gallery painting count.

    A mismatch suggests an incomplete delivery or paintings recorded under a different spelling of the name.
    """
    catalogue = Catalogue.open(spark, folder)
    artist_counts = catalogue.artists.join(
        catalogue.gallery.groupBy("artist_key").count(), "artist_key", "left"
    )
    comparison = artist_counts.selectExpr(
        "artist_id",
        "artist_name AS artist",
        "picture_count AS claimed",
        "coalesce(count, 0) AS found",
    )
    return comparison.filter("claimed <> found")


def audit_painting_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between a painting's movement and its artist's movement, which the marts use.

    Returns one row per pair of movements. `movement` is null if the artist has none.
    """
    catalogue = Catalogue.open(spark, folder)
    painting_movements = catalogue.paintings.groupBy(
        "artist_key", trim("movement").alias("stated")
    ).count()
    comparison = catalogue.with_artist(
        painting_movements.withColumn("stated_key", name_key("stated")), MOVEMENT.key
    )
    mismatches = comparison.filter(
        "stated <> '' AND stated_key IS DISTINCT FROM trim(movement_key)"
    )
    pairs = mismatches.groupBy(MOVEMENT.key, "stated_key").agg(
        F.min("stated").alias("stated_movement"),
        F.sum("count").alias("paintings"),
        count_distinct("artist_key").alias("artists"),
    )
    with_names = catalogue.named(pairs, MOVEMENT, "left")
    return with_names.selectExpr(
        "movement_name AS movement", "stated_movement", "paintings", "artists"
    )


def unused_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Find origin lookup rows that are unused because their name is unmatched or duplicates an earlier row's."""
    catalogue = Catalogue.open(spark, folder)

    def find_unused_entries(dimension: Dimension) -> DataFrame:
        entries = catalogue.lookup(dimension).withColumn(
            dimension.key, name_key("entry_name")
        )
        used = catalogue.named(
            entries.groupBy(dimension.key).agg(F.min("row_id").alias("used_row")),
            dimension,
        )
        unused = entries.join(used, dimension.key, "left").filter(
            "row_id IS DISTINCT FROM used_row"
        )
        reason = "if(used_row IS NULL, 'no_match', 'repeated') AS reason"
        return unused.selectExpr("row_id", "entry_name", "origin_country", reason)

    return union_labelled(
        "kind",
        {dimension.kind: find_unused_entries(dimension) for dimension in DIMENSIONS},
    )
