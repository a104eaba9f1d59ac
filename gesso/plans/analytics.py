"""The denormalised analytics table: one row per painting, artist institution and style."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, struct

from gesso.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from gesso.operators.buckets import (
    Arrange,
    bucket_count,
    bucketing,
    left_to_spark,
    store_bucketed,
)
from gesso.operators.joins import HotKeys, prefilter_by_keys
from gesso.schemas import ANALYTICS_KEY, PRIMARY_KEYS, TABLE_SCHEMAS
from gesso.sources.scratch import Scratch, materialize
from gesso.sources.warehouse import Transaction

ANALYTICS_COLUMNS = TABLE_SCHEMAS["analytics"].fieldNames()


def flatten(
    *,
    paintings: DataFrame,
    painting_styles: DataFrame,
    styles: DataFrame,
    artists: DataFrame,
    movements: DataFrame,
    artist_institutions: DataFrame,
    institutions: DataFrame,
    arrange: Arrange = left_to_spark,
) -> DataFrame:
    """Denormalise the operational tables into analytics rows, with nulls for missing attributes.

    The artist side is built first from the smaller tables and joined last. Paintings are therefore
    shuffled at most twice, as narrow rows, and fan out per institution only after those shuffles.
    """
    movement_dim = movements.selectExpr(
        "movement_id",
        "movement_name AS movement",
        "period_start AS earliest_year_of_movement",
        "origin AS movement_origin",
    )
    institution_dim = institutions.selectExpr(
        "institution_id",
        "institution_name AS institution",
        "origin AS institution_location",
    )
    style_dim = styles.selectExpr(
        "style_id",
        "style_name AS style",
        "first_date AS earliest_year_of_style",
        "origin AS style_origin",
    )
    enriched_artists = (
        artists.selectExpr(
            "artist_id",
            "artist_name AS artist",
            "gender",
            "birth_year",
            "nationality",
            "citizenship",
            "movement_id",
        )
        .join(movement_dim, "movement_id", "left")
        .join(artist_institutions, "artist_id", "left")
        .join(institution_dim, "institution_id", "left")
    )
    painting_facts = paintings.selectExpr(
        "painting_id", "artist_id", "date_year AS year", "tags AS tags_of_painting"
    )
    with_styles = arrange(painting_facts, ["painting_id"]).join(
        painting_styles, "painting_id", "left"
    )
    with_artists = HotKeys(paintings, ["artist_id"], "painting_id").join(
        with_styles, enriched_artists, "left", arrange
    )
    return with_artists.join(style_dim, "style_id", "left").select(*ANALYTICS_COLUMNS)


def store_analytics(txn: Transaction) -> DataFrame:
    """Replace the analytics table with the flattened operational tables."""
    tables = {name: txn.table(name) for name in PRIMARY_KEYS}
    with bucketing(tables["paintings"]) as arrange:
        return txn.replace("analytics", flatten(**tables, arrange=arrange))


def append_analytics(txn: Transaction) -> DataFrame:
    """Append analytics rows for the paintings added in this transaction."""
    paintings = txn.added("paintings")
    with bucketing(paintings) as arrange:
        return _append_flattened(txn, paintings, txn.added("painting_styles"), arrange)


def refresh_painting_analytics(txn: Transaction, painting_ids: DataFrame) -> DataFrame:
    """Rebuild the given paintings' analytics rows from the operational tables and return them.

    `painting_ids` must be a stored table with only a `painting_id` column. Rows of deleted paintings are removed.
    """
    txn.delete("analytics", painting_ids)
    affected = (
        txn.table(name).join(painting_ids, "painting_id", "semi")
        for name in ("paintings", "painting_styles")
    )
    return _append_flattened(txn, *affected)


def refresh_artist_analytics(txn: Transaction, artist_ids: DataFrame) -> DataFrame:
    """Rebuild the analytics rows of all paintings by the given artists and return the `diff_analytics` result."""
    paintings = txn.table("paintings").join(artist_ids, "artist_id", "semi")
    painting_ids = materialize(paintings.select("painting_id"))
    before = txn.table("analytics").join(painting_ids, "painting_id", "semi")
    return diff_analytics(before, refresh_painting_analytics(txn, painting_ids))


def _append_flattened(
    txn: Transaction,
    paintings: DataFrame,
    painting_styles: DataFrame,
    arrange: Arrange = left_to_spark,
) -> DataFrame:
    rows = flatten(
        paintings=paintings,
        painting_styles=painting_styles,
        styles=txn.table("styles"),
        artists=prefilter_by_keys(txn.table("artists"), paintings, "artist_id"),
        movements=txn.table("movements"),
        artist_institutions=prefilter_by_keys(
            txn.table("artist_institutions"), paintings, "artist_id"
        ),
        institutions=txn.table("institutions"),
        arrange=arrange,
    )
    return txn.append("analytics", rows)


def diff_analytics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return changed rows with `change` set to added, removed or updated. Removed rows keep their old values."""
    key = struct(*ANALYTICS_KEY).alias("key")
    row = struct(*ANALYTICS_COLUMNS)
    joined = before.select(key, row.alias("old")).join(
        after.select(key, row.alias("new")), "key", "full"
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'updated' END AS change"
    changed = joined.filter("old IS DISTINCT FROM new").selectExpr(
        change_type, "coalesce(new, old) AS row"
    )
    return changed.select("change", "row.*")


def drift(maintained: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the paintings whose rows differ between two analytics tables, even if only in case or whitespace.

    Counts each painting's rows found only in `maintained` (stale), only in `rebuilt` (missing) and in both.
    A single table of row fingerprints, bucketed by painting, is used for both the comparison and the counts.
    """
    combined = maintained.withColumn("side", lit(1)).unionByName(
        rebuilt.withColumn("side", lit(2))
    )
    hashes = combined.select("painting_id", "side", *fingerprint(*ANALYTICS_COLUMNS))
    hashes = store_bucketed(
        hashes,
        ["painting_id"],
        bucket_count(combined),
        Scratch(combined.sparkSession, "drift"),
    )
    compared = hashes.groupBy("painting_id", *FINGERPRINT_COLUMNS).agg(
        bit_or("side").alias("sides")
    )
    counts = compared.groupBy("painting_id").agg(
        expr("count_if(sides = 1) AS stale_rows"),
        expr("count_if(sides = 2) AS missing_rows"),
        expr("count_if(sides = 3) AS equal_rows"),
    )
    return counts.filter("stale_rows + missing_rows > 0")
