"""Version history (SCD Type 2) of artist records, maintained from corrections on the artist feed.

Records are merged by name as in `merge_artists`, one at a time. A record that changes a field starts a new version,
valid from its `seq` (inclusive) to the next version's (exclusive), with a count of paintings submitted in that range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    min_by,
    nullif,
    struct,
)

from gesso.operators.joins import splittable, union_all
from gesso.operators.numbering import number_rows
from gesso.operators.running import with_preceding_aggregates
from gesso.plans.repairs import MERGED_FIELDS
from gesso.schemas import FEED_SCHEMAS
from gesso.sources.scratch import Scratch
from gesso.sources.warehouse import Transaction

# Sentinel for the unbounded start of a bulk-loaded artist's first version. Sorts before every submission.
_INITIAL_SEQ = -(2**63)


def init_history(change: Transaction, artists: DataFrame) -> None:
    """Initialise the history with each bulk-loaded artist as version 1. Expects one artist per name."""
    change.replace(
        "artist_versions", artists.withColumns({"version": lit(1), "paintings": lit(0)})
    )


def record_history(change: Transaction) -> None:
    """Update the version history of the artists referenced in the current batch.

    Their versions are recomputed from all accepted inserts, so batches may arrive out of order.
    """
    versions = change.table("artist_versions")
    with Scratch(change.spark, "history") as scratch:
        batch_keys = union_all(
            change.added(feed).select("artist_key") for feed in FEED_SCHEMAS
        )
        affected_keys = scratch.store(batch_keys.dropna().distinct())
        first_versions, records, paintings = (
            rows.join(affected_keys, "artist_key", "left_semi")
            for rows in (
                versions.filter("version = 1"),
                *map(change.table, FEED_SCHEMAS),
            )
        )
        first_seen = records.groupBy("artist_key").agg(
            F.min("seq").alias("seq"), min_by("artist_name", "seq")
        )
        new_artists = first_seen.toDF("artist_key", "seq", "artist_name").join(
            first_versions, "artist_key", "left_anti"
        )
        numbered = number_rows(
            new_artists, "artist_id", ["seq"], after=change.last_id("artist_versions")
        )
        artists = union_all([first_versions, numbered]).select(
            "artist_key", "artist_id", "artist_name"
        )

        bulk_loaded = first_versions.filter("valid_from IS NULL").withColumn(
            "seq", lit(_INITIAL_SEQ)
        )
        version_starts = scratch.store(
            _find_version_starts(
                union_all([bulk_loaded, records]).select(
                    "artist_key", "seq", *MERGED_FIELDS
                )
            )
        )
        periods = scratch.store(_build_version_periods(version_starts, paintings))
        version_ends = periods.selectExpr(
            "artist_key", "version - 1 AS version", "seq AS valid_to"
        )
        rows = version_starts.join(periods, ["artist_key", "seq"]).join(
            version_ends, ["artist_key", "version"], "left"
        )
        rows = rows.join(splittable(artists), "artist_key").withColumn(
            "valid_from", nullif("seq", lit(_INITIAL_SEQ))
        )
        change.delete("artist_versions", affected_keys)
        change.append("artist_versions", rows)


def _find_version_starts(records: DataFrame) -> DataFrame:
    """Return the records that start a new version, with null fields forward-filled from earlier records."""
    counted = records.withColumn("records", lit(1))
    running = with_preceding_aggregates(
        counted, "artist_key", "seq", latest=MERGED_FIELDS, summed=["records"]
    )
    previous_values = [col(f"earlier_{name}").alias(name) for name in MERGED_FIELDS]
    merged_values = [
        coalesce(name, f"earlier_{name}").alias(name) for name in MERGED_FIELDS
    ]
    is_new_version = (col("earlier_records") == 0) | (
        struct(*merged_values) != struct(*previous_values)
    )
    return running.filter(is_new_version).select("artist_key", "seq", *merged_values)


def _build_version_periods(
    version_starts: DataFrame, paintings: DataFrame
) -> DataFrame:
    """Return each artist's `version` numbers, with the starting `seq` and `paintings` count of each."""
    events = version_starts.selectExpr("artist_key", "seq", "true AS opens").union(
        paintings.selectExpr("artist_key", "seq", "false")
    )
    event_counts = events.groupBy("artist_key", "seq").agg(
        count_if("opens").alias("opened"), count_if(~col("opens")).alias("paintings")
    )
    running = with_preceding_aggregates(
        event_counts, "artist_key", "seq", summed=["opened"]
    )
    versioned = running.withColumn("version", expr("earlier_opened + opened")).filter(
        "version > 0"
    )
    return versioned.groupBy("artist_key", "version").agg(
        F.min("seq").alias("seq"), F.sum("paintings").alias("paintings")
    )
