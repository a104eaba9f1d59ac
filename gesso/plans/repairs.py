"""Repair jobs for stored rows, covering cases that the bulk load and append-only inserts don't handle.

Each job detects the rows that actually changed and rewrites only the files containing them, so
rerunning a job writes nothing.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    explode,
    expr,
    max_by,
    min_by,
    struct,
    trim,
)

from gesso.functions.lists import item_keys
from gesso.functions.names import name_key
from gesso.operators.dimensions import with_dimension_key, join_dimension
from gesso.operators.joins import salted_join, union_all, update_matched
from gesso.operators.numbering import number_rows
from gesso.plans.catalogue import with_artist_key
from gesso.plans.inserts import extend_dimension, earliest_artist_per_key
from gesso.schemas import (
    ARTIST_FEED_FIELDS,
    DIMENSIONS,
    INSTITUTION,
    MOVEMENT,
    STYLE,
    Dimension,
)
from gesso.session import run_in_parallel
from gesso.sources.scratch import Scratch, materialize
from gesso.sources.warehouse import Transaction

# Maps each dimension kind to its origin column in the analytics table.
ORIGIN_COLUMNS = {
    "movement": "movement_origin",
    "institution": "institution_location",
    "style": "style_origin",
}

MERGED_FIELDS = tuple(name for name in ARTIST_FEED_FIELDS if name != "artist_name")


def link_padded_styles(change: Transaction) -> DataFrame:
    """Append and return the style links that the bulk load missed because of spaces around list items."""
    missed_keys = array_except(item_keys("style"), item_keys("style", trim=False))
    padded = change.table("paintings").filter(col("style").rlike(r"(\A|,) | (,|\z)"))
    candidates = padded.select("painting_id", explode(missed_keys).alias(STYLE.key))
    links = candidates.join(
        with_dimension_key(change.table("styles"), STYLE), STYLE.key
    )
    missing_links = links.join(
        change.table("painting_styles"), ["painting_id", "style_id"], "left_anti"
    )
    return change.append("painting_styles", missing_links)


def relink_orphans(change: Transaction) -> DataFrame:
    """Backfill each painting's null `artist_id` with the lowest artist id that now matches its painter's name.

    Returns the `painting_id` and `artist_id` of the new links.
    """
    orphans = with_artist_key(
        change.table("paintings").filter("artist_id IS NULL").drop("artist_id")
    )
    artist_lookup = earliest_artist_per_key(change.table("artists"))
    matched = salted_join(
        orphans, artist_lookup, ["artist_key"], "inner", row_id="painting_id"
    )
    links = materialize(matched.select("painting_id", "artist_id"))
    change.update("paintings", links, "painting_id")
    return links


def merge_artists(change: Transaction, records: DataFrame) -> DataFrame:
    """Upsert feed records into the artists table by name, instead of duplicating existing artists.

    Each field takes the latest non-null value submitted for the name. Unmatched names are inserted.
    A submitted movement or list of schools replaces the artist's links, with dimension values looked up or
    created as on insert. Returns the `artist_id` of every artist whose fields or links changed.
    """
    with Scratch(change.spark, "merge") as scratch:
        latest = scratch.store(_get_latest_values(records))
        jobs = (
            partial(extend_dimension, change, d, latest, f"{d.kind}_seq")
            for d in (MOVEMENT, INSTITUTION)
        )
        movements, institutions = run_in_parallel(change.spark, *jobs)
        incoming = join_dimension(latest, movements, MOVEMENT)
        existing = change.table("artists")

        fields = (*MERGED_FIELDS, MOVEMENT.id)
        incoming_values = incoming.select(
            "artist_key", struct(*fields).alias("offered")
        )
        matched = salted_join(
            existing, incoming_values, ["artist_key"], "inner", row_id="artist_id"
        )
        merged_values = [
            coalesce(f"offered.{name}", name).alias(name) for name in fields
        ]
        updates = scratch.store(
            matched.filter(struct(*merged_values) != struct(*fields)).select(
                "artist_id", *merged_values
            )
        )
        change.update("artists", updates, "artist_id")
        new_artists = incoming.join(
            existing.select("artist_key").distinct(), "artist_key", "left_anti"
        )
        change.append(
            "artists",
            number_rows(
                new_artists, "artist_id", ["seq"], after=change.last_id("artists")
            ),
        )

        changed_links = _replace_institution_links(
            change, latest.filter("painting_school IS NOT NULL"), institutions, scratch
        )
        return materialize(
            union_all([updates, changed_links]).select("artist_id").distinct()
        )


def _get_latest_values(records: DataFrame) -> DataFrame:
    """Return each name's first `seq` and spelling, latest non-null values, and the `seq` of each dimension value."""

    def seq_if_not_null(name: str) -> str:
        return f"if({name} IS NULL, NULL, seq)"

    return (
        with_artist_key(records)
        .filter("artist_name IS NOT NULL")
        .groupBy("artist_key")
        .agg(
            F.min("seq").alias("seq"),
            min_by("artist_name", "seq").alias("artist_name"),
            *(
                expr(f"max_by({name}, {seq_if_not_null(name)}) AS {name}")
                for name in MERGED_FIELDS
            ),
            *(
                expr(f"max({seq_if_not_null(d.cell)}) AS {d.kind}_seq")
                for d in (MOVEMENT, INSTITUTION)
            ),
        )
    )


def _replace_institution_links(
    change: Transaction, updates: DataFrame, institutions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Sync the links of the artists in `updates` with their school lists, and return the added and removed links."""
    artists = change.table("artists").join(
        updates.select("artist_key"), "artist_key", "left_semi"
    )
    link_key = ["artist_id", INSTITUTION.id]
    desired_links = join_dimension(
        artists, institutions, INSTITUTION, trim=True
    ).selectExpr(*link_key, "1 AS balance")
    existing_links = (
        change.table(INSTITUTION.link_table)
        .join(artists, "artist_id", "left_semi")
        .selectExpr(*link_key, "-1")
    )
    deltas = (
        desired_links.union(existing_links)
        .groupBy(link_key)
        .agg(F.sum("balance").alias("balance"))
    )
    changed_links = scratch.store(deltas.filter("balance <> 0"))
    change.delete(
        INSTITUTION.link_table, changed_links.filter("balance < 0").select(link_key)
    )
    change.append(INSTITUTION.link_table, changed_links.filter("balance > 0"))
    return changed_links


def correct_origins(change: Transaction, corrections: DataFrame) -> DataFrame:
    """Apply the latest origin correction for each name to its dimension, and propagate it to the analytics table.

    Returns the analytics rows in which an origin changed, with their updated values.
    """

    def correct_dimension(dimension: Dimension) -> DataFrame:
        dimension_corrections = corrections.filter(col("kind") == dimension.kind)
        latest = dimension_corrections.groupBy(
            name_key(trim("entry_name")).alias(dimension.key)
        ).agg(trim(max_by("origin_country", "change_id")).alias("corrected"))
        matched = with_dimension_key(change.table(dimension.table), dimension).join(
            latest, dimension.key
        )
        changed = matched.filter("origin IS DISTINCT FROM corrected")
        origins = materialize(changed.selectExpr(dimension.name, "corrected AS origin"))
        change.update(dimension.table, origins, dimension.name)
        return origins.toDF(dimension.kind, ORIGIN_COLUMNS[dimension.kind])

    corrected = run_in_parallel(
        change.spark,
        *(partial(correct_dimension, dimension) for dimension in DIMENSIONS),
    )
    origins_by_kind = {
        dimension.kind: origins for dimension, origins in zip(DIMENSIONS, corrected)
    }

    def filter_affected(analytics: DataFrame) -> DataFrame:
        flagged = analytics
        for kind, origins in origins_by_kind.items():
            flagged = flagged.join(
                origins.selectExpr(kind, f"true AS new_{kind}"), kind, "left"
            )
        return flagged.filter(
            " OR ".join(f"new_{kind}" for kind in origins_by_kind)
        ).select(*analytics.columns)

    def apply_changes(analytics: DataFrame) -> DataFrame:
        for kind, origins in origins_by_kind.items():
            analytics = update_matched(analytics, origins, kind)
        return analytics

    change.rewrite("analytics", filter_affected, apply_changes)
    return filter_affected(change.table("analytics"))
