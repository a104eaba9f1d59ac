"""Incremental inserts of artists and paintings, cascading to the dimension, link and analytics tables.

Batches are applied with set-based operations, but the result is identical to inserting rows one by one
in `seq` order, artist first when a submission has both. Inserts are append-only: existing rows,
year ranges and origins are unchanged until the next refresh.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gesso.functions.numbers import known_year
from gesso.operators.buckets import Arrange, bucketing, left_to_spark
from gesso.operators.dimensions import (
    distinct_names,
    with_dimension_key,
    join_dimension,
    assign_name_ids,
)
from gesso.operators.joins import HotKeys, prefilter_by_keys, union_all
from gesso.operators.numbering import number_rows
from gesso.operators.ranking import keep_first
from gesso.operators.sizing import coalesce_if_tiny
from gesso.plans.analytics import append_analytics
from gesso.plans.catalogue import PAINTING_HISTORIES, as_paintings
from gesso.schemas import INSTITUTION, MOVEMENT, STYLE, Dimension
from gesso.session import run_in_parallel
from gesso.sources.scratch import Scratch
from gesso.sources.warehouse import Transaction, Warehouse

# A processing step run for each batch. It reads the batch from `change.added("artist_inserts")` and
# `change.added("painting_inserts")`.
Step = Callable[[Transaction], object]


def apply_inserts(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], steps: Sequence[Step]
) -> Transaction:
    """Append the new rows of `feeds`, keyed by feed name, and run `steps` on them in a single transaction.

    Accepted rows are committed together with their effects. Rows already accepted in any earlier
    batch are ignored, so the operation is idempotent.
    """
    with warehouse.change() as change:
        append_new_feed_rows(change, feeds)
        if any(map(change.has_added, feeds)):
            for step in steps:
                step(change)
    return change


def append_new_feed_rows(change: Transaction, feeds: Mapping[str, DataFrame]) -> None:
    """Append each feed's rows to its history table, deduplicating on `seq`.

    The history scan is limited to the batch's `seq` range, and skipped if the batch is above the high-water mark.
    """

    def append_feed(name: str, rows: DataFrame) -> None:
        rows, existing_seqs = coalesce_if_tiny(rows), None
        if change.has_rows(name):
            min_seq, max_seq = rows.agg(F.min("seq"), F.max("seq")).first()
            if min_seq is None:
                return
            if min_seq <= change.last_id(name):
                existing_seqs = (
                    change.table(name)
                    .select("seq")
                    .filter(col("seq").between(min_seq, max_seq))
                )
        with bucketing(rows) as arrange:
            new_rows = arrange(rows, ["seq"]).dropDuplicates(["seq"])
            if existing_seqs is not None:
                new_rows = new_rows.join(
                    prefilter_by_keys(existing_seqs, rows, "seq"), "seq", "left_anti"
                )
            change.append(name, new_rows)

    run_in_parallel(
        change.spark,
        *(partial(append_feed, name, rows) for name, rows in feeds.items())
    )


def extend_catalogue(change: Transaction) -> None:
    """Append the current batch to the seven operational tables, skipping those it has no data for."""
    with Scratch(change.spark, "arrivals") as scratch:
        painters = (
            scratch.store(find_existing_painters(change))
            if _has_paintings(change)
            else None
        )
        count_exprs = {
            name: count(name) for name in ("artist_id", MOVEMENT.cell, INSTITUTION.cell)
        }
        new_artists, non_null_counts = scratch.measure(
            build_new_artists(change, painters), **count_exprs
        )
        new_artists = coalesce_if_tiny(new_artists)

        jobs = []
        if non_null_counts[MOVEMENT.cell]:
            jobs.append(partial(add_artists, change, new_artists))
        elif non_null_counts["artist_id"]:
            jobs.append(partial(change.append, "artists", new_artists))
        if non_null_counts[INSTITUTION.cell]:
            jobs.append(partial(add_links, change, INSTITUTION, new_artists))
        if painters is not None:
            jobs.append(
                partial(
                    _add_paintings,
                    change,
                    painters.union(new_artists.select(*painters.columns)),
                )
            )
        run_in_parallel(change.spark, *jobs)


def extend_analytics(change: Transaction) -> None:
    """Propagate the paintings added by `extend_catalogue` to the analytics table."""
    if change.has_added("paintings"):
        append_analytics(change)


CASCADE_STEPS = (extend_catalogue, extend_analytics)


def build_new_artists(
    change: Transaction, painters: DataFrame | None = None
) -> DataFrame:
    """Return the artists created by the batch, with their ids and `seq`.

    Every submitted artist is created, even if the name exists. An artist is also inferred from a painting's
    fields if no stored artist or earlier submission has its painter's name. If the batch contains
    paintings, pass the result of `find_existing_painters` as `painters`.
    """
    new_artists = coalesce_if_tiny(change.added("artist_inserts")).withColumn(
        "inferred", lit(False)
    )
    order_by = ["seq", "inferred"]
    if painters is not None:
        paintings_with_artist = _batch_paintings(change).filter(
            "artist_name IS NOT NULL"
        )
        inferred_artists = paintings_with_artist.withColumn(
            "year", known_year("date_year")
        ).selectExpr(
            "row_id AS seq",
            "true AS inferred",
            "artist_key",
            "artist_name",
            "nationality",
            "movement",
            "painting_school",
            "style AS styles",
            "year AS first_year",
            "year AS last_year",
        )
        # Existing artists have a null `seq` here, so they sort first.
        candidates = coalesce_if_tiny(
            union_all([painters.select("artist_key"), new_artists, inferred_artists])
        )
        new_artists = new_artists.unionByName(
            keep_first(candidates, ["artist_key"], order_by).filter("inferred")
        )
    return number_rows(
        coalesce_if_tiny(new_artists),
        "artist_id",
        order_by,
        after=change.last_id("artists"),
    )


def build_new_paintings(
    change: Transaction, arrange: Arrange = left_to_spark
) -> DataFrame:
    """Return the batch's paintings with ids assigned and `seq` preserved as `row_id`."""
    last_id = change.last_id("paintings")
    return number_rows(
        _batch_paintings(change),
        "painting_id",
        ["row_id"],
        after=last_id,
        arrange=arrange,
    )


def extend_dimension(
    change: Transaction, dimension: Dimension, rows: DataFrame, order_by: str
) -> DataFrame:
    """Append the names in `rows` that are missing from the dimension, and return the full dimension table."""
    names = distinct_names(rows, dimension, [order_by], bulk=False)
    new_names = names.join(
        with_dimension_key(change.table(dimension.table), dimension),
        dimension.key,
        "left_anti",
    )
    change.append(
        dimension.table,
        assign_name_ids(new_names, dimension, change.last_id(dimension.table)),
    )
    return change.table(dimension.table)


def add_artists(change: Transaction, artists: DataFrame) -> DataFrame:
    """Append artists that already have ids, looking up or creating each artist's movement."""
    movements = extend_dimension(change, MOVEMENT, artists, "artist_id")
    return change.append("artists", join_dimension(artists, movements, MOVEMENT))


def add_links(
    change: Transaction, dimension: Dimension, owners: DataFrame
) -> DataFrame:
    """Look up or create the dimension values listed in `owners` (new rows with ids), and append distinct links."""
    dimension_df = extend_dimension(change, dimension, owners, dimension.owner_id)
    return change.append(
        dimension.link_table, join_dimension(owners, dimension_df, dimension, trim=True)
    )


def earliest_artist_per_key(artists: DataFrame) -> DataFrame:
    """Return the lowest `artist_id` per `artist_key`, which paintings link to. Inserts can duplicate a name."""
    return artists.groupBy("artist_key").agg(F.min("artist_id").alias("artist_id"))


def find_existing_painters(change: Transaction) -> DataFrame:
    """Return the `artist_key` and `artist_id` of existing artists referenced by the batch's paintings."""
    batch_keys = _batch_paintings(change).select("artist_key").distinct()
    return (
        change.table("artists")
        .select("artist_key", "artist_id")
        .join(batch_keys, "artist_key", "left_semi")
    )


def _has_paintings(change: Transaction) -> bool:
    return any(map(change.has_added, PAINTING_HISTORIES))


def _batch_paintings(change: Transaction) -> DataFrame:
    """Return the paintings accepted in this transaction, from either the feed or deliveries."""
    history_table = max(PAINTING_HISTORIES, key=change.has_added)
    return as_paintings(
        coalesce_if_tiny(change.added(history_table)), PAINTING_HISTORIES[history_table]
    )


def _add_paintings(change: Transaction, painters: DataFrame) -> None:
    batch = _batch_paintings(change)
    hot_keys = HotKeys(batch, ["artist_key"], "row_id")
    artists = earliest_artist_per_key(coalesce_if_tiny(painters))
    with bucketing(batch) as arrange:
        joined = hot_keys.join(
            build_new_paintings(change, arrange), artists, "left", arrange
        )
        paintings, styles = run_in_parallel(
            change.spark,
            partial(change.append, "paintings", joined),
            partial(extend_dimension, change, STYLE, batch, "row_id"),
        )
    change.append(
        "painting_styles", join_dimension(paintings, styles, STYLE, trim=True)
    )
