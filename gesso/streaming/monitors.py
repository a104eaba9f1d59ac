"""Steps that incrementally maintain summaries of the insert feeds, avoiding a full recompute.

Pass any of them to `follow` or `apply_inserts`, alone or after the insert cascade steps. Each step
processes every insert exactly once and commits its output in the same transaction as the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from gesso.functions.numbers import known_year, written_year
from gesso.operators.joins import prefilter_by_keys, salted_join
from gesso.plans.marts import count_rows
from gesso.sources.scratch import Scratch
from gesso.sources.warehouse import Transaction

_MICROSECONDS_PER_SECOND = 1_000_000
_MICROSECONDS_PER_WEEK = 168 * 3600 * _MICROSECONDS_PER_SECOND


def store_style_counts(change: Transaction) -> None:
    """Compute baseline style counts per institution for `update_style_counts`. Run after a build or refresh."""
    counts_df = count_rows(change.table("analytics"), "institution", "style")
    change.replace("style_counts", counts_df.withColumn("added", lit(0)))


def update_style_counts(change: Transaction) -> None:
    """Increment the style counts with the batch's analytics rows. Run after the insert cascade."""
    counts_df = count_rows(change.added("analytics"), "institution", "style")
    _merge_counts(
        change,
        "style_counts",
        counts_df.withColumn("added", col("amount")),
        "institution",
        "style",
    )


def count_daily_inserts(change: Transaction) -> None:
    """Count painting inserts per UTC event date. Late-arriving inserts always count toward their event date."""
    inserts_df = change.added("painting_inserts").filter("entered_at IS NOT NULL")
    event_date = expr(
        "date_from_unix_date(int(floor(unix_seconds(entered_at) / 86400))) AS entered_on"
    )
    is_name_missing = expr("coalesce(artist_name, '') = '' AS nameless")
    artist_counts_df = inserts_df.groupBy(
        event_date, is_name_missing, "artist_key"
    ).agg(
        count("*").alias("paintings"),
        count_if(written_year("date_year").isNull()).alias("undated"),
    )
    bulk_keys_df = prefilter_by_keys(
        _get_bulk_loaded_artist_keys(change), inserts_df, "artist_key"
    ).withColumn("listed", lit(True))
    counts_df = artist_counts_df.join(bulk_keys_df, "artist_key", "left").selectExpr(
        "entered_on",
        "paintings",
        "if(nameless, paintings, 0) AS nameless",
        "if(nameless OR listed, 0, paintings) AS unknown_artist",
        "undated",
    )
    _merge_counts(change, "daily_inserts", counts_df, "entered_on")


def record_painter_activity(change: Transaction) -> None:
    """Append each artist's painting count and year range for this batch."""
    attributed_df = change.added("painting_inserts").filter("artist_name IS NOT NULL")
    activity_df = (
        attributed_df.withColumn("year", known_year("date_year"))
        .groupBy("artist_key")
        .agg(
            count("*").alias("paintings"),
            F.min("year").alias("earliest"),
            F.max("year").alias("latest"),
        )
    )
    change.append("painter_activity", activity_df)


def aggregate_painter_activity(activity_df: DataFrame) -> DataFrame:
    """Aggregate the per-batch output of `record_painter_activity` into one row per artist."""
    return activity_df.groupBy("artist_key").agg(
        F.sum("paintings").alias("new_paintings"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )


def widen_artist_years(change: Transaction) -> None:
    """Extend each artist's year range to cover the batch's paintings. Run after `record_painter_activity`.

    Only files containing an artist whose year range changes are rewritten.
    """
    activity_df = change.added("painter_activity")
    matched_df = salted_join(
        change.table("artists"),
        activity_df,
        ["artist_key"],
        "inner",
        row_id="artist_id",
    )
    year_bounds = least("first_year", "earliest").alias("first_year"), greatest(
        "last_year", "latest"
    ).alias("last_year")
    updates_df = matched_df.filter(
        struct(*year_bounds) != struct("first_year", "last_year")
    ).select("artist_id", *year_bounds)
    with Scratch(change.spark, "years") as scratch:
        change.update("artists", scratch.store(updates_df), "artist_id")


def flag_late_artists(change: Transaction) -> None:
    """Append painting-artist pairs where the artist record was entered up to a week after the painting.

    By then the painting has created an inferred artist, so the artist ends up duplicated. Bulk-loaded
    artists are never inferred and are excluded. Each pair is emitted in the batch where its second row
    arrives, on either side, so late data causes neither missed nor duplicate pairs.
    """
    new_paintings_df = _with_event_time(change.added("painting_inserts"))
    new_artists_df = _with_event_time(change.added("artist_inserts"))
    earlier_paintings_df = _filter_history_to_window(
        _with_event_time(change.earlier("painting_inserts")),
        new_artists_df,
        -_MICROSECONDS_PER_WEEK,
        0,
    )
    candidate_artists_df = _filter_history_to_window(
        _with_event_time(change.table("artist_inserts")),
        new_paintings_df,
        0,
        _MICROSECONDS_PER_WEEK,
    )
    bulk_keys_df = _get_bulk_loaded_artist_keys(change)
    pairs_df = _find_late_arrival_pairs(
        new_paintings_df,
        candidate_artists_df,
        prefilter_by_keys(bulk_keys_df, new_paintings_df, "artist_key"),
    ).unionByName(
        _find_late_arrival_pairs(
            earlier_paintings_df,
            new_artists_df,
            prefilter_by_keys(bulk_keys_df, new_artists_df, "artist_key"),
        )
    )
    change.append("late_artists", pairs_df)


def _with_event_time(inserts_df: DataFrame) -> DataFrame:
    valid_df = inserts_df.filter("entered_at IS NOT NULL AND artist_name <> ''")
    return valid_df.withColumn("time", unix_micros("entered_at"))


def _filter_history_to_window(
    history_df: DataFrame, batch_df: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Prefilter history by the batch's artist keys and time range plus offsets in microseconds. May keep extra rows."""
    min_time, max_time = batch_df.agg(F.min("time"), F.max("time")).first()
    if min_time is None:
        return history_df.limit(0)
    time_bounds = (
        timestamp_micros(lit(micros))
        for micros in (min_time + start_offset, max_time + end_offset)
    )
    return prefilter_by_keys(
        history_df.filter(col("entered_at").between(*time_bounds)),
        batch_df,
        "artist_key",
    )


def _find_late_arrival_pairs(
    paintings_df: DataFrame, records: DataFrame, bulk_keys_df: DataFrame
) -> DataFrame:
    # An artist record can only match paintings from the same or previous week, so use the week as a join key.
    week_expr = f"time DIV {_MICROSECONDS_PER_WEEK}"
    painting_events_df = paintings_df.selectExpr(
        "artist_key",
        "seq AS painting_seq",
        "time AS painted_at",
        f"{week_expr} AS week",
    )
    artist_events_df = records.join(bulk_keys_df, "artist_key", "left_anti").selectExpr(
        "artist_key",
        "seq AS artist_seq",
        "artist_name",
        "time",
        f"explode(array({week_expr}, {week_expr} - 1)) AS week",
    )
    candidate_pairs_df = salted_join(
        painting_events_df,
        artist_events_df,
        ["artist_key", "week"],
        "inner",
        row_id="painting_seq",
    )
    late_pairs_df = candidate_pairs_df.withColumn(
        "wait", expr("time - painted_at")
    ).filter(col("wait").between(1, _MICROSECONDS_PER_WEEK))
    return late_pairs_df.withColumn(
        "wait_seconds", expr(f"wait DIV {_MICROSECONDS_PER_SECOND}")
    )


def _get_bulk_loaded_artist_keys(change: Transaction) -> DataFrame:
    """Return the name keys of bulk-loaded artists, which are already unique."""
    return change.table("artists").filter("seq IS NULL").select("artist_key")


def _merge_counts(
    change: Transaction, table_name: str, counts_df: DataFrame, *key: str
) -> None:
    sum_exprs = (
        F.sum(name).alias(name) for name in counts_df.columns if name not in key
    )
    change.replace(
        table_name,
        change.table(table_name).unionByName(counts_df).groupBy(*key).agg(*sum_exprs),
    )
