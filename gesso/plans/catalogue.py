"""The normalised catalogue as lazy DataFrames over the source tables.

Tables reference each other by name, so normalised names serve as join keys. Reports aggregate by those
keys first and look up display names last, when few rows remain; only stored tables need ids.
"""

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, nullif

from gesso.functions.names import name_key
from gesso.functions.numbers import whole_number, written_year, zero_to_null
from gesso.operators.buckets import bucketing
from gesso.operators.dimensions import distinct_names, assign_name_ids, with_name_keys
from gesso.operators.joins import splittable, union_all
from gesso.operators.numbering import number_rows
from gesso.operators.ranking import keep_first
from gesso.schemas import ARTIST_NUMBER_FIELDS, INSTITUTION, MOVEMENT, STYLE, Dimension
from gesso.session import run_in_parallel
from gesso.sources.inputs import read_input
from gesso.sources.scratch import Scratch, materialize

PAINTING_SOURCES = ("gallery", "archive", "insert", "delivery")
# Maps each history table of accepted paintings to its source label.
PAINTING_HISTORIES = {"painting_inserts": "insert", "delivered_inserts": "delivery"}
PAINTING_ORDER = ("source_no", "row_id")

ARCHIVE_RENAMES = {
    "author_name": "artist_name",
    "art_movement": "movement",
    "tag": "tags",
}


def with_artist_key(rows: DataFrame) -> DataFrame:
    """Add `artist_key`, the join key between artists and paintings."""
    return rows.withColumn("artist_key", name_key("artist_name"))


def as_paintings(rows: DataFrame, source: str) -> DataFrame:
    """Standardise a painting source's column names and add `source`, `source_no` and `artist_key`."""
    renamed = rows.withColumnsRenamed({**ARCHIVE_RENAMES, "seq": "row_id"})
    keyed = renamed if "artist_key" in renamed.columns else with_artist_key(renamed)
    return keyed.withColumns(
        {"source": lit(source), "source_no": lit(PAINTING_SOURCES.index(source))}
    )


class Catalogue:
    """DataFrames derived by applying the bulk load rules to the source tables, which `read` loads by name."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = cache(read)

    @classmethod
    def open(cls, spark: SparkSession, input_dir: str) -> "Catalogue":
        """Create a catalogue over a directory of Parquet tables. Each table is opened on first use."""
        return cls(partial(read_input, spark, input_dir))

    @cached_property
    def artist_rows(self) -> DataFrame:
        """All raw artist records, including duplicates, with `artist_key`."""
        return with_artist_key(self.read("raw_artists"))

    @cached_property
    def artists(self) -> DataFrame:
        """The first record per artist, with numeric fields parsed. `movement_key` is null if there is no movement."""
        return _deduplicate_artists(self.artist_rows)

    def store_artists(self, scratch: Scratch) -> DataFrame:
        """Store `artists` in `scratch`. Full records are wide, so they are bucketed by key for deduplication."""
        with bucketing(self.artist_rows) as arrange:
            return scratch.store(
                _deduplicate_artists(arrange(self.artist_rows, ["artist_key"]))
            )

    @cached_property
    def gallery(self) -> DataFrame:
        return as_paintings(self.read("gallery_paintings"), "gallery")

    @cached_property
    def archive(self) -> DataFrame:
        """Paintings from the archive, the only bulk source with dates."""
        return as_paintings(self.read("archive_paintings"), "archive")

    @cached_property
    def paintings(self) -> DataFrame:
        """The union of both painting sources, including duplicates, before ids are assigned."""
        return union_all([self.gallery, self.archive])

    @cached_property
    def numbered_paintings(self) -> DataFrame:
        """`paintings` with a sequential `painting_id`, assigned by source and then in file order."""
        return number_rows(
            self.paintings, "painting_id", PAINTING_ORDER, position="row_id"
        )

    @cached_property
    def styled_paintings(self) -> DataFrame:
        """One row per painting and `style_key` in its style field. `named` drops keys that aren't valid styles."""
        return with_name_keys(self.paintings, STYLE)

    @cached_property
    def artist_style_counts(self) -> DataFrame:
        """The painting `count` per `artist_key` and `style_key`. Even a prolific artist has few rows."""
        style_counts = with_name_keys(self.counts_per_spelling(STYLE.cell), STYLE)
        return style_counts.groupBy("artist_key", STYLE.key).agg(
            F.sum("count").alias("count")
        )

    @cached_property
    def memberships(self) -> DataFrame:
        """One row per artist and linked institution."""
        return with_name_keys(self.artists, INSTITUTION).join(
            splittable(self.names(INSTITUTION)), INSTITUTION.key
        )

    def counts_per_spelling(self, *columns: str) -> DataFrame:
        """Count paintings by raw artist name and `columns`, then add `artist_key`.

        Aggregating first leaves far fewer names to normalise than there are paintings.
        """
        return with_artist_key(self.paintings.groupBy("artist_name", *columns).count())

    def names(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's distinct names with their keys and first occurrences."""
        if dimension is STYLE:
            return distinct_names(self.paintings, dimension, PAINTING_ORDER, bulk=True)
        return distinct_names(self.artists, dimension, ["artist_id"], bulk=True)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's ids, names and keys."""
        return assign_name_ids(self.names(dimension), dimension)

    def enriched_dimension(self, dimension: Dimension) -> DataFrame:
        """Return the dimension in its stored form, with origins and, except for institutions, year ranges."""
        rows = self.with_origin(self.dimension(dimension), dimension)
        if dimension is STYLE:
            return self.with_style_years(rows)
        return self.with_movement_years(rows) if dimension is MOVEMENT else rows

    def named(
        self, rows: DataFrame, dimension: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Add the dimension's display name and first occurrence to rows aggregated by its key."""
        return rows.join(self.names(dimension), dimension.key, how)

    def with_artist(
        self, totals: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Add artist columns to `totals`, which should already be aggregated by `artist_key` to avoid skew."""
        return totals.join(
            self.artists.select("artist_key", *columns), "artist_key", how
        )

    def lookup(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's country lookup table with the name and country trimmed."""
        return self.read(f"{dimension.kind}_origins").selectExpr(
            "row_id",
            f"trim({dimension.name}) AS entry_name",
            "trim(origin_country) AS origin_country",
        )

    def with_origin(self, names: DataFrame, dimension: Dimension) -> DataFrame:
        """Add `origin` from the first lookup row for each name, and a `matched` flag for whether one exists."""
        entries = self.lookup(dimension).withColumn(
            dimension.key, name_key("entry_name")
        )
        origins = entries.groupBy(dimension.key).agg(
            min_by("origin_country", "row_id").alias("origin"),
            lit(True).alias("matched"),
        )
        return names.join(origins, dimension.key, "left").fillna(False, ["matched"])

    def with_style_years(self, styles: DataFrame) -> DataFrame:
        """Add `first_date` and `last_date`, the year range of each style's paintings."""
        spans = with_name_keys(_year_spans(self.paintings, STYLE.cell), STYLE)
        return styles.join(
            _merge_spans(spans, STYLE.key, "first_date", "last_date"), STYLE.key, "left"
        )

    def with_movement_years(self, movements: DataFrame) -> DataFrame:
        """Add `period_start` and `period_end`, the year range of paintings by each movement's artists."""
        spans = self.with_artist(
            with_artist_key(_year_spans(self.paintings, "artist_name")), MOVEMENT.key
        )
        periods = _merge_spans(spans, MOVEMENT.key, "period_start", "period_end")
        return movements.join(periods, MOVEMENT.key, "left")


class MaterializedCatalogue(Catalogue):
    """A catalogue backed by precomputed artists and paintings, so that downstream plans don't recompute them."""

    def __init__(self, sources: Catalogue, artists: DataFrame, paintings: DataFrame):
        super().__init__(sources.read)
        self.artists, self.paintings = artists, paintings

    def store_artists(self, scratch: Scratch) -> DataFrame:
        return scratch.store(self.artists)


class AggregatedCatalogue(MaterializedCatalogue):
    """A catalogue pre-aggregated for counts by artist and style, built from a single scan of each source.

    Artists retain the given columns. Paintings with the same artist name, style field and source share one row.
    """

    def __init__(self, sources: Catalogue, *artist_columns: str):
        artists = sources.artists.select("artist_key", "artist_id", *artist_columns)
        painting_counts = sources.paintings.groupBy(
            "artist_name", STYLE.cell, "source_no"
        ).agg(F.min("row_id").alias("row_id"), count("*").alias("count"))
        jobs = (
            partial(materialize, df)
            for df in (artists, with_artist_key(painting_counts))
        )
        super().__init__(sources, *run_in_parallel(artists.sparkSession, *jobs))

    def counts_per_spelling(self, *columns: str) -> DataFrame:
        return self.paintings.select("artist_name", "artist_key", *columns, "count")


class RefreshedCatalogue(Catalogue):
    """A catalogue that appends the accepted inserts, one per `seq`, to the source tables."""

    def __init__(self, sources: Catalogue, accepted: Callable[[str], DataFrame]):
        super().__init__(sources.read)
        last_row_id = self.read("raw_artists").agg(F.max("row_id")).first()[0] or 0
        numbered_inserts = number_rows(
            accepted("artist_inserts"), "row_id", ["seq"], after=last_row_id
        )
        self._artist_inserts = materialize(numbered_inserts)
        self._inserted_paintings = [
            as_paintings(accepted(name), source)
            for name, source in PAINTING_HISTORIES.items()
        ]

    @cached_property
    def artist_rows(self) -> DataFrame:
        inserts = self._artist_inserts
        string_casts = {
            name: col(name).cast("string")
            for name in ARTIST_NUMBER_FIELDS
            if name in inserts.columns
        }
        return with_artist_key(
            union_all([self.read("raw_artists"), inserts.withColumns(string_casts)])
        )

    @cached_property
    def paintings(self) -> DataFrame:
        return union_all([self.gallery, self.archive, *self._inserted_paintings])


def _deduplicate_artists(artist_rows: DataFrame) -> DataFrame:
    artists = keep_first(artist_rows, ["artist_key"], ["row_id"])
    numeric_casts = {name: whole_number(name) for name in ARTIST_NUMBER_FIELDS}
    movement_key = nullif(name_key("movement"), lit(""))
    return artists.withColumnRenamed("row_id", "artist_id").withColumns(
        {**numeric_casts, MOVEMENT.key: movement_key}
    )


def _year_spans(paintings: DataFrame, group_by: str) -> DataFrame:
    years = paintings.filter("date_year IS NOT NULL").select(
        group_by, written_year("date_year").alias("year")
    )
    return years.groupBy(group_by).agg(
        F.min("year").alias("earliest"), F.max("year").alias("latest")
    )


def _merge_spans(
    spans: DataFrame, key: str, start_column: str, end_column: str
) -> DataFrame:
    # Year 0 is included in the minimum, so a single painting dated '0000' makes the start year null.
    return spans.groupBy(key).agg(
        zero_to_null(F.min("earliest")).alias(start_column),
        zero_to_null(F.max("latest")).alias(end_column),
    )
