"""Data model for the catalogue: input schemas, dimensions, warehouse table schemas and keys."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fields of each source file, in file order.
ARTIST_FIELDS = (
    "artist_name",
    "nationality",
    "citizenship",
    "gender",
    "styles",
    "movement",
    "archive_movements",
    "birth_place",
    "death_place",
    "birth_year",
    "death_year",
    "first_year",
    "last_year",
    "picture_count",
    "locations",
    "locations_with_years",
    "styles_extended",
    "styles_count",
    "styles_years",
    "occupations",
    "paintings_exhibited_at",
    "paintings_exhibited_at_count",
    "painting_school",
    "influenced_by",
    "influenced_on",
    "pupils",
    "teachers",
    "friends_and_coworkers",
    "contemporary",
    "art_movement",
    "occupation_type",
)
GALLERY_FIELDS = ("artist_name", "style", "genre", "movement", "tags")
ARCHIVE_FIELDS = (
    "author_name",
    "genre",
    "style",
    "nationality",
    "painting_school",
    "art_movement",
    "date_year",
    "influenced_by",
    "influenced_on",
    "tag",
    "pupils",
    "locations",
    "teachers",
    "friends_and_coworkers",
)
SOURCE_FIELDS = {
    "raw_artists": ARTIST_FIELDS,
    "gallery_paintings": GALLERY_FIELDS,
    "archive_paintings": ARCHIVE_FIELDS,
    "style_origins": ("style_name", "origin_country"),
    "movement_origins": ("movement_name", "origin_country"),
    "institution_origins": ("institution_name", "origin_country"),
}

ARTIST_NUMBER_FIELDS = (
    "birth_year",
    "death_year",
    "first_year",
    "last_year",
    "picture_count",
)
ARTIST_FEED_FIELDS = (
    "artist_name",
    "nationality",
    "citizenship",
    "gender",
    "styles",
    "movement",
    "birth_year",
    "death_year",
    "first_year",
    "last_year",
    "painting_school",
)
PAINTING_FIELDS = (
    "artist_name",
    "style",
    "genre",
    "movement",
    "tags",
    "nationality",
    "painting_school",
    "date_year",
    "influenced_by",
    "influenced_on",
    "pupils",
    "locations",
    "teachers",
    "friends_and_coworkers",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table derived from one string column (`cell`) of the artists or paintings table.

    If `link_table` is set, the column is parsed as a comma-separated list. The bulk build extracts names
    from only the first `bulk_items` elements and filters out the stop list; inserts apply neither rule.
    """

    kind: str
    cell: str
    owner_id: str
    link_table: str | None = None
    bulk_items: int | None = None
    stop_names: tuple[str, ...] = ("",)
    stop_fragments: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"{self.kind}s"

    @property
    def id(self) -> str:
        return f"{self.kind}_id"

    @property
    def name(self) -> str:
        return f"{self.kind}_name"

    @property
    def key(self) -> str:
        """The column that holds the case- and accent-normalized name."""
        return f"{self.kind}_key"

    @property
    def first(self) -> str:
        """The struct column that holds a name's first occurrence. Its sort order matches id order."""
        return f"{self.kind}_first"


STYLE = Dimension(
    kind="style",
    cell="style",
    owner_id="painting_id",
    link_table="painting_styles",
    bulk_items=3,
    stop_names=("", "Unknown"),
)
MOVEMENT = Dimension(kind="movement", cell="movement", owner_id="artist_id")
INSTITUTION = Dimension(
    kind="institution",
    cell="painting_school",
    owner_id="artist_id",
    link_table="artist_institutions",
    bulk_items=6,
    # Citation and URL fragments that appear as painting schools in the artist source file.
    stop_names=(
        "",
        "Painting",
        "Painting.",
        "S",
        "Portugal1914",
        "p.120",
        "1882",
        "February 25",
        "No.1314",
        "Vol. XXVI",
    ),
    stop_fragments=("daguerreobase",),
)
DIMENSIONS = (STYLE, MOVEMENT, INSTITUTION)


def _typed_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _typed_fields(StringType(), *names)


def _int_fields(*names: str) -> list[StructField]:
    return _typed_fields(IntegerType(), *names)


def _long_fields(*names: str) -> list[StructField]:
    return _typed_fields(LongType(), *names)


def _artist_fields(*names: str) -> list[StructField]:
    return [
        StructField(n, IntegerType() if n in ARTIST_NUMBER_FIELDS else StringType())
        for n in names
    ]


_FEED_METADATA_FIELDS = _long_fields("seq") + _typed_fields(
    TimestampType(), "entered_at"
)
_LINE_FIELDS = (
    _long_fields("line_id")
    + _string_fields("file_name")
    + _int_fields("line_no")
    + _string_fields("line_text")
)

FEED_SCHEMAS = {
    "artist_inserts": StructType(
        _FEED_METADATA_FIELDS + _artist_fields(*ARTIST_FEED_FIELDS)
    ),
    "painting_inserts": StructType(
        _FEED_METADATA_FIELDS + _string_fields(*PAINTING_FIELDS)
    ),
}

INPUT_SCHEMAS = {
    **{
        name: StructType(_long_fields("row_id") + _string_fields(*fields))
        for name, fields in SOURCE_FIELDS.items()
    },
    **FEED_SCHEMAS,
    "archive_lines": StructType(_LINE_FIELDS),
    "origin_changes": StructType(
        _long_fields("change_id")
        + _string_fields("kind", "entry_name", "origin_country")
    ),
}

LOAD_LOG_COUNTS = (
    "accepted",
    "quarantined",
    "new_artists",
    "new_movements",
    "new_institutions",
    "new_styles",
    "analytics_rows",
)

# The case- and accent-normalized artist name, persisted so batches don't have to re-normalize existing names.
_ARTIST_KEY = _string_fields("artist_key")

TABLE_SCHEMAS = {
    # `seq` identifies the insert that created the artist; it is null for bulk-loaded artists.
    "artists": StructType(
        _long_fields("artist_id")
        + _artist_fields(*ARTIST_FIELDS)
        + _long_fields("movement_id", "seq")
        + _ARTIST_KEY
    ),
    "paintings": StructType(
        _long_fields("painting_id")
        + _string_fields("source")
        + _long_fields("row_id")
        + _string_fields(*PAINTING_FIELDS)
        + _long_fields("artist_id")
    ),
    "movements": StructType(
        _long_fields("movement_id")
        + _string_fields("movement_name")
        + _int_fields("period_start", "period_end")
        + _string_fields("origin")
    ),
    "styles": StructType(
        _long_fields("style_id")
        + _string_fields("style_name")
        + _int_fields("first_date", "last_date")
        + _string_fields("origin")
    ),
    "institutions": StructType(
        _long_fields("institution_id") + _string_fields("institution_name", "origin")
    ),
    "painting_styles": StructType(_long_fields("painting_id", "style_id")),
    "artist_institutions": StructType(_long_fields("artist_id", "institution_id")),
    "analytics": StructType(
        _long_fields("painting_id")
        + _string_fields("year", "artist", "gender")
        + _int_fields("birth_year")
        + _string_fields("nationality", "citizenship", "movement")
        + _int_fields("earliest_year_of_movement")
        + _string_fields(
            "movement_origin", "institution", "institution_location", "style"
        )
        + _int_fields("earliest_year_of_style")
        + _string_fields("style_origin", "tags_of_painting")
    ),
    # Deduplicated history of all inserts accepted by the warehouse.
    **{
        name: StructType(schema.fields + _ARTIST_KEY)
        for name, schema in FEED_SCHEMAS.items()
    },
    "artist_versions": StructType(
        _long_fields("artist_id", "version", "valid_from", "valid_to")
        + _artist_fields(*ARTIST_FEED_FIELDS)
        + _long_fields("paintings")
        + _ARTIST_KEY
    ),
    # CSV deliveries, split into valid records and quarantined lines.
    "delivered_paintings": StructType(
        _long_fields("line_id") + _string_fields(*ARCHIVE_FIELDS)
    ),
    "quarantined_lines": StructType(_LINE_FIELDS + _string_fields("reason")),
    # Inserted delivery records, which have their own `seq` sequence, and per-file load metrics.
    "delivered_inserts": StructType(
        _long_fields("seq")
        + _string_fields("file_name", *PAINTING_FIELDS)
        + _ARTIST_KEY
    ),
    "load_log": StructType(
        _string_fields("file_name")
        + _long_fields(
            *LOAD_LOG_COUNTS[:2],
            "first_painting_id",
            "last_painting_id",
            *LOAD_LOG_COUNTS[2:],
        )
    ),
    # Tables maintained by the streaming monitors.
    "style_counts": StructType(
        _string_fields("institution", "style") + _long_fields("amount", "added")
    ),
    "painter_activity": StructType(
        _string_fields("artist_key")
        + _long_fields("paintings")
        + _int_fields("earliest", "latest")
    ),
    "daily_inserts": StructType(
        _typed_fields(DateType(), "entered_on")
        + _long_fields("paintings", "nameless", "unknown_artist", "undated")
    ),
    "late_artists": StructType(
        _long_fields("painting_seq", "artist_seq")
        + _string_fields("artist_name")
        + _long_fields("wait_seconds")
    ),
}

# Primary keys of the seven operational tables.
PRIMARY_KEYS = {
    "artists": ("artist_id",),
    "paintings": ("painting_id",),
    "movements": ("movement_id",),
    "styles": ("style_id",),
    "institutions": ("institution_id",),
    "painting_styles": ("painting_id", "style_id"),
    "artist_institutions": ("artist_id", "institution_id"),
}
ID_COLUMNS = {table: key[0] for table, key in PRIMARY_KEYS.items() if len(key) == 1}
# Columns for which the warehouse tracks a high-water mark.
COUNTER_COLUMNS = {
    **ID_COLUMNS,
    **dict.fromkeys([*FEED_SCHEMAS, "delivered_inserts"], "seq"),
    "artist_versions": "artist_id",
}
ANALYTICS_KEY = ("painting_id", "institution", "style")


class ForeignKey(NamedTuple):
    """A nullable foreign key: `column` in `child` references the column of the same name in `parent`."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("artists", "movement_id", "movements"),
    ForeignKey("paintings", "artist_id", "artists"),
    ForeignKey("painting_styles", "painting_id", "paintings"),
    ForeignKey("painting_styles", "style_id", "styles"),
    ForeignKey("artist_institutions", "artist_id", "artists"),
    ForeignKey("artist_institutions", "institution_id", "institutions"),
)
