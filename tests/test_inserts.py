"""Tests that batch and streaming inserts produce the same tables as row-by-row inserts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from gesso.functions.names import fold_name
from gesso.plans.catalogue import Catalogue
from gesso.plans.deliveries import ingest_deliveries
from gesso.plans.history import record_history, init_history
from gesso.plans.inserts import CASCADE_STEPS, apply_inserts, extend_catalogue
from gesso.plans.inspection import check_keys, key_summary
from gesso.plans.lifecycle import build, refresh
from gesso.queries.common import read_recorded_feeds
from gesso.queries.statements import statement
from gesso.schemas import FEED_SCHEMAS
from gesso.sources.inputs import read_input
from gesso.sources.warehouse import Warehouse
from gesso.streaming import monitors
from gesso.streaming.feeds import split_by_seq, write_to_inbox, follow
from tests.support import (
    assert_matches_sql,
    collect_warehouse_tables,
    sort_rows,
    read_inputs,
    records,
    collect_sorted_rows,
    write_inputs,
)

COMPARED_COLUMNS = {
    "artists": ("artist_id", "artist_name", "movement_id"),
    "paintings": ("painting_id", "artist_id"),
    "movements": ("movement_id", "movement_name"),
    "styles": ("style_id", "style_name"),
    "institutions": ("institution_id", "institution_name"),
    "artist_institutions": ("artist_id", "institution_id"),
    "painting_styles": ("painting_id", "style_id"),
    "analytics": ("painting_id", "artist", "institution", "style"),
}


class RowByRowReference:
    """Reference implementation that applies the insert rules to Python lists one row at a time."""

    def __init__(self, folder):
        self.tables = {name: [] for name in COMPARED_COLUMNS}
        events = {(row["seq"], 0): row for row in read_inputs(folder, "artist_inserts")}
        events |= {
            (row["seq"], 1): row for row in read_inputs(folder, "painting_inserts")
        }
        for (_, is_painting), row in sorted(events.items()):
            (self.add_painting if is_painting else self.add_artist)(row)

    def find_or_create(self, table, name):
        if not any(
            fold_name(existing_name) == fold_name(name)
            for _, existing_name in self.tables[table]
        ):
            self.tables[table].append((len(self.tables[table]) + 1, name))
        return next(
            row for row in self.tables[table] if fold_name(row[1]) == fold_name(name)
        )

    def listed(self, table, cell):
        return (
            set()
            if cell is None
            else {
                self.find_or_create(table, item.strip(" ")) for item in cell.split(",")
            }
        )

    def add_artist(self, row):
        movement_id = (
            None
            if row["movement"] is None
            else self.find_or_create("movements", row["movement"])[0]
        )
        artist = (len(self.tables["artists"]) + 1, row["artist_name"], movement_id)
        self.tables["artists"].append(artist)
        schools = self.listed("institutions", row["painting_school"])
        self.tables["artist_institutions"] += [
            (artist[0], school_id) for school_id, _ in schools
        ]
        return artist

    def add_painting(self, row):
        name = row["artist_name"]
        painting_id = len(self.tables["paintings"]) + 1
        artist_id = artist = None
        if name is not None:
            candidates = (
                candidate
                for candidate in self.tables["artists"]
                if candidate[1] is not None
            )
            matches = (
                candidate
                for candidate in candidates
                if fold_name(candidate[1]) == fold_name(name)
            )
            artist_id, artist, _ = next(matches, None) or self.add_artist(row)
        styles = self.listed("styles", row["style"])
        links = self.tables["artist_institutions"]
        schools = [
            school
            for school_id, school in self.tables["institutions"]
            if (artist_id, school_id) in links
        ]
        self.tables["paintings"].append((painting_id, artist_id))
        self.tables["painting_styles"] += [
            (painting_id, style_id) for style_id, _ in styles
        ]
        self.tables["analytics"] += [
            (painting_id, artist, school, style)
            for school in schools or [None]
            for _, style in styles or [(0, None)]
        ]


def assert_matches_reference(warehouse, folder):
    for table, expected in RowByRowReference(folder).tables.items():
        assert collect_sorted_rows(
            warehouse.table(table), *COMPARED_COLUMNS[table]
        ) == sort_rows(expected), table


@pytest.fixture(scope="module")
def feed_folder(tmp_path_factory):
    rng = random.Random(8)

    def generate_name(prefix, cardinality):
        spelling = rng.choice([prefix, prefix.upper(), prefix.replace("e", "é")])
        return rng.choices(
            [f"{spelling} {rng.randrange(cardinality)}", None, "", "Unknown"],
            [15, 2, 1, 1],
        )[0]

    def generate_delimited_names(prefix):
        items = [generate_name(prefix, 80) or "" for _ in range(rng.randrange(5))]
        return rng.choice([",", ", "]).join(items) if items else None

    def generate_feed(size):
        rows = [
            {
                "seq": seq,
                "artist_name": generate_name("Painter", 40),
                "movement": generate_name("Wave", 40),
                "painting_school": generate_delimited_names("Academy"),
                "style": generate_delimited_names("Manner"),
            }
            for seq in rng.sample(range(150), size)
        ]
        return rows + rows[:5]

    return write_inputs(
        tmp_path_factory.mktemp("feeds"),
        artist_inserts=generate_feed(60),
        painting_inserts=generate_feed(120),
    )


def test_single_inserts_create_missing_referenced_rows(spark, warehouse):
    def make_df(**values):
        return spark.createDataFrame([values])

    with warehouse.change() as change:
        change.append(
            "institutions",
            make_df(institution_id=1, institution_name="Harbour School", origin="Peru"),
        )
        change.append(
            "styles",
            make_df(style_id=1, style_name="Zen", first_date=1950, origin="Japan"),
        )
    artist_df = make_df(
        seq=1,
        artist_name="Ana",
        movement="Wave",
        birth_year=1890,
        painting_school="Loft, harbour school",
    )
    matched_df = make_df(seq=2, artist_name="ANA", date_year="1920", style="zen")
    unmatched_df = make_df(
        seq=3,
        artist_name="Li",
        date_year="c. 1900",
        style="Ink, Zen, ink",
        nationality="Czech",
    )
    for feeds in (
        {"artist_inserts": artist_df},
        {"painting_inserts": matched_df},
        {"painting_inserts": unmatched_df},
    ):
        apply_inserts(warehouse, feeds, CASCADE_STEPS)

    assert collect_sorted_rows(
        warehouse.table("artists"),
        "artist_name",
        "nationality",
        "styles",
        "first_year",
        "last_year",
    ) == [
        ("Ana", None, None, None, None),
        ("Li", "Czech", "Ink, Zen, ink", 1900, 1900),
    ]
    columns = "painting_id artist movement institution institution_location style earliest_year_of_style style_origin"
    assert collect_sorted_rows(warehouse.table("analytics"), *columns.split()) == [
        (1, "Ana", "Wave", "Harbour School", "Peru", "Zen", 1950, "Japan"),
        (1, "Ana", "Wave", "Loft", None, "Zen", 1950, "Japan"),
        (2, "Li", None, None, None, "Ink", None, None),
        (2, "Li", None, None, None, "Zen", 1950, "Japan"),
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_inserts_are_independent_of_batch_boundaries(
    spark, warehouse, feed_folder, batches
):
    for batch in split_by_seq(read_recorded_feeds(spark, feed_folder), batches):
        apply_inserts(warehouse, batch, CASCADE_STEPS)
    assert_matches_reference(warehouse, feed_folder)


def test_stream_recovers_from_crash_redelivery_and_checkpoint_loss(
    spark, warehouse, feed_folder, tmp_path
):
    inbox = f"{tmp_path}/inbox"
    checkpoint = f"{tmp_path}/checkpoint"
    first_batch, second_batch = split_by_seq(read_recorded_feeds(spark, feed_folder), 2)
    write_to_inbox(spark, inbox, first_batch)
    follow(warehouse, inbox, checkpoint, CASCADE_STEPS).awaitTermination()
    tables_before_crash = collect_warehouse_tables(warehouse)

    def simulate_crash(change):
        assert change.has_added("paintings") and not change.has_added("analytics")
        raise RuntimeError("power cut")

    write_to_inbox(spark, inbox, second_batch)
    write_to_inbox(spark, inbox, first_batch)
    with pytest.raises(StreamingQueryException, match="power cut"):
        follow(
            warehouse, inbox, checkpoint, [extend_catalogue, simulate_crash]
        ).awaitTermination()
    assert collect_warehouse_tables(warehouse) == tables_before_crash

    follow(warehouse, inbox, checkpoint, CASCADE_STEPS).awaitTermination()
    assert_matches_reference(warehouse, feed_folder)
    follow(
        warehouse, inbox, f"{tmp_path}/another checkpoint", CASCADE_STEPS
    ).awaitTermination()
    assert_matches_reference(warehouse, feed_folder)
    check_keys(warehouse.snapshot())
    assert all(
        table.row_count == table.distinct_keys
        for table in key_summary(warehouse.snapshot()).collect()
    )


def test_running_stream_ingests_new_files(spark, warehouse, odd_folder, tmp_path):
    inbox = f"{tmp_path}/inbox"
    query = follow(
        warehouse, inbox, f"{tmp_path}/checkpoint", steps=(), every="100 milliseconds"
    )
    try:
        write_to_inbox(
            spark, inbox, read_recorded_feeds(spark, odd_folder, "painting_inserts")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    expected = {(row["seq"],) for row in read_inputs(odd_folder, "painting_inserts")}
    assert collect_sorted_rows(warehouse.table("painting_inserts"), "seq") == sorted(
        expected
    )


def test_monitors_are_independent_of_arrival_order(spark, warehouse, sample_folder):
    artists_df = Catalogue.open(spark, sample_folder).artists
    with warehouse.change() as change:
        change.replace("artists", artists_df)
    steps = [monitors.count_daily_inserts, monitors.flag_late_artists]
    first_batch, second_batch, third_batch = split_by_seq(
        read_recorded_feeds(spark, sample_folder), 3
    )
    for batch in (third_batch, first_batch, third_batch, second_batch):
        apply_inserts(warehouse, batch, steps)
    assert_matches_sql(
        warehouse.table("daily_inserts"),
        sample_folder,
        statement("stream_daily_inserts"),
    )
    assert_matches_sql(
        warehouse.table("late_artists"), sample_folder, statement("stream_late_artists")
    )


def test_refresh_rebuilds_tables_and_retains_applied_inserts(
    spark, warehouse, odd_folder
):
    catalogue = Catalogue.open(spark, odd_folder)
    feeds = read_recorded_feeds(spark, odd_folder)
    build(warehouse, catalogue)
    apply_inserts(warehouse, feeds, CASCADE_STEPS)
    refresh(warehouse, catalogue)
    apply_inserts(warehouse, feeds, CASCADE_STEPS)
    assert_matches_sql(
        warehouse.table("analytics"), odd_folder, statement("refresh_warehouse")
    )
    check_keys(warehouse.snapshot())


def test_backlog_is_processed_in_bounded_batches(as_if_large, feed_folder, tmp_path):
    batch_sizes = []
    write_to_inbox(
        as_if_large, f"{tmp_path}/inbox", read_recorded_feeds(as_if_large, feed_folder)
    )
    warehouse = Warehouse(as_if_large, f"{tmp_path}/warehouse")
    steps = [
        lambda change: batch_sizes.append(
            sum(change.added(feed).count() for feed in FEED_SCHEMAS)
        )
    ]
    follow(
        warehouse, f"{tmp_path}/inbox", f"{tmp_path}/checkpoint", steps, batch_rows=70
    ).awaitTermination()
    assert sum(batch_sizes) == 180 and max(batch_sizes) <= 70


def test_artist_year_range_is_up_to_date_after_each_batch(spark, warehouse):
    with warehouse.change() as change:
        for artist_id, name in [(1, "Ana"), (2, "Li")]:
            artist = {
                "artist_id": artist_id,
                "artist_name": name,
                "first_year": 1900,
                "last_year": 1910,
            }
            change.append("artists", spark.createDataFrame([artist]))
    unchanged_load = change.loads["artists"][1]
    steps = [monitors.record_painter_activity, monitors.widen_artist_years]
    for seq, (date, years) in enumerate(
        [("c. 1890", (1890, 1910)), ("1905", (1890, 1910)), ("1920", (1890, 1920))]
    ):
        painting_df = spark.createDataFrame(
            [{"seq": seq, "artist_name": "ANA", "date_year": date}]
        )
        change = apply_inserts(warehouse, {"painting_inserts": painting_df}, steps)
        assert collect_sorted_rows(
            warehouse.table("artists"), "first_year", "last_year"
        ) == [years, (1900, 1910)]
        assert unchanged_load in change.loads["artists"]


def test_history_is_independent_of_batching_and_redelivery(
    spark, warehouse, sample_folder
):
    with warehouse.change() as change:
        init_history(change, Catalogue.open(spark, sample_folder).artists)
    first_batch, second_batch, third_batch = split_by_seq(
        read_recorded_feeds(spark, sample_folder), 3
    )
    for batch in (first_batch, second_batch, first_batch, third_batch):
        apply_inserts(warehouse, batch, [record_history])
    versions_df = warehouse.table("artist_versions").drop("artist_key")
    assert_matches_sql(versions_df, sample_folder, statement("artist_history"))


@pytest.mark.parametrize("loads", [["true"], ["file_name = 'a'", "true", "true"]])
def test_delivered_files_are_ingested_exactly_once_and_logged(
    spark, warehouse, tmp_path, loads
):
    def make_csv_line(artist, style, school=r"\N", movement=r"\N"):
        return f'{artist},,"{style}",,{school},{movement}' + "," * 8

    # The malformed line is synthetic test data.
    lines = records(
        "file_name line_no line_text",
        ("b", 3, make_csv_line("Noor", "Zen, Dots", "loft", "Wave")),
        ("b", 2, make_csv_line("LI", "ink")),
        ("a", 1, "header"),
        ("a", 2, make_csv_line("Ana", "Zen")),
        ("a", 3, "too,few"),
        ("a", 4, make_csv_line("Li", "Ink", '"Loft, Zero"')),
        ("c", 1, "header"),
    )
    sources = {
        "raw_artists": records("artist_name", ("Ana",)),
        "gallery_paintings": records("style", ("Zen",)),
    }
    folder = write_inputs(tmp_path, archive_lines=lines, **sources)
    build(warehouse, Catalogue.open(spark, folder))
    for predicate in loads:
        ingest_deliveries(
            warehouse, read_input(spark, folder, "archive_lines").filter(predicate)
        )

    assert collect_sorted_rows(warehouse.table("load_log")) == [
        ("a", 2, 1, 2, 3, 1, 0, 2, 1, 3),
        ("b", 2, 0, 4, 5, 1, 1, 0, 1, 4),
        ("c", 0, 0, None, None, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(warehouse.table("quarantined_lines")) == [
        (5, "a", 3, "too,few", "too_few")
    ]
    check_keys(warehouse.snapshot())
    rows_before_refresh = collect_sorted_rows(
        warehouse.table("paintings"), "painting_id", "artist_name"
    )
    refresh(warehouse, Catalogue.open(spark, folder))
    assert (
        collect_sorted_rows(warehouse.table("paintings"), "painting_id", "artist_name")
        == rows_before_refresh
    )
