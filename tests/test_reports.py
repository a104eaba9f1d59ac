"""Tests for trend, geography, audit and profiling reports against hand-computed results on a small catalogue."""

import pytest

from gesso.queries import all_queries
from tests.support import assert_same_rows, records, write_inputs

TABLES = {
    "raw_artists": records(
        "artist_name movement painting_school nationality citizenship birth_year death_year picture_count",
        ("Ana", "Cubism", "Loft", "Spanish,French", "Spain", "1880", "1950", "1"),
        ("Li", "cubism", "Loft, Zero,p.120", "french", " France", "c. 1890", None, "3"),
        ("ANA", "Dada"),
    ),
    "gallery_paintings": records(
        "artist_name style movement",
        ("Ana", "Zen", "CUBISM"),
        ("Noor", "Ink", "Wave"),
        ("Noor", "Ink", "Wave"),
    ),
    "archive_paintings": records(
        "author_name style date_year art_movement",
        ("Ana", "Zen", "1901", "Dada"),
        ("Ana", "Zen,Ink", "c. 1905", " dada"),
        ("Ana", "Ink", "1962"),
        ("Li", "Ink, Zen", "1968", "Dada"),
        ("Li", "Unknown", "XX"),
    ),
    "style_origins": records(
        "style_name origin_country",
        ("zen ", "Spain"),
        ("Zen", "Japan"),
        ("Dots", "Peru"),
    ),
    "painting_inserts": records(
        "seq artist_name style", *[(5, "Kim", "Zen, zen")] * 2, (6, "li", "Dots")
    ),
}

EXPECTED = {
    "institution_focus_by_decade": (
        "institution decade paintings top_style top_paintings previous_style changed",
        [
            ("Loft", 1900, 2, "Zen", 2, None, False),
            ("Loft", 1960, 2, "Ink", 2, "Zen", True),
        ],
    ),
    "style_share_by_decade": (
        "style decade paintings share running_paintings",
        [("Zen", 1900, 2, 1.0, 2), ("Ink", 1900, 1, 0.5, 1), ("Ink", 1960, 2, 1.0, 3)],
    ),
    "movement_peak_decades": (
        "movement dated_paintings peak_decade peak_paintings median_year",
        [("Cubism", 4, 1900, 2, 1905)],
    ),
    "artist_careers": (
        "artist paintings first_painted last_painted styles main_style early_style late_style",
        [
            ("Ana", 4, 1901, 1962, 2, "Zen", "Zen", "Ink"),
            ("Li", 2, 1968, 1968, 1, "Ink", "Ink", "Ink"),
        ],
    ),
    "nationalities_per_movement": (
        "movement nationality artists share place",
        [("Cubism", "french", 2, 1.0, 1), ("Cubism", "spanish", 1, 0.5, 2)],
    ),
    "style_spread_by_country": (
        "style country paintings artists share is_origin",
        [
            ("Zen", "spain", 3, 1, 1.0, True),
            ("Ink", "spain", 2, 1, 2 / 3, None),
            ("Ink", "france", 1, 1, 1 / 3, None),
        ],
    ),
    "suggest_missing_origins": (
        "kind entry_name suggested_country votes voters",
        [
            ("style", "Ink", "france", 1, 2),
            ("movement", "Cubism", "france", 1, 2),
            ("institution", "Loft", "france", 1, 2),
            ("institution", "Zero", None, 0, 0),
        ],
    ),
    "audit_primary_keys": (
        "check_name key_id key_name occurrences",
        [
            ("painting_inserts", 5, None, 2),
            ("style_origins", None, "Zen", 2),
            ("painting_styles", 5, "Zen", 2),
        ],
    ),
    "audit_foreign_keys": (
        "check_name missing_name referring_rows",
        [
            ("painting_artist", "Noor", 2),
            ("insert_artist", "Kim", 1),
            ("insert_style", "Dots", 1),
        ],
    ),
    "audit_field_limits": (
        "table_name row_id column_name problem chars",
        [("raw_artists", 2, "birth_year", "not_a_number", 7)],
    ),
    "duplicate_artist_names": (
        "kept_row_id artist_name occurrences spellings",
        [(1, "Ana", 2, 2)],
    ),
    "repeated_paintings": (
        "source first_row_id last_row_id copies artist_name",
        [("gallery", 2, 3, 2, "Noor")],
    ),
    "dates_outside_lifespan": (
        "row_id artist_id painted_year problem years_off",
        [(3, 1, 1962, "after_death", 12)],
    ),
    "audit_picture_counts": ("artist_id artist claimed found", [(2, "Li", 3, 0)]),
    "audit_painting_movements": (
        "movement stated_movement paintings artists",
        [("Cubism", "Dada", 3, 2)],
    ),
    "unused_origins": (
        "kind row_id entry_name origin_country reason",
        [
            ("style", 2, "Zen", "Japan", "repeated"),
            ("style", 3, "Dots", "Peru", "no_match"),
        ],
    ),
    "list_length_profile": (
        "list_name items cells max_items over_limit",
        [
            ("style", 1, 6, 2, False),
            ("style", 2, 2, 2, False),
            ("painting_school", 1, 1, 3, False),
            ("painting_school", 3, 1, 3, False),
        ],
    ),
    "lost_list_items": (
        "list_name reason item occurrences",
        [
            ("style", "spaces", "Zen", 1),
            ("style", "stop_list", "Unknown", 1),
            ("painting_school", "spaces", "Zero", 1),
            ("painting_school", "stop_list", "p.120", 1),
        ],
    ),
    "multi_style_cells": (
        "style_cell item",
        [
            ("Zen,Ink", "Zen"),
            ("Zen,Ink", "Ink"),
            ("Ink, Zen", "Ink"),
            ("Ink, Zen", "Zen"),
        ],
    ),
    "style_first_year_positional": (
        "style_name positional_year pattern_year",
        [("Zen", 1901, 1901), ("Ink", 1905, 1905)],
    ),
    "date_format_profile": (
        "shape paintings with_year earliest latest example",
        [
            ("9999", 3, 3, 1901, 1968, "1901"),
            ("a. 9999", 1, 1, 1905, 1905, "c. 1905"),
            ("a", 1, 0, None, None, "XX"),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("reports"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, folder, name):
    columns, expected = EXPECTED[name]
    assert_same_rows(
        all_queries()[name](spark, folder).select(*columns.split()).collect(), expected
    )


def test_cube_and_column_profile_return_expected_rows(spark, folder):
    cube_df = all_queries()["painting_cube"](spark, folder).filter(
        "rolled_up IN (2, 7)"
    )
    assert_same_rows(
        cube_df.select(
            "rolled_up", "movement", "century_start", "paintings", "artists"
        ).collect(),
        [
            (2, "Cubism", 1900, 4, 2),
            (2, "Cubism", None, 2, 2),
            (2, None, None, 2, 0),
            (7, None, None, 8, 2),
        ],
    )
    profile_df = all_queries()["column_profile"](spark, folder).filter(
        "column_name = 'style'"
    )
    assert_same_rows(
        profile_df.collect(),
        [
            ("gallery_paintings", "style", 3, 0, 0, 0, 2, 3),
            ("archive_paintings", "style", 5, 0, 0, 1, 5, 8),
        ],
    )
