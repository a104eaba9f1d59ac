"""Test the bulk load rules on a catalogue small enough to verify by hand."""

import pytest

from gesso.plans.catalogue import Catalogue
from gesso.plans.lifecycle import build, refresh
from gesso.plans.marts import MARTS, publish
from gesso.queries import all_queries, marts
from gesso.queries.statements import statement
from gesso.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    collect_warehouse_tables,
    records,
    collect_sorted_rows,
    write_inputs,
)

ARTISTS = records(
    "artist_name movement painting_school",
    ("Ana Ruiz", "Cubism", "Bauhaus,Zero"),
    ("Émile Roy", "Kinetic art", "Zero, COBRA"),
    ("ana ruiz", "Dada", "Fluxus"),
    ("Li Wen", "", "Painting,p.120,www.daguerreobase.org/x"),
    ("Noor Aziz", "Baroque", ""),
)
GALLERY = records(
    "artist_name style",
    ("Ana Ruiz", "Cubism,Surrealism"),
    ("emile roy", "Kinetic Art"),
    ("Nobody", "Unknown"),
)
ARCHIVE = records(
    "author_name style date_year",
    ("Ana Ruiz", "Surrealism", "c. 1925"),
    ("Émile Roy", "Op Art, Surrealism", "1961-1969"),
    ("Li Wen", "Gongbi,Zen,Contemporary,Ukiyo-e", "0000"),
    ("Li Wen", "Zen,Zen", "1700"),
    ("Ana Ruiz", "", "XX century"),
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("sources")
    return write_inputs(
        path, raw_artists=ARTISTS, gallery_paintings=GALLERY, archive_paintings=ARCHIVE
    )


@pytest.fixture(scope="module")
def catalogue(spark, folder):
    return Catalogue.open(spark, folder)


@pytest.fixture(scope="module")
def built(spark, catalogue, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    build(warehouse, catalogue, check=True)
    return warehouse


def test_deduplicates_artists_by_name_keeping_first_record(built):
    assert collect_sorted_rows(built.table("artists"), "artist_id", "movement_id") == [
        (1, 1),
        (2, 2),
        (4, None),
        (5, 3),
    ]


def test_dimensions_have_ids_in_first_seen_order_and_year_ranges(built):
    assert collect_sorted_rows(built.table("movements").drop("origin")) == [
        (1, "Cubism", 1925, 1925),
        (2, "Kinetic art", 1961, 1961),
        (3, "Baroque", None, None),
    ]
    assert collect_sorted_rows(built.table("styles").drop("origin")) == [
        (1, "Cubism", None, None),
        (2, "Surrealism", 1925, 1925),
        (3, "Kinetic Art", None, None),
        (4, "Op Art", 1961, 1961),
        (5, "Gongbi", None, None),
        (6, "Zen", None, 1700),
        (7, "Contemporary", None, None),
    ]
    assert collect_sorted_rows(built.table("institutions").drop("origin")) == [
        (1, "Bauhaus"),
        (2, "Zero"),
        (3, "COBRA"),
    ]


def test_bridge_tables_exclude_whitespace_padded_items(built):
    assert collect_sorted_rows(built.table("artist_institutions")) == [
        (1, 1),
        (1, 2),
        (2, 2),
    ]
    assert collect_sorted_rows(built.table("painting_styles")) == [
        (1, 1),
        (1, 2),
        (2, 3),
        (4, 2),
        (5, 4),
        (6, 5),
        (6, 6),
        (6, 7),
        (7, 6),
    ]


def test_analytics_has_one_row_per_painting_institution_and_style(built):
    counts = collect_sorted_rows(
        built.table("analytics").groupBy("painting_id").count()
    )
    assert counts == list(enumerate([4, 1, 1, 2, 1, 3, 1, 2], start=1))


def test_marts_return_sorted_rows(spark, built, folder):
    database = publish(built)
    expected = {
        "styles_per_institution": [
            ("Bauhaus", "Surrealism", 2, 1),
            ("Bauhaus", "Cubism", 1, 2),
            ("Zero", "Surrealism", 2, 1),
            ("Zero", "Cubism", 1, 2),
            ("Zero", "Kinetic Art", 1, 2),
            ("Zero", "Op Art", 1, 2),
        ],
        "styles_per_movement": [
            ("Cubism", "Surrealism", 4, 1),
            ("Kinetic art", "Op Art", 1, 1),
        ],
        "movements_per_style": [
            ("Kinetic art", "Op Art", 1, 1),
            ("Cubism", "Surrealism", 4, 1),
        ],
        "movement_style_pairs": [
            ("Surrealism", "Cubism", 4, 1),
            ("Op Art", "Kinetic art", 1, 2),
        ],
        "paintings_per_artist": [
            ("Ana Ruiz", 3, 1),
            ("Émile Roy", 2, 2),
            ("Li Wen", 2, 2),
        ],
        "paintings_per_movement": [("Kinetic art", 2, 1), ("Cubism", 3, 2)],
    }
    assert {
        view: spark.sql(f"SELECT * FROM {database}.{view}").collect()
        for view in expected
    } == expected
    assert {
        name: all_queries()[name](spark, folder).collect() for name in expected
    } == expected

    previews = collect_sorted_rows(
        all_queries()["preview_marts"](spark, folder, count=3)
    )
    assert [row[1:] for row in previews if row[0] == "paintings_per_artist"] == [
        (1, "Ana Ruiz", None, 3),
        (2, "Émile Roy", None, 2),
        (3, "Li Wen", None, 2),
    ]
    assert [(row[0], row[1], row[4]) for row in previews] == [
        (name, row_number, row[-2])
        for name in sorted(expected)
        for row_number, row in enumerate(expected[name][:3], start=1)
    ]


def test_lists_distinct_styles_that_are_equal_under_collation(
    spark, warehouse, tmp_path
):
    style_values = ["Skønvirke,Skonvirke", "Straße,Strasse", "Młoda,Mloda", "Café,CAFE"]
    folder = write_inputs(
        tmp_path, gallery_paintings=[{"style": value} for value in style_values]
    )
    multi_style_rows = [
        (1, "Skonvirke, Skønvirke"),
        (2, "Strasse, Straße"),
        (3, "Mloda, Młoda"),
    ]
    assert (
        collect_sorted_rows(
            marts.multi_style_paintings(spark, folder), "painting_id", "styles"
        )
        == multi_style_rows
    )
    build(warehouse, Catalogue.open(spark, folder))
    view = spark.table(f"{publish(warehouse)}.grouped_paintings")
    assert collect_sorted_rows(view, "painting_id", "styles") == [
        *multi_style_rows,
        (4, "Café"),
    ]


@pytest.mark.parametrize("rebuild", [build, refresh])
def test_rebuild_is_idempotent(built, catalogue, rebuild):
    before = collect_warehouse_tables(built)
    rebuild(built, catalogue)
    assert collect_warehouse_tables(built) == before


@pytest.mark.parametrize("inputs", ["sample_folder", "odd_folder"])
def test_published_views_match_reference_sql(spark, request, warehouse, inputs):
    folder = request.getfixturevalue(inputs)
    build(warehouse, Catalogue.open(spark, folder))
    database = publish(warehouse)
    for view in MARTS:
        assert_matches_sql(spark.table(f"{database}.{view}"), folder, statement(view))
