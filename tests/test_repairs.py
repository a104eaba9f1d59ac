"""Tests that warehouse repairs preserve key integrity and are idempotent: a rerun writes nothing."""

from functools import partial

from gesso.plans import repairs
from gesso.plans.analytics import flatten, refresh_artist_analytics
from gesso.plans.catalogue import Catalogue
from gesso.plans.duplicates import purge
from gesso.plans.inspection import check_keys
from gesso.plans.lifecycle import build
from gesso.schemas import PRIMARY_KEYS
from gesso.sources.inputs import read_input
from tests.support import (
    collect_warehouse_tables,
    records,
    collect_sorted_rows,
    write_inputs,
)


def assert_rerun_writes_nothing(warehouse, tmp_path, repair):
    files_before = set(tmp_path.rglob("*.parquet")) | set(tmp_path.rglob("*.json"))
    with warehouse.change() as change:
        repair(change)
    assert (
        set(tmp_path.rglob("*.parquet")) | set(tmp_path.rglob("*.json")) == files_before
    )


def assert_analytics_up_to_date(warehouse):
    expected_df = flatten(**{name: warehouse.table(name) for name in PRIMARY_KEYS})
    assert collect_sorted_rows(warehouse.table("analytics")) == collect_sorted_rows(
        expected_df
    )


def test_repairs_modify_only_target_tables_and_are_idempotent(
    spark, warehouse, odd_folder, tmp_path
):
    build(warehouse, Catalogue.open(spark, odd_folder))
    corrections_df, updates_df = (
        read_input(spark, odd_folder, name)
        for name in ("origin_changes", "artist_inserts")
    )
    merge_updates = partial(repairs.merge_artists, records=updates_df)
    target_tables_by_repair = {
        repairs.link_padded_styles: {"painting_styles"},
        merge_updates: {"artists", "movements", "institutions", "artist_institutions"},
        repairs.relink_orphans: {"paintings"},
        partial(repairs.correct_origins, corrections=corrections_df): {
            "styles",
            "movements",
            "institutions",
            "analytics",
        },
    }
    before = collect_warehouse_tables(warehouse)
    for repair, target_tables in target_tables_by_repair.items():
        with warehouse.change() as change:
            repair(change)
        assert_rerun_writes_nothing(warehouse, tmp_path, repair)
        after = collect_warehouse_tables(warehouse)
        assert {
            name for name in before if after[name] != before[name]
        } == target_tables, repair
        assert all(
            len(after[name]) == len(before[name]) for name in ("paintings", "analytics")
        )
        before = after
    check_keys(warehouse.snapshot())


def test_artist_upsert_propagates_to_links_and_analytics(spark, warehouse, tmp_path):
    columns = "artist_name movement painting_school gender"
    folder = write_inputs(
        tmp_path,
        raw_artists=records(
            columns, ("Ana", "Cubism", "Bauhaus,Zero"), ("Li", "Dada", "Zero")
        ),
        gallery_paintings=records("artist_name", ("Ana",), ("Li",)),
        artist_inserts=records(
            columns,
            ("ANA", "Overridden", "Attic"),
            ("ana", "dada", "zero, Loft"),
            ("Noor", "Wave"),
            ("Ana", None, None, "f"),
        ),
    )
    build(warehouse, Catalogue.open(spark, folder))

    def upsert_and_refresh(change):
        return refresh_artist_analytics(
            change,
            repairs.merge_artists(change, read_input(spark, folder, "artist_inserts")),
        )

    with warehouse.change() as change:
        diff_df = upsert_and_refresh(change)
    assert collect_sorted_rows(
        diff_df, "change", "institution", "movement", "gender"
    ) == [
        ("added", "Loft", "Dada", "f"),
        ("removed", "Bauhaus", "Cubism", None),
        ("updated", "Zero", "Dada", "f"),
    ]
    assert collect_sorted_rows(
        warehouse.table("artists"), "artist_id", "movement", "movement_id"
    ) == [
        (1, "dada", 2),
        (2, "Dada", 2),
        (3, "Wave", 3),
    ]
    assert collect_sorted_rows(warehouse.table("artist_institutions")) == [
        (1, 2),
        (1, 3),
        (2, 2),
    ]
    assert_analytics_up_to_date(warehouse)
    assert_rerun_writes_nothing(warehouse, tmp_path, upsert_and_refresh)


def test_purge_removes_duplicates_and_keeps_earliest_painting_and_artist(
    spark, warehouse, tmp_path
):
    folder = write_inputs(
        tmp_path,
        raw_artists=records(
            "artist_name painting_school",
            ("Ana Ruiz", "Zero"),
            ("Ruiz, Ana", "Zero,Loft"),
            ("Li Wen",),
        ),
        gallery_paintings=records(
            "artist_name style",
            ("Ruiz, Ana", "Zen"),
            ("Li Wen", "Ink"),
            ("Li Wen", "Ink"),
        ),
        archive_paintings=records("author_name style", ("Li Wen", "Ink")),
    )
    build(warehouse, Catalogue.open(spark, folder))
    with warehouse.change() as change:
        purge(change)
    assert collect_sorted_rows(
        warehouse.table("analytics"), "painting_id", "artist", "institution"
    ) == [
        (1, "Ana Ruiz", "Loft"),
        (1, "Ana Ruiz", "Zero"),
        (2, "Li Wen", None),
        (4, "Li Wen", None),
    ]
    assert_analytics_up_to_date(warehouse)
    assert_rerun_writes_nothing(warehouse, tmp_path, purge)
