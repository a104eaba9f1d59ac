"""Test that warehouse transactions commit changes atomically across tables."""

import pytest

from gesso.plans.inspection import IntegrityError, check_keys, key_violations
from gesso.plans.marts import refresh_published_tables, publish
from gesso.schemas import TABLE_SCHEMAS
from gesso.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows


def styles(spark, *style_ids):
    return spark.createDataFrame(
        [(f"style {n}", n) for n in style_ids], "style_name string, style_id int"
    )


def collect_style_ids(df):
    return [style_id for (style_id,) in collect_sorted_rows(df, "style_id")]


def test_new_warehouse_has_empty_tables_with_expected_schemas(warehouse):
    for table_name, schema in TABLE_SCHEMAS.items():
        assert (
            warehouse.table(table_name).schema == schema
            and warehouse.table(table_name).isEmpty()
        )


def test_append_resolves_columns_by_name_and_fills_missing_with_nulls(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("styles", styles(spark, 7))
    with warehouse.change() as txn:
        txn.append("styles", styles(spark, 3))
        txn.append("styles", styles(spark))
    assert collect_sorted_rows(warehouse.table("styles")) == [
        (n, f"style {n}", None, None, None) for n in (3, 7)
    ]
    assert (
        collect_style_ids(txn.earlier("styles")),
        collect_style_ids(txn.added("styles")),
    ) == ([7], [3])
    assert warehouse.snapshot().last_id("styles") == 7 and not txn.unused_folders()


def test_replace_supports_reading_from_target_table(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("styles", styles(spark, 1, 2))
    original_df = warehouse.table("styles")
    with warehouse.change() as txn:
        txn.replace("styles", original_df.filter("style_id = 1"))
    assert (
        collect_style_ids(warehouse.table("styles")),
        collect_style_ids(original_df),
    ) == ([1], [1, 2])


def test_reset_empties_tables_without_deleting_files(spark, warehouse, tmp_path):
    with warehouse.change() as txn:
        txn.append("styles", styles(spark, 1))
    warehouse.register(["styles"])
    original_files = set(tmp_path.rglob("*"))
    with warehouse.change(reset=True):
        pass
    assert warehouse.table("styles").isEmpty() and original_files < set(
        tmp_path.rglob("*")
    )


def test_compaction_preserves_rows_and_leaves_small_folders_unreferenced(
    spark, warehouse
):
    for style_id in (9, 1, 2, 3):
        with warehouse.change() as txn:
            txn.append("styles", styles(spark, style_id))
    with warehouse.change() as txn:
        txn.compact("styles")
    snapshot = warehouse.snapshot()
    assert (
        collect_style_ids(snapshot.table("styles")),
        snapshot.last_id("styles"),
    ) == ([1, 2, 3, 9], 9)
    assert (len(snapshot.loads["styles"]), len(snapshot.unused_folders())) == (2, 3)


def test_update_and_delete_rewrite_only_affected_files(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(
            "styles", styles(spark, 1, 2, 3, 4, 5, 6).repartitionByRange(3, "style_id")
        )
    original_files = set(warehouse.table("styles").inputFiles())
    with warehouse.change() as txn:
        txn.update(
            "styles",
            spark.createDataFrame([(1, "Peru"), (9, "Chad")], ["style_id", "origin"]),
            "style_id",
        )
        txn.delete("styles", styles(spark, 6).select("style_id"))
    assert collect_sorted_rows(warehouse.table("styles"), "style_id", "origin") == [
        (1, "Peru"),
        *((n, None) for n in range(2, 6)),
    ]
    assert (
        len(original_files) == 3
        and len(original_files & set(warehouse.table("styles").inputFiles())) == 1
    )


def test_registered_table_and_location_reflect_only_committed_writes(spark, warehouse):
    warehouse.register(["styles"])
    table_name = f"{warehouse.database}.styles"
    steps = [
        ("append", [1, 2], [1, 2]),
        ("append", [3], [1, 2, 3]),
        ("delete", [1], [2, 3]),
        ("replace", [4], [4]),
    ]
    for operation, style_ids, expected_ids in [*steps, ("replace", [], [])]:
        with Warehouse(spark, warehouse.location).change() as txn:
            getattr(txn, operation)("styles", styles(spark, *style_ids))
        with pytest.raises(RuntimeError), warehouse.change() as failing_txn:
            failing_txn.append("styles", styles(spark, 99))
            raise RuntimeError
        location = (
            spark.sql(f"DESCRIBE EXTENDED {table_name}")
            .filter("col_name = 'Location'")
            .first()
            .data_type
        )
        parquet_df = spark.read.schema(TABLE_SCHEMAS["styles"]).parquet(location)
        assert (
            collect_style_ids(spark.table(table_name))
            == collect_style_ids(parquet_df)
            == expected_ids
        )


def test_published_mart_reflects_appends_in_another_session_after_refresh(
    spark, warehouse
):
    publish(warehouse, "gallery")
    reader_session = spark.newSession()
    for painting_id in (1, 2):
        with warehouse.change() as txn:
            txn.append(
                "analytics",
                spark.createDataFrame(
                    [(painting_id, "Ana")], ["painting_id", "artist"]
                ),
            )
        refresh_published_tables(reader_session, "gallery")
        assert reader_session.sql(
            "SELECT * FROM gallery.paintings_per_artist"
        ).collect() == [("Ana", painting_id, 1)]


def test_concurrent_write_conflict_fails_second_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as stale_txn:
        stale_txn.append("styles", styles(spark, 1))
        with warehouse.change() as concurrent_txn:
            concurrent_txn.append("styles", styles(spark, 2))
    assert collect_style_ids(warehouse.table("styles")) == [2]


def test_key_violations_are_reported_and_abort_transaction(spark, warehouse):
    painting_styles_df = spark.createDataFrame(
        [(5, 1), (5, 9), (None, 1)], "painting_id bigint, style_id bigint"
    )
    with pytest.raises(
        IntegrityError, match="primary key of styles"
    ), warehouse.change() as txn:
        txn.append("styles", styles(spark, 1, 1))
        txn.append("painting_styles", painting_styles_df)
        check_keys(txn)
    assert warehouse.table("styles").isEmpty()
    assert collect_sorted_rows(key_violations(txn)) == [
        ("foreign key painting_styles.painting_id", 2),
        ("foreign key painting_styles.style_id", 1),
        ("primary key of painting_styles", 1),
        ("primary key of styles", 2),
    ]
