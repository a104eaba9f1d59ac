"""Tests for the physical plan properties that jobs need in order to scale to much larger inputs."""

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from gesso.operators.joins import salted_join, splittable
from gesso.operators.sizing import repartition_if_small
from gesso.plans.catalogue import Catalogue
from gesso.plans.inserts import CASCADE_STEPS, apply_inserts
from gesso.plans.lifecycle import build
from gesso.queries import all_queries
from gesso.queries.common import read_recorded_feeds
from gesso.streaming import monitors

QUERIES = all_queries()


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


def find_file_scans(plans: list[str], table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}[/.].*", "".join(plans))


@pytest.mark.parametrize(
    "name",
    [
        "run_warehouse",
        "grouped_paintings",
        "near_duplicate_paintings",
        "match_orphan_names",
        "tag_style_rules",
        "merge_artist_identities",
        "artist_contemporaries",
        "similar_institutions",
        "stream_late_artists",
        "predict_painting_style",
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, odd_folder, plans, name):
    plans.append(get_executed_plan(QUERIES[name](spark, odd_folder)))
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_mart_scans_each_source_once_with_column_pruning(spark, sample_folder, plans):
    plans.append(
        get_executed_plan(QUERIES["styles_per_movement"](spark, sample_folder))
    )
    expected = {
        "raw_artists": [["row_id", "artist_name", "movement", "painting_school"]],
        "gallery_paintings": [["row_id", "artist_name", "style"]],
        "archive_paintings": [["row_id", "author_name", "style"]],
    }
    for table, columns in expected.items():
        assert [
            re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
            for scan in find_file_scans(plans, table)
        ] == columns


def test_build_reuses_materialized_artists_and_paintings(
    spark, warehouse, sample_folder, plans
):
    build(warehouse, Catalogue.open(spark, sample_folder))
    assert (
        len(find_file_scans(plans, "raw_artists")) == 1
        and sum("/archive_paintings" in plan for plan in plans) == 1
    )


def test_batch_pushes_range_filters_down_to_history_scans(
    spark, warehouse, sample_folder, plans
):
    build(warehouse, Catalogue.open(spark, sample_folder))
    apply_inserts(warehouse, read_recorded_feeds(spark, sample_folder), CASCADE_STEPS)
    plans.clear()
    late_df = spark.createDataFrame(
        [
            {
                "seq": -5,
                "artist_name": "Ana",
                "entered_at": datetime(2024, 2, 1, tzinfo=UTC),
            }
        ]
    )
    steps = [*CASCADE_STEPS, monitors.flag_late_artists, monitors.count_daily_inserts]
    apply_inserts(
        warehouse, {"artist_inserts": late_df, "painting_inserts": late_df}, steps
    )

    for feed in ("artist_inserts", "painting_inserts"):
        history_scans = [
            scan
            for scan in find_file_scans(plans, feed)
            if warehouse.snapshot().loads[feed][0] in scan
        ]
        assert history_scans and all(
            re.search(r"GreaterThanOrEqual\((seq,-5|entered_at)", scan)
            for scan in history_scans
        )
    name_folding_plans = [
        plan
        for plan in plans
        if re.search(r"translate\(concat_ws\(, artist_name", plan)
    ]
    assert (
        not find_file_scans(name_folding_plans, "artists")
        and len(name_folding_plans) <= 2
    )


def test_single_insert_runs_few_jobs_and_leaves_no_empty_folders(
    spark, warehouse, sample_folder
):
    build(warehouse, Catalogue.open(spark, sample_folder))
    painting_df = spark.createDataFrame(
        [{"seq": 1, "artist_name": "Ana Ruiz", "style": "Cubism, Zen"}]
    )
    spark.sparkContext.setJobGroup("single insert", "one painting")
    change = apply_inserts(warehouse, {"painting_inserts": painting_df}, CASCADE_STEPS)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("single insert"))
        <= 25
    )
    assert change.has_added("analytics") and not change.unused_folders()


def test_names_are_deduplicated_before_shuffle(spark, sample_folder):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(QUERIES["top_artists"](spark, sample_folder)),
    )


@pytest.mark.parametrize(
    "name", ["link_painting_artists", "grouped_paintings", "styles_per_movement"]
)
def test_large_tables_are_not_broadcast(as_if_large, sample_folder, name):
    assert "Broadcast" not in get_executed_plan(
        QUERIES[name](as_if_large, sample_folder)
    )


def test_skewed_artist_join_is_salted(as_if_large, sample_folder):
    plan = get_executed_plan(
        QUERIES["link_painting_artists"](as_if_large, sample_folder)
    )
    assert re.search(r"SortMergeJoin \[artist_key#\d+, _salt", plan)


def test_repartition_if_small_does_not_shuffle_large_table(as_if_large):
    assert "Exchange" not in get_executed_plan(
        repartition_if_small(as_if_large.range(10), "id")
    )


@pytest.mark.parametrize(
    ("prepare", "is_split"), [(splittable, True), (lambda lookup_df: lookup_df, False)]
)
def test_aqe_skew_join_requires_splittable_lookup(as_if_large, prepare, is_split):
    as_if_large.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    as_if_large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = as_if_large.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key"
    )
    joined_df = df.join(prepare(df.groupBy("key").count()), "key").selectExpr(
        "sum(id + count)"
    )
    joined_df.collect()
    assert ("skew=true" in get_executed_plan(joined_df)) == is_split


def test_aqe_splits_skewed_key_below_salting_threshold(as_if_large):
    as_if_large.conf.set("spark.sql.shuffle.partitions", "1000")
    as_if_large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    as_if_large.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    as_if_large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")
    as_if_large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = as_if_large.range(1_000_000, numPartitions=4).selectExpr(
        "id", "if(id % 125 = 0, 0, id) AS key"
    )
    joined_df = salted_join(
        df, df.groupBy("key").count(), ["key"], "left", row_id="id"
    ).selectExpr("sum(id + count)")
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)
