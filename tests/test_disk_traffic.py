"""Test the shuffles and writes that determine the disk usage of expensive jobs."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from gesso.operators.sizing import SMALL_TABLE_SETTING
from gesso.queries import all_queries
from tests.support import write_inputs

QUERIES = all_queries()


def iter_shuffle_columns(rows: DataFrame) -> Iterator[set[str]]:
    """Yield the column names of each shuffle in the DataFrame's physical plan."""
    plan = rows._jdf.queryExecution().executedPlan()
    nodes = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    for node in nodes:
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())
        children = node.children()
        nodes.extend(children.apply(i) for i in range(children.size()))


@pytest.fixture
def shuffled(monkeypatch) -> list[set[str]]:
    """Record the columns of each shuffle planned for the test's Parquet writes."""
    shuffles = []

    def record_shuffles(original_write):
        def write_and_record(writer, *args, **options):
            shuffles.extend(list(iter_shuffle_columns(writer._df)))
            original_write(writer, *args, **options)

        return write_and_record

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, record_shuffles(getattr(DataFrameWriter, method))
        )
    return shuffles


def filter_shuffles_with_columns(
    shuffles: list[set[str]], *columns: str
) -> list[set[str]]:
    return [
        shuffle_columns
        for shuffle_columns in shuffles
        if shuffle_columns.issuperset(columns)
    ]


@pytest.mark.parametrize("small_bytes", [0, 1 << 24])
def test_theme_discovery_shuffles_only_term_counts(
    as_if_large, tmp_path, shuffled, small_bytes
):
    as_if_large.conf.set(SMALL_TABLE_SETTING, small_bytes)
    folder = write_inputs(
        tmp_path, gallery_paintings=[{"tags": "boat, wave"}, {"tags": "pear, jug"}] * 10
    )
    assert (
        QUERIES["discover_tag_themes"](as_if_large, folder, themes=2).dropna().count()
        == 20
    )
    assert filter_shuffles_with_columns(
        shuffled, "term"
    ) and not filter_shuffles_with_columns(shuffled, "id")
    assert not as_if_large.sql("SHOW TABLES LIKE 'buckets*'").collect()


def test_near_duplicate_verification_does_not_reshuffle_tag_sets(
    as_if_large, tmp_path, shuffled
):
    gallery = [{"artist_name": "Ana", "tags": tags} for tags in ("a, b, c", "d, e, f")]
    archive = [{"author_name": name, "tag": "a, b, c, g"} for name in ("Ana", "Bo")]
    folder = write_inputs(
        tmp_path, gallery_paintings=gallery, archive_paintings=archive
    )
    assert QUERIES["near_duplicate_paintings"](as_if_large, folder).collect() == [
        (1, 1, 0.75)
    ]
    assert len(filter_shuffles_with_columns(shuffled, "members")) == 1


@pytest.fixture
def folder(tmp_path) -> str:
    """Write inputs with one artist, a duplicated gallery painting and a duplicated insert of an earlier painting."""
    painting = {
        "artist_name": "Ana",
        "style": "Zen",
        "genre": "still life",
        "tags": "jug",
    }
    return write_inputs(
        tmp_path / "sources",
        raw_artists=[{"artist_name": "Ana", "birth_place": "Vigo"}],
        gallery_paintings=[painting] * 2,
        painting_inserts=[{**painting, "seq": 1, "date_year": "1900"}] * 2,
    )


def test_refresh_does_not_shuffle_bulk_painting_text_columns(
    as_if_large, folder, shuffled
):
    result_df = QUERIES["refresh_warehouse"](as_if_large, folder).select(
        "painting_id", "artist", "tags_of_painting"
    )
    assert sorted(result_df.collect()) == [
        (painting_id, "Ana", "jug") for painting_id in (1, 2, 3)
    ]
    assert not filter_shuffles_with_columns(
        shuffled, "source_no", "tags"
    ) and not filter_shuffles_with_columns(shuffled, "artist_id", "tags_of_painting")


def test_stored_tables_are_compressed_with_zstd(spark, warehouse):
    with warehouse.change() as change:
        change.replace(
            "styles", spark.createDataFrame([{"style_id": 1, "style_name": "Zen"}])
        )
    assert {file.split(".")[-2] for file in warehouse.table("styles").inputFiles()} == {
        "zstd"
    }


def test_temporary_copy_of_csv_sources_is_compressed(spark, folder, monkeypatch):
    files, original_write = [], DataFrameWriter.csv

    def write_and_record_files(writer, path, **options):
        original_write(writer, path, **options)
        files.extend(spark.read.text(path).inputFiles())

    monkeypatch.setattr(DataFrameWriter, "csv", write_and_record_files)
    assert QUERIES["load_artists"](spark, folder).select(
        "artist_name", "birth_place"
    ).collect() == [("Ana", "Vigo")]
    assert files and all(file.endswith(".csv.gz") for file in files)


def test_build_and_purge_do_not_shuffle_full_artist_records(
    as_if_large, folder, shuffled
):
    assert QUERIES["purge_duplicates"](as_if_large, folder).select(
        "painting_id", "artist"
    ).collect() == [(1, "Ana")]
    assert not filter_shuffles_with_columns(shuffled, "birth_place")


def test_large_insert_batch_does_not_shuffle_text_columns(
    as_if_large, folder, shuffled
):
    drift_df = QUERIES["audit_analytics_drift"](as_if_large, folder)
    assert sorted(drift_df.collect()) == [
        (painting_id, 1, 1, 0) for painting_id in (1, 2, 3)
    ]
    assert not filter_shuffles_with_columns(
        shuffled, "tags"
    ) and not filter_shuffles_with_columns(shuffled, "artist_id", "tags_of_painting")
    assert not filter_shuffles_with_columns(shuffled, "seq", "first")


def test_tag_pairs_are_generated_only_from_frequent_tags_per_style(
    spark, tmp_path, monkeypatch
):
    group_counts = []
    dataframe_cls = type(spark.range(0))
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(rows, *keys):
        if all(isinstance(key, str) for key in keys) and "tag_b" in keys:
            group_counts.append(rows.select(*keys).distinct().count())
        return original_group_by(rows, *keys)

    single_tag_rows = [
        {"style": f"style {n}", "tags": f"tag {n}"} for n in range(20)
    ] * 5
    all_tags_row = {"style": "rare", "tags": ", ".join(f"tag {n}" for n in range(20))}
    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    rules_df = QUERIES["tag_style_rules"](
        spark,
        write_inputs(tmp_path, gallery_paintings=[*single_tag_rows, all_tags_row]),
    )
    assert set(rules_df.drop("lift").collect()) == {
        (f"tag {n}", f"style {n}", 5, 5 / 6) for n in range(20)
    }
    assert max(group_counts) == 20


def test_csv_records_are_numbered_without_a_shuffle(as_if_large, folder, shuffled):
    records_df = QUERIES["load_unnumbered_csv"](as_if_large, folder).select(
        "source", "record_no"
    )
    assert sorted(records_df.collect()) == [
        ("gallery_paintings", 1),
        ("gallery_paintings", 2),
        ("raw_artists", 1),
    ]
    assert not filter_shuffles_with_columns(shuffled, "artist_name")
