"""Test the warehouse lifecycle through the CLI, starting from plain CSV files."""

import csv

import pytest

from gesso.cli import main
from gesso.queries.common import read_recorded_feeds
from gesso.queries.statements import statement, prepend_shared_ctes
from gesso.schemas import SOURCE_FIELDS
from gesso.streaming.feeds import write_to_inbox
from tests.support import assert_matches_sql, read_inputs


@pytest.fixture
def csv_folder(sample_folder, tmp_path):
    for name, fields in SOURCE_FIELDS.items():
        rows = sorted(read_inputs(sample_folder, name), key=lambda row: row["row_id"])
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(fields)
            writer.writerows(
                [r"\N" if row[field] is None else row[field] for field in fields]
                for row in rows
            )
    return str(tmp_path)


def test_build_follow_query_and_refresh(
    spark, warehouse, sample_folder, csv_folder, tmp_path
):
    main(["build", csv_folder, warehouse.location, "--csv"])
    write_to_inbox(
        spark, f"{tmp_path}/inbox", read_recorded_feeds(spark, sample_folder)
    )
    main(["follow", f"{tmp_path}/inbox", warehouse.location, f"{tmp_path}/checkpoint"])
    main(["insert", sample_folder, warehouse.location])

    main(
        [
            "--output",
            f"{tmp_path}/out",
            "sql",
            warehouse.location,
            "SELECT artist, amount FROM paintings_per_artist",
        ]
    )
    expected_sql = "SELECT artist, count(DISTINCT painting_id) AS amount FROM fed_analytics WHERE artist NOTNULL GROUP BY 1"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        sample_folder,
        prepend_shared_ctes(expected_sql),
    )

    main(["repair", warehouse.location])
    main(["correct", sample_folder, warehouse.location])
    main(["compact", warehouse.location])
    main(["check", warehouse.location])
    main(["refresh", sample_folder, warehouse.location])
    assert_matches_sql(
        warehouse.table("analytics"), sample_folder, statement("refresh_warehouse")
    )


def test_full_run_overwrites_existing_warehouse_data(
    spark, warehouse, sample_folder, odd_folder, csv_folder
):
    main(["insert", odd_folder, warehouse.location])
    main(["run", csv_folder, sample_folder, warehouse.location])
    expected_sql = prepend_shared_ctes("SELECT * EXCLUDE (is_new) FROM fed_analytics")
    assert_matches_sql(warehouse.table("analytics"), sample_folder, expected_sql)


def test_published_database_reflects_deliveries_merges_and_purges(
    spark, warehouse, odd_folder, capsys
):
    main(["publish", warehouse.location, "from_the_command_line"])
    main(["deliveries", odd_folder, warehouse.location])
    assert "delivery.csv" in capsys.readouterr().out
    main(["merge", odd_folder, warehouse.location])
    main(["purge", warehouse.location])
    assert (
        spark.table("from_the_command_line.grouped_paintings").count()
        == warehouse.table("paintings").count()
        > 0
    )


def test_query_command_prints_results(spark, odd_folder, capsys):
    main(["query", "top_artists", odd_folder])
    assert "Ana Ruiz" in capsys.readouterr().out


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "Which painters have the most paintings?" in capsys.readouterr().out
