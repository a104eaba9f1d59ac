"""Tests for CSV I/O, delivery line parsing and scratch storage. All malformed input here is synthetic."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from gesso.schemas import ARCHIVE_FIELDS
from gesso.sources.csv_files import CsvFormat, read_csv, write_csv
from gesso.sources.deliveries import parse_lines, stage_deliveries
from gesso.sources.inputs import read_input
from gesso.sources.scratch import Scratch, get_checkpoint_dir
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "form", [CsvFormat(), CsvFormat(has_row_ids=False, escape="\\")]
)
def test_csv_round_trip_preserves_strings(spark, tmp_path, form):
    rng = random.Random(6)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\\",
        "N",
        r"\N",
        "#",
        "'",
        "é",
        "🎨",
        "\0",
        "\ufeff",
    ]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(3000)),
    ]
    records = [
        (n, text, rng.choice(texts), text)
        for n, text in enumerate([*texts, "long," * 50_000], 1)
    ]
    df = spark.createDataFrame(records, "row_id bigint, a string, b string, c string")
    write_csv(df, f"{tmp_path}/out", "abc", form)
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", "abc", form).collect(), records)


def test_missing_row_ids_are_assigned_in_file_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        "any,header\n" + "".join(f"{n},\\N\n" for n in range(3, 2000))
    )
    (tmp_path / "a.csv").write_text('second,first\n1,\n2,"two\nlines, ""quoted"""\n')
    (tmp_path / "b0.csv").write_text("header,only\n")
    for n in range(2000, 2020):
        (tmp_path / f"c{n}.csv").write_text(f"x,y\n{n},\\N")
    actual = collect_sorted_rows(
        read_csv(
            spark, str(tmp_path), ["first", "second"], CsvFormat(has_row_ids=False)
        )
    )
    assert actual == [
        (1, "1", ""),
        (2, "2", 'two\nlines, "quoted"'),
        *((n, str(n), None) for n in range(3, 2020)),
    ]


def test_splittable_file_is_read_in_multiple_partitions_with_stable_ids(
    spark, tmp_path
):
    (tmp_path / "large.csv").write_text(
        "a,b\n" + "".join(f'{n},"x \\"{n}\\", \\\\"\n' for n in range(1, 20_001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    csv_format = CsvFormat(escape="\\", splittable=True)
    assert read_csv(session, str(tmp_path), "b", csv_format).rdd.getNumPartitions() > 10
    numbered_df = read_csv(
        session, str(tmp_path), "ab", csv_format._replace(has_row_ids=False)
    )
    assert collect_sorted_rows(numbered_df) == [
        (n, str(n), f'x "{n}", \\') for n in range(1, 20_001)
    ]


def test_read_csv_fails_on_wrong_field_count(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,a\n1,x\n2,x,y\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path), ["a"]).collect()


def parse_by_hand(line: str) -> list[str | None] | None:
    fields, remaining = [], line + ","
    while remaining:
        if not remaining.startswith('"'):
            field, remaining = remaining.split(",", 1)
            fields.append(None if field == r"\N" else field)
            continue
        parts = []
        while remaining.startswith('"'):
            part, closing_quote, remaining = remaining[1:].partition('"')
            if not closing_quote:
                return None
            parts.append(part)
        if not remaining.startswith(","):
            return None
        fields.append('"'.join(parts))
        remaining = remaining[1:]
    return fields


def test_parse_lines_matches_reference_parser(spark):
    rng = random.Random(7)
    tokens = ["a", " ", ",", ",", '"', '""', r"\N", "\n"]
    texts = [
        "".join(rng.sample([*rng.choices(tokens, k=8), "," * 11], 9))
        for _ in range(3000)
    ]
    expected = []
    for line_id, fields in enumerate(map(parse_by_hand, texts)):
        if fields is not None and len(fields) == 14:
            expected.append((line_id, "ok", *fields))
        else:
            status = (
                "bad_quotes"
                if fields is None
                else "too_few" if len(fields) < 14 else "too_many"
            )
            expected.append((line_id, status, *[None] * 14))
    lines_df = spark.createDataFrame(
        list(enumerate(texts)), "line_id bigint, line_text string"
    )
    parsed_df = parse_lines(lines_df.selectExpr("*", "2 AS line_no"))
    assert (
        collect_sorted_rows(parsed_df, "line_id", "status", *ARCHIVE_FIELDS) == expected
    )


def test_quarantine_records_source_location_and_reason(spark, warehouse, odd_folder):
    stage_deliveries(warehouse, read_input(spark, odd_folder, "archive_lines"))
    assert (7, "delivery.csv", 7, "a,b", "too_few") in collect_sorted_rows(
        warehouse.table("quarantined_lines")
    )


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_path(spark):
    other_scratch = Scratch(spark, "kept")
    with Scratch(spark, "passing") as scratch:
        assert scratch.store_counted(spark.range(3))[1] == 3
        assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.path).exists() and Path(other_scratch.path).exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
