"""Helpers for writing small input folders and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from gesso.operators.sizing import SMALL_TABLE_SETTING
from gesso.schemas import INPUT_SCHEMAS, PRIMARY_KEYS
from gesso.sources.warehouse import Warehouse


def get_data_folder(scale_factor: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def create_large_table_session(spark: SparkSession) -> SparkSession:
    """Create a session that treats every table as large and disables automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names. Omitted trailing columns load as null."""
    return [dict(zip(columns.split(), row)) for row in rows]


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table as Parquet. Omitted tables are empty, and IDs default to the 1-based row number."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        rows = [
            {schema[0].name: row_number, **row}
            for row_number, row in enumerate(tables.get(name, ()), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_inputs(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
    return connection.sql(sql).to_arrow_table()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error can't reorder them."""

    def sort_key(row: Sequence) -> list:
        return sorted(
            ((isinstance(v, float), i, v is not None, v) for i, v in enumerate(row)),
            key=lambda x: x[:2],
        )

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or df.columns).collect())


def collect_warehouse_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the sorted rows of the operational tables and the analytics table, keyed by table name."""
    return {
        name: collect_sorted_rows(warehouse.table(name))
        for name in (*PRIMARY_KEYS, "analytics")
    }


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(left, float)
                and isinstance(right, float)
                and math.isclose(left, right, rel_tol=1e-9)
            )
            assert is_close or left == right, f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL statement's result in DuckDB."""
    expected = run_sql(folder, sql)
    expected_types = {
        field.name: from_arrow_type(field.type).simpleString()
        for field in expected.schema
    }
    assert (
        dict(actual_df.dtypes) == expected_types
    ), f"{actual_df.dtypes} instead of {expected_types}"
    assert_same_rows(
        actual_df.collect(),
        zip(*(expected[name].to_pylist() for name in actual_df.columns)),
    )
