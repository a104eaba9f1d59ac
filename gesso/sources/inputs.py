"""Read and convert input tables, stored as `NAME.parquet` or, for the six source files, as `NAME.csv`."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gesso.schemas import INPUT_SCHEMAS, SOURCE_FIELDS
from gesso.session import run_in_parallel
from gesso.sources.csv_files import CsvFormat, read_csv, write_csv
from gesso.sources.scratch import write_table

# Maps each source that a job reads or writes as CSV to its format.
CsvSources = Mapping[str, CsvFormat]
ALL_WITH_ROW_IDS: CsvSources = dict.fromkeys(SOURCE_FIELDS, CsvFormat())


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def export_sources(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    sources: CsvSources = ALL_WITH_ROW_IDS,
) -> None:
    """Export Parquet sources as CSV files under `output_dir`."""

    def export_source(name: str) -> None:
        write_csv(
            read_input(spark, folder, name),
            f"{output_dir}/{name}.csv",
            SOURCE_FIELDS[name],
            sources[name],
        )

    run_in_parallel(spark, *(partial(export_source, name) for name in sources))


def import_sources(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    sources: CsvSources = ALL_WITH_ROW_IDS,
) -> None:
    """Convert CSV sources to Parquet under `output_dir`, so they are parsed once and jobs can prune columns."""

    def import_source(name: str) -> None:
        df = read_csv(spark, f"{folder}/{name}.csv", SOURCE_FIELDS[name], sources[name])
        write_table(df, f"{output_dir}/{name}.parquet")

    run_in_parallel(spark, *(partial(import_source, name) for name in sources))
