"""Queries that load the source data from CSV."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gesso.operators.joins import union_all, union_labelled
from gesso.plans.catalogue import ARCHIVE_RENAMES, Catalogue
from gesso.plans.deliveries import ingest_deliveries
from gesso.plans.lifecycle import csv_catalogue
from gesso.queries.common import (
    create_loaded_warehouse,
    csv_copy,
    create_temp_warehouse,
)
from gesso.schemas import ARCHIVE_FIELDS, DIMENSIONS, SOURCE_FIELDS
from gesso.sources.csv_files import CsvFormat
from gesso.sources.deliveries import stage_deliveries
from gesso.sources.inputs import import_sources, read_input
from gesso.sources.scratch import Scratch, materialize

# Provider CSV formats: no file has row IDs, and the archive uses backslash as its escape character.
DELIVERED_FORMATS = {
    **dict.fromkeys(SOURCE_FIELDS, CsvFormat(has_row_ids=False)),
    "archive_paintings": CsvFormat(has_row_ids=False, escape="\\"),
}


@contextmanager
def _open_catalogue_via_csv(
    spark: SparkSession, folder: str, *names: str
) -> Iterator[Catalogue]:
    formats = dict.fromkeys(names, CsvFormat())
    with csv_copy(spark, folder, formats) as csv_dir, csv_catalogue(
        spark, csv_dir, formats
    ) as catalogue:
        yield catalogue


def load_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Load the artist file, keeping the first record per name and casting the five numeric columns.

    Without deduplication, a repeated artist would duplicate their paintings in every join.
    """
    with _open_catalogue_via_csv(spark, folder, "raw_artists") as catalogue:
        warehouse = create_temp_warehouse(spark, artists=catalogue.artists)
    return warehouse.table("artists").drop("movement_id", "seq", "artist_key")


def load_paintings(spark: SparkSession, folder: str) -> DataFrame:
    """Load both painting files into one table, assigning IDs in file order with the gallery first."""
    with _open_catalogue_via_csv(
        spark, folder, "gallery_paintings", "archive_paintings"
    ) as catalogue:
        warehouse = create_temp_warehouse(spark, paintings=catalogue.numbered_paintings)
    return warehouse.table("paintings").drop("artist_id")


def load_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three country lookup tables and trim spaces. Null, empty and 'Unknown' remain distinct values."""
    with _open_catalogue_via_csv(
        spark, folder, *(f"{dimension.kind}_origins" for dimension in DIMENSIONS)
    ) as catalogue:
        lookups = (
            catalogue.lookup(d).selectExpr(f"'{d.kind}' AS kind", "*")
            for d in DIMENSIONS
        )
        return materialize(union_all(lookups))


def load_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stage valid records from the delivered CSV lines, quarantine the rest and return both with a per-line status."""
    warehouse = create_temp_warehouse(spark)
    stage_deliveries(warehouse, read_input(spark, folder, "archive_lines"))
    valid_records = warehouse.table("delivered_paintings").selectExpr(
        "line_id", "'ok' AS status", *ARCHIVE_FIELDS
    )
    return union_all(
        [
            valid_records,
            warehouse.table("quarantined_lines").selectExpr(
                "line_id", "reason AS status"
            ),
        ]
    )


def load_unnumbered_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six sources from their provider CSV formats, numbering records in file order."""
    tables_dir = Scratch(spark, "sources").path
    with csv_copy(spark, folder, DELIVERED_FORMATS) as csv_dir:
        import_sources(spark, csv_dir, tables_dir, DELIVERED_FORMATS)
    renames = {
        "row_id": "record_no",
        **ARCHIVE_RENAMES,
        **{dimension.name: "entry_name" for dimension in DIMENSIONS},
    }

    def read_source(name: str) -> DataFrame:
        # The artist file has both `art_movement` and `movement`, so the shared renames would collide.
        source_renames = {"row_id": "record_no"} if name == "raw_artists" else renames
        return read_input(spark, tables_dir, name).withColumnsRenamed(source_renames)

    return union_labelled("source", {name: read_source(name) for name in SOURCE_FIELDS})


def ingest_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered files into a bulk-loaded warehouse and return the per-file load log."""
    warehouse = create_loaded_warehouse(spark, folder)
    ingest_deliveries(warehouse, read_input(spark, folder, "archive_lines"))
    return warehouse.table("load_log")
