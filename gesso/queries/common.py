"""Shared setup helpers for queries.

Queries that write tables use a temporary warehouse in scratch space and never modify a user's warehouse.
To run the same job on a persistent warehouse, call its function in `gesso.plans` or `gesso.streaming`.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gesso.plans.catalogue import Catalogue
from gesso.plans.lifecycle import build
from gesso.schemas import FEED_SCHEMAS
from gesso.session import run_in_parallel
from gesso.sources.inputs import (
    ALL_WITH_ROW_IDS,
    CsvSources,
    export_sources,
    read_input,
)
from gesso.sources.scratch import Scratch
from gesso.sources.warehouse import Warehouse


def create_temp_warehouse(spark: SparkSession, **tables: DataFrame) -> Warehouse:
    """Create a temporary warehouse containing only the given tables."""
    warehouse = Warehouse(spark, Scratch(spark, "warehouse").path)
    with warehouse.change() as txn:
        run_in_parallel(
            spark, *(partial(txn.replace, name, df) for name, df in tables.items())
        )
    return warehouse


def create_loaded_warehouse(
    spark: SparkSession, folder: str, *, analytics: bool = True
) -> Warehouse:
    """Create a temporary warehouse and bulk load it from the sources in `folder`."""
    warehouse = create_temp_warehouse(spark)
    build(warehouse, Catalogue.open(spark, folder), analytics=analytics)
    return warehouse


def read_recorded_feeds(
    spark: SparkSession, folder: str, *feed_names: str
) -> dict[str, DataFrame]:
    """Read the named insert feeds from `folder`, defaulting to both feeds."""
    return {
        name: read_input(spark, folder, name) for name in feed_names or FEED_SCHEMAS
    }


@contextmanager
def csv_copy(
    spark: SparkSession, folder: str, sources: CsvSources = ALL_WITH_ROW_IDS
) -> Iterator[str]:
    """Export the sources as CSV and yield a temporary folder that holds them until the context exits.

    Non-splittable files are gzipped, since each must be read by a single task anyway.
    """
    formats = {
        name: fmt if fmt.splittable else fmt._replace(compression="gzip")
        for name, fmt in sources.items()
    }
    with Scratch(spark, "csv") as scratch:
        export_sources(spark, folder, scratch.path, formats)
        yield scratch.path
