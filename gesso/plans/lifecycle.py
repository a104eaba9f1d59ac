"""Top-level jobs that build and refresh the warehouse from its sources."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gesso.plans.analytics import store_analytics
from gesso.plans.catalogue import Catalogue, RefreshedCatalogue
from gesso.plans.inserts import CASCADE_STEPS, apply_inserts
from gesso.plans.inspection import check_keys
from gesso.plans.marts import publish
from gesso.plans.operational import store_operational_tables
from gesso.sources.inputs import ALL_WITH_ROW_IDS, CsvSources, import_sources
from gesso.sources.scratch import Scratch
from gesso.sources.warehouse import Warehouse


@contextmanager
def csv_catalogue(
    spark: SparkSession, folder: str, formats: CsvSources = ALL_WITH_ROW_IDS
) -> Iterator[Catalogue]:
    """Yield a catalogue of the CSV sources, backed by staging tables scoped to the `with` block."""
    with Scratch(spark, "staging") as staging:
        import_sources(spark, folder, staging.path, formats)
        yield Catalogue.open(spark, staging.path)


def build(
    warehouse: Warehouse,
    catalogue: Catalogue,
    *,
    analytics: bool = True,
    check: bool = False
) -> None:
    """Overwrite the warehouse with the catalogue's seven operational tables and, optionally, the analytics table.

    With `check`, key violations raise an error and leave the existing warehouse unchanged.
    """
    with warehouse.change(reset=True) as change:
        store_operational_tables(change, catalogue)
        if check:
            check_keys(change)
        if analytics:
            store_analytics(change)


def refresh(warehouse: Warehouse, catalogue: Catalogue) -> None:
    """Rebuild the tables from the sources and all accepted inserts, using the bulk load rules.

    Inserts never update existing rows; a refresh recomputes year ranges, origins and artist links.
    Repairs aren't part of the sources, so they must be reapplied afterwards.
    """
    with warehouse.change() as change:
        store_operational_tables(change, RefreshedCatalogue(catalogue, change.table))
        store_analytics(change)


def run(
    spark: SparkSession,
    source_folder: str,
    location: str,
    feeds: Mapping[str, DataFrame] | None = None,
    formats: CsvSources = ALL_WITH_ROW_IDS,
) -> Warehouse:
    """Run the full pipeline: load the CSVs in `source_folder` into a warehouse at `location`, apply the insert
    feeds, validate the keys and publish the tables and marts to the warehouse's `database`.
    """
    warehouse = Warehouse(spark, location)
    with csv_catalogue(spark, source_folder, formats) as catalogue:
        build(warehouse, catalogue)
    apply_inserts(warehouse, feeds or {}, CASCADE_STEPS)
    check_keys(warehouse.snapshot())
    publish(warehouse)
    return warehouse
