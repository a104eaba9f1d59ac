"""The command line: `python -m gesso COMMAND`, or `spark-submit gesso/__main__.py COMMAND` on a cluster."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from gesso.plans import duplicates, lifecycle, marts, repairs
from gesso.plans.analytics import refresh_painting_analytics, refresh_artist_analytics
from gesso.plans.catalogue import Catalogue
from gesso.plans.deliveries import ingest_deliveries
from gesso.plans.inserts import CASCADE_STEPS, apply_inserts
from gesso.plans.inspection import check_keys, table_summary
from gesso.queries import all_queries
from gesso.schemas import FEED_SCHEMAS, SOURCE_FIELDS, TABLE_SCHEMAS
from gesso.session import start_session
from gesso.sources.csv_files import CsvFormat
from gesso.sources.files import Location
from gesso.sources.inputs import CsvSources, read_input
from gesso.sources.warehouse import Warehouse
from gesso.streaming import feeds


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Do everything: load the six CSV sources, apply the feeds in FOLDER and check the keys."""
    found = _read_feeds(spark, args.folder)
    warehouse = lifecycle.run(
        spark, args.sources, args.warehouse, found, _build_csv_formats(args)
    )
    return table_summary(warehouse.snapshot())


def build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reset the warehouse and load it from the six sources."""
    warehouse = Warehouse(spark, args.warehouse)
    with _open_catalogue(spark, args) as catalogue:
        lifecycle.build(warehouse, catalogue, check=True)
    return table_summary(warehouse.snapshot())


def insert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply artist_inserts.parquet and painting_inserts.parquet, whichever the folder has."""
    warehouse = Warehouse(spark, args.warehouse)
    apply_inserts(warehouse, _read_feeds(spark, args.folder), CASCADE_STEPS)
    return table_summary(warehouse.snapshot())


def follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream the inserts that arrive in INBOX/artist_inserts and INBOX/painting_inserts."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds.follow(
        warehouse, args.inbox, args.checkpoint, CASCADE_STEPS, every=args.every
    ).awaitTermination()
    return table_summary(warehouse.snapshot())


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from the sources and all inserts so far."""
    warehouse = Warehouse(spark, args.warehouse)
    with _open_catalogue(spark, args) as catalogue:
        lifecycle.refresh(warehouse, catalogue)
    return table_summary(warehouse.snapshot())


def repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add missed style links, link orphaned paintings, and flatten those paintings again."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.change() as change:
        restyled = repairs.link_padded_styles(change)
        relinked = repairs.relink_orphans(change)
        refresh_painting_analytics(
            change, restyled.select("painting_id").union(relinked.select("painting_id"))
        )
    return table_summary(warehouse.snapshot())


def correct(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the folder's origin_changes.parquet to the dimensions and the analytics table."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.change() as change:
        repairs.correct_origins(
            change, read_input(spark, args.folder, "origin_changes")
        )
    return table_summary(warehouse.snapshot())


def merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the folder's artist_inserts.parquet into the artists by name, and show the analytics rows affected."""
    with Warehouse(spark, args.warehouse).change() as change:
        corrected = repairs.merge_artists(
            change, read_input(spark, args.folder, "artist_inserts")
        )
        return refresh_artist_analytics(change, corrected)


def deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Insert the files in the folder's archive_lines.parquet that aren't loaded yet, and show the load log."""
    warehouse = Warehouse(spark, args.warehouse)
    ingest_deliveries(warehouse, read_input(spark, args.folder, "archive_lines"))
    return warehouse.table("load_log").orderBy("file_name")


def purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Delete repeated paintings and merge artists who are one person."""
    with Warehouse(spark, args.warehouse).change() as change:
        duplicates.purge(change)
    return table_summary(change)


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Enter the tables and marts in DATABASE of Spark's catalog, for all sessions that share it."""
    return spark.sql(
        f"SHOW TABLES IN {marts.publish(Warehouse(spark, args.warehouse), args.database)}"
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small folders that many inserts leave, and list the folders that are no longer used."""
    with Warehouse(spark, args.warehouse).change() as change:
        for name in TABLE_SCHEMAS:
            change.compact(name)
    return spark.createDataFrame(
        [(folder,) for folder in change.unused_folders()], "unused_folder string"
    )


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the warehouse's primary and foreign keys."""
    warehouse = Warehouse(spark, args.warehouse)
    check_keys(warehouse.snapshot())
    return table_summary(warehouse.snapshot())


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the warehouse's tables and marts."""
    warehouse = Warehouse(spark, args.warehouse)
    database = marts.publish(warehouse)
    for name in TABLE_SCHEMAS:
        warehouse.table(name).createOrReplaceTempView(name)
    for name in marts.MARTS:
        spark.table(f"{database}.{name}").createOrReplaceTempView(name)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet input tables."""
    return all_queries()[args.name](spark, args.folder)


def _read_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    present = Location(spark, folder).children()
    found = {
        name: read_input(spark, folder, name)
        for name in FEED_SCHEMAS
        if f"{name}.parquet" in present
    }
    if not found:
        raise SystemExit(f"{folder} holds neither insert feed")
    return found


def _build_csv_formats(args: argparse.Namespace) -> CsvSources:
    escapes = {name: "\\" if name in args.backslash else '"' for name in SOURCE_FIELDS}
    return {
        name: CsvFormat(args.row_ids, escapes[name], name in args.splittable)
        for name in SOURCE_FIELDS
    }


def _open_catalogue(
    spark: SparkSession, args: argparse.Namespace
) -> AbstractContextManager[Catalogue]:
    if args.csv or args.row_ids:
        return lifecycle.csv_catalogue(spark, args.sources, _build_csv_formats(args))
    return nullcontext(Catalogue.open(spark, args.sources))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gesso", description="A warehouse of painters and their paintings."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *arguments: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        for argument in arguments:
            own.add_argument(argument)
        return own

    loaders = [add(run, "sources", "folder", "warehouse")]
    for command in (build, refresh):
        loaders.append(add(command, "sources", "warehouse"))
        loaders[-1].add_argument(
            "--csv", action="store_true", help="the sources are CSV files, not Parquet"
        )
    for loader in loaders:
        loader.add_argument(
            "--row-ids",
            action="store_true",
            help="each CSV record starts with its row id",
        )
        per_source = {
            "action": "append",
            "default": [],
            "choices": list(SOURCE_FIELDS),
            "metavar": "SOURCE",
        }
        loader.add_argument(
            "--backslash",
            **per_source,
            help="this CSV source escapes quotes with a backslash",
        )
        loader.add_argument(
            "--splittable",
            **per_source,
            help="this CSV source has no line breaks inside fields",
        )
    add(insert, "folder", "warehouse")
    add(follow, "inbox", "warehouse", "checkpoint").add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    add(repair, "warehouse")
    add(correct, "folder", "warehouse")
    add(merge, "folder", "warehouse")
    add(deliveries, "folder", "warehouse")
    add(purge, "warehouse")
    add(publish, "warehouse", "database")
    add(compact, "warehouse")
    add(check, "warehouse")
    add(sql, "warehouse", "statement")
    names = add(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in all_queries().items():
        text = inspect.getdoc(function).replace("%", "%%")
        names.add_parser(
            name, help=text.splitlines()[0], description=text
        ).add_argument("folder")

    parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or store its result."""
    args = _build_parser().parse_args(argv)
    result = args.command(start_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
