"""Ingest delivered CSV files into the warehouse and record per-file load statistics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from gesso.operators.joins import union_all
from gesso.operators.numbering import number_rows
from gesso.operators.sizing import repartition_if_small
from gesso.plans.catalogue import ARCHIVE_RENAMES
from gesso.plans.inserts import CASCADE_STEPS
from gesso.schemas import LOAD_LOG_COUNTS
from gesso.session import run_in_parallel
from gesso.sources.deliveries import parse_lines
from gesso.sources.scratch import Scratch
from gesso.sources.warehouse import Transaction, Warehouse


def ingest_deliveries(warehouse: Warehouse, lines: DataFrame) -> None:
    """Insert the valid records in `lines` as paintings, in file order, and quarantine the rest.

    Inserts cascade to artists, movements, institutions and styles, as for any other painting. Each file is
    recorded in `load_log` in the same transaction, and files that are already logged are skipped.
    """
    spark = warehouse.spark
    with Scratch(spark, "deliveries") as scratch, warehouse.change() as change:
        new_lines = lines.join(change.table("load_log"), "file_name", "left_anti")
        parsed = scratch.store(parse_lines(repartition_if_small(new_lines, "line_id")))
        valid_records = parsed.filter("status = 'ok'").withColumnsRenamed(
            ARCHIVE_RENAMES
        )
        order_by = ["file_name", "line_no", "line_id"]
        last_seq = change.last_id("delivered_inserts")
        numbered = number_rows(
            valid_records, "seq", order_by, position="line_no", after=last_seq
        )
        rejected = parsed.filter("status <> 'ok'").withColumnRenamed("status", "reason")
        run_in_parallel(
            spark,
            partial(change.append, "delivered_inserts", numbered),
            partial(change.append, "quarantined_lines", rejected),
        )
        if change.has_added("delivered_inserts"):
            for step in CASCADE_STEPS:
                step(change)
        change.append(
            "load_log",
            _build_log_entries(change, new_lines.select("file_name").distinct()),
        )


def _build_log_entries(change: Transaction, files: DataFrame) -> DataFrame:
    """Attribute each new row to the source record that created it, and aggregate the counts per file."""
    artists = change.added("artists").select("artist_id", "movement_id", "seq")
    paintings = change.added("paintings").selectExpr("painting_id", "row_id AS seq")

    def find_first_references(table: str, references: DataFrame, key: str) -> DataFrame:
        return (
            references.groupBy(key)
            .agg(F.min("seq").alias("seq"))
            .join(change.added(table), key, "left_semi")
        )

    new_rows_by_metric = {
        "new_artists": artists,
        "new_movements": find_first_references("movements", artists, "movement_id"),
        "new_institutions": find_first_references(
            "institutions",
            change.added("artist_institutions").join(artists, "artist_id"),
            "institution_id",
        ),
        "new_styles": find_first_references(
            "styles",
            change.added("painting_styles").join(paintings, "painting_id"),
            "style_id",
        ),
        "analytics_rows": change.added("analytics").join(paintings, "painting_id"),
    }
    metric_flags = [
        rows.selectExpr("seq", f"1 AS {name}")
        for name, rows in new_rows_by_metric.items()
    ]
    metrics = union_all([paintings.withColumn("accepted", lit(1)), *metric_flags])
    entries = [
        files,
        metrics.join(
            change.added("delivered_inserts").select("seq", "file_name"), "seq"
        ),
        change.added("quarantined_lines").selectExpr("file_name", "1 AS quarantined"),
    ]
    return (
        union_all(entries)
        .groupBy("file_name")
        .agg(
            F.min("painting_id").alias("first_painting_id"),
            F.max("painting_id").alias("last_painting_id"),
            *(count(name).alias(name) for name in LOAD_LOG_COUNTS),
        )
    )
