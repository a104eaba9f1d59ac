"""Ingest the insert feeds with Structured Streaming.

Each feed arrives as Parquet files in its own inbox subdirectory, `INBOX/artist_inserts` or
`INBOX/painting_inserts`. A single query reads all feeds and applies each micro-batch as one warehouse
transaction. The streaming checkpoint tracks processed files; the warehouse tracks applied `seq`
values. Together they provide exactly-once processing, no matter how late a duplicate arrives,
without any state that must fit in executor memory.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from gesso.operators.joins import union_all
from gesso.operators.sizing import is_small
from gesso.plans.inserts import Step, apply_inserts
from gesso.schemas import FEED_SCHEMAS
from gesso.session import run_in_parallel
from gesso.sources.files import Location
from gesso.sources.scratch import Scratch
from gesso.sources.warehouse import Warehouse


def read_feeds(spark: SparkSession, inbox_dir: str, feeds: Sequence[str]) -> DataFrame:
    """Union the given feeds into one stream, with a `feed` column identifying each row's source."""
    for name in feeds:
        Location(spark, f"{inbox_dir}/{name}").make_folder()
    return union_all(
        spark.readStream.schema(FEED_SCHEMAS[name])
        .parquet(f"{inbox_dir}/{name}")
        .withColumn("feed", lit(name))
        for name in feeds
    )


def follow(
    warehouse: Warehouse,
    inbox_dir: str,
    checkpoint_dir: str,
    steps: Sequence[Step],
    *,
    feeds: Sequence[str] = tuple(FEED_SCHEMAS),
    every: str | None = None,
    batch_rows: int = 100_000_000,
) -> StreamingQuery:
    """Start a streaming query that runs `steps` on new inbox data, resuming from `checkpoint_dir`.

    `every` is the trigger interval, such as '5 minutes'; if omitted, the query processes all available
    data and stops. Within a batch, rows are applied in `seq` order, so ids follow `seq` across batches
    as long as the feeds are delivered in order. Out-of-order rows are applied on arrival.

    A backlog is split into transactions of about `batch_rows` rows by `seq` range across both feeds,
    because a per-feed file limit would let one feed run ahead of the other.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        feed_dfs = {
            name: batch_df.filter(col("feed") == name).to(FEED_SCHEMAS[name])
            for name in feeds
        }
        num_chunks = (
            1 if is_small(batch_df) else math.ceil(batch_df.count() / batch_rows)
        )
        for chunk in (
            split_by_seq(feed_dfs, num_chunks) if num_chunks > 1 else [feed_dfs]
        ):
            apply_inserts(warehouse, chunk, steps)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = read_feeds(warehouse.spark, inbox_dir, feeds).writeStream.foreachBatch(
        process_batch
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def split_by_seq(
    feeds: Mapping[str, DataFrame], num_chunks: int
) -> list[dict[str, DataFrame]]:
    """Split recorded feeds into at most `num_chunks` contiguous `seq` ranges with similar row counts."""
    seq_df = union_all(df.select("seq") for df in feeds.values())
    fractions = [i / num_chunks for i in range(num_chunks)]
    quantiles = (
        seq_df.agg(percentile_approx("seq", fractions, 100 * num_chunks)).first()[0]
        or []
    )
    boundaries = sorted({-(2**63), *quantiles[1:], 2**63})
    range_filters = [
        col("seq").between(start, end - 1) for start, end in pairwise(boundaries)
    ]
    return [
        {name: df.filter(in_range) for name, df in feeds.items()}
        for in_range in range_filters
    ]


def write_to_inbox(
    spark: SparkSession, inbox_dir: str, feeds: Mapping[str, DataFrame]
) -> None:
    """Append each feed's rows to the inbox as new Parquet files."""
    run_in_parallel(
        spark,
        *(
            partial(df.write.parquet, f"{inbox_dir}/{name}", mode="append")
            for name, df in feeds.items()
        ),
    )


def replay(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    steps: Sequence[Step],
    num_batches: int = 3,
) -> None:
    """Replay recorded feeds through the streaming query in at most `num_batches` batches.

    The query stops after each batch and restarts from its checkpoint for the next.
    """
    with Scratch(warehouse.spark, "replay") as scratch:
        inbox_dir = f"{scratch.path}/inbox"
        checkpoint_dir = f"{scratch.path}/checkpoint"
        for batch in split_by_seq(feeds, num_batches):
            write_to_inbox(warehouse.spark, inbox_dir, batch)
            follow(
                warehouse, inbox_dir, checkpoint_dir, steps, feeds=list(feeds)
            ).awaitTermination()
