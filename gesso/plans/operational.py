"""Bulk load of the seven operational tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gesso.operators.buckets import Arrange, bucketing, left_to_spark
from gesso.operators.dimensions import join_dimension
from gesso.operators.joins import HotKeys
from gesso.operators.numbering import number_rows
from gesso.operators.sizing import is_small
from gesso.plans.catalogue import (
    PAINTING_ORDER,
    Catalogue,
    MaterializedCatalogue,
    with_artist_key,
)
from gesso.schemas import INSTITUTION, MOVEMENT, STYLE, Dimension
from gesso.session import run_in_parallel
from gesso.sources.scratch import Scratch
from gesso.sources.warehouse import Transaction


def join_artists(
    catalogue: Catalogue, artists: DataFrame, arrange: Arrange = left_to_spark
) -> DataFrame:
    """Assign ids to the paintings and left join them to `artists`, which must be unique on `artist_key`."""
    hot_keys = HotKeys(catalogue.paintings, ["artist_key"], "row_id")
    paintings = catalogue.paintings.drop("artist_key")
    numbered = number_rows(
        paintings, "painting_id", PAINTING_ORDER, position="row_id", arrange=arrange
    )
    return hot_keys.join(with_artist_key(numbered), artists, "left", arrange)


def attributed_paintings(
    catalogue: Catalogue, arrange: Arrange = left_to_spark
) -> DataFrame:
    """Build the rows of the paintings table. `artist_id` is null where no artist matches.

    Without bucketing and with too many artists to broadcast, id assignment and the artist join each need a shuffle.
    Both then run on the key columns only and are joined back, so the long text columns are still shuffled only once.
    """
    artists = catalogue.artists.select("artist_key", "artist_id")
    joined = join_artists(catalogue, artists, arrange)
    if arrange is not left_to_spark or is_small(artists):
        return joined
    return catalogue.paintings.join(
        joined.select(*PAINTING_ORDER, "painting_id", "artist_id"), list(PAINTING_ORDER)
    )


def store_operational_tables(change: Transaction, catalogue: Catalogue) -> None:
    """Overwrite all seven operational tables, with a single write per table.

    Artist deduplication and painting id assignment each run once; everything else is derived from those
    two materialized results. Each dimension is written before the table that references it, so Spark
    has its size statistics when planning the join.
    """
    with Scratch(change.spark, "artists") as scratch:
        artists = catalogue.store_artists(scratch)
        source_catalogue = MaterializedCatalogue(
            catalogue, artists, catalogue.paintings
        )

        def store_dimension_and_links(
            source: Catalogue, dimension: Dimension, owners: DataFrame
        ) -> None:
            dimension_df = change.replace(
                dimension.table, source.enriched_dimension(dimension)
            )
            change.replace(
                dimension.link_table or "artists",
                join_dimension(owners, dimension_df, dimension),
            )

        def store_paintings_and_dependents() -> None:
            with bucketing(source_catalogue.paintings) as arrange:
                paintings = change.replace(
                    "paintings", attributed_paintings(source_catalogue, arrange)
                )
            rekeyed_paintings = paintings.withColumns(
                {"source_no": lit(0), "row_id": col("painting_id")}
            )
            stored_catalogue = MaterializedCatalogue(
                catalogue, artists, rekeyed_paintings
            )
            run_in_parallel(
                change.spark,
                partial(store_dimension_and_links, stored_catalogue, STYLE, paintings),
                partial(store_dimension_and_links, stored_catalogue, MOVEMENT, artists),
            )

        run_in_parallel(
            change.spark,
            store_paintings_and_dependents,
            partial(store_dimension_and_links, source_catalogue, INSTITUTION, artists),
        )
