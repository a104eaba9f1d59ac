"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    lit,
    lpad,
    struct,
    substring,
    transform,
    translate,
    xxhash64,
)

from gesso.sources.scratch import Scratch

# Half a million rows with a few numeric columns produce a hash table of tens of megabytes.
MAX_BROADCAST_ENTRIES = 500_000


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a composite key from the document id and a hash of its text.

    Rows with a null or duplicate id are evaluated on their own text, and exact duplicates share a key.
    """
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return transform(array(value), body)[0]


def hex_digits(col: Column, num_digits: int = 16) -> Column:
    """Return the last `num_digits` lowercase hex digits of a 64-bit integer, treated as unsigned."""
    return translate(
        substring(lpad(F.hex(col), 16, "0"), -num_digits, num_digits),
        "ABCDEF",
        "abcdef",
    )


def materialize_lookup(
    rows: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Materialize the lookup side of a join, adding a broadcast hint if it is small enough.

    For rows containing arrays, `entries_per_row` is the number of fixed-width values in each row. Larger
    tables use a shuffle join, where adaptive execution can split skewed partitions because the table is
    materialized.
    """
    size = count("*") if entries_per_row is None else F.sum(entries_per_row)
    lookup_df, metrics = Scratch(rows.sparkSession, "lookup").measure(rows, size=size)
    return (
        broadcast(lookup_df)
        if (metrics["size"] or 0) <= MAX_BROADCAST_ENTRIES
        else lookup_df
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against the keys in the `document` column of `rejected`, preserving all columns."""
    rejected_keys = materialize_lookup(rejected.select("document").distinct())
    return docs.join(
        rejected_keys, document_key(docs) == rejected_keys["document"], "left_anti"
    )
