"""Near-duplicate detection with SimHash (Charikar, 2002), linking fingerprints through anchor points."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, arrow_udf, col, count_if, struct

from gesso.llm.columns import document_key, text_or_empty, exclude_documents
from gesso.llm.covering import find_spanning_edges
from gesso.operators.graphs import with_components
from gesso.operators.joins import salted_join
from gesso.sources.scratch import Scratch, materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a non-null text: the strict bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle is counted.
    A text with fewer than `shingle_words` words is a single shingle, and one with no words has fingerprint zero.
    """

    def compute_fingerprint(encoded: bytes) -> int:
        words = encoded.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
            ),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
        )

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_fingerprint(value.as_py()) for value in texts), pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, with the lowest ID in its group as `component_id`.

    Groups are the connected components of the graph linking fingerprints within Hamming distance
    `max_distance`. Only distinct fingerprints are searched, so exact duplicates add no search cost.
    `document` is the row's key, and `first` is the key of the document with the lowest ID in its group.

    Null and blank texts have fingerprint zero and are linked like any other text. The output has one row
    per input row. Null IDs sort last, so `component_id` is null only if every ID in the group is null.
    """
    fingerprint = simhash(text_or_empty(), shingle_words)
    hashed = materialize(
        docs.select(
            document_key(docs).alias("document"), fingerprint.alias("fingerprint")
        )
    )
    with Scratch(docs.sparkSession, "simhash") as scratch:
        sort_key = struct(
            col("document.doc_id").isNull().alias("has_no_id"), "document"
        )
        nodes = scratch.store(
            hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
        )
        edges = find_spanning_edges(nodes.select("fingerprint"), max_distance)
        groups = with_components(
            nodes, "fingerprint", edges, F.min("rank")["document"].alias("first")
        )
    members = salted_join(
        hashed,
        groups.select("fingerprint", "first"),
        ["fingerprint"],
        "inner",
        row_id="document",
    )
    return members.selectExpr(
        "document.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "document",
        "first",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest ID in each group from `near_duplicate_groups`, preserving all columns.

    Ties between rows with the same ID and text are broken arbitrarily.
    """
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    key_counts = groups.groupBy(
        "document", (col("document") == col("first")).alias("stays")
    ).count()
    duplicates, metrics = Scratch(docs.sparkSession, "copies").measure(
        key_counts.filter("NOT stays OR count > 1"), repeated=count_if("stays")
    )
    deduplicated = exclude_documents(docs, duplicates)
    if not metrics["repeated"]:
        return deduplicated
    tied_keys = duplicates.filter("stays").select("document")
    rows = docs.select(
        document_key(docs).alias("document"), struct("*").alias("row")
    ).join(tied_keys, "document")
    return deduplicated.union(
        rows.groupBy("document").agg(any_value("row").alias("row")).select("row.*")
    )
