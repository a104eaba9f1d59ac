"""Predefined corpus queries, each applying one operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    crc32,
    expr,
    regexp_extract,
    sha2,
    size,
    sort_array,
)

from gesso.llm.bpe import decode_ids, encode_documents
from gesso.llm.columns import document_key, hex_digits, text_or_empty
from gesso.llm.decontamination import find_leaks
from gesso.llm.line_dedup import remove_repeated_chunks
from gesso.llm.near_duplicates import near_duplicate_groups
from gesso.llm.sharding import assign_shards, stored_size
from gesso.llm.substring_dedup import remove_repeated_substrings
from gesso.llm.tables import read_table
from gesso.llm.toxicity import THRESHOLD, Tagger, toxicity, train_tagger
from gesso.llm.url_filter import Rule, host_and_path, classify_urls
from gesso.llm.vocabulary import Vocabulary

SHARDS = 40
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using `URL_RULES`, falling back to its path template.

    Pages are unlabelled, so each inherits the label of the document whose ID is the last number in its
    path. A page is labelled bad if that document is toxic or low quality.
    """
    _, path = host_and_path(col("url"))
    doc_id = regexp_extract(path, "/([0-9]++)[^0-9]*+$", 1).try_cast("long")
    pages = read_table(spark, sf_dir, "pages").withColumn("doc_id", doc_id)
    labelled = pages.join(read_table(spark, sf_dir, "labels"), "doc_id", "left")
    return classify_urls(labelled, expr("quality = 0 OR toxic = 1"), URL_RULES)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 40 size-balanced shards, returning its shard, slot, size and checksum."""
    docs = read_table(spark, sf_dir, "documents").withColumns(
        {"size": stored_size(), "text_crc32": crc32(text_or_empty().cast("binary"))}
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the lowest ID in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of four.
    """
    groups = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id", hex_digits(col("fingerprint")).alias("fingerprint"), "component_id"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with previously seen multi-line chunks removed, and the number removed."""
    texts = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(texts, count_as="n_removed_chunks")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the rest."""
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), 200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item IDs and maximum similarity."""
    docs = read_table(spark, sf_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).groupBy("document")
    stats = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return (
        docs.select(document_key(docs).alias("document"))
        .join(stats, "document", "left")
        .selectExpr(
            "document.doc_id",
            "similarity IS NOT NULL AS contaminated",
            "coalesce(similarity, 0D) AS similarity",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and of the decoded text."""
    vocabulary = Vocabulary(spark)
    return encode_documents(read_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_ids(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_corpus_tagger(spark: SparkSession, sf_dir: str) -> Tagger:
    """Train a toxicity tagger on the labels in `sf_dir`, excluding the held-out set."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return train_tagger(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    prediction = toxicity(col("text"), train_corpus_tagger(spark, sf_dir))
    return (
        read_table(spark, sf_dir, "documents")
        .withColumn("judged", prediction)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "judged.score",
            (col("judged.score") >= THRESHOLD).cast("int").alias("predicted"),
            "judged.spans",
        )
    )
