"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes a SparkSession, the previous stage's output, and the input directory, which also
contains `labels` and `benchmark`. All stages except the last preserve the input columns. Null text is
treated as empty, rows with a null or duplicate id are evaluated on their own text, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from gesso.llm.bpe import decode_ids, encode_documents
from gesso.llm.decontamination import drop_contaminated
from gesso.llm.line_dedup import remove_repeated_chunks
from gesso.llm.near_duplicates import drop_near_duplicates
from gesso.llm.queries import train_corpus_tagger
from gesso.llm.tables import read_table
from gesso.llm.toxicity import drop_toxic
from gesso.llm.vocabulary import Vocabulary
from gesso.sources.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_corpus_tagger(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus and recompute `n_chars` if present.

    No rows are dropped. Documents left empty form a single duplicate cluster in the next stage.
    """
    deduped = remove_repeated_chunks(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster connected by a SimHash Hamming distance of at most 4."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, token `ids`, `n_tokens` and the SHA-256 of the decoded text."""
    vocabulary = Vocabulary(spark)
    return encode_documents(docs, vocabulary).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "decoded_sha256": sha2(decode_ids(col("ids"), vocabulary), 256),
        }
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe", bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
