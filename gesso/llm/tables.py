"""Schemas and reader for the corpus input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `input_dir` with its declared schema.

    Also lowers the session's Arrow batch size unless it is already set, because default-sized batches
    of long texts use hundreds of megabytes in each Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")
