r"""Read and write the CSV dialect used by the source files.

Fields are comma-separated and may be double-quoted; see `CsvFormat` for quote escaping.
Each file has one header line, which is skipped: fields are mapped by position. An empty field is an
empty string and `\N` is null; a literal `\N` is escaped with an extra backslash.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from gesso.sources.scratch import materialize

NULL_MARKER = r"\N"

# Multiline CSV files are not splittable (one task per file), so cap the size of exported files.
_ROWS_PER_FILE = 250_000


class CsvFormat(NamedTuple):
    """CSV format options for a source.

    has_row_ids: whether each record starts with its row id. If not, records are numbered from 1, ordered by
        file name and then by position within the file.
    escape: the quote escape character: either a quote or a backslash. A backslash also escapes itself.
    splittable: whether fields are free of line breaks, so a large file can be split across tasks.
    compression: the codec used on write. On read, the codec is inferred from the file extension.
    """

    has_row_ids: bool = True
    escape: str = '"'
    splittable: bool = False
    compression: str = "none"

    def options(self) -> dict:
        return {
            "header": True,
            "escape": self.escape,
            "charToEscapeQuoteEscaping": self.escape,
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


def _encode_field(name: str) -> Column:
    text = col(name)
    escaped = when(
        text.endswith(NULL_MARKER), regexp_replace(text, r"\A\\+N\z", r"\\$0")
    )
    return coalesce(escaped, text, lit(NULL_MARKER)).alias(name)


def _decode_field(name: str) -> Column:
    field = col(name)
    unescaped = when(
        field.endswith(NULL_MARKER), regexp_replace(field, r"\A\\(\\+N)\z", "$1")
    )
    return (
        when(field == NULL_MARKER, None)
        .otherwise(coalesce(unescaped, field, lit("")))
        .alias(name)
    )


def write_csv(
    rows: DataFrame,
    path: str,
    fields: Sequence[str],
    csv_format: CsvFormat = CsvFormat(),
) -> None:
    """Write the string `fields` to a new CSV directory, either including `row_id` or sorted by it."""
    if csv_format.has_row_ids:
        encoded_df = rows.select("row_id", *map(_encode_field, fields))
    else:
        encoded_df = rows.orderBy("row_id").select(*map(_encode_field, fields))
    encoded_df.write.options(
        **csv_format.options(), maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path, compression=csv_format.compression)


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read a CSV file or directory into a DataFrame with `row_id` and the string `fields`.

    A record with the wrong number of fields fails the job.
    """
    column_defs = ["row_id bigint"] * csv_format.has_row_ids + [
        f"{name} string" for name in fields
    ]
    reader = spark.read.options(
        **csv_format.options(), multiLine=not csv_format.splittable, mode="FAILFAST"
    )
    records = reader.csv(path, ", ".join(column_defs))
    if not csv_format.has_row_ids:
        records = _assign_row_ids(records)
    return records.select("row_id", *map(_decode_field, fields))


def _assign_row_ids(records: DataFrame) -> DataFrame:
    # Each file split is read sequentially by one task, so its records get consecutive generated ids.
    # Materialize them so both consumers below see the same ids. The unpartitioned window has one row per split.
    file_split = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = materialize(
        records.withColumns(
            {"split": file_split, "scanned": monotonically_increasing_id()}
        )
    )
    split_stats_df = indexed_df.groupBy("split").agg(
        count("*").alias("records"), F.max("scanned").alias("last")
    )
    last_row_id = F.sum("records").over(Window.orderBy("split"))
    offsets_df = split_stats_df.select(
        "split", (last_row_id - col("last")).alias("shift")
    )
    # Broadcast the offsets: Spark estimates them to be as large as the input and would shuffle each split to one task.
    return indexed_df.join(broadcast(offsets_df), "split").withColumn(
        "row_id", expr("scanned + shift")
    )
