"""Small synthetic corpora and helpers for testing the corpus operators."""

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gesso.llm.vocabulary import DEFAULT_FILE

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "key",
    "size",
    "count",
    "hash",
    "number",
    "numbers",
    "others",
    "chunk",
    "fingerprint",
    "score",
    "spans",
    "ids",
    "block",
    "data",
    "term",
    "host",
    "start",
    "odd.name",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(num_words))


def word(word_id: int) -> str:
    syllables = "ba ke di lo mu ran té so vi zu".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering null and duplicate ids, a duplicate row, and null, empty, blank, non-ASCII and long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\n"),
        (903, "Ünï ÇODE 世界 😀 \x00 end"),
        (904, generate_text(904, 30_000)),
        (905, generate_text(905, 60)),
        (905, generate_text(905, 60)),
        (906, generate_text(906, 60)),
        (906, generate_text(907, 60)),
        (None, generate_text(908, 60)),
        (None, generate_text(909, 60)),
        (None, None),
        (-7, "word"),
    ]


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) rows, adding a column for each of `CONFLICTING_COLUMNS`."""
    columns = {
        id_column: pa.array([r[0] for r in rows], pa.int64()),
        text_column: pa.array([r[1] for r in rows], pa.string()),
    }
    base_df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return base_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def extract_ids_and_texts(result_df: DataFrame) -> list[tuple]:
    """Return the sorted (id, text) rows of a filtered `documents` DataFrame, asserting other columns are preserved."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = result_df.collect()
    assert all(set(row[2:]) == {"extra"} for row in rows)
    return to_sorted_tuples(row[:2] for row in rows)


def read_parquet_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
