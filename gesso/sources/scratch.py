"""Working space for intermediate tables, in the shared folder that `spark.checkpoint.dir` names.

Tables written here outlive any executor, which makes them a safe place to cut lineage.
"""

import atexit
import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from gesso.sources.files import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir and not spark_context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return checkpoint_dir or _get_temp_dir()


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(prefix="gesso-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def write_table(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write rows to a new Parquet directory; return a DataFrame over it and the metrics observed during the write."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if metrics else {}
    )


class Scratch(Location):
    """A uniquely named temporary directory, deleted at the end of its `with` block or when Spark exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        super().__init__(spark, self.path)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self.remove()

    def measure(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize rows in this directory and return the resulting DataFrame and observed metrics."""
        return write_table(rows, f"{self.path}/{uuid.uuid4().hex}", **metrics)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows in this directory and return the resulting DataFrame."""
        return self.measure(rows)[0]

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like `store`, but also return the row count."""
        stored_df, observed_metrics = self.measure(rows, count=count("*"))
        return stored_df, observed_metrics["count"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch storage to avoid recomputation and give Spark size statistics for join planning."""
    return Scratch(rows.sparkSession, "table").store(rows)
