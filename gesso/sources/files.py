"""Hadoop FileSystem operations that the DataFrame API doesn't provide."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or local disk, accessed with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the normalized, fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created."""
        self._system.delete(self._path, True)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str, draft: "Location") -> None:
        """Write to the temporary file `draft` and rename it to this path, so readers never see a partial file."""
        stream = self._system.create(draft._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(draft._path, self._path):
            raise FileExistsError(self._path.toString())
