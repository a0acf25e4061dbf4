"""File operations that Spark has no API for, using Hadoop's FileSystem API so they work on any cluster storage."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        # Looking up the fully qualified class name takes one JVM call instead of one per package.
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.getFileStatus(self._path).isFile()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._store.globStatus(self._path) or ()
        )

    def create(self, text: str = "") -> None:
        """Write a small file, failing if it already exists."""
        stream = self._store.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty file if the path does not exist."""
        if not self.exists():
            self.create()

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
