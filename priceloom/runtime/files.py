"""Basic file operations through the Hadoop FileSystem API, using Spark's configuration."""

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of the file, directory or glob matches."""
        matches = self._files.globStatus(self._path) or ()
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, target: "Location") -> bool:
        """Rename the file in a single operation unless `target` exists. Return whether it was renamed."""
        return not target.exists() and self._files.rename(self._path, target._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the path for deletion when the application exits. The path must already exist."""
        self._files.deleteOnExit(self._path)
