"""Directory listing and small text file I/O on any file system configured for Spark."""

import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Serialize renames across threads: unlike HDFS, the local file system overwrites existing targets.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        return [status.getPath().getName() for status in self._matching("*")]

    def descending(self, pattern: str, *subpatterns: str) -> Iterator[str]:
        """Yield relative paths matching one glob pattern per level, in descending order.

        Subdirectories are listed lazily.
        """
        matches = self._matching(pattern)
        parent = pattern[: pattern.rfind("/") + 1]
        for index in reversed(range(len(matches))):
            name = parent + matches[index].getPath().getName()
            yield from (
                self.descending(f"{name}/{subpatterns[0]}", *subpatterns[1:])
                if subpatterns
                else [name]
            )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        with _RENAME_LOCK:
            is_created = not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            )
        if not (is_created or self._files.exists(target_path)):
            raise OSError(f"cannot create {self.path}/{name}")
        return is_created

    def _entry(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def _matching(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []
