"""Directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import copy
import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        path = self._class("org.apache.hadoop.fs.Path")(str(location))
        self._store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(path)
        self.location: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child._path, child.location = (
            self._path.suffix(f"/{name}"),
            f"{self.location}/{name}",
        )
        return child

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._store.exists(self._path.suffix(f"/{name}"))

    def partitions(self) -> list[str]:
        """Return the sorted ``column=value`` subdirectory names, or [] if the path is missing."""
        if not self._store.exists(self._path):
            return []
        # Fetch the listing as one string: a Py4J call per entry costs more than the listing itself.
        statuses = self._store.listStatus(self._path)
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(re.findall(r"/(\w+=[\w-]+)(?=,\w+:|}$)", listing))

    def mark(self, name: str) -> None:
        """Create an empty marker file, which is an atomic operation on every file system."""
        self._store.create(self._path.suffix(f"/{name}")).close()

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._store.getContentSummary(self._path).getLength()

    def _class(self, name: str):
        return getattr(self._jvm, name)


class TempDirectory(Folder):
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory now, so long-running jobs do not accumulate temporary data."""
        self._store.cancelDeleteOnExit(self._path)
        self._store.delete(self._path, True)
