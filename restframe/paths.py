"""File system access that resolves paths through the session's Hadoop configuration, as Spark's readers do."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark can access. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri: str = self._files.makeQualified(self._path(location)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.has(""):
            return []
        # Fetch all paths from the JVM as one string to avoid a Py4J call per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._child(""))
        )
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        parent = (
            paths[0].getParent().toString().rstrip("/") + "/" if len(paths) else "/"
        )
        return sorted(f",{joined_paths[1:-1]}".split(f",{parent}")[1:])

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create(self._child(name))) as stream:
            stream.write(text.encode())

    def _child(self, name: str):
        return self._path(f"{self.uri}/{name}")
