"""Directory listings and renames on any Hadoop-compatible file system. Row data is never read or written here."""

from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_RENAME_LOCK = Lock()


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._sequence = getattr(jvm, "scala.collection.mutable.ArraySeq").make
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to ``folder``."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        # Join the paths in the JVM to avoid one Py4J round trip per path.
        matches = (
            self._sequence(self._paths_of(statuses)).mkString("\0").split("\0")
            if statuses
            else []
        )
        return ["/".join(path.split("/")[-depth:]) for path in matches]

    def usage(self, path: str) -> tuple[int, int]:
        """Return the number of files at or under a path and their total size in bytes."""
        if not self.exists(path):
            return 0, 0
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a directory without overwriting. Does nothing if another writer has already created the target."""
        destination, cause = self._path(target), None
        if not self._fs.exists(destination.getParent()):
            self._fs.mkdirs(destination.getParent())
        with _RENAME_LOCK:
            if self._fs.exists(destination):
                return
            try:
                self._fs.rename(self._path(source), destination)
            except Py4JJavaError as error:
                cause = error
            # If another process created the target concurrently, Hadoop moved the source inside it. Roll that back.
            nested_path = self._path(destination, self._path(source).getName())
            if self._fs.exists(nested_path):
                self._fs.rename(nested_path, self._path(source))
        if not self._fs.exists(destination):
            raise OSError(f"could not move {source} to {target}") from cause

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
