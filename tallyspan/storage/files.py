"""Lightweight metadata operations on any file system accessible to Spark."""

import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

CONCURRENT_MOVES = 16


def literal_glob(path: str) -> str:
    """Escape glob characters in `path`, since Spark's readers treat paths as patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. Names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(root).toString().rstrip("/")

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        return sorted(self._names(self._matches(pattern)))

    def entries(self, pattern: str) -> list[str]:
        """List paths like `glob`, adding a trailing slash to folders."""
        statuses = self._matches(pattern)
        return sorted(
            name + "/" * status.isDirectory()
            for name, status in zip(self._names(statuses), statuses)
        )

    def walk(self, name: str) -> Iterator[tuple[str, datetime, int]]:
        """Yield (relative path, UTC modification time, size) for each file at or under `name`."""
        status = self._fs.getFileStatus(self._resolve(name))
        if status.isDirectory():
            for child in self.glob(f"{literal_glob(name)}/*"):
                yield from self.walk(child)
        else:
            modified_at = datetime(1970, 1, 1) + timedelta(
                milliseconds=status.getModificationTime()
            )
            yield name, modified_at, status.getLen()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file that must not exist yet."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Write a small file that must not exist yet."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        destination = self._resolve(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{self.path}/{target}")
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._resolve(source), destination):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Move sources to their targets concurrently, since object store moves are slow copies."""
        with ThreadPoolExecutor(CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, targets, targets.values()))

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{literal_glob(self.path)}/{pattern}")
            )
            or ()
        )

    def _names(self, statuses) -> list[str]:
        """Return relative paths, fetched as a single string to minimize slow JVM calls."""
        if not statuses:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path[len(self.path) + 1 :] for path in joined.split("\0")]

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
