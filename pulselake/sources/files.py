"""Streaming file source setup and file system operations that Spark's readers and writers lack."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a reader that ingests each new file once, oldest first, up to `max_files` per batch."""
    # By default the source skips files that are a week older than the newest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Files:
    """Wrapper for the Hadoop file system containing `root`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path
        self._system = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def total_bytes(self, path: str) -> int:
        """Return the size of a file, or the recursive size of a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def count_matching(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def files_below(self, path: str) -> Iterator[str]:
        """Recursively yield the files under `path`, or `path` itself if it is a file."""
        listing = self._system.listFiles(self._path(path), True)
        while listing.hasNext():
            yield listing.next().getPath().toString()

    def copy(self, source: str, target: str) -> None:
        """Copy a file to an unused path on any file system, preserving its modification time."""
        src_path = self._path(source)
        dst_path = self._path(target)
        dst_fs = dst_path.getFileSystem(self._settings)
        self._hadoop.FileUtil.copy(
            self._system, src_path, dst_fs, dst_path, False, self._settings
        )
        dst_fs.setTimes(
            dst_path, self._system.getFileStatus(src_path).getModificationTime(), -1
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to an unused path, creating parent directories as needed."""
        dst_path = self._path(target)
        self._system.mkdirs(dst_path.getParent())
        if not self._system.rename(self._path(source), dst_path):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory, deleted on success and kept for recovery on failure."""
        path = f"{parent}/{uuid4().hex}"
        self.make_folder(path)
        yield path
        self._system.delete(self._path(path), True)

    def _glob(self, pattern: str) -> Sequence[Any]:
        return self._system.globStatus(self._path(pattern)) or []
