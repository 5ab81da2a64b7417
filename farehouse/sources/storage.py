"""File operations using Spark's Hadoop FileSystem client, so paths resolve the same way as in ``spark.read``."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Lists and moves files, and reads and writes metadata files. Only deletes temporary paths it allocated."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _entries(self, directory: str) -> Iterator:
        fs, hadoop_path = self._resolve(directory)
        if fs.exists(hadoop_path):
            statuses = fs.listStatusIterator(hadoop_path)
            while statuses.hasNext():
                yield statuses.next()

    def _glob(self, directory: str, pattern: str) -> Sequence:
        fs, hadoop_path = self._resolve(f"{directory}/{pattern}")
        return fs.globStatus(hadoop_path) or ()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def modified_times(self, directory: str) -> dict[str, float]:
        """Return the modification time of each directory entry in epoch seconds, keyed by name."""
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._entries(directory)
        }

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match a glob pattern."""
        return sorted(
            entry.getPath().toString() for entry in self._glob(directory, pattern)
        )

    def count_matching(self, directory: str, pattern: str) -> int:
        """Count the :meth:`matching` paths without fetching each one from the JVM."""
        return len(self._glob(directory, pattern))

    def holds_parquet(self, directory: str) -> bool:
        """Return whether a directory tree contains a complete, non-empty Parquet file."""
        for entry in self._entries(directory):
            path = entry.getPath().toString()
            if posixpath.basename(path).startswith(("_", ".")):
                continue
            if (
                self.holds_parquet(path)
                if entry.isDirectory()
                else path.endswith(".parquet") and entry.getLen()
            ):
                return True
        return False

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file, returning an empty string if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return ""
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_folder(self, source: str, target: str) -> None:
        """Rename a directory. The target must not already exist."""
        fs, hadoop_path = self._resolve(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(source), hadoop_path
        ):
            raise OSError(f"Could not move {source} to {target}")

    def publish_file(self, source: str, target: str) -> None:
        """Rename a fully written file to ``target``, overwriting any existing file."""
        fs, hadoop_path = self._resolve(target)
        fs.mkdirs(hadoop_path.getParent())
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileUtil.rename(fs, self._path_class(source), hadoop_path, options)

    @contextmanager
    def temporary_path(self, parent: str) -> Iterator[str]:
        """Yield a unique path under ``parent`` that is hidden from Spark scans and deleted when the context exits."""
        path = f"{parent}/_work-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    @contextmanager
    def handed_over(self, staging_dir: str, parent: str) -> Iterator[None]:
        """Move this run's staging directory to a unique path under ``parent`` for the caller to move its contents out.

        The emptied directory is deleted on success. If the block raises, it is retained with any remaining contents.
        """
        path = f"{parent}/{uuid.uuid4().hex}"
        self.move_folder(staging_dir, path)
        yield
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def session_folder(self, parent: str) -> str:
        """Create a unique directory under ``parent`` that is deleted when the application exits."""
        path = f"{parent}/work-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path
