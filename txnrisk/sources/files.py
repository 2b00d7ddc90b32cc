"""Directory listing and small-file I/O on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark error conditions for a file that could not be found, read or written.
_STORAGE_ERROR_CONDITIONS = (
    "[PATH_NOT_FOUND",
    "[FAILED_READ_FILE",
    "[TASK_WRITE_FAILED",
)
# Paths published by this process, which it is therefore allowed to delete.
_DISTRIBUTED_FOLDERS: set[str] = set()


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, so that paths resolve exactly as they do in Spark reads."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for readers that do not go through Hadoop."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str, pattern: str) -> list[str]:
        """List the sorted names in a directory that match a glob. A missing directory gives an empty list."""
        fs, hadoop_path = self._locate(f"{directory}/{pattern}")
        if not (statuses := fs.globStatus(hadoop_path)):
            return []
        # Join the paths in the JVM to avoid two Py4J calls per entry, as the listing may be very large.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0"))

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create the folder {path}")

    def make_scratch_folder(self, parent: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/txnrisk-scratch-{uuid.uuid4().hex}"
        self.make_folder(path)
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named directory that is deleted when the context exits."""
        path = f"{parent.rstrip('/')}/txnrisk-scratch-{uuid.uuid4().hex}"
        self.make_folder(path)
        try:
            yield path
        finally:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)

    def reveal(self, staging_path: str, target_path: str) -> None:
        """Publish staged output with a single rename. An existing target is never overwritten."""
        fs, hadoop_path = self._locate(target_path)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path(staging_path), hadoop_path
        ):
            raise OSError(f"cannot publish {staging_path} as {target_path}")
        _DISTRIBUTED_FOLDERS.add(target_path)

    def remove_own(self, path: str) -> bool:
        """Delete a directory only if this process published it with `reveal`. Return whether it was deleted."""
        if path not in _DISTRIBUTED_FOLDERS:
            return False
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        _DISTRIBUTED_FOLDERS.discard(path)
        return not fs.exists(hadoop_path)

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def distribute_to_workers(spark: SparkSession, directory: str) -> str:
    """Make a shared, uniquely named directory available to Python workers and return its name for `SparkFiles.get`.

    A mounted directory is read in place. For any other store, each executor downloads one copy, because
    only Hadoop may have the required client and credentials.
    """
    parsed_uri = urlsplit(uri := HadoopFileSystem(spark).uri(directory).rstrip("/"))
    if parsed_uri.scheme == "file":
        return unquote(parsed_uri.path)
    spark.sparkContext.addFile(uri, recursive=True)
    return unquote(parsed_uri.path.rpartition("/")[2])


def is_storage_error(error: Exception) -> bool:
    """Return whether an error is a storage failure, rather than an interrupt or a failed computation."""
    if isinstance(error, OSError) or any(
        condition in str(error) for condition in _STORAGE_ERROR_CONDITIONS
    ):
        return True
    class_names = []
    java_class = (
        error.java_exception.getClass() if isinstance(error, Py4JJavaError) else None
    )
    while java_class is not None:
        class_names.append(java_class.getName())
        java_class = java_class.getSuperclass()
    return "java.io.IOException" in class_names and "Interrupt" not in class_names[0]


def new_staging_path(directory: str) -> str:
    """Return a unique staging path under `directory`. Its leading underscore hides it from Spark's readers."""
    return f"{directory}/_draft-{uuid.uuid4().hex}"
