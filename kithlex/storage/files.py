"""File utilities for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path) or bool(file_system.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and its modification time in epoch milliseconds."""
    file_system, hadoop_path = _resolve(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    qualified_path, folder_prefix = (
        qualify_path(spark, p).rstrip("/") + "/" for p in (path, folder)
    )
    return qualified_path.startswith(folder_prefix)


def require_not_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path or glob pattern."""
    file_system, hadoop_path = _resolve(spark, path)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically write a small JSON file, failing if it already exists."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, json.dumps(record).encode())
    require_not_exists(spark, path)
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.rename(_resolve(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not publish {path}")


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by `write_record`."""
    return json.loads(read_bytes(spark, path))


def read_latest_record(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the folder's last `.json` record by file name, or an empty dict if there is none."""
    file_system, pattern = _resolve(spark, f"{folder}/*.json")
    matches = file_system.globStatus(pattern)
    return read_record(spark, matches[-1].getPath().toString()) if matches else {}


class ManagedFolder:
    """A uniquely named folder under `parent`. The library only ever deletes managed folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def create_until_exit(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        file_system, hadoop_path = _resolve(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, hadoop_path = _resolve(self._spark, self.path)
        file_system.delete(hadoop_path, True)
