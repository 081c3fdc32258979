"""File operations using the Hadoop FileSystem API, to support any file system Spark can read."""

import contextlib
import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_parent_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the parent directory name of each path matching a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(hadoop_path) or []
    ]


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}.")


def delete(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


class TempDirectory:
    """A temporary directory that is deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir}/tastemap-scratch-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
