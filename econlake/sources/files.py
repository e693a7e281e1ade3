"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def count(spark: SparkSession, pattern: str) -> int:
    """Return the number of paths that match a glob."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the base names of the paths that match a glob, in descending order."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    for index in reversed(range(len(matches))):
        yield matches[index].getPath().getName()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a marker file with optional short text. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
