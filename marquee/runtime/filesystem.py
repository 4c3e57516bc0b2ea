"""Hadoop FileSystem helpers that work on any storage Spark can access."""

import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession | SparkContext, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. A failed check raises instead of returning False."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def path_segments(spark: SparkSession, path: str) -> list[str]:
    """Return all segments of the absolute path, starting from the file system root."""
    fs, hadoop_path = _resolve_path(spark, path)
    return [
        segment
        for segment in fs.makeQualified(hadoop_path).toUri().getPath().split("/")
        if segment
    ]


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file and subdirectory names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _resolve_path(spark, f"{folder}/{pattern}")
    matches = (
        status.getPath().toString().split("/")
        for status in fs.globStatus(hadoop_path) or []
    )
    return ["/".join(segments[-1 - pattern.count("/") :]) for segments in matches]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, creating parent directories as needed. Raise ``FileExistsError`` if the target exists."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def create_temp_folder(spark: SparkContext, parent: str) -> str:
    """Create a uniquely named directory in ``parent``. Only that directory is deleted on application exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def create_file(
    spark: SparkSession | SparkContext, path: str, content: str | bytes = ""
) -> None:
    """Write a small new file. Fail if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()


def write_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    create_file(spark, temp_path, text)
    move(spark, temp_path, path)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
