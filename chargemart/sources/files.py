"""File utilities for any file system Spark is configured for (HDFS, S3, local)."""

from __future__ import annotations

import re
from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    sc = spark.sparkContext
    fs_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(sc._jsc.hadoopConfiguration()), fs_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    # Fetch all names in one JVM call to avoid several Py4J round trips per entry.
    jvm = spark.sparkContext._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(fs_path)
    )
    joined_paths = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def list_hidden(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the relative paths that Spark's readers skip due to a leading _ or dot.

    Empty marker files and checksum files hold no data and are excluded.
    """
    fs, fs_path = hadoop_path(spark, folder)
    root = fs.makeQualified(fs_path).toString().rstrip("/")
    glob_prefix, hidden_paths = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root), []

    def glob_status(pattern: str) -> Sequence[JavaObject]:
        return fs.globStatus(hadoop_path(spark, pattern)[1]) or []

    while len(glob_status(f"{glob_prefix}/*")):
        matches = (
            status
            for status in glob_status(f"{glob_prefix}/[_.]*")
            if status.isDirectory() or status.getLen()
        )
        hidden_paths += (
            status.getPath().toString().removeprefix(f"{root}/") for status in matches
        )
        glob_prefix += "/[^_.]*"
    return sorted(path for path in hidden_paths if not path.endswith(".crc"))


def list_nested(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List the relative paths of the entries exactly ``depth`` levels below a folder."""
    names = list_names(spark, folder)
    if depth == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in list_nested(spark, f"{folder}/{name}", depth - 1)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
    fs, target_path = hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = hadoop_path(spark, f"{folder}/_{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was written by another job")
