"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    return resolve(spark, path)[0].getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def numbered_folders(spark: SparkSession, path: str, partition_col: str) -> list[int]:
    """Return the integer values of the ``<partition_col>=<n>`` subfolders in ascending order."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    prefix = f"{partition_col}="
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def walk(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield all file paths under ``path``, or the path itself if it is a file."""
    fs, hadoop_path = resolve(spark, path)
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        yield from walk(spark, entry_path) if status.isDirectory() else [entry_path]


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder to its final path, failing if the destination already exists."""
    fs, hadoop_path = resolve(spark, destination)
    if fs.exists(hadoop_path):
        raise FileExistsError(destination)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(resolve(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {destination}")


def copy(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a file or folder atomically, failing if the destination already exists."""
    temp_path = f"{destination.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    delete_source = False
    hadoop_conf = spark._jsc.hadoopConfiguration()
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *resolve(spark, source), *resolve(spark, temp_path), delete_source, hadoop_conf
    )
    rename(spark, temp_path, destination)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, such as settings or table metadata."""
    write_bytes(spark, path, text.encode())


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Like :func:`write_text`, but atomic, and a no-op if the file already exists."""
    if not exists(spark, path):
        temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        write_text(spark, temp_path, text)
        rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, for readers that treat paths without a scheme as local."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def streamable_path(path: str) -> str:
    """Return a glob matching only ``path``, since streaming sources reject plain file paths."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
