"""Metadata operations using the Hadoop FileSystem API, which supports any path Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import SparkSession

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class FileEntry(NamedTuple):
    name: str
    modified_at: datetime


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM so a long listing takes one Py4J call instead of three per name.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def list_files(
    spark: SparkSession, folder: str, names: Iterable[str] | None = None
) -> list[FileEntry]:
    """List the regular files in ``folder``, sorted and optionally filtered to ``names``.

    Empty files are included.
    """
    fs, hadoop_path = resolve_path(spark, folder)
    if names is not None:
        existing_names = set(names).intersection(list_names(spark, folder))
        statuses = (
            fs.getFileStatus(resolve_path(spark, f"{folder}/{name}")[1])
            for name in existing_names
        )
    else:
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(
        FileEntry(
            status.getPath().getName(),
            _EPOCH + timedelta(milliseconds=status.getModificationTime()),
        )
        for status in statuses
        if status.isFile()
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, which must not already exist."""
    fs, dst_path = resolve_path(spark, dst)
    if fs.exists(dst_path):
        raise FileExistsError(dst)
    if not fs.rename(resolve_path(spark, src)[1], dst_path):
        raise OSError(f"Could not rename {src} to {dst}")


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, encoded URI."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
