"""Utilities for small control files (reports, pointers, markers) on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def find_first_file(
    spark: SparkSession, path: str, suffixes: tuple[str, ...]
) -> str | None:
    """Find any non-hidden file at or under ``path`` with a matching suffix, avoiding a full listing."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    if fs.getFileStatus(hadoop_path).isFile():
        return path if path.endswith(suffixes) else None
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith((".", "_")) and (
            matched_path := find_first_file(spark, f"{path}/{name}", suffixes)
        ):
            return matched_path
    return None


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a text file, or an empty string if the file is empty."""
    fs, hadoop_path = _resolve(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, content: Any, *, replace: bool = True
) -> None:
    """Write a small JSON file via a temporary file and a rename, so readers never see a partial write."""
    fs, hadoop_path = _resolve(spark, path)
    if not replace and fs.exists(hadoop_path):
        raise FileExistsError(path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    rename_enum = hadoop.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Idempotently copy a file or a directory's non-hidden contents. Intended for small data such as models."""
    source_fs, source_path = _resolve(spark, source)
    if source_fs.getFileStatus(source_path).isDirectory():
        for name in children(spark, source):
            copy(spark, f"{source}/{name}", f"{target}/{name}")
        return
    target_fs, target_path = _resolve(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs, source_path, target_fs, target_path, False, target_fs.getConf()
    )


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
