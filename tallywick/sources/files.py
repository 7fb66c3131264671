"""I/O helpers for small files, such as models and reports, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Row, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Use the raw local file system, since a manually edited policy file would fail Hadoop's checksum verification.
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per file.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def get_file_status(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size and modification time of ``path``, for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    status = fs.getFileStatus(hadoop_path)
    return {"bytes": size, "modified": status.getModificationTime()}


def set_increasing_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set increasing modification times starting from now, since file streams process files in mtime order."""
    for mtime_ms, path in enumerate(paths, start=time.time_ns() // 10**6):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.setTimes(hadoop_path, mtime_ms, -1)
        if fs.getFileStatus(hadoop_path).getModificationTime() != mtime_ms:
            raise OSError(f"the file system of {path} cannot set the time of a file")


def plain(value: Any) -> Any:
    """Recursively convert ``value`` to JSON-serializable types. NaN and infinite values become None."""
    if isinstance(value, Row):
        return plain(value.asDict())
    if isinstance(value, Mapping):
        return {str(key): plain(item) for key, item in value.items()}
    if isinstance(value, (np.ndarray, np.generic)):
        return plain(value.tolist())
    if isinstance(value, (list, tuple)):
        return [plain(item) for item in value]
    if isinstance(value, float):
        return value if math.isfinite(value) else None
    return value if value is None or isinstance(value, (int, str)) else str(value)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(
        spark,
        path,
        (json.dumps(plain(value), indent=2, ensure_ascii=False) + "\n").encode(),
    )
