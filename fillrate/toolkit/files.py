"""Hadoop FileSystem helpers for small files such as reports, manifests and markers."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from fillrate.errors import MissingInputError


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(
    spark: SparkSession, path: str, description: str, hint: str = ""
) -> None:
    """Raise ``MissingInputError`` with a readable message if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"No {description} at {path}. {hint}".strip())


def list_subfolders(
    spark: SparkSession, path: str, holding: str | None = None
) -> list[str]:
    """List a directory's entry names, or only the subdirectories containing the file ``holding``."""
    fs, pattern = resolve_hadoop_path(
        spark, f"{path}/*/{holding}" if holding else f"{path}/*"
    )
    matches = [status.getPath() for status in fs.globStatus(pattern) or []]
    return sorted(
        (match.getParent() if holding else match).getName() for match in matches
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the files that Spark would read from a path, in sorted order."""
    file_uris = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    return sorted(map(unquote, file_uris))


def first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-empty line of a possibly compressed UTF-8 file, or an empty string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    compress = spark._jvm.org.apache.hadoop.io.compress
    codec = compress.CompressionCodecFactory(fs.getConf()).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    try:
        lines = iter(
            java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8")).readLine,
            None,
        )
        return next(filter(None, (line.removeprefix("\ufeff") for line in lines)), "")
    finally:
        stream.close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or a small directory to a target path that does not exist yet."""
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file via a temp file and rename, so readers never see a partial write."""
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    target_path = hadoop.Path(path)
    # FileSystem.rename does not overwrite an existing file on most file systems.
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, target_path, options)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a nested document to a single JSON file, serializing dates as ISO strings."""
    write_text(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def utc_now() -> datetime:
    """Return the current UTC time, used to timestamp reports and predictions."""
    return datetime.now(timezone.utc)
