"""Listing the files of an archive store with Spark's file source.

The listing has the shape of a stored file index (``path, size_bytes,
modified_at``) with paths relative to the store root, so every audit in
:mod:`strongbox.operators.files` runs on a live store as well as on a saved
listing. File contents are never read: only the path, length and
modification time columns are selected, and the binary file source skips the
bytes of files whose content is not requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, name_glob: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively), optionally filtered by a file-name glob."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    listed = reader.load(root).select("path", "length", "modificationTime")
    base = root.rstrip("/") + "/"
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split("://")[-1].lstrip("/")), "")
    return listed.select(
        relative.alias("path"),
        F.col("length").cast("long").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)
