"""Landed JSON-lines files: typed reads and key-ordered incremental selection."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType, key_root: str | None = None) -> DataFrame:
    """One typed record per line of every file under ``path`` (recursively).

    Adds ``source_key``, the file's path below ``key_root`` (default ``path``).
    Malformed lines keep their text in ``_corrupt_record`` instead of failing.
    """
    full = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    key = key_below("_metadata.file_path", key_root or path)
    return (spark.read.schema(full).option("recursiveFileLookup", "true")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("allowSingleQuotes", "false").json(path)
            .withColumn("source_key", key))


def list_after_cursor(spark: SparkSession, path: str, cursor: str | None, key_root: str | None = None
                      ) -> DataFrame:
    """Keys of the files under ``path`` that sort strictly after ``cursor`` (all when None).

    Only the file listing is read (the ``binaryFile`` source with its content
    column pruned away), so choosing new files costs no data reads.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(key_below("path", key_root or path).alias("source_key"),
                     F.col("path")))
    if cursor is not None:
        files = files.filter(F.col("source_key") > F.lit(cursor))
    return files


def key_below(path_col: str, root: str) -> Column:
    """The part of a file path column below the folder ``root``, whose whole path is taken off."""
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).strip("/")
    return F.expr(f"substr({path_col}, instr({path_col}, '/{folder}/') + {len(folder) + 2})")


def split_file_lines(files: DataFrame, key: Column) -> DataFrame:
    """``file_key, line_no, value`` from rows that hold a whole file in ``value``, with the file's ``key``.

    A file is split on newlines, so line numbers are exact and blank lines
    are kept; the final newline does not make an extra line.
    """
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return (files.select(key.alias("file_key"),
                         F.posexplode(F.split(body, "\n")).alias("pos", "value"))
            .select("file_key", (F.col("pos") + 1).cast("int").alias("line_no"), "value"))


def read_landed_lines(spark: SparkSession, landing: str, cursor: str | None = None) -> DataFrame:
    """Lines of the files under ``landing`` whose key sorts strictly after ``cursor``.

    The key filter is on the file path, so files at or before the cursor are
    pruned from the listing and never opened.
    """
    files = (spark.read.format("text").option("wholetext", "true")
             .option("recursiveFileLookup", "true").load(landing))
    key = key_below("_metadata.file_path", landing)
    if cursor is not None:
        files = files.filter(key > F.lit(cursor))
    return split_file_lines(files, key)
