"""Batch scans: Parquet tables, CSV, text lines and positional splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import BY_TABLE


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder, with its declared schema when it has one."""
    reader = spark.read
    schema = BY_TABLE.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 glob: str | None = None) -> DataFrame:
    """Read one Parquet file, a directory, or the files of a directory matching ``glob``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def scan_csv_schema(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                    encoding: str = "UTF-8") -> DataFrame:
    """Headerless CSV typed by ``schema``; fields beyond the schema are ignored."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("encoding", encoding)
            .option("header", "false").option("mode", "PERMISSIVE")
            .csv(path))


def scan_csv_header(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """CSV with a header row and quoted fields; all strings unless ``infer``."""
    return (spark.read.option("header", "true").option("inferSchema", str(infer).lower())
            .option("quote", '"').option("escape", '"').csv(path))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def split_fields(lines: DataFrame, sep: str, fields: list[tuple[str, int, T.DataType]],
                 column: str = "value") -> DataFrame:
    """Pick fields of a delimited line by position and type them.

    ``fields`` lists (name, 0-based position, type).  ``sep`` is a regular
    expression.  A missing field or a value that does not convert is null.
    """
    parts = F.split(F.col(column), sep)
    cols: list[Column] = [
        F.get(parts, pos).try_cast(dtype).alias(name) for name, pos, dtype in fields
    ]
    return lines.select(*cols)
