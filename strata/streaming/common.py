"""Shared pieces of the streaming jobs: file sources and repeatable batch writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the files under ``path``; each file is read once.

    A batch takes all new files, or as many as the one limit given allows.  A limit
    in bytes suits backlogs of any number of files: many small ones share a batch.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(path)


def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one table of a folder, stored as a single file or as a folder of part files."""
    # The pattern matches the table's name alone; file streams take a pattern, but no path of a single file.
    return file_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger=max_files_per_trigger,
                       max_bytes_per_trigger=max_bytes_per_trigger)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch under partition ``batch_id``, replacing that partition only.

    A batch re-run after a failure (same id, same input) replaces its own
    earlier partial output, so the table holds every batch exactly once.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").format(fmt).save(path))


def batches_written(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The table that batches have written under ``path``, with the declared ``columns`` (DDL); no rows if there was no batch yet."""
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], columns)


def latest_batch(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The rows of the newest ``batch_id`` partition under ``path``, with the declared ``columns`` (DDL).

    Complete-mode results are written once per batch; the newest batch holds
    the current answer.  A stream that has had no rows yet gives none.
    """
    table = batches_written(spark, path, f"{columns}, batch_id bigint")
    return table.filter(F.col("batch_id") == table.agg(F.max("batch_id")).scalar()).drop("batch_id")


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
