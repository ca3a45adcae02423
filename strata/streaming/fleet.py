"""The fleet load as a restartable stream over landed JSON-lines files."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import fleet
from strata.sources.jsonl import key_below, split_file_lines
from strata.streaming.common import run_available


def landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``file_key, line_no, value`` from whole files under ``landing``.

    Each file is read whole and split on newlines, so line numbers are exact;
    the key is the file's path below ``landing``.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return split_file_lines(reader.load(landing), key_below("_metadata.file_path", landing))


def _output_schemas(spark: SparkSession) -> dict:
    empty = spark.createDataFrame([], "file_key string, line_no int, value string")
    classified = fleet.classify_lines(empty)
    keep = ("file_key", "line_no")
    frames = {
        "positions": fleet.positions_of(classified, keep=keep),
        "periods": fleet.periods_of(classified, keep=keep),
        "lifecycle": fleet.lifecycle_of(classified, keep=keep),
        "rejects": fleet.rejects_of(classified),
        "archive": classified.select(F.col("file_key").alias("source_key"), "line_no", "value"),
    }
    return {name: df.withColumn("load_key", F.lit("")).schema for name, df in frames.items()}


def _output(spark: SparkSession, path: str, schema) -> DataFrame:
    """One output so far; without rows if no file has landed yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stream_fleet_ingest(lines: DataFrame, checkpoint: str, sink_root: str) -> DataFrame:
    """Route every landed file once into the five outputs under ``sink_root``.

    Each micro-batch is classified once and written under its own batch
    partition (a retried batch replaces its partial output), and the
    checkpoint makes a restart read only files not yet processed.  Late files
    are read whenever they land, whatever their key.  Returns the rows per
    output and the greatest file key processed.
    """
    spark = lines.sparkSession

    def emit(batch: DataFrame, batch_id: int) -> None:
        classified = fleet.classify_lines(batch).persist()
        fleet.write_outputs(classified, sink_root, str(batch_id))
        classified.unpersist()

    query = (lines.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)
    tables = {name: _output(spark, f"{sink_root}/{name}", schema) for name, schema in _output_schemas(spark).items()}
    cursor = tables["archive"].agg(F.max("source_key")).scalar()
    counts = [tables[name].agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"))
              for name in fleet.OUTPUTS]
    return reduce(DataFrame.unionByName, counts).withColumn("cursor", cursor)
