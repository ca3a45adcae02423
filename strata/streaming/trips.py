"""Peak pickup hours kept current over trip files arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timeparts import year_start
from strata.operators.topn import top_n_per_group
from strata.session import work_dir
from strata.sources.schemas import TRIPS
from strata.streaming.common import latest_batch, run_available, table_stream, write_batch


def stream_trip_peak_hours(trips: DataFrame, checkpoint: str, output: str, min_year: int = 2023,
                           n: int = 5) -> DataFrame:
    """Counts per (pickup month, hour) kept in streaming state; after every batch
    the complete dense-ranked top-n result is written to ``output`` under the
    batch's id, and the latest batch is the current answer.

    The state holds one counter per (month, hour), so it stays small however
    much data arrives; the checkpoint makes a restart continue with the
    files not yet read.
    """
    pickup = F.col("tpep_pickup_datetime")
    counts = (trips.filter(pickup >= year_start(min_year))
              .groupBy(F.month(pickup).cast("int").alias("month"), F.hour(pickup).cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("count")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(top_n_per_group(batch, ["month"], "count", n, "dense"), output, batch_id)

    query = (counts.writeStream.outputMode("complete").foreachBatch(emit)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return latest_batch(trips.sparkSession, output, "month int, hour int, count bigint, rank int")


def stream_trip_peak_hours_job(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "stream_trip_peak_hours")
    trips = table_stream(spark, root, "trips", TRIPS)
    return stream_trip_peak_hours(trips, f"{folder}/checkpoint", f"{folder}/ranked")
