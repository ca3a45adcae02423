"""The trip table: every trip once, divided by pickup month, grown load by load."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.trips import DROPOFF, PICKUP
from strata.session import checkpoint_root, work_dir
from strata.sources.files import read_table
from strata.sources.schemas import TRIPS

MONTH = T.StructField("month", T.DateType())
REASON = T.StructField("reject_reason", T.StringType())


def read_trips(spark: SparkSession, path: str, *extra: T.StructField) -> DataFrame:
    """The trips stored at ``path``, with their ``month``; none if nothing has been stored yet."""
    schema = T.StructType([*TRIPS.fields, *extra, MONTH])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def trip_load(trips: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Add new trips to ``table`` and impossible ones to ``quarantine``, and count both by pickup month.

    Rows with the same id are copies of one trip.  Trips that end before they
    start are set aside with a reason.  Trips that an earlier load wrote are
    skipped, so a load may be repeated, also after it failed half-way; only the months
    that occur in ``trips`` are read to find them.  Earlier trips of a month stay as they are.

    ``rows_read`` counts all rows of a month, ``copies`` those that brought
    nothing new, and ``rejected`` and ``loaded`` the trips written by this load.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    others = [F.first(c).alias(c) for c in TRIPS.names if c != "trip_id"]
    month = F.trunc(F.col(PICKUP).cast("date"), "month")
    once = (trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_rows"), *others)
            .withColumn("month", month).checkpoint(eager=True))
    months = [r.month for r in once.select("month").distinct().collect()]
    known = (read_trips(spark, table).select("month", "trip_id").unionAll(read_trips(spark, quarantine, REASON).select("month", "trip_id"))
             .filter(F.col("month").isin(months)))
    reason = F.when(F.col(DROPOFF) < F.col(PICKUP), "dropoff before pickup")
    new = (once.join(known.withColumn("_known", F.lit(True)), ["month", "trip_id"], "left")
           .withColumn("_new", F.col("_known").isNull()).withColumn("reject_reason", reason).checkpoint(eager=True))
    kept = F.col("_new") & F.col("reject_reason").isNull()
    set_aside = F.col("_new") & F.col("reject_reason").isNotNull()
    # One task writes a month's share of at most a task's rows, so months do not get a file from every task.
    (new.filter(kept).select(*TRIPS.names, "month").repartition("month", F.pmod(F.xxhash64("trip_id"), F.lit(16)))
     .write.mode("append").partitionBy("month").parquet(table))
    new.filter(set_aside).select(*TRIPS.names, "reject_reason", "month").write.mode("append").partitionBy("month").parquet(quarantine)
    return (new.groupBy("month")
            .agg(F.sum("_rows").alias("rows_read"), F.count_if(set_aside).alias("rejected"), F.count_if(kept).alias("loaded"))
            .select("month", "rows_read", (F.col("rows_read") - F.col("rejected") - F.col("loaded")).alias("copies"), "rejected", "loaded"))


def trip_load_job(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "trip_load")
    return trip_load(read_table(spark, root, "trips"), f"{folder}/trips", f"{folder}/quarantine")


TRIP_LOAD_SQL = """
WITH t AS (
  SELECT trip_id, count(*) AS n, min(tpep_pickup_datetime) AS pickup, min(tpep_dropoff_datetime) AS dropoff FROM trips GROUP BY 1)
SELECT CAST(date_trunc('month', pickup) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS rows_read, CAST(sum(n - 1) AS BIGINT) AS copies,
       count(*) FILTER (WHERE dropoff < pickup) AS rejected, count(*) FILTER (WHERE dropoff >= pickup) AS loaded
FROM t GROUP BY 1
"""
