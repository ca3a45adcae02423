"""Pickups expected in each borough and hour, learnt from earlier months."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timeparts import wall_clock
from strata.operators.joins import bounded_broadcast
from strata.plans.trips import PICKUP
from strata.session import checkpoint_root, work_dir
from strata.sources.files import read_table

log = logging.getLogger("strata")


def _hours(start: str, end: str) -> DataFrame:
    """Every full hour from ``start`` to before ``end``."""
    spark = SparkSession.active()
    hours = F.sequence(wall_clock(start), wall_clock(end), F.expr("interval 1 hour"))
    return (spark.range(1).select(F.explode(hours).alias("hour"))
            .filter(F.col("hour") < wall_clock(end)))


def fit_demand(pickups: DataFrame, start: str, end: str, folder: str) -> DataFrame:
    """Expected pickups per borough, weekday and hour of day, saved under ``folder`` and read back.

    ``pickups`` (``Borough, hour, pickups``) has no row for hours without any.  An hour's
    mean over all days is scaled by how busy the weekday is, which needs far fewer
    pickups than a mean for each hour of the week.
    """
    slot = [F.weekday("hour").alias("weekday"), F.hour("hour").alias("of_day")]
    by_day = _hours(start, end).groupBy(slot[0]).agg((F.count(F.lit(1)) / 24).alias("days"))
    total_days = by_day.agg(F.sum("days")).scalar()
    sums = pickups.groupBy("Borough", *slot).agg(F.sum("pickups").alias("n"))
    all_of = sums.groupBy("Borough").agg(F.sum("n").alias("all"))
    of_day = sums.groupBy("Borough", "of_day").agg((F.sum("n") / total_days).alias("hourly"))
    busy = (sums.groupBy("Borough", "weekday").agg(F.sum("n").alias("n"))
            .join(F.broadcast(by_day), "weekday").join(all_of, "Borough")
            .select("Borough", "weekday", (F.col("n") / F.col("days") / (F.col("all") / total_days)).alias("factor")))
    week = all_of.select("Borough", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    model = (week.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"))
             .join(of_day, ["Borough", "of_day"], "left").join(busy, ["Borough", "weekday"], "left")
             .select("Borough", "weekday", "of_day",
                     (F.coalesce("hourly", F.lit(0.0)) * F.coalesce("factor", F.lit(0.0))).alias("expected")))
    model.write.parquet(folder)
    return pickups.sparkSession.read.schema("Borough string, weekday int, of_day int, expected double").parquet(folder)


def forecast_report(forecast: DataFrame, constant: DataFrame) -> DataFrame:
    """One row: how far forecasts are off, summed by borough and hour of day, beside a ``constant`` for each hour."""
    summed = (forecast.withColumn("constant", constant.scalar()).groupBy("Borough", F.hour("hour").alias("of_day"))
              .agg(*[F.sum(c).alias(c) for c in ("pickups", "forecast", "constant")]))
    return summed.agg(F.sum("pickups").alias("pickups"), F.sum(F.abs(F.col("forecast") - F.col("pickups"))).alias("error"),
                      F.sum(F.abs(F.col("constant") - F.col("pickups"))).alias("error_of_constant"))


def trip_demand_forecast(trips: DataFrame, zones: DataFrame, folder: str, start: str = "2023-01-01", split: str = "2023-12-01",
                         end: str = "2024-01-01") -> DataFrame:
    """Expected and actual pickups per borough and hour from ``split`` to ``end``, learnt from those since ``start``.

    Resent trips count once, and trips from unknown places not at all.  The
    fitted model and a report of its error are saved under ``folder``.
    """
    checkpoint_root(trips.sparkSession)
    places = bounded_broadcast(zones.filter(F.col("Borough").isNotNull())
                               .select(F.col("LocationID").cast("bigint").alias("PULocationID"), "Borough"))
    pickup = F.col(PICKUP)
    hourly = (trips.filter((pickup >= wall_clock(start)) & (pickup < wall_clock(end)))
              .select("trip_id", "PULocationID", F.date_trunc("hour", pickup).cast("timestamp_ntz").alias("hour"))
              .dropDuplicates(["trip_id"])
              .groupBy("PULocationID", "hour").agg(F.count(F.lit(1)).alias("n")).join(places, "PULocationID")
              .groupBy("Borough", "hour").agg(F.sum("n").alias("pickups")).checkpoint(eager=True))
    train = hourly.filter(F.col("hour") < wall_clock(split))
    model = fit_demand(train, start, split, f"{folder}/model")
    ahead = _hours(split, end).select("hour", F.weekday("hour").alias("weekday"), F.hour("hour").alias("of_day"))
    forecast = (model.join(F.broadcast(ahead), ["weekday", "of_day"])
                .join(hourly.filter(F.col("hour") >= wall_clock(split)), ["Borough", "hour"], "left")
                .select("Borough", "hour", F.coalesce("pickups", F.lit(0)).alias("pickups"), F.col("expected").alias("forecast")))
    slots = F.lit(_hours(start, split).count())
    constant = train.agg((F.sum("pickups") / (slots * F.count_distinct("Borough"))).alias("mean"))
    forecast_report(forecast, constant).write.json(f"{folder}/report")
    log.info("saved the demand model and its report under %s", folder)
    return forecast


def trip_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    trips, zones = read_table(spark, root, "trips"), read_table(spark, root, "zones")
    return trip_demand_forecast(trips, zones, work_dir(spark, "trip_demand_forecast"))
