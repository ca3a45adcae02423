"""A fare estimator: trained on earlier trips, saved, and judged on later ones."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timeparts import wall_clock
from strata.plans.trips import DROPOFF, PICKUP
from strata.session import checkpoint_root, work_dir
from strata.sources.files import read_table

log = logging.getLogger("strata")

# What a trip may cost depends on how far it went, how long it took and when it started.
# A distance or time that no trip can have counts as missing; the other one then carries the estimate.
FEATURES = f"""
SELECT *, if(no_miles, 0, miles) AS given_miles, if(no_minutes, 0, minutes) AS given_minutes,
       if(no_miles AND NOT no_minutes, minutes, 0) AS only_minutes, if(no_minutes AND NOT no_miles, miles, 0) AS only_miles,
       CAST(no_miles AS double) AS lacks_miles, CAST(no_minutes AS double) AS lacks_minutes,
       CAST(no_miles AND no_minutes AS double) AS lacks_both
FROM (SELECT *, NOT coalesce(miles > 0 AND miles <= 100, false) AS no_miles,
             NOT coalesce(minutes > 0 AND minutes <= 300, false) AS no_minutes
      FROM (SELECT *, CAST(trip_distance AS double) AS miles,
                   timestampdiff(SECOND, {PICKUP}, {DROPOFF}) / 60.0D AS minutes,
                   coalesce(hour({PICKUP}), 24) AS start_hour,
                   CAST(coalesce(if(payment_type BETWEEN 1 AND 6, payment_type, 0), 0) AS int) AS payment
            FROM __THIS__))
"""
NUMBERS = ["given_miles", "given_minutes", "only_minutes", "only_miles", "lacks_miles", "lacks_minutes", "lacks_both"]


def fare_estimator() -> Pipeline:
    """Steps from raw trips to ``predicted_fare``; the loss keeps a few absurd fares from bending the fit."""
    return Pipeline(stages=[
        SQLTransformer(statement=FEATURES),
        OneHotEncoder(inputCols=["start_hour", "payment"], outputCols=["at_hour", "paid_by"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, "at_hour", "paid_by"], outputCol="features"),
        LinearRegression(labelCol="fare_amount", predictionCol="predicted_fare", loss="huber", maxIter=60, regParam=1e-4),
    ])


def fare_report(train: DataFrame, estimated: DataFrame) -> DataFrame:
    """One row: the median error of the estimates, and that of the median train fare given for every trip."""
    typical = train.agg(F.percentile_approx("fare_amount", 0.5, 10000)).first()[0]
    error = F.abs(F.col("predicted_fare") - F.col("fare_amount"))
    plain = F.abs(F.lit(typical).cast("double") - F.col("fare_amount"))
    return estimated.agg(F.count(F.lit(1)).alias("trips"), F.percentile_approx(error, 0.5, 10000).alias("median_error"),
                         F.percentile_approx(plain, 0.5, 10000).alias("median_error_of_typical_fare"))


def trip_fare_model(trips: DataFrame, folder: str, start: str = "2023-01-01", split: str = "2023-12-01", end: str = "2024-01-01"
                    ) -> DataFrame:
    """Estimated fares of the trips from ``split`` to ``end``, by a model of those from ``start`` to ``split``.

    Resent records count once, and trips without a positive fare not at all.
    Fares, tips and totals are never inputs.  The fitted pipeline is saved under
    ``folder`` and read back for the estimates, which any trip gets, whatever it
    lacks; a report of their error is saved beside it.  Without earlier trips to learn
    from there are no estimates.
    """
    checkpoint_root(trips.sparkSession)
    pickup = F.col(PICKUP)
    used = ["trip_id", PICKUP, DROPOFF, "trip_distance", "payment_type", "fare_amount"]
    known = (trips.filter((F.col("fare_amount") > 0) & (pickup >= wall_clock(start)) & (pickup < wall_clock(end)))
             .select(*used).dropDuplicates(["trip_id"]).checkpoint(eager=True))
    train, later = known.filter(pickup < wall_clock(split)), known.filter(pickup >= wall_clock(split))
    if train.isEmpty():
        return later.limit(0).select("trip_id", "fare_amount", F.lit(0.0).alias("predicted_fare"))
    fare_estimator().fit(train).save(f"{folder}/model")
    estimated = PipelineModel.load(f"{folder}/model").transform(later).select("trip_id", "fare_amount", "predicted_fare")
    fare_report(train, estimated).write.json(f"{folder}/report")
    log.info("saved the fare model and its report under %s", folder)
    return estimated


def trip_fare_model_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_fare_model(read_table(spark, root, "trips"), work_dir(spark, "trip_fare_model"))
