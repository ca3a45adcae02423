"""Per-station statistics over daily weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import truncating_mean
from strata.sources.files import read_table

MATCHES = ("equals", "contains")


def _matching(readings: DataFrame, measure: str, match: str) -> DataFrame:
    if match not in MATCHES:
        raise ValueError(f"match must be one of {MATCHES}, got {match!r}")
    mt = F.col("measure_type")
    return readings.filter(mt == measure if match == "equals" else mt.contains(measure))


def station_minimum(readings: DataFrame, measure: str = "TMIN", match: str = "equals") -> DataFrame:
    """Lowest reading per station over the matching measure type (exact or substring)."""
    return (_matching(readings, measure, match).groupBy("station_id")
            .agg(F.min("temperature").cast("double").alias("min_temperature")))


def station_minimum_fahrenheit(readings: DataFrame, measure: str = "TMIN") -> DataFrame:
    """Lowest reading per station, tenths of a degree Celsius to Fahrenheit, 2 places."""
    lowest = F.min("temperature").cast("double")
    return (_matching(readings, measure, "equals").groupBy("station_id")
            .agg(F.round(lowest * 0.1 * 1.8 + 32.0, 2).alias("min_temperature")))


def station_mean_truncated(readings: DataFrame) -> DataFrame:
    """Mean reading per station over every measure type, truncated toward zero."""
    return (readings.groupBy("station_id")
            .agg(truncating_mean(F.sum(F.col("temperature").cast("double")), F.count("temperature"))
                 .alias("mean_value")))


def station_daily_range(readings: DataFrame, high: str = "TMAX", low: str = "TMIN") -> DataFrame:
    """Per station and day with both a high and a low reading: the highest high,
    the lowest low and their difference, in the readings' units (measure codes
    matched exactly; null values skipped)."""
    kinds = readings.filter(F.col("measure_type").isin(high, low) & F.col("temperature").isNotNull())
    t = F.col("temperature").cast("double")
    daily = (kinds.groupBy("station_id", "date")
             .agg(F.max(F.when(F.col("measure_type") == high, t)).alias("high"),
                  F.min(F.when(F.col("measure_type") == low, t)).alias("low")))
    return (daily.filter(F.col("high").isNotNull() & F.col("low").isNotNull())
            .withColumn("range", F.col("high") - F.col("low")))


def station_daily_series(readings: DataFrame, measure: str = "TMIN", missing: float = -9999.0) -> DataFrame:
    """One value a day for each station from its first to its last, with gaps filled on a straight line between their ends.

    The lowest reading of a day counts.  Readings that are missing, not a number
    or dated on no real day are left out.  Stations are ordered by day, so a task
    holds one row for each of a station's days, however many readings there are.
    """
    day = F.try_to_timestamp(F.col("date").cast("string"), F.lit("yyyyMMdd")).cast("date")
    number = F.col("temperature").cast("double")
    daily = (readings.filter((F.col("measure_type") == measure) & number.isNotNull() & ~F.isnan(number) & (number != missing))
             .select("station_id", F.when(F.length(F.col("date").cast("string")) == 8, day).alias("day"), number.alias("a"))
             .filter(F.col("day").isNotNull()).groupBy("station_id", "day").agg(F.min("a").alias("a")))
    following = Window.partitionBy("station_id").orderBy("day")
    ends = daily.select("*", F.lead("a").over(following).alias("b"), F.lead("day").over(following).alias("next"))
    n = F.coalesce(F.datediff("next", "day"), F.lit(1))
    days = ends.select("*", n.alias("n"), F.explode(F.sequence(F.lit(0), n - 1)).alias("i"))
    between = F.col("a") + (F.col("b") - F.col("a")) * F.col("i") / F.col("n")
    return days.select("station_id", F.date_add("day", F.col("i")).alias("day"),
                       F.when(F.col("i") == 0, F.col("a")).otherwise(between).alias("temperature"), (F.col("i") == 0).alias("is_measured"))


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def station_daily_series_job(spark: SparkSession, root: str) -> DataFrame:
    return station_daily_series(read_table(spark, root, "readings"))


def station_minimum_job(spark: SparkSession, root: str) -> DataFrame:
    return station_minimum(_readings(spark, root))


def station_minimum_contains_job(spark: SparkSession, root: str) -> DataFrame:
    return station_minimum(_readings(spark, root), match="contains")


def station_minimum_fahrenheit_job(spark: SparkSession, root: str) -> DataFrame:
    return station_minimum_fahrenheit(_readings(spark, root))


def station_daily_range_job(spark: SparkSession, root: str) -> DataFrame:
    return station_daily_range(_readings(spark, root))


def station_mean_truncated_job(spark: SparkSession, root: str) -> DataFrame:
    return station_mean_truncated(_readings(spark, root))


STATION_MINIMUM_SQL = """
SELECT station_id, CAST(min(temperature) AS DOUBLE) AS min_temperature
FROM readings WHERE measure_type = 'TMIN' GROUP BY 1
"""

STATION_MINIMUM_CONTAINS_SQL = """
SELECT station_id, CAST(min(temperature) AS DOUBLE) AS min_temperature
FROM readings WHERE contains(measure_type, 'TMIN') GROUP BY 1
"""

STATION_MINIMUM_FAHRENHEIT_SQL = """
SELECT station_id, round(CAST(min(temperature) AS DOUBLE) * 0.1 * 1.8 + 32, 2) AS min_temperature
FROM readings WHERE measure_type = 'TMIN' GROUP BY 1
"""

STATION_MEAN_TRUNCATED_SQL = """
SELECT station_id,
       CAST(trunc(sum(CAST(temperature AS DOUBLE)) / nullif(count(temperature), 0)) AS BIGINT) AS mean_value
FROM readings GROUP BY 1
"""

STATION_DAILY_RANGE_SQL = """
WITH d AS (
  SELECT station_id, date,
         max(CASE WHEN measure_type = 'TMAX' THEN CAST(temperature AS DOUBLE) END) AS high,
         min(CASE WHEN measure_type = 'TMIN' THEN CAST(temperature AS DOUBLE) END) AS low
  FROM readings WHERE measure_type IN ('TMAX', 'TMIN') AND temperature IS NOT NULL GROUP BY 1, 2)
SELECT station_id, date, high, low, high - low AS range FROM d WHERE high IS NOT NULL AND low IS NOT NULL
"""

STATION_DAILY_SERIES_SQL = """
WITH d AS (
  SELECT station_id, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS day, min(CAST(temperature AS DOUBLE)) AS a
  FROM readings WHERE measure_type = 'TMIN' AND temperature IS NOT NULL AND NOT isnan(temperature) AND temperature <> -9999
    AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, lead(a) OVER w AS b, lead(day) OVER w AS next FROM d WINDOW w AS (PARTITION BY station_id ORDER BY day)),
x AS (SELECT *, coalesce(next - day, 1) AS n, unnest(range(coalesce(next - day, 1))) AS i FROM n)
SELECT station_id, CAST(day + CAST(i AS INTEGER) AS DATE) AS day, CASE WHEN i = 0 THEN a ELSE a + (b - a) * i / n END AS temperature,
       i = 0 AS is_measured
FROM x
"""
