"""Taxi trip analytics: monthly distance, busiest zones and times, trip efficiency.

All jobs take the trip fact table and, where they name places, the zone
dimension.  Facts are aggregated before they meet the dimension wherever the
answer allows, so the join works on a few thousand aggregate rows instead of
every trip, and the dimension is broadcast only after its size is checked.
Year filters are timestamp bounds, so they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timeparts import time_parts, wall_clock, year_start
from strata.operators.guards import require_rows
from strata.operators.joins import bounded_broadcast
from strata.operators.topn import top_n_per_group
from strata.sources.files import read_table

# Kilometres per mile, for distances reported in kilometres.
KM_PER_MILE = 1.609344
# Metres per mile as the efficiency report has always used it (not 1609.344).
METRES_PER_MILE = 1609.34

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _from_year(trips: DataFrame, min_year: int) -> DataFrame:
    return trips.filter(F.col(PICKUP) >= year_start(min_year))


def _in_year(trips: DataFrame, year: int) -> DataFrame:
    return trips.filter((F.col(PICKUP) >= year_start(year)) & (F.col(PICKUP) < year_start(year + 1)))


def _pickup_month():
    return F.month(PICKUP).cast("int")


def _boroughs(zones: DataFrame, alias: str, key: str = "LocationID") -> DataFrame:
    """Zone id to borough, id widened to the fact key type, checked for broadcast."""
    return bounded_broadcast(zones.select(F.col("LocationID").cast("bigint").alias(key),
                                          F.col("Borough").alias(alias)))


def trip_monthly_distance(trips: DataFrame, min_year: int = 2023) -> DataFrame:
    """Mean distance in km per pickup month number (years merged), rounded once."""
    return (_from_year(trips, min_year)
            .groupBy(_pickup_month().alias("month"))
            .agg(F.round(F.avg(F.col("trip_distance") * KM_PER_MILE), 2).alias("average_distance_km")))


def trip_monthly_distance_prerounded(trips: DataFrame, min_year: int = 2023) -> DataFrame:
    """Mean of per-trip km rounded to hundredths, per pickup month, rounded again."""
    per_trip = F.round(F.col("trip_distance") * KM_PER_MILE, 2)
    return (_from_year(trips, min_year)
            .groupBy(_pickup_month().alias("tpep_pickup_month"))
            .agg(F.round(F.avg(per_trip), 2).alias("avg_trip_distance_km")))


def trip_top_zones(trips: DataFrame, zones: DataFrame, year: int = 2023, n: int = 5) -> DataFrame:
    """The n busiest pickup zone ids per month of ``year``, then named.

    Ties are broken by ascending id.  The name is attached after the top-n
    cut, so two ids sharing a name stay two rows.
    """
    counts = (_in_year(trips, year)
              .groupBy(_pickup_month().alias("month"), "PULocationID")
              .agg(F.count(F.lit(1)).alias("PickupLocationCount")))
    top = top_n_per_group(counts, ["month"], "PickupLocationCount", n, "row_number",
                          tie_break=["PULocationID"])
    names = bounded_broadcast(zones.select(F.col("LocationID").cast("bigint").alias("PULocationID"), "Zone"))
    return (top.join(names, "PULocationID", "left")
            .select("month", "Zone", "PickupLocationCount"))


def trip_top_boroughs(trips: DataFrame, zones: DataFrame, min_year: int = 2023, n: int = 5) -> DataFrame:
    """Pickup boroughs per month by dense rank of trip counts, ranks 1..n with ties.

    Trips are counted per (month, zone id) first; the borough join and the
    borough totals then run on those counts.
    """
    by_zone = (_from_year(trips, min_year)
               .groupBy(_pickup_month().alias("tpep_pickup_month"), "PULocationID")
               .agg(F.count(F.lit(1)).alias("n")))
    counts = (by_zone.join(_boroughs(zones, "Borough", "PULocationID"), "PULocationID", "left")
              .groupBy("tpep_pickup_month", "Borough")
              .agg(F.sum("n").alias("count")))
    return top_n_per_group(counts, ["tpep_pickup_month"], "count", n, "dense")


def half_hour_label(ts: str = PICKUP):
    """``H:0`` at minute 0, ``H:30`` for minutes 1-30, ``H:60`` for 31-59 (unpadded)."""
    slot = (F.ceil(F.minute(ts) / F.lit(30)) * 30).cast("int")
    return F.concat_ws(":", F.hour(ts).cast("string"), slot.cast("string"))


def trip_peak_half_hours(trips: DataFrame, start: str = "2023-01-01 00:00:00",
                         end: str = "2023-12-31 00:00:00", n: int = 5) -> DataFrame:
    """Per month, the n busiest half-hour labels over pickups in [start, end]."""
    counts = (trips.filter(F.col(PICKUP).between(wall_clock(start), wall_clock(end)))
              .groupBy(_pickup_month().alias("month"), half_hour_label().alias("hour_minute"))
              .agg(F.count(F.lit(1)).alias("count")))
    return top_n_per_group(counts, ["month"], "count", n, "row_number", tie_break=["hour_minute"])


def trip_peak_hours(trips: DataFrame, min_year: int = 2023, n: int = 5) -> DataFrame:
    """Per pickup month, whole hours by dense rank of pickups, ranks 1..n with ties."""
    counts = (_from_year(trips, min_year)
              .groupBy(_pickup_month().alias("month"), F.hour(PICKUP).cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("count")))
    return top_n_per_group(counts, ["month"], "count", n, "dense")


def trip_time_parts(trips: DataFrame, parts: Sequence[str] = ("year", "month", "day", "hour", "minute", "second")
                    ) -> DataFrame:
    """Each trip with the requested calendar parts of its pickup time."""
    return time_parts(trips.select("trip_id", PICKUP), PICKUP, list(parts))


def trip_dropoff_top_n(trips: DataFrame, n: int = 3, method: str = "dense") -> DataFrame:
    """The n most frequent dropoff zones of each pickup zone."""
    counts = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    return top_n_per_group(counts, ["PULocationID"], "trips", n, method, tie_break=["DOLocationID"])


def trip_metrics(trips: DataFrame) -> DataFrame:
    """Travel time (whole seconds), distance (m), speed (m/s) and metres per fare unit.

    Division by a zero duration or fare gives null rather than failing.
    """
    travel = F.timestamp_diff("SECOND", F.col(PICKUP), F.col(DROPOFF)).cast("bigint")
    metres = F.col("trip_distance") * METRES_PER_MILE
    return trips.select(
        "trip_id",
        travel.alias("travel_time"),
        metres.alias("trip_distance"),
        F.try_divide(metres, travel.cast("double")).alias("trip_speed"),
        F.try_divide(metres, F.col("fare_amount")).alias("efficiency"),
    )


def _efficiency():
    return F.col("trip_distance") * METRES_PER_MILE / F.col("fare_amount")


def trip_efficiency_range(trips: DataFrame) -> DataFrame:
    """One row: largest and smallest metres per fare unit over positive fares."""
    return (trips.filter(F.col("fare_amount") > 0)
            .agg(F.max(_efficiency()).alias("max_efficiency"), F.min(_efficiency()).alias("min_efficiency")))


def trip_endpoint_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each trip with the boroughs of its pickup and dropoff zones."""
    return (trips.select("trip_id", "PULocationID", "DOLocationID")
            .join(_boroughs(zones, "PickupLocation", "PULocationID"), "PULocationID", "left")
            .join(_boroughs(zones, "DropoffLocation", "DOLocationID"), "DOLocationID", "left")
            .select("trip_id", "PULocationID", "DOLocationID", "PickupLocation", "DropoffLocation"))


def trip_efficiency_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count, mean, max and min metres per fare unit per pickup borough (fare > 0).

    Partial sums per zone id are taken before the borough join, so only one
    row per zone meets the dimension.
    """
    eff = _efficiency()
    per_zone = (trips.filter(F.col("fare_amount") > 0)
                .groupBy("PULocationID")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(eff).alias("s"), F.count(eff).alias("c"),
                     F.max(eff).alias("hi"), F.min(eff).alias("lo")))
    return (per_zone.join(_boroughs(zones, "Borough", "PULocationID"), "PULocationID", "left")
            .groupBy("Borough")
            .agg(F.sum("n").alias("trips"),
                 F.try_divide(F.sum("s"), F.sum("c").cast("double")).alias("mean_efficiency"),
                 F.max("hi").alias("max_efficiency"), F.min("lo").alias("min_efficiency")))


def trip_borough_flows(trips: DataFrame, zones: DataFrame, year: int = 2023) -> DataFrame:
    """Trips per (pickup month, pickup borough, dropoff borough) in ``year``."""
    routes = (_in_year(trips, year)
              .groupBy(_pickup_month().alias("month"), "PULocationID", "DOLocationID")
              .agg(F.count(F.lit(1)).alias("n")))
    return (routes.join(_boroughs(zones, "PickupLocation", "PULocationID"), "PULocationID", "left")
            .join(_boroughs(zones, "DropoffLocation", "DOLocationID"), "DOLocationID", "left")
            .groupBy("month", "PickupLocation", "DropoffLocation")
            .agg(F.sum("n").alias("trips")))


def trip_resent_records(trips: DataFrame) -> DataFrame:
    """Trip ids that arrived on more than one row, with their number of copies."""
    return (trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def trip_distance_median_approx(trips: DataFrame, min_year: int = 2023, accuracy: int = 10000) -> DataFrame:
    """Approximate median distance (rank error at most n / accuracy) and exact count per month."""
    return (_from_year(trips, min_year)
            .groupBy(_pickup_month().alias("month"))
            .agg(F.count("trip_distance").alias("n_trips"),
                 F.percentile_approx("trip_distance", 0.5, accuracy).alias("median_distance")))


def trip_distinct_routes_approx(trips: DataFrame, year: int = 2023, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct (pickup, dropoff) zone pairs per month of ``year``."""
    return (_in_year(trips, year)
            .groupBy(_pickup_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).alias("routes")))


# Payment types as the trip records code them; any other code is "other".
PAYMENT_LABELS = {1: "card", 2: "cash"}


def trip_payment_mix(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Trips per pickup month of ``year`` and payment kind, with the kind's share of the month.

    Kinds: card (1), cash (2), other (any other code), unknown (no code).
    The month totals are a second aggregate over the per-kind counts, joined
    back on the month, so no window spans the fact rows.
    """
    code = F.col("payment_type")
    kind = F.when(code.isNull(), "unknown")
    for value, label in PAYMENT_LABELS.items():
        kind = kind.when(code == value, label)
    kind = kind.otherwise("other")
    counts = (_in_year(trips, year)
              .groupBy(_pickup_month().alias("month"), kind.alias("payment"))
              .agg(F.count(F.lit(1)).alias("trips")))
    totals = counts.groupBy("month").agg(F.sum("trips").alias("_total"))
    return (counts.join(totals, "month")
            .select("month", "payment", "trips", (F.col("trips") / F.col("_total")).alias("share")))


def trip_tip_rate_by_borough(trips: DataFrame, zones: DataFrame, card: int = 1) -> DataFrame:
    """Card trips with a positive fare per pickup borough, and their mean tip per fare unit.

    Unmatched zone ids and null boroughs form one null group; trips without a
    tip amount count as trips but not in the mean.  Sums are taken per zone id
    before the borough join.
    """
    rate = F.col("tip_amount") / F.col("fare_amount")
    per_zone = (trips.filter((F.col("payment_type") == card) & (F.col("fare_amount") > 0))
                .groupBy("PULocationID")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(rate).alias("s"), F.count(rate).alias("c")))
    return (per_zone.join(_boroughs(zones, "Borough", "PULocationID"), "PULocationID", "left")
            .groupBy("Borough")
            .agg(F.sum("n").alias("trips"),
                 F.try_divide(F.sum("s"), F.sum("c").cast("double")).alias("mean_tip_rate")))


# Jobs over a folder of tables --------------------------------------------------

def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zones")


def trip_monthly_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_monthly_distance(require_rows(_trips(spark, root), "trips"))


def trip_monthly_distance_prerounded_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_monthly_distance_prerounded(_trips(spark, root))


def trip_top_zones_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_top_zones(require_rows(_trips(spark, root), "trips"), _zones(spark, root))


def trip_top_boroughs_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_top_boroughs(_trips(spark, root), _zones(spark, root))


def trip_peak_half_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_peak_half_hours(_trips(spark, root))


def trip_peak_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_peak_hours(_trips(spark, root))


def trip_time_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_time_parts(_trips(spark, root))


def top_n_per_group_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_dropoff_top_n(_trips(spark, root), 3, "dense")


def trip_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_metrics(_trips(spark, root))


def trip_efficiency_range_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_efficiency_range(require_rows(_trips(spark, root), "trips"))


def trip_endpoint_boroughs_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_endpoint_boroughs(_trips(spark, root), _zones(spark, root))


def trip_efficiency_by_borough_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_efficiency_by_borough(_trips(spark, root), _zones(spark, root))


def trip_borough_flows_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_borough_flows(_trips(spark, root), _zones(spark, root))


def trip_resent_records_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_resent_records(_trips(spark, root))


def trip_tip_rate_by_borough_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_tip_rate_by_borough(_trips(spark, root), _zones(spark, root))


def trip_payment_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_payment_mix(_trips(spark, root))


def trip_distance_median_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_distance_median_approx(_trips(spark, root))


def trip_distinct_routes_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_distinct_routes_approx(_trips(spark, root))


# Reference SQL (DuckDB, tables as views) for the jobs with exact answers --------

TRIP_MONTHLY_DISTANCE_SQL = """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       round(avg(trip_distance * 1.609344), 2) AS average_distance_km
FROM trips WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01'
GROUP BY 1
"""

TRIP_MONTHLY_DISTANCE_PREROUNDED_SQL = """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS tpep_pickup_month,
       round(avg(round(trip_distance * 1.609344, 2)), 2) AS avg_trip_distance_km
FROM trips WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01'
GROUP BY 1
"""

TRIP_TOP_ZONES_SQL = """
WITH c AS (
  SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, PULocationID, count(*) AS n
  FROM trips WHERE year(tpep_pickup_datetime) = 2023 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, PULocationID) AS rn FROM c)
SELECT r.month, z.Zone, r.n AS PickupLocationCount
FROM r LEFT JOIN zones z ON z.LocationID = r.PULocationID WHERE rn <= 5
"""

TRIP_TOP_BOROUGHS_SQL = """
WITH c AS (
  SELECT CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS tpep_pickup_month, z.Borough, count(*) AS count
  FROM trips t LEFT JOIN zones z ON z.LocationID = t.PULocationID
  WHERE year(t.tpep_pickup_datetime) >= 2023 GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY tpep_pickup_month ORDER BY count DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""

TRIP_PEAK_HALF_HOURS_SQL = """
WITH c AS (
  SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         CAST(hour(tpep_pickup_datetime) AS VARCHAR) || ':' ||
         CAST(CAST(ceil(minute(tpep_pickup_datetime) / 30) * 30 AS INTEGER) AS VARCHAR) AS hour_minute,
         count(*) AS count
  FROM trips
  WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, hour_minute) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""

TRIP_PEAK_HOURS_SQL = """
WITH c AS (
  SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         count(*) AS count
  FROM trips WHERE year(tpep_pickup_datetime) >= 2023 GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY count DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""

TRIP_TIME_PARTS_SQL = """
SELECT trip_id, tpep_pickup_datetime,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS day, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(minute(tpep_pickup_datetime) AS INTEGER) AS minute, CAST(second(tpep_pickup_datetime) AS INTEGER) AS second
FROM trips
"""

TRIP_DROPOFF_TOP_N_SQL = """
WITH c AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM trips GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY PULocationID ORDER BY trips DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

TRIP_METRICS_SQL = """
SELECT trip_id,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS travel_time,
       trip_distance * 1609.34 AS trip_distance,
       trip_distance * 1609.34 / nullif(CAST((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS DOUBLE), 0) AS trip_speed,
       trip_distance * 1609.34 / nullif(fare_amount, 0) AS efficiency
FROM trips
"""

TRIP_EFFICIENCY_RANGE_SQL = """
SELECT max(trip_distance * 1609.34 / fare_amount) AS max_efficiency,
       min(trip_distance * 1609.34 / fare_amount) AS min_efficiency
FROM trips WHERE fare_amount > 0
"""

TRIP_ENDPOINT_BOROUGHS_SQL = """
SELECT t.trip_id, t.PULocationID, t.DOLocationID, p.Borough AS PickupLocation, d.Borough AS DropoffLocation
FROM trips t LEFT JOIN zones p ON p.LocationID = t.PULocationID LEFT JOIN zones d ON d.LocationID = t.DOLocationID
"""

TRIP_EFFICIENCY_BY_BOROUGH_SQL = """
SELECT z.Borough, count(*) AS trips,
       avg(t.trip_distance * 1609.34 / t.fare_amount) AS mean_efficiency,
       max(t.trip_distance * 1609.34 / t.fare_amount) AS max_efficiency,
       min(t.trip_distance * 1609.34 / t.fare_amount) AS min_efficiency
FROM trips t LEFT JOIN zones z ON z.LocationID = t.PULocationID
WHERE t.fare_amount > 0 GROUP BY 1
"""

TRIP_BOROUGH_FLOWS_SQL = """
SELECT CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month, p.Borough AS PickupLocation,
       d.Borough AS DropoffLocation, count(*) AS trips
FROM trips t LEFT JOIN zones p ON p.LocationID = t.PULocationID LEFT JOIN zones d ON d.LocationID = t.DOLocationID
WHERE year(t.tpep_pickup_datetime) = 2023 GROUP BY 1, 2, 3
"""

TRIP_PAYMENT_MIX_SQL = """
WITH c AS (
  SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         CASE WHEN payment_type IS NULL THEN 'unknown' WHEN payment_type = 1 THEN 'card'
              WHEN payment_type = 2 THEN 'cash' ELSE 'other' END AS payment,
         count(*) AS trips
  FROM trips WHERE year(tpep_pickup_datetime) = 2023 GROUP BY 1, 2)
SELECT month, payment, trips, trips / sum(trips) OVER (PARTITION BY month) AS share FROM c
"""

TRIP_TIP_RATE_BY_BOROUGH_SQL = """
SELECT z.Borough, count(*) AS trips, avg(t.tip_amount / t.fare_amount) AS mean_tip_rate
FROM trips t LEFT JOIN zones z ON z.LocationID = t.PULocationID
WHERE t.payment_type = 1 AND t.fare_amount > 0 GROUP BY 1
"""

TRIP_RESENT_RECORDS_SQL = """
SELECT trip_id, count(*) AS copies FROM trips GROUP BY 1 HAVING count(*) > 1
"""
