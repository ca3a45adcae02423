"""Trip analytics: goldens, look-alike pairs that must differ, edge cases and plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.timeparts import time_parts
from strata.operators.guards import EmptyInputError, require_rows
from strata.plans import trips as T
from strata.sources.schemas import TRIPS, ZONES


def ts(text):
    return dt.datetime.fromisoformat(text)


def make_trips(spark, rows):
    """rows: (trip_id, pickup, dropoff, miles, PU, DO, fare)."""
    full = [(i, 1, ts(p), ts(d), 1, m, pu, do, 1, f, 0.0, f) for i, p, d, m, pu, do, f in rows]
    return spark.createDataFrame(full, TRIPS)


def make_zones(spark, rows):
    return spark.createDataFrame(rows, ZONES)


def test_monthly_distance_golden_and_prerounded(spark):
    trips = make_trips(spark, [
        (1, "2023-01-05 10:00:00", "2023-01-05 10:10:00", 1.0, 1, 2, 5.0),
        (2, "2023-02-05 10:00:00", "2023-02-05 10:10:00", 2.0, 1, 2, 5.0),
        (3, "2023-03-05 10:00:00", "2023-03-05 10:10:00", 3.0, 1, 2, 5.0),
        (4, "2023-04-05 10:00:00", "2023-04-05 10:10:00", 4.0, 1, 2, 5.0),
        (5, "2022-04-05 10:00:00", "2022-04-05 10:10:00", 100.0, 1, 2, 5.0),
    ])
    pre = {r[0]: r[1] for r in T.trip_monthly_distance_prerounded(trips).collect()}
    assert pre == {1: 1.61, 2: 3.22, 3: 4.83, 4: 6.44}
    once = {r[0]: r[1] for r in T.trip_monthly_distance(trips).collect()}
    assert once == pre


def test_rounding_once_differs_from_prerounding(spark):
    # 0.0032 mi = 0.00515 km rounds to 0.01 per trip, 0.0029 mi = 0.00467 km to 0.00:
    # the mean of rounded values is 0.005 -> 0.01, the rounded mean 0.0049 -> 0.00.
    trips = make_trips(spark, [
        (1, "2023-05-01 00:00:00", "2023-05-01 00:01:00", 0.0032, 1, 1, 1.0),
        (2, "2024-05-01 00:00:00", "2024-05-01 00:01:00", 0.0029, 1, 1, 1.0),
        (3, "2024-05-02 00:00:00", "2024-05-02 00:01:00", None, 1, 1, 1.0),
        (4, "2023-07-02 00:00:00", "2023-07-02 00:01:00", None, 1, 1, 1.0),
    ])
    assert sorted(T.trip_monthly_distance(trips).collect()) == [(5, 0.0), (7, None)]
    assert sorted(T.trip_monthly_distance_prerounded(trips).collect()) == [(5, 0.01), (7, None)]


def test_top_zones_ties_by_id_and_names_after_cut(spark):
    rows = []
    i = 0
    for zone, n in [(7, 3), (3, 3), (5, 2), (9, 2), (264, 2)]:
        for _ in range(n):
            i += 1
            rows.append((i, "2023-06-01 08:00:00", "2023-06-01 08:05:00", 1.0, zone, 1, 5.0))
    rows.append((99, "2022-06-01 08:00:00", "2022-06-01 08:05:00", 1.0, 9, 1, 5.0))
    trips = make_trips(spark, rows)
    zones = make_zones(spark, [(3, "Queens", "Same", None), (7, "Bronx", "Same", None), (5, "EWR", "NA", "x")])
    got = sorted(T.trip_top_zones(trips, zones, 2023, 3).collect(), key=lambda r: (r[0], -r[2], str(r[1])))
    assert got == [(6, "Same", 3), (6, "Same", 3), (6, "NA", 2)]


def test_top_boroughs_dense_rank_keeps_ties_and_null_group(spark):
    rows = []
    for i, (zone, n) in enumerate([(1, 4), (2, 2), (3, 2), (999, 3)]):
        for k in range(n):
            rows.append((i * 10 + k, "2023-01-10 01:00:00", "2023-01-10 01:05:00", 1.0, zone, 1, 1.0))
    trips = make_trips(spark, rows)
    zones = make_zones(spark, [(1, "Manhattan", "A", None), (2, "Brooklyn", "B", None), (3, "Queens", "C", None)])
    got = sorted(T.trip_top_boroughs(trips, zones, 2023, 2).collect(), key=lambda r: (r[3], str(r[1])))
    assert got == [(1, "Manhattan", 4, 1), (1, None, 3, 2)]
    got3 = T.trip_top_boroughs(trips, zones, 2023, 3).collect()
    assert len(got3) == 4


def test_half_hour_labels_and_inclusive_range(spark):
    rows = [
        (1, "2023-03-01 18:00:59", "2023-03-01 18:10:00", 1.0, 1, 1, 1.0),
        (2, "2023-03-01 18:01:00", "2023-03-01 18:10:00", 1.0, 1, 1, 1.0),
        (3, "2023-03-01 18:30:00", "2023-03-01 18:40:00", 1.0, 1, 1, 1.0),
        (4, "2023-03-01 18:31:00", "2023-03-01 18:40:00", 1.0, 1, 1, 1.0),
        (5, "2023-12-31 00:00:00", "2023-12-31 00:10:00", 1.0, 1, 1, 1.0),
        (6, "2023-12-31 10:00:00", "2023-12-31 10:10:00", 1.0, 1, 1, 1.0),
    ]
    got = {(r[0], r[1]) for r in T.trip_peak_half_hours(make_trips(spark, rows), n=10).collect()}
    assert got == {(3, "18:0"), (3, "18:30"), (3, "18:60"), (12, "0:0")}


def test_peak_hours_dense(spark):
    rows = [(i, f"2023-02-01 {h:02d}:10:00", "2023-02-01 23:00:00", 1.0, 1, 1, 1.0)
            for i, h in enumerate([1, 1, 2, 2, 3, 4])]
    got = sorted(tuple(r) for r in T.trip_peak_hours(make_trips(spark, rows), n=2).collect())
    assert got == [(2, 1, 2, 1), (2, 2, 2, 1), (2, 3, 1, 2), (2, 4, 1, 2)]


def test_metrics_guard_zero_division_and_keep_negatives(spark):
    rows = [
        (1, "2023-01-01 00:00:00", "2023-01-01 00:00:10", 1.0, 1, 1, 2.0),
        (2, "2023-01-01 00:00:10", "2023-01-01 00:00:10", 1.0, 1, 1, 0.0),
        (3, "2023-01-01 00:00:20", "2023-01-01 00:00:10", 1.0, 1, 1, -2.0),
    ]
    got = {r.trip_id: r for r in T.trip_metrics(make_trips(spark, rows)).collect()}
    assert got[1].travel_time == 10 and got[1].trip_distance == pytest.approx(1609.34)
    assert got[1].trip_speed == pytest.approx(160.934) and got[1].efficiency == pytest.approx(804.67)
    assert got[2].trip_speed is None and got[2].efficiency is None
    assert got[3].travel_time == -10 and got[3].efficiency == pytest.approx(-804.67)


def test_efficiency_range_positive_fares_only(spark):
    rows = [(1, "2023-01-01 00:00:00", "2023-01-01 00:01:00", 2.0, 1, 1, 1.0),
            (2, "2023-01-01 00:00:00", "2023-01-01 00:01:00", 1.0, 1, 1, 4.0),
            (3, "2023-01-01 00:00:00", "2023-01-01 00:01:00", 9.0, 1, 1, 0.0),
            (4, "2023-01-01 00:00:00", "2023-01-01 00:01:00", 9.0, 1, 1, -1.0)]
    r = T.trip_efficiency_range(make_trips(spark, rows)).collect()[0]
    assert r.max_efficiency == pytest.approx(3218.68) and r.min_efficiency == pytest.approx(402.335)


def test_empty_input_stops(spark):
    with pytest.raises(EmptyInputError):
        require_rows(make_trips(spark, []), "trips")


def test_time_parts_rejects_unknown_part(spark):
    trips = make_trips(spark, [(1, "2023-01-01 01:02:03.5", "2023-01-01 01:05:00", 1.0, 1, 1, 1.0)])
    r = T.trip_time_parts(trips).collect()[0]
    assert (r.year, r.month, r.day, r.hour, r.minute, r.second) == (2023, 1, 1, 1, 2, 3)
    with pytest.raises(ValueError):
        time_parts(trips, "tpep_pickup_datetime", ["week"])


def test_year_filter_reaches_the_scan(spark, sf001):
    df = T.trip_monthly_distance_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in plan


def test_zone_dimension_is_broadcast_after_aggregation(spark, sf001):
    plan = T.trip_top_boroughs_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_median_rank_within_tolerance_and_routes_estimate(spark, sf001):
    trips = T._trips(spark, sf001)
    kept = trips.filter(F.col("tpep_pickup_datetime") >= F.lit("2023-01-01").cast("timestamp_ntz"))
    rows = kept.select(F.month("tpep_pickup_datetime").alias("m"), "trip_distance").collect()
    by_month = {}
    for m, d in rows:
        by_month.setdefault(m, []).append(d)
    for r in T.trip_distance_median_approx(trips).collect():
        values = sorted(v for v in by_month[r.month] if v is not None)
        assert r.n_trips == len(values)
        below = sum(v < r.median_distance for v in values)
        at_most = sum(v <= r.median_distance for v in values)
        middle = len(values) / 2
        assert below - 0.01 * len(values) <= middle <= at_most + 0.01 * len(values)
    exact = {r.m: (r.n, r.routes) for r in
             trips.filter(F.year("tpep_pickup_datetime") == 2023)
             .groupBy(F.month("tpep_pickup_datetime").alias("m"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("PULocationID", "DOLocationID").alias("routes"))
             .collect()}
    for r in T.trip_distinct_routes_approx(trips).collect():
        n, routes = exact[r.month]
        assert r.trips == n and abs(r.routes - routes) <= 0.05 * routes


def test_payment_mix_shares(spark):
    rows = [(i, "2023-03-01 10:00:00", "2023-03-01 10:05:00", 1.0, 1, 1, 5.0) for i in range(4)]
    df = make_trips(spark, rows).withColumn(
        "payment_type", F.expr("CASE WHEN trip_id IN (0, 1) THEN 1 WHEN trip_id = 2 THEN 4 END"))
    got = {r.payment: (r.trips, r.share) for r in T.trip_payment_mix(df).collect()}
    assert got == {"card": (2, 0.5), "other": (1, 0.25), "unknown": (1, 0.25)}


def test_tip_rate_by_borough(spark):
    rows = [(1, "2023-03-01 10:00:00", "2023-03-01 10:05:00", 1.0, 1, 1, 10.0),
            (2, "2023-03-01 10:00:00", "2023-03-01 10:05:00", 1.0, 1, 1, 20.0),
            (3, "2023-03-01 10:00:00", "2023-03-01 10:05:00", 1.0, 999, 1, 5.0),
            (4, "2023-03-01 10:00:00", "2023-03-01 10:05:00", 1.0, 1, 1, 0.0)]
    df = (make_trips(spark, rows)
          .withColumn("tip_amount", F.expr("CASE trip_id WHEN 1 THEN 2.0 WHEN 2 THEN 2.0 WHEN 3 THEN 1.0 END"))
          .withColumn("payment_type", F.lit(1).cast("bigint")))
    zones = make_zones(spark, [(1, "Queens", "A", None)])
    got = {r.Borough: (r.trips, r.mean_tip_rate) for r in T.trip_tip_rate_by_borough(df, zones).collect()}
    assert got["Queens"][0] == 2 and got["Queens"][1] == pytest.approx(0.15)
    assert got[None] == (1, pytest.approx(0.2))
