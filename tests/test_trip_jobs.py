"""The trip table over several loads, and the demand forecast against later pickups."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from strata.plans import demand, trip_table
from strata.sources.files import read_table


def test_later_loads_add_only_new_trips(spark, sf001, scratch):
    trips = read_table(spark, sf001, "trips")
    table, quarantine = f"{scratch}/trips", f"{scratch}/quarantine"
    first = trips.filter("trip_id % 3 > 0")
    counts = [trip_table.trip_load(part, table, quarantine).collect() for part in (first, trips, trips)]
    for rows in counts:
        assert all(r.rows_read == r.copies + r.rejected + r.loaded for r in rows)
    assert all(r.loaded == r.rejected == 0 for r in counts[2])
    given = {r.trip_id: r for r in trips.collect()}
    bad = {k for k, r in given.items() if r.tpep_dropoff_datetime < r.tpep_pickup_datetime}
    stored = trip_table.read_trips(spark, table).collect()
    assert len(stored) == len(given) - len(bad) and bad
    for r in stored:
        assert tuple(r)[:-1] == tuple(given[r.trip_id]) and r.month == r.tpep_pickup_datetime.date().replace(day=1)
    aside = trip_table.read_trips(spark, quarantine, trip_table.REASON).collect()
    assert sorted(r.trip_id for r in aside) == sorted(bad) and {r.reject_reason for r in aside} == {"dropoff before pickup"}
    months = Counter(r.tpep_pickup_datetime.date().replace(day=1) for r in trips.collect())
    assert {r.month: r.rows_read for r in counts[1]} == months


def test_forecast_follows_the_hours_of_each_borough(spark, data_root, scratch):
    root = f"{data_root}/sf0.1"
    trips, zones = read_table(spark, root, "trips"), read_table(spark, root, "zones")
    rows = demand.trip_demand_forecast(trips, zones, f"{scratch}/out").collect()
    place = {r.LocationID: r.Borough for r in zones.collect() if r.Borough is not None}
    known = {r.trip_id: (place[r.PULocationID], r.tpep_pickup_datetime) for r in trips.collect() if r.PULocationID in place}
    train = [(b, t) for b, t in known.values() if t.year == 2023 and t.month < 12]
    later = Counter((b, t.replace(minute=0, second=0, microsecond=0)) for b, t in known.values() if (t.year, t.month) == (2023, 12))
    boroughs = {b for b, _ in train}
    hours = [dt.datetime(2023, 12, 1) + dt.timedelta(hours=h) for h in range(744)]
    assert {(r.Borough, r.hour): r.pickups for r in rows} == {(b, h): later[b, h] for b in boroughs for h in hours} and len(rows) == 744 * len(boroughs)
    constant = len(train) / (len(boroughs) * 334 * 24)
    error = defaultdict(lambda: [0.0, 0.0])
    for r in rows:
        assert r.forecast >= 0
        error[r.Borough, r.hour.hour][0] += r.forecast - r.pickups
        error[r.Borough, r.hour.hour][1] += constant - r.pickups
    off, plain = (sum(abs(e[i]) for e in error.values()) for i in (0, 1))
    assert off <= plain / 2
    (report,) = spark.read.json(f"{scratch}/out/report").collect()
    assert abs(report.error - off) < 1e-6 * off and abs(report.error_of_constant - plain) < 1e-6 * plain
