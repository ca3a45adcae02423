"""Fleet routing, rejects, constraints and the incremental load on made-up lines."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from strata.plans import fleet as FL
from strata.sources.files import read_table

Z = "2023-06-01T08:00:00.000Z"


def env(event, on, data, at=Z, org="org-1", **extra):
    d = {"event": event, "on": on, "at": at, "data": data}
    if org is not None:
        d["organization_id"] = org
    d.update(extra)
    return json.dumps(d)


# Made-up fleet lines covering the routes and the ways a line can be unusable.
LINES = [
    ("data/a.jsonl", 1, env("create", "operating_period",
                            {"id": "p1", "start": "2023-06-01T08:15:00.000Z", "finish": "2023-06-01T08:30:00.000Z"})),
    ("data/a.jsonl", 2, env("register", "vehicle", {"id": "v1"}, at="2023-06-01T08:10:00.000Z")),
    ("data/a.jsonl", 3, env("update", "vehicle", {"id": "v2", "location": {"lat": 52, "lng": 13,
                                                                             "at": "2023-06-01T08:20:00.000Z"}},
                            at="2023-06-01T08:20:00+00:00")),
    ("data/a.jsonl", 4, env("create", "operating_period",
                            {"id": "p2", "start": "2023-06-01T08:15:00.5Z", "finish": "2023-06-01T08:30:00.123456Z"})),
    ("data/a.jsonl", 5, ""),
    ("data/a.jsonl", 6, '{"event": "create", "on": "veh'),
    ("data/b.jsonl", 1, env("delete", "operating_period", {"id": "p3"})),
    ("data/b.jsonl", 2, env("create", "vehicle", {"id": "v3", "location": None})),
    ("data/b.jsonl", 3, env("deregister", "vehicle", {"id": "v" * 101})),
    ("data/b.jsonl", 4, env("deregister", "vehicle", {"id": "v4"}, org="o" * 51)),
    ("data/b.jsonl", 5, env("deregister", "vehicle", {"id": "v4"}, org=None)),
    ("data/b.jsonl", 6, env("create", "vehicle", {"id": "v5", "location": {"lat": 1.5, "lng": 2.5,
                                                                             "at": "2023-06-01T09:00:00.100Z"}},
                            extra_key=1)),
    ("data/b.jsonl", 7, env("park", "vehicle", {"id": "v6"})),
    ("data/c.jsonl", 1, env("update", "vehicle", {"id": "v5", "location": {"lat": 9.0, "lng": 9.0,
                                                                             "at": "2023-06-01T09:00:00.100Z"}})),
    ("data/c.jsonl", 2, env("register", "vehicle", {"id": "v7"}, at="2023-06-01T08:10:00")),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_key string, line_no int, value string")


def test_routes(lines):
    pos = sorted((r.id, r.lat, r.lng, r.at.isoformat()) for r in FL.fleet_positions(lines).collect())
    assert pos == [("v2", 52.0, 13.0, "2023-06-01T08:20:00"), ("v5", 1.5, 2.5, "2023-06-01T09:00:00.100000"),
                   ("v5", 9.0, 9.0, "2023-06-01T09:00:00.100000")]
    periods = sorted(r.id for r in FL.fleet_periods(lines).collect())
    assert periods == ["p1", "p2"]
    life = sorted(((r.event_type, r.vehicle_id, r.operating_period_id) for r in FL.fleet_lifecycle(lines).collect()),
                  key=str)
    assert life == sorted([("create", None, "p1"), ("create", None, "p2"), ("create", "v5", None),
                           ("register", "v1", None)], key=str)


def test_rejects_have_reasons_and_feed_no_route(lines):
    rejects = {(r.file_key, r.line_no): r.reject_reason for r in FL.fleet_rejects(lines).collect()}
    assert set(rejects) == {("data/a.jsonl", 5), ("data/a.jsonl", 6), ("data/b.jsonl", 1), ("data/b.jsonl", 2),
                            ("data/b.jsonl", 3), ("data/b.jsonl", 4), ("data/b.jsonl", 5), ("data/b.jsonl", 7),
                            ("data/c.jsonl", 2)}
    assert all(reason for reason in rejects.values())


def test_times_are_utc_whatever_the_session_zone(spark, lines):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = (FL.fleet_parse_times(lines).filter((F.col("file_key") == "data/a.jsonl") & (F.col("line_no") == 4))
             .select(F.date_format("start", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("s"),
                     F.unix_micros("finish").alias("f"), F.col("at").isNull().alias("at_null")).collect()[0])
        assert r.s == "2023-06-01 17:15:00.500000"
        assert r.f == 1685608200123456
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    bad = FL.fleet_parse_times(lines).filter((F.col("file_key") == "data/a.jsonl") & (F.col("line_no") == 3))
    assert bad.collect()[0].at is None


def test_constraints_mark_each_violation(lines):
    got = {(r.file_key, r.line_no): (r.ok, r.reject_reason) for r in FL.fleet_check_constraints(lines).collect()}
    assert got[("data/a.jsonl", 2)] == (True, None)
    assert got[("data/b.jsonl", 3)][0] is False and "100" in got[("data/b.jsonl", 3)][1]
    assert got[("data/b.jsonl", 4)][0] is False and got[("data/b.jsonl", 5)][0] is False
    assert got[("data/b.jsonl", 7)][0] is False
    assert ("data/a.jsonl", 3) not in got


def test_event_ids_follow_file_and_line_order(lines):
    got = [(r.id, r.file_key, r.line_no) for r in FL.fleet_assign_event_ids(lines, 10).orderBy("id").collect()]
    assert got == [(10, "data/a.jsonl", 1), (11, "data/a.jsonl", 2), (12, "data/a.jsonl", 4), (13, "data/b.jsonl", 6)]


def test_last_position_breaks_time_ties_by_file_then_line(lines):
    got = {r.id: (r.lat, r.lng) for r in FL.fleet_vehicle_last_position(lines).collect()}
    assert got == {"v2": (52.0, 13.0), "v5": (9.0, 9.0)}


def test_org_daily_events(lines):
    got = sorted(tuple(r) for r in FL.fleet_org_daily_events(lines).collect())
    assert [(o, str(d), e, n) for o, d, e, n in got] == [("org-1", "2023-06-01", "create", 3),
                                                         ("org-1", "2023-06-01", "register", 1)]


def summary(df):
    return {r.output: (r.rows, r.cursor) for r in df.collect()}


def test_incremental_load_rerun_and_cursor(spark, lines, scratch):
    sink = f"{scratch}/fleet"
    first = summary(FL.fleet_load(lines.filter(F.col("file_key") < "data/c.jsonl"), sink))
    assert first["archive"] == (13, "data/b.jsonl") and first["positions"][0] == 2
    again = summary(FL.fleet_load(lines.filter(F.col("file_key") < "data/c.jsonl"), sink))
    assert again["archive"] == (0, "data/b.jsonl")
    late = spark.createDataFrame([("data/0-late.jsonl", 1, LINES[1][2])], "file_key string, line_no int, value string")
    third = summary(FL.fleet_load(lines.unionByName(late), sink))
    assert third["archive"] == (2, "data/c.jsonl")
    stored = spark.read.parquet(f"{sink}/archive")
    assert stored.count() == 15 and stored.filter(F.col("source_key") == "data/0-late.jsonl").count() == 0
    assert spark.read.parquet(f"{sink}/positions").count() == 3


def test_failed_run_is_redone_exactly(spark, lines, scratch):
    sink = f"{scratch}/fleet"
    batch = lines.filter(F.col("file_key") < "data/c.jsonl")
    # Simulate a run that recorded its range and wrote one output before failing.
    spark.createDataFrame([("data/b.jsonl",)], "cursor string").write.parquet(f"{sink}/_pending")
    FL.classify_lines(batch).transform(FL.positions_of).withColumn("load_key", F.lit("data/b.jsonl")) \
        .write.partitionBy("load_key").parquet(f"{sink}/positions")
    redo = summary(FL.fleet_load(lines, sink))
    assert redo["archive"] == (13, "data/b.jsonl")
    assert spark.read.parquet(f"{sink}/positions").count() == 2
    rest = summary(FL.fleet_load(lines, sink))
    assert rest["archive"] == (2, "data/c.jsonl")
    assert spark.read.parquet(f"{sink}/positions").count() == 3


def test_landed_files_read_after_cursor_feed_the_load(spark, scratch):
    from strata.sources.jsonl import read_landed_lines
    landing = f"{scratch}/landing"
    for key in ("data/a.jsonl", "data/b.jsonl", "data/c.jsonl"):
        os.makedirs(os.path.dirname(f"{landing}/{key}"), exist_ok=True)
        with open(f"{landing}/{key}", "w") as f:
            f.write("".join(v + "\n" for k, _, v in LINES if k == key))
    everything = read_landed_lines(spark, landing)
    assert sorted(tuple(r) for r in everything.collect()) == sorted(LINES)
    summary = {r.output: r.rows for r in FL.fleet_load(everything, f"{scratch}/sink").collect()}
    assert summary["archive"] == len(LINES)
    newer = read_landed_lines(spark, landing, "data/a.jsonl")
    os.remove(f"{landing}/data/a.jsonl")  # files up to the cursor are never opened
    assert {r.file_key for r in newer.collect()} == {"data/b.jsonl", "data/c.jsonl"}


def test_vehicle_daily_distance(spark):
    # Made-up positions: one degree of latitude apart, then a second day with one position.
    def pos(line, lat, at):
        return ("data/d.jsonl", line, env("update", "vehicle", {"id": "v9", "location": {"lat": lat, "lng": 13.0,
                                                                                        "at": at}}))
    rows = [pos(1, 52.0, "2023-06-01T10:00:00.000Z"), pos(2, 53.0, "2023-06-01T11:00:00.000Z"),
            pos(3, 52.0, "2023-06-01T09:00:00.000Z"), pos(4, 50.0, "2023-06-02T00:00:00.000Z")]
    df = spark.createDataFrame(rows, "file_key string, line_no int, value string")
    got = {str(r.day): (r.positions, r.distance_km) for r in FL.fleet_vehicle_daily_distance(df).collect()}
    one_degree = 6371.0 * 3.141592653589793 / 180
    assert got["2023-06-01"][0] == 3 and got["2023-06-01"][1] == pytest.approx(one_degree, rel=1e-6)
    assert got["2023-06-02"] == (1, 0.0)


def test_period_vehicles_match_all_pairs(spark, data_root):
    busy = 0
    for scale in ("sf0.1", "odd"):
        lines = read_table(spark, os.path.join(data_root, scale), "fleet_files").select("file_key", "line_no", "value")
        classified = FL.classify_lines(lines)
        periods = {}
        for r in sorted(classified.filter("j.on = 'operating_period' and j.data.id is not null")
                        .select("file_key", "line_no", "j.data.id", "j.event", "j.organization_id", "start_ts", "finish_ts").collect()):
            periods[r.id] = (r.event, r.organization_id, r.start_ts, r.finish_ts)
        seen = FL.positions_of(classified.withColumn("org", F.col("j.organization_id")), keep=("org",)).collect()
        want = {k: (org, s, f, len({p.id for p in seen if p.org == org and org is not None and s <= p["at"] < f}))
                for k, (event, org, s, f) in periods.items() if event != "delete" and s is not None and f is not None}
        got = {r.period_id: tuple(r)[1:] for r in FL.fleet_period_vehicles(lines).collect()}
        assert got == want
        busy += sum(v[3] > 0 for v in want.values())
    assert busy


def test_period_vehicles_of_long_short_and_odd_periods(spark):
    # Made-up lines: periods from a second to centuries long, and positions on their edges.
    def stamp(hour, second=0):
        return (dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour, seconds=second)).strftime("%Y-%m-%dT%H:%M:%S.000Z")

    spans = {"years": ("1970-01-01T00:00:00.000Z", "2900-06-01T00:00:00.000Z"), "hour": (stamp(3), stamp(4)),
             "second": (stamp(5, 10), stamp(5, 11)), "night": (stamp(1, 1), stamp(9, 3599)), "none": (stamp(4), stamp(4)),
             "back": (stamp(9), stamp(2))}
    lines = [{"event": "create", "on": "operating_period", "at": stamp(0), "organization_id": "o",
              "data": {"id": k, "start": s, "finish": f}} for k, (s, f) in spans.items()]
    times = [(h, s) for h in range(12) for s in (0, 1, 10, 11, 3599)]
    lines += [{"event": "update", "on": "vehicle", "at": stamp(0), "organization_id": "o",
               "data": {"id": f"v{i}", "location": {"lat": 1.5, "lng": 2, "at": stamp(*t)}}} for i, t in enumerate(times)]
    df = spark.createDataFrame([("data/a", i, json.dumps(line)) for i, line in enumerate(lines)],
                               "file_key string, line_no int, value string")
    got = {r.period_id: r.vehicles for r in FL.fleet_period_vehicles(df).collect()}
    assert got == {k: sum(s <= stamp(*t) < f for t in times) for k, (s, f) in spans.items()}


def lifecycle_lines(events):
    """Made-up register and deregister lines: (day, second, event, vehicle, organisation)."""
    return [("data/e.jsonl", i, env(event, "vehicle", {"id": vehicle}, at=f"2024-02-{day:02d}T00:00:{second:02d}.000Z", org=org))
            for i, (day, second, event, vehicle, org) in enumerate(events)]


def size_model(rows):
    """Vehicles per organisation and day from lifecycle rows, by replaying every day."""
    rows = sorted((r["at"], r.file_key, r.line_no, r.event_type, r.vehicle_id, r.organization_id) for r in rows
                  if r.entity_type == "vehicle" and r.event_type in ("register", "deregister"))
    sizes, where = {}, {}
    day, last = rows[0][0].date(), rows[-1][0].date()
    while day <= last:
        where |= {v: org if event == "register" else None for at, _, _, event, v, org in rows if at.date() == day}
        for org in set(where.values()) - {None}:
            sizes[org, day] = sum(o == org for o in where.values())
        day += dt.timedelta(days=1)
    return sizes


def test_fleet_sizes_match_a_daily_replay(spark, data_root):
    schema = "file_key string, line_no int, value string"
    made_up = spark.createDataFrame(lifecycle_lines([
        (1, 1, "register", "a", "o1"), (1, 2, "register", "b", "o1"), (1, 3, "deregister", "b", "o2"), (3, 1, "register", "a", "o2"),
        (3, 1, "register", "b", "o1"), (5, 9, "deregister", "a", "o2"), (5, 8, "register", "a", "o1"), (7, 1, "create", "c", "o1"),
        (8, 1, "deregister", "z", "o1")]), schema)
    given = read_table(spark, os.path.join(data_root, "sf0.01"), "fleet_files").select("file_key", "line_no", "value")
    for lines in (made_up, given):
        rows = FL.lifecycle_of(FL.classify_lines(lines), keep=("file_key", "line_no")).collect()
        got = {(r.organization_id, r.day): r.vehicles for r in FL.fleet_size_daily(lines).collect()}
        assert got == size_model(rows) and got


def test_encounters_match_all_pairs(spark):
    rng = random.Random(6)
    spots = [(52.0, 13.0), (89.999, 40.0), (-33.0, 179.9995), (0.0, 0.0)]
    rows = []
    for i in range(260):
        lat, lng = rng.choice(spots)
        lng = (lng + rng.uniform(-0.012, 0.012) + 180) % 360 - 180
        at = dt.datetime(2024, 3, 1) + dt.timedelta(seconds=rng.randrange(0, 3600, 50))
        rows.append((f"v{rng.randrange(12)}", min(90.0, lat + rng.uniform(-0.009, 0.009)), lng, at))
    rows += rows[:9] + [("w1", 52.5, 13.5, dt.datetime(2024, 3, 1)), ("w2", 52.5, 13.5, dt.datetime(2024, 3, 1, 0, 5)),
                        ("w3", 52.5, 13.5, dt.datetime(2024, 3, 1, 0, 5, 1))]
    lines = [("data/p", i, env("update", "vehicle", {"id": v, "location": {
        "lat": lat, "lng": lng, "at": at.strftime("%Y-%m-%dT%H:%M:%S.0Z")}})) for i, (v, lat, lng, at) in enumerate(rows)]

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h)))

    met = {}
    for a, la, ga, ta in rows:
        for b, lb, gb, tb in rows:
            if a < b and abs((ta - tb).total_seconds()) <= 300 and km((la, ga), (lb, gb)) <= 1:
                met.setdefault((a, b), []).append((max(ta, tb), km((la, ga), (lb, gb))))
    want = {k: (min(t for t, _ in v), max(t for t, _ in v), pytest.approx(min(d for _, d in v), abs=1e-6)) for k, v in met.items()}
    got = FL.fleet_encounters(spark.createDataFrame(lines, "file_key string, line_no int, value string")).collect()
    assert {(r.vehicle_a, r.vehicle_b): tuple(r)[2:] for r in got} == want and len(want) > 40 and ("w1", "w2") in want
