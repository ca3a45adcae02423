"""Streams equal their batch forms, also when stopped and restarted between files."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import GroupedData, Window
from pyspark.sql import functions as F

from strata.plans import posts as PB
from strata.plans import profiles as PR
from strata.plans import trips as TR
from strata.sources.files import read_table
from strata.sources.schemas import POST_LINES, PROFILE_REQUESTS, TRIPS
from strata.streaming import posts as PS
from strata.streaming import profiles as PRS
from strata.streaming import trips as TS
from strata.streaming.common import file_stream


def land(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, one per range of ``order``, into numbered subfolders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stream_in_two_runs(spark, df, schema, scratch, order, run):
    """Land half the files, run, land the rest, run again on the same checkpoint."""
    staging, landing = f"{scratch}/staging", f"{scratch}/landing"
    parts = land(df, staging, 4, order)
    os.makedirs(landing)
    for i, path in enumerate(parts):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(landing, f"{i:03d}-{f}"))
        if i == 1:
            run(file_stream(spark, landing, schema, max_files_per_trigger=1))
    return run(file_stream(spark, landing, schema, max_files_per_trigger=1))


def as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_peak_hours_stream_survives_restart(spark, sf001, scratch):
    trips = read_table(spark, sf001, "trips")
    got = stream_in_two_runs(spark, trips, TRIPS, scratch, "trip_id",
                             lambda s: TS.stream_trip_peak_hours(s, f"{scratch}/ckpt", f"{scratch}/out"))
    cols = ["month", "hour", "count", "rank"]
    assert as_set(got, cols) == as_set(TR.trip_peak_hours(trips), cols)


def test_post_word_count_stream_counts_redeliveries_once(spark, sf001, scratch):
    lines = read_table(spark, sf001, "post_lines")
    got = stream_in_two_runs(spark, lines, POST_LINES, scratch, "line_id",
                             lambda s: PS.stream_post_word_count(s, f"{scratch}/counts"))
    assert as_set(got, ["word", "count"]) == as_set(PB.post_word_count(lines), ["word", "count"])


def test_profile_state_stream_equals_replay(spark, sf001, scratch):
    reqs = read_table(spark, sf001, "profile_requests")
    got = stream_in_two_runs(spark, reqs, PROFILE_REQUESTS, scratch, "seq",
                             lambda s: PRS.stream_profile_state(s, f"{scratch}/profiles"))
    cols = ["seq", "user_id", "op", "status", "name", "email", "age"]
    assert as_set(got, cols) == as_set(PR.profile_outcomes(reqs), cols)


def test_relay_forwards_each_valid_line_once(spark, sf001, scratch):
    lines = read_table(spark, sf001, "post_lines")
    got = stream_in_two_runs(spark, lines, POST_LINES, scratch, "line_id",
                             lambda s: PS.stream_relay(s, "t", f"{scratch}/ckpt", f"{scratch}/topic",
                                                       f"{scratch}/rejects"))
    rows = got.collect()
    assert len(rows) == len({r.line_id for r in rows})
    valid = [r for r in lines.collect() if r.value.strip()]
    good = []
    for r in valid:
        try:
            json.loads(r.value)
            good.append(r.line_id)
        except ValueError:
            pass
    assert sorted(r.line_id for r in rows) == sorted(good)
    assert all(r.value == v for r, v in zip(sorted(rows), [x.value for x in sorted(lines.collect())
                                                           if x.line_id in set(good)]))
    assert spark.read.parquet(f"{scratch}/rejects").count() == len(valid) - len(good)


def rule_model(lines, rules, removed):
    active = {rid: set(text.lower().split()) for rid, text in rules if rid not in removed}
    out = set()
    for r in lines:
        v = r.value.strip()
        if not v:
            continue
        try:
            obj = json.loads(v)
        except ValueError:
            continue
        data = obj.get("data") if isinstance(obj, dict) else None
        if not isinstance(data, dict) or data.get("id") is None:
            continue
        words = set((data.get("text") or "").lower().split())
        for rid, ws in active.items():
            if ws and ws <= words:
                out.add((r.line_id, str(data["id"]), rid))
    return sorted(out)


def test_rule_filter_matches_model(spark, sf001, scratch):
    lines = read_table(spark, sf001, "post_lines")
    rules = spark.createDataFrame(PS.SAMPLE_RULES, "rule_id string, value string")
    removed = spark.createDataFrame([(r,) for r in PS.SAMPLE_REMOVED], "rule_id string")
    got = PS.stream_rule_filter(file_stream(spark, sf001, POST_LINES, glob="post_lines.parquet"), rules, removed,
                                f"{scratch}/ckpt", f"{scratch}/out")
    want = rule_model(lines.collect(), PS.SAMPLE_RULES, set(PS.SAMPLE_REMOVED))
    assert as_set(got, ["line_id", "post_id", "rule_id"]) == want and want
    assert not any(rid == "3" for _, _, rid in want)


def test_author_estimate_close_to_exact(spark, sf001):
    lines = read_table(spark, sf001, "post_lines")
    est = {r.day: (r.posts, r.authors) for r in PB.post_distinct_authors_approx(lines).collect()}
    exact = {r.day: (r.posts, r.authors) for r in PB.parse_posts(lines).groupBy(F.to_date("received_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("author_id").alias("authors")).collect()}
    assert est.keys() == exact.keys()
    for day, (posts, authors) in exact.items():
        assert est[day][0] == posts and abs(est[day][1] - authors) <= 0.05 * authors


def test_removed_rule_stops_matching_from_the_next_batch(spark, scratch):
    # Made-up post lines: the same words arrive in two files, with a rule removed in between.
    landing = os.path.join(scratch, "posts")
    os.makedirs(landing)
    line = json.dumps({"data": {"id": "p1", "text": "Dalan el ven"}})
    for i, name in enumerate(["a", "b"]):
        spark.createDataFrame([(i + 1, None, line)], "line_id bigint, received_at timestamp_ntz, value string") \
            .coalesce(1).write.parquet(os.path.join(scratch, "stage", name))
    removed_ids = []

    def rules():
        return spark.createDataFrame([("1", "dalan el"), ("4", "ven")], "rule_id string, value string")

    def removed():
        return spark.createDataFrame([(r,) for r in removed_ids], "rule_id string")

    def run():
        return PS.stream_rule_filter(file_stream(spark, landing, POST_LINES, max_files_per_trigger=1), rules, removed,
                                     f"{scratch}/ckpt", f"{scratch}/out")

    def land(name):
        folder = os.path.join(scratch, "stage", name)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(landing, f"{name}-{f}"))

    land("a")
    run()
    removed_ids.append("4")
    land("b")
    got = as_set(run(), ["line_id", "post_id", "rule_id"])
    assert got == [(1, "p1", "1"), (1, "p1", "4"), (2, "p1", "1")]


def test_tables_stored_as_folders_stream_like_single_files(spark, sf0001, scratch):
    for name in ("trips", "post_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    from strata.streaming.posts import stream_relay_job
    from strata.streaming.trips import stream_trip_peak_hours_job

    for job in (stream_trip_peak_hours_job, stream_relay_job):
        assert sorted(map(tuple, job(spark, scratch).collect())) == sorted(map(tuple, job(spark, sf0001).collect()))


def test_rule_filter_without_matches_gives_no_rows(spark, sf0001, scratch):
    from strata.sources.schemas import POST_LINES
    from strata.streaming.common import table_stream
    from strata.streaming.posts import stream_rule_filter

    rules = spark.createDataFrame([("1", "wordthatnopostholds")], "rule_id string, value string")
    removed = spark.createDataFrame([], "rule_id string")
    lines = table_stream(spark, sf0001, "post_lines", POST_LINES)
    assert stream_rule_filter(lines, rules, removed, f"{scratch}/checkpoint", f"{scratch}/matches").collect() == []


def hashtag_model(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r.line_id):
        try:
            data = json.loads(r.value.strip())["data"]
        except (ValueError, KeyError, TypeError):
            continue
        if data.get("id") is not None:
            first.setdefault(str(data["id"]), (r.received_at.replace(minute=0, second=0, microsecond=0), data.get("text") or ""))
    counts = Counter((hour, tag) for hour, text in first.values() for tag in {t.lower() for t in re.findall(r"#(\w+)", text)})
    out = []
    for hour in {h for h, _ in counts}:
        best = sorted((-n, tag.encode(), tag) for (h, tag), n in counts.items() if h == hour)[:10]
        out += [(hour, tag, -n, i) for i, (n, _, tag) in enumerate(best, 1)]
    return sorted(out)


def test_trending_hashtags_survive_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "post_lines")
    got = stream_in_two_runs(spark, lines, POST_LINES, scratch, "line_id",
                             lambda s: PS.stream_trending_hashtags(s, f"{scratch}/hashtags"))
    want = hashtag_model(lines.collect())
    assert as_set(got, ["hour", "hashtag", "posts", "rank"]) == want and want


def test_an_earlier_line_that_arrives_later_replaces_what_its_post_added(spark, scratch):
    # Made-up post lines: post p was sent twice with other texts, and its first line lands last.
    def line(number, hour, post, text):
        return number, dt.datetime(2024, 1, 1, hour, 30), json.dumps({"data": {"id": post, "text": text}})

    batches = [[line(5, 3, "p", "#New #new ##new #other"), line(6, 3, "q", "#new")], [line(7, 4, "p", "#late")],
               [line(2, 2, "p", "#First_1 no#tag"), line(3, 9, "r", None)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, POST_LINES).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        stream = file_stream(spark, f"{scratch}/landing/*", POST_LINES)
        got = PS.stream_trending_hashtags(stream, f"{scratch}/hashtags")
        if i < 2:
            hour = dt.datetime(2024, 1, 1, 3)
            assert as_set(got, ["hour", "hashtag", "posts", "rank"]) == [(hour, "new", 2, 1), (hour, "other", 1, 2)]
    two, three = dt.datetime(2024, 1, 1, 2), dt.datetime(2024, 1, 1, 3)
    assert as_set(got, ["hour", "hashtag", "posts", "rank"]) == [(two, "first_1", 1, 1), (two, "tag", 1, 2), (three, "new", 1, 1)]


def test_streams_over_empty_tables_give_no_rows(spark, sf0001, scratch):
    from strata.streaming.trips import stream_trip_peak_hours_job

    for name in ("trips", "post_lines", "profile_requests"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (stream_trip_peak_hours_job, PS.stream_post_word_count_job, PS.stream_trending_hashtags_job, PS.stream_author_sessions_job, PS.stream_relay_job,
                PS.stream_rule_filter_job, PRS.stream_profile_state_job):
        assert job(spark, scratch).collect() == []


def session_model(rows):
    first, by = {}, {}
    for r in sorted(rows, key=lambda r: r.line_id):
        try:
            data = json.loads(r.value.strip())["data"]
        except (ValueError, KeyError, TypeError):
            continue
        if data.get("id") is not None:
            first.setdefault(str(data["id"]), data)
    for data in first.values():
        if data.get("author_id") is not None and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}Z", data.get("created_at") or ""):
            by.setdefault(str(data["author_id"]), []).append(dt.datetime.fromisoformat(data["created_at"][:-1]))
    out = []
    for author, times in by.items():
        for at in sorted(times):
            if out and out[-1][0] == author and at - out[-1][2] <= dt.timedelta(minutes=30):
                out[-1][2:] = [at, out[-1][3] + 1]
            else:
                out.append([author, at, at, 1])
    return sorted(map(tuple, out))


def test_author_sessions_survive_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "post_lines")
    got = stream_in_two_runs(spark, lines, POST_LINES, scratch, "line_id", lambda s: PS.stream_author_sessions(s, f"{scratch}/sessions"))
    want = session_model(lines.collect())
    assert as_set(got, ["author_id", "started", "ended", "posts"]) == want and want


def test_late_posts_extend_and_join_sessions(spark, scratch):
    # Made-up post lines of one author; "moved" is sent again by an earlier line with another time.
    def line(number, post, minute, author="a"):
        at = (dt.datetime(2024, 1, 1, 8) + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.0Z")
        return number, None, json.dumps({"data": {"id": post, "author_id": author, "created_at": at}})

    batches = [[line(10, "p", 0), line(11, "q", 31), line(12, "moved", 200), line(13, "gone", 5, "b")],
               [line(14, "r", 30), line(15, "p", 0)], [line(3, "moved", 61), line(4, "gone", 5, None), line(16, "s", 92)]]
    rows = []
    for i, batch in enumerate(batches):
        frame = spark.createDataFrame(batch, POST_LINES)
        frame.coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        rows += frame.collect()
        got = PS.stream_author_sessions(file_stream(spark, f"{scratch}/landing/*", POST_LINES), f"{scratch}/sessions")
        assert as_set(got, ["author_id", "started", "ended", "posts"]) == session_model(rows)
    assert len(session_model(rows)) == 2


def test_profiles_carry_over_and_late_requests_are_stale(spark, scratch):
    # Made-up requests in three files; a record stored in the first is read and replaced in later ones.
    batches = [[(1, "create", "a", "Ann", None, 30), (2, "get", "b", None, None, None), (3, " GET ", "a", None, None, None)],
               [(2, "update", "a", "late", None, 1), (5, "get", "a", None, None, None), (6, "update", "a", "Bea", "b@x", None),
                (7, "update", "b", "new", None, 1), (8, "drop", "a", None, None, None)],
               [(7, "get", "b", None, None, None), (9, "get", "a", None, None, None), (10, "create", "b", None, None, None)]]
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame([(seq, None, op, *rest) for seq, op, *rest in rows], PROFILE_REQUESTS)
        frame.coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        got = PRS.stream_profile_state(file_stream(spark, f"{scratch}/landing/*", PROFILE_REQUESTS), f"{scratch}/profiles")
    ann, bea = ("Ann", "", 30), ("Bea", "b@x", 0)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, "a", "create", "SUCCESS", *ann), (2, "b", "get", "NOT_FOUND", None, None, None), (3, "a", "get", "SUCCESS", *ann),
        (2, "a", "update", "STALE", None, None, None), (5, "a", "get", "SUCCESS", *ann), (6, "a", "update", "SUCCESS", *bea),
        (7, "b", "update", "NOT_FOUND", None, None, None), (8, "a", "drop", "UNIMPLEMENTED", None, None, None),
        (7, "b", "get", "STALE", None, None, None), (9, "a", "get", "SUCCESS", *bea), (10, "b", "create", "SUCCESS", "", "", 0)], key=str)


@pytest.mark.parametrize("job", [PS.stream_post_word_count_job, PS.stream_trending_hashtags_job, PS.stream_author_sessions_job])
def test_first_lines_of_posts_need_no_python_call_each(spark, sf0001, monkeypatch, job):
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", None)
    assert job(spark, sf0001).count() > 0


def test_small_files_of_profile_requests_share_a_batch(spark, scratch, monkeypatch):
    # Made-up requests of one user, in three files.
    rows = [(i, None, op, "u", "n", "e", 1) for i, op in enumerate(["create", "update", "get"])]
    (spark.createDataFrame(rows, PROFILE_REQUESTS).repartitionByRange(3, "seq")
     .write.parquet(f"{scratch}/tables/profile_requests.parquet"))
    monkeypatch.setattr(PRS, "work_dir", lambda spark, name: f"{scratch}/{name}")
    assert PRS.stream_profile_state_job(spark, f"{scratch}/tables").filter("status = 'SUCCESS'").count() == 3
    batches = spark.read.parquet(f"{scratch}/stream_profile_state/outcomes").select("batch_id").distinct()
    assert batches.count() == 1
