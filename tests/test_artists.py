"""Artist ETL on made-up API responses with gaps."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from strata.plans import artists as A

SCHEMA = "response_id bigint, account_id string, fetched_at timestamp_ntz, status int, body string"


def item(name, genres, pop, total, ident):
    followers = None if total == "none" else {"href": None, "total": total}
    return {"name": name, "genres": genres, "popularity": pop, "followers": followers, "id": ident}


def responses(spark):
    # Made-up responses: gaps, an error body, broken JSON, an empty item list.
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, "acc", t1, 200, json.dumps({"items": [item("Alpha", ["rock", "indie pop"], 50, 10, "a"),
                                                   item(None, [], None, "none", "b"),
                                                   item("Gamma ", None, 7, None, None)]})),
        (2, "acc", t2, 200, json.dumps({"items": [item("Alpha2", ["rock", "Rock", "rock"], 60, 20, "a")]})),
        (3, "acc", t2, 429, json.dumps({"error": {"status": 429}})),
        (4, "acc", t2, 200, '{"items": [ {"name": "cut'),
        (5, "acc", t1, 200, json.dumps({"items": []})),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_flatten_and_explode(spark):
    flat = A.artist_flatten(responses(spark))
    assert sorted((r.response_id, r.item_pos) for r in flat.collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    exploded = A.artist_explode_genres(flat).collect()
    assert len(exploded) == 2 + 1 + 1 + 3
    empty = [r for r in exploded if r.response_id == 1 and r.item_pos in (2, 3)]
    assert all(r.genre is None and r.genre_pos is None for r in empty)
    filled = A.fill_missing(A.artist_explode_genres(flat)).filter("response_id = 1 AND item_pos = 2").collect()[0]
    assert (filled.artist_name, filled.genre, filled.popularity, filled.followers_amount) == \
        ("Undefinded", "Undefinded", 0, 0)


def test_check_not_empty(spark):
    got = dict((r.response_id, (r.row_count, r.is_valid)) for r in A.check_not_empty(responses(spark)).collect())
    assert got == {1: (3, True), 2: (1, True), 3: (0, False), 4: (0, False), 5: (0, False)}


def test_latest_snapshot_and_genre_counts(spark):
    latest = {r.artist_id: r for r in A.artist_latest_snapshot(responses(spark)).collect()}
    assert set(latest) == {"a", "b"} and latest["a"].artist_name == "Alpha2"
    counts = {r.genre: (r.artists, r.items) for r in A.artist_genre_counts(responses(spark)).collect()}
    assert counts == {"rock": (1, 3), "Rock": (1, 1), "indie pop": (1, 1)}


def test_load_numbers_rows_across_runs(spark, scratch):
    target, quarantine = f"{scratch}/artists", f"{scratch}/quarantine"
    first = A.artist_load(responses(spark), target, quarantine).orderBy("my_top_artist").collect()
    assert [r.my_top_artist for r in first] == list(range(1, 8))
    assert [r.artist_genre for r in first[:2]] == ["rock", "indie pop"]
    second = A.artist_load(responses(spark).filter(F.col("response_id") == 2), target, quarantine)
    assert sorted(r.my_top_artist for r in second.collect()) == [8, 9, 10]
    assert spark.read.parquet(target).count() == 10
    assert spark.read.parquet(quarantine).select("response_id").distinct().count() == 2
