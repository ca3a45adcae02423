"""Recommendations and fare estimates: exact best lists, saved models, and errors on later rows."""

from __future__ import annotations

import numpy as np
import pytest

from strata.plans import fares, recommend
from strata.sources.files import read_table


@pytest.mark.parametrize("slab", [1000, 7])
def test_best_movies_are_those_of_all_pairs(spark, slab, monkeypatch):
    monkeypatch.setattr(recommend, "STEP", 5)
    rng = np.random.default_rng(2)
    users = [(u, float(rng.normal()), rng.normal(size=3).astype("f4").tolist()) for u in range(12)]
    movies = [(m, float(rng.normal()), (0.2 * rng.normal(size=3)).astype("f4").tolist()) for m in range(0, 60, 2)]
    # Two movies that every user likes equally, and a user who has rated all but three.
    movies += [(61, 5.0, [0.0] * 3), (63, 5.0, [0.0] * 3)]
    rated = [(u, int(m)) for u in range(11) for m in rng.choice([m for m, *_ in movies], 4)]
    rated += [(11, m) for m, *_ in movies[3:]] + [(0, 999)]
    schema = "base double, factors array<float>"
    got = recommend.recommend(spark.createDataFrame(users, f"user_id long, {schema}"),
                              spark.createDataFrame(movies, f"movie_id long, {schema}"),
                              spark.createDataFrame(rated, "user_id long, movie_id long"), k=5, slab=slab).collect()
    want = {}
    for u, base, own in users:
        scored = sorted((-(base + liked + float(np.dot(own, f))), m) for m, liked, f in movies if (u, m) not in rated)
        want |= {(u, m): (i, -s) for i, (s, m) in enumerate(scored[:5], 1)}
    assert {(r.user_id, r.movie_id): r.rank for r in got} == {k: rank for k, (rank, _) in want.items()}
    assert [r.predicted_rating for r in got] == pytest.approx([want[r.user_id, r.movie_id][1] for r in got])


def test_no_ratings_give_no_recommendations(spark, sf001, scratch):
    none = read_table(spark, sf001, "taste_ratings").limit(0)
    assert recommend.movie_recommendations(none, read_table(spark, sf001, "movies"), f"{scratch}/out").collect() == []


def test_fares_of_the_next_month_are_estimated(spark, sf001, scratch):
    trips = read_table(spark, sf001, "trips")
    rows = fares.trip_fare_model(trips, f"{scratch}/out").collect()
    given = {r.trip_id: (r.tpep_pickup_datetime, r.fare_amount) for r in trips.collect()}
    later = {k: fare for k, (at, fare) in given.items() if (at.year, at.month) == (2023, 12) and fare and fare > 0}
    assert {r.trip_id: r.fare_amount for r in rows} == later and len(rows) == len(later)
    typical = np.median([fare for at, fare in given.values() if at.year == 2023 and at.month < 12 and fare and fare > 0])
    error = [abs(r.predicted_fare - r.fare_amount) for r in rows]
    assert np.isfinite(error).all()
    assert np.median(error) <= np.median([abs(typical - fare) for fare in later.values()]) / 2


def test_any_trip_gets_an_estimate(spark, sf001, scratch):
    trips = read_table(spark, sf001, "trips")
    fares.trip_fare_model(trips, f"{scratch}/out").count()
    from pyspark.ml import PipelineModel
    # Made-up trips without any usable value, and with absurd ones.
    odd = spark.createDataFrame(
        [(1, None, None, None, None), (2, None, None, float("nan"), 99), (3, None, None, 1e12, -1), (4, None, None, -3.0, 2)],
        "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, payment_type long")
    rows = PipelineModel.load(f"{scratch}/out/model").transform(odd).collect()
    assert len(rows) == 4 and all(np.isfinite(r.predicted_fare) for r in rows)
