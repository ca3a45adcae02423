"""People, spending, weather and word counts on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from strata.plans import people as P
from strata.plans import spend as S
from strata.plans import weather as W
from strata.plans import words as X


def test_people_jobs(spark):
    people = spark.createDataFrame(
        [(1, "a", 12, 3), (2, "b", 13, 4), (3, "c", 13, None), (4, "d", 19, 7), (5, "e", 20, 1),
         (6, "f", 21, 2), (7, "g", 13, 1)],
        "userID bigint, name string, age int, friends bigint")
    assert dict(P.people_mean_friends(people).collect())[13] == 2.5
    assert dict(P.people_mean_friends_truncated(people).collect())[13] == 2
    assert dict(P.people_age_histogram(people).collect())[13] == 3
    assert sorted(r.userID for r in P.people_age_band(people, 13, 19).collect()) == [2, 3, 4, 7]
    assert sorted(r.userID for r in P.people_younger_than(people, 21).collect()) == [1, 2, 3, 4, 5, 7]
    assert dict((r.userID, r.age_plus_years) for r in P.people_project_age(people, 10).collect())[6] == 31


def test_truncation_toward_zero(spark):
    people = spark.createDataFrame([(1, "a", 30, -4), (2, "b", 30, -3)], "userID bigint, name string, age int, friends bigint")
    assert P.people_mean_friends_truncated(people).collect()[0][1] == -3


def test_spend_rounding_orders_differ(spark):
    rows = [(1, i, Decimal("0.0050")) for i in range(3)] + [(2, 9, Decimal("10.1234")), (2, 10, None),
                                                              (None, 11, Decimal("1.0000"))]
    purchases = spark.createDataFrame(rows, "customer_id bigint, item_id bigint, spent decimal(22,4)")
    total = dict(S.spend_total(purchases).collect())
    pre = dict(S.spend_total_prerounded(purchases).collect())
    avg = dict(S.spend_average(purchases).collect())
    assert total[1] == Decimal("0.02") and pre[1] == Decimal("0.03")
    assert total[2] == Decimal("10.12") and avg[2] == Decimal("10.1234")
    assert total[None] == Decimal("1.00")
    assert avg[1] == Decimal("0.0050")


def test_exact_mean_half_up(spark):
    purchases = spark.createDataFrame([(1, 1, Decimal("0.0001")), (1, 2, Decimal("0.0000"))],
                                      "customer_id bigint, item_id bigint, spent decimal(22,4)")
    assert S.spend_average(purchases).collect()[0][1] == Decimal("0.0001")


def test_station_matching_rules(spark):
    readings = spark.createDataFrame(
        [("s1", 20230101, "TMIN", -50.0), ("s1", 20230102, "TMIN ", -90.0), ("s1", 20230103, "tmin", -99.0),
         ("s1", 20230104, "TMAX", 100.0), ("s2", 20230101, "TMIN", None), ("s3", 20230101, "PRCP", -7.0),
         ("s3", 20230102, "PRCP", 0.0)],
        "station_id string, date int, measure_type string, temperature float")
    assert dict(W.station_minimum(readings).collect()) == {"s1": -50.0, "s2": None}
    assert dict(W.station_minimum(readings, match="contains").collect()) == {"s1": -90.0, "s2": None}
    assert dict(W.station_minimum_fahrenheit(readings).collect()) == {"s1": 23.0, "s2": None}
    means = dict(W.station_mean_truncated(readings).collect())
    assert means == {"s1": (-50 - 90 - 99 + 100) // 4 + 1, "s2": None, "s3": -3}


def test_word_counts(spark):
    # Invented sample text with accents, underscores, punctuation and a blank line.
    lines = spark.createDataFrame([("Café cafe_1, ...Naïve naive!",), ("",), (None,), ("ÉTÉ été",)], "value string")
    ascii_counts = dict(X.word_count_ascii(lines).collect())
    assert ascii_counts == {"caf": 1, "cafe_1": 1, "na": 1, "ve": 1, "naive": 1, "t": 2}
    uni = sorted(tuple(r) for r in X.word_count_unicode(lines).collect())
    assert ("caf", 1) in uni and ("cafe_1", 1) in uni and ("naive", 1) in uni and ("nave", 1) in uni
    assert ("t", 1) not in uni and ("t", 2) in uni


def test_station_daily_range(spark):
    readings = spark.createDataFrame(
        [("s1", 1, "TMAX", 50.0), ("s1", 1, "TMAX", 70.0), ("s1", 1, "TMIN", -10.0), ("s1", 2, "TMAX", 5.0),
         ("s1", 3, "TMIN", 1.0), ("s1", 3, "TMAX", None), ("s2", 1, "tmax", 9.0), ("s2", 1, "TMIN", 2.0)],
        "station_id string, date int, measure_type string, temperature float")
    got = [tuple(r) for r in W.station_daily_range(readings).collect()]
    assert got == [("s1", 1, 70.0, -10.0, 80.0)]
