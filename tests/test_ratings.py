"""Ratings jobs against brute-force models, including split hot users."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from strata.operators.rowids import assign_row_ids
from strata.operators.skew import keyed_pairs

SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"


def random_ratings(seed=3, users=12, movies=9, n=160):
    rng = random.Random(seed)
    rows = [(rng.choice([1, 1, 1, 2]) if i % 3 == 0 else rng.randrange(users), rng.randrange(movies),
             rng.choice([0, 1, 2, 3, 4, 5]), rng.randrange(1000)) for i in range(n)]
    rows += rows[:10]  # exact repeats
    return rows


def pair_model(rows):
    by_user = defaultdict(list)
    for u, m, r, _ in rows:
        by_user[u].append((m, r))
    pairs = []
    for items in by_user.values():
        for m1, r1 in items:
            for m2, r2 in items:
                if m1 < m2:
                    pairs.append((m1, m2, r1, r2))
    return pairs


def cosine_model(rows):
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for m1, m2, x, y in pair_model(rows):
        a = acc[(m1, m2)]
        a[0] += 1
        a[1] += x * y
        a[2] += x * x
        a[3] += y * y
    out = {}
    for k, (n, xy, xx, yy) in acc.items():
        den = math.sqrt(xx) * math.sqrt(yy)
        out[k] = (xy / den if den else 0.0, n)
    return out


def test_hot_keys_are_split_without_changing_pairs(spark):
    rows = [(1, m, 1, 0) for m in range(30)] + [(2, 5, 1, 0), (2, 6, 2, 0)]
    df = spark.createDataFrame(rows, "k bigint, m bigint, r int, t bigint")
    plain = Counter(tuple(r) for r in keyed_pairs(df, "k", ["m", "r"], rows_per_side=1000).collect())
    split = Counter(tuple(r) for r in keyed_pairs(df, "k", ["m", "r"], rows_per_side=4).collect())
    assert plain == split and sum(plain.values()) == 30 * 30 + 4


def test_rows_of_small_keys_are_shuffled_once_for_both_sides(spark):
    pairs = keyed_pairs(spark.createDataFrame([(k % 9, k, 1) for k in range(90)], "k bigint, m bigint, r int"), "k", ["m", "r"])
    assert len(pairs.collect()) == 9 * 10 * 10
    ran = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("ReusedExchange") == 1


@pytest.mark.parametrize("rows_per_side", [2, 1000])
def test_pairs_leave_out_null_keys_and_keep_null_values_and_repeats(spark, rows_per_side):
    rows = [(None, 1, 1), (None, 2, 2), (1, None, 1), (1, 3, None), (1, 3, None), (2, 4, 4)]
    df = spark.createDataFrame(rows, "k bigint, m bigint, r int")
    want = Counter((a[0], *a[1:], *b[1:]) for a in rows for b in rows if a[0] == b[0] is not None)
    assert Counter(tuple(r) for r in keyed_pairs(df, "k", ["m", "r"], rows_per_side=rows_per_side).collect()) == want


def test_row_ids_are_contiguous_in_order(spark):
    df = spark.range(0, 1000).selectExpr("id * 7 % 1000 AS v").repartition(7)
    got = assign_row_ids(df, ["v"], start=5).orderBy("id").collect()
    assert [r.id for r in got] == list(range(5, 1005))
    assert [r.v for r in got] == sorted(r.v for r in got)


def order_model(rows):
    return sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2]))


def holdout_model(rows, start, stop, max_test):
    seen = Counter()
    tests = 0
    out = Counter()
    for u, m, r, t in order_model(rows):
        seen[u] += 1
        if start <= seen[u] <= stop and (max_test <= 0 or tests < max_test):
            tests += 1
            out[("test", u, m, r, t)] += 1
        else:
            out[("base", u, m, r, t)] += 1
    return out
