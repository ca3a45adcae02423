"""Profile replay against a plain sequential model of the service."""

from __future__ import annotations

import random

import pytest

from strata.operators.asof import latest_before
from strata.plans import profiles as P

SCHEMA = "seq bigint, received_at timestamp_ntz, op string, user_id string, name string, email string, age int"


def requests(spark, rows):
    return spark.createDataFrame([(s, None, op, u, n, e, a) for s, op, u, n, e, a in rows], SCHEMA)


def model(rows):
    store, out = {}, {}
    for seq, op, user, name, email, age in sorted(rows):
        op = op.strip().lower()
        rec = (name or "", email or "", age or 0)
        if op == "create" or (op == "update" and user in store):
            store[user] = rec
            out[seq] = (user, op, "SUCCESS", *rec)
        elif op == "get" and user in store:
            out[seq] = (user, op, "SUCCESS", *store[user])
        elif op in ("get", "update"):
            out[seq] = (user, op, "NOT_FOUND", None, None, None)
        else:
            out[seq] = (user, op, "UNIMPLEMENTED", None, None, None)
    return store, out


def test_golden_client_session(spark):
    # Made-up user record for the test.
    rows = [(1, "create", "1", "Ann", "a@x", 25), (2, "get", "1", None, None, None), (3, "update", "1", "Ann", "a@x", 20)]
    got = {r.seq: (r.status, r.age) for r in P.profile_outcomes(requests(spark, rows)).collect()}
    assert got == {1: ("SUCCESS", 25), 2: ("SUCCESS", 25), 3: ("SUCCESS", 20)}
    assert [tuple(r) for r in P.profile_snapshot(requests(spark, rows)).collect()] == [("1", "Ann", "a@x", 20)]


def test_random_logs_match_the_model(spark):
    rng = random.Random(4)
    rows = []
    for seq in range(1, 400):
        op = rng.choice(["create", "get", "update", " GET ", "Update", "delete", "list"])
        user = rng.choice(["u1", "u1", "u1", "u2", "u3", "u4"])
        rows.append((seq * 3, op, user, rng.choice(["", "N", None]), rng.choice(["E", None]), rng.choice([None, 0, -1, 30])))
    store, out = model(rows)
    df = requests(spark, rows)
    got = {r.seq: (r.user_id, r.op, r.status, r.name, r.email, r.age) for r in P.profile_outcomes(df).collect()}
    assert got == out
    snap = {r.user_id: (r.name, r.email, r.age) for r in P.profile_snapshot(df).collect()}
    assert snap == store
    keys = df.filter("lower(trim(op)) = 'get'").select("user_id")
    look = {r.user_id: r.status for r in P.profile_lookup(keys, P.profile_snapshot(df)).collect()}
    assert look == {u: ("OK" if u in store else "NOT_FOUND") for u in {r[2] for r in rows if r[1].strip().lower() == "get"}}


def test_latest_before_carries_only_busy_keys(spark):
    rows = [("a", o, o * 10, o % 3 == 0) for o in range(30)] + [("b", o, o * 10, o == 1) for o in range(4)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint, src boolean")
    want = {(k, o): max((w for j, p, w, src in rows if src and j == k and p < o), default=None) for k, o, _, _ in rows}
    for rows_at_once, joins in ((1, True), (10, True), (30, False)):
        found = latest_before(df, "k", "o", "v", "src", buckets=7, rows_at_once=rows_at_once)
        assert {(r.k, r.o): r.latest for r in found.collect()} == want
        ran = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert ("Join" in ran) == joins


@pytest.mark.parametrize("rows_at_once", [1, 30])
def test_latest_before_leaves_rows_without_order_alone(spark, rows_at_once):
    rows = [("a", None, 1, True), ("a", 5, 2, False), ("a", 6, 3, True), ("a", 6000, 4, False), (None, 1, 5, True), (None, 9000, 6, False)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint, src boolean")
    got = {r.v: r.latest for r in latest_before(df, "k", "o", "v", "src", rows_at_once=rows_at_once).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3, 5: None, 6: None}


def test_latest_before_with_tiny_buckets(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), i, i * 10, rng.random() < 0.3) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint, src boolean")
    got = {r.o: r.latest for r in latest_before(df, "k", "o", "v", "src", buckets=7).collect()}
    last = {}
    for k, o, v, src in rows:
        assert got[o] == last.get(k)
        if src:
            last[k] = v
