"""Property tests of core operators against plain-Python definitions."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.isotime import iso_utc
from strata.plans.trips import half_hour_label

SETTINGS = settings(max_examples=12, deadline=None)

groups = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), st.integers(0, 5)), min_size=1, max_size=40,
                  unique_by=lambda t: (t[0], t[1]))


STRICT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$")


def parse_model(text):
    if not STRICT.match(text):
        return None
    head, frac = text[:19], text[20:-1]
    try:
        base = dt.datetime.strptime(head, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return base + dt.timedelta(microseconds=int(frac.ljust(6, "0")))


times = st.builds(
    lambda d, frac, tail: d.strftime("%Y-%m-%dT%H:%M:%S") + frac + tail,
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2035, 1, 1)),
    st.sampled_from(["", ".5", ".123", ".123456", ".1234567", "."]),
    st.sampled_from(["Z", "+00:00", "", "z"]))


@SETTINGS
@given(texts=st.lists(st.one_of(times, st.just("2023-02-30T00:00:00.000Z")), min_size=1, max_size=20))
def test_iso_utc_matches_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(F.date_format(iso_utc(F.col("t")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
                                  .alias("v")).collect()]
    want = [None if parse_model(t) is None else parse_model(t).strftime("%Y-%m-%dT%H:%M:%S.%f") for t in texts]
    assert got == want


@SETTINGS
@given(stamps=st.lists(st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2026, 1, 1)),
                       min_size=1, max_size=30))
def test_half_hour_labels(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "tpep_pickup_datetime timestamp_ntz")
    got = [r.l for r in df.select(half_hour_label().alias("l")).collect()]
    want = [f"{s.hour}:{0 if s.minute == 0 else 30 if s.minute <= 30 else 60}" for s in stamps]
    assert got == want
