"""Strict reading of JSON text, and documents whose tags are left open or misnested."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from strata.functions.jsonparse import is_json, with_parsed

# Made-up lines: text, whether it is one JSON value, and the event and number read from it if it is an object.
LINES = [
    ('{"event": "a", "n": 1}', True, ("a", 1)),
    (' {"event": "a", "n": 1} \r', True, ("a", 1)),
    ('{"event": "a", "n": 1} rest', False, None),
    ('{"event": "a"}{"event": "b"}', False, None),
    ('{"event": "a"},{"event": "b"}', False, None),
    ('{"event": "a"}] rest', False, None),
    ('{"event": "a", "event": "b"}', True, ("b", None)),
    ('{"event": "a", "n": "one"}', True, ("a", None)),
    ('{"event": "a", "n": [1]}', True, ("a", None)),
    ('[{"event": "a"}]', True, None),
    ("5", True, None),
    ("{'event': 1}", False, None),
    ('{"event": "a', False, None),
    ("", False, None),
    (None, False, None),
]


def test_only_one_whole_value_is_json(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(LINES)], "i int, value string")
    schema = T.StructType([T.StructField("event", T.StringType()), T.StructField("n", T.IntegerType())])
    read = with_parsed(rows, F.col("value"), schema, "j").withColumn("ok", is_json(F.col("value"))).orderBy("i").collect()
    assert [(r.ok, r.j and (r.j.event, r.j.n)) for r in read] == [(ok, j) for _, ok, j in LINES]
