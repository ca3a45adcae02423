"""File sources and sinks: round trips through CSV, text, JSON lines and JDBC."""

from __future__ import annotations

import json
import os

from pyspark.sql import types as T

from strata.sources import files as S
from strata.sources.jsonl import list_after_cursor, read_landed_lines, scan_jsonl


def test_csv_schema_and_header(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w", encoding="latin-1") as f:
        f.write("s1\t20230101\tTMIN\t-5.5\textra\ns2\t20230102\tTMAX\tnotanumber\n")
    schema = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("date", T.IntegerType()),
                           T.StructField("measure_type", T.StringType()), T.StructField("temperature", T.FloatType())])
    rows = S.scan_csv_schema(spark, path, schema, sep="\t", encoding="ISO-8859-1").collect()
    assert [tuple(r) for r in rows] == [("s1", 20230101, "TMIN", -5.5), ("s2", 20230102, "TMAX", None)]
    hpath = os.path.join(scratch, "h.csv")
    with open(hpath, "w") as f:
        f.write('LocationID,Borough,Zone\n1,"EWR","Newark, Airport"\n2,NA,"NA"\n')
    got = S.scan_csv_header(spark, hpath).collect()
    assert got[0].Zone == "Newark, Airport" and got[1].Borough == "NA"
    typed = S.scan_csv_header(spark, hpath, infer=True).schema["LocationID"].dataType
    assert isinstance(typed, T.IntegerType)


def test_text_and_split_fields(spark, scratch):
    path = os.path.join(scratch, "c.txt")
    with open(path, "w") as f:
        f.write("7,31,12.5\n8,30,0.75\nbad\n")
    lines = S.scan_text(spark, path)
    got = S.split_fields(lines, ",", [("customer_id", 0, T.IntegerType()), ("spent", 2, T.DoubleType())]).collect()
    assert [tuple(r) for r in got] == [(7, 12.5), (8, 0.75), (None, None)]


def test_jsonl_scan_and_cursor_listing(spark, scratch):
    root = os.path.join(scratch, "lake")
    os.makedirs(os.path.join(root, "data"))
    for key, recs in [("data/1.jsonl", [{"a": 1}, {"a": 2}]), ("data/2.jsonl", [{"a": 3}])]:
        with open(os.path.join(root, key), "w") as f:
            f.write("\n".join(json.dumps(r) for r in recs) + "\n{broken\n")
    df = scan_jsonl(spark, root, T.StructType([T.StructField("a", T.LongType())]))
    rows = sorted((r.source_key, r.a, r._corrupt_record) for r in df.collect() if r.a is not None)
    assert rows == [("data/1.jsonl", 1, None), ("data/1.jsonl", 2, None), ("data/2.jsonl", 3, None)]
    assert [r.source_key for r in list_after_cursor(spark, root, "data/1.jsonl").collect()] == ["data/2.jsonl"]


def test_parquet_file_folder_and_glob(spark, scratch):
    folder = os.path.join(scratch, "pq")
    spark.range(5).write.parquet(os.path.join(folder, "a"))
    spark.range(3).coalesce(1).write.parquet(os.path.join(folder, "b"))
    assert S.scan_parquet(spark, os.path.join(folder, "a")).count() == 5
    files = [f for f in os.listdir(os.path.join(folder, "b")) if f.endswith(".parquet")]
    assert S.scan_parquet(spark, os.path.join(folder, "b", files[0])).count() == 3
    schema = T.StructType([T.StructField("id", T.LongType())])
    assert S.scan_parquet(spark, os.path.join(folder, "a"), schema=schema, glob="part-*.parquet").count() == 5


def test_file_keys_are_below_the_whole_root_path(spark, scratch):
    root = f"{scratch}/lake/raw/lake"
    os.makedirs(f"{root}/data")
    for name in ("a", "b", "c"):
        with open(f"{root}/data/{name}.jsonl", "w") as file:
            file.write("{}\n")
    assert [r.source_key for r in list_after_cursor(spark, root, "data/b.jsonl").collect()] == ["data/c.jsonl"]
    assert [r.file_key for r in read_landed_lines(spark, root, "data/b.jsonl").collect()] == ["data/c.jsonl"]
