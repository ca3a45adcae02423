"""The corpus pipeline over made-up documents: what each stage drops, changes and leaves alone."""

from __future__ import annotations

import random

import corpus_pipeline
from strata.sources.files import table_path


def test_each_stage_takes_its_share_and_keeps_the_rest(spark, scratch):
    rng = random.Random(12)
    words = ["".join(rng.choice("aeioudnrst") for _ in range(rng.randint(3, 8))) for _ in range(900)]
    insults = ["".join(rng.choice("bfgkmpvwxz") for _ in range(9)) for _ in range(5)]  # invented for the test
    text = lambda n=60: " ".join(rng.choice(words) for _ in range(n))
    rows = {i: text() for i in range(400)}
    toxic = set(range(0, 400, 4))
    for i in toxic:
        rows[i] = rows[i].replace(" ", f" {rng.choice(insults)} ", 2)
    passage = text(30)
    key = "".join(rng.choice("abcdefghijkmnpqrstuvwxyz23456789") for _ in range(32))  # no real credential
    rows |= {1001: rows[1], 1002: text(20) + " " + passage, 1003: text() + f' password = "{key}"', 1004: None, 1005: "", 1006: None}
    documents = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows.items()],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    tables = {"documents": documents, "labels": spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([("b1", passage)], "item_id string, text string")}
    for name, df in tables.items():
        df.write.parquet(table_path(scratch, name))
    docs, left = documents, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/stage-{len(left)}")
        docs = spark.read.parquet(f"{scratch}/stage-{len(left)}")
        left.append({r.doc_id: r for r in docs.collect()})
        if len(left) < 5:
            assert docs.columns == documents.columns
    gone = [set(a) - set(b) for a, b in zip([rows, *left], left)]
    assert len(gone[0] & toxic) >= 95 and len(gone[0] - toxic) <= 2
    assert gone[1] == {1001, 1005, 1006}  # a copy, and all but one of the documents without words
    assert gone[2] == {1002} and not gone[3] and not gone[4]
    changed = {i for i, r in left[3].items() if r.text != left[2][i].text}
    assert changed == {1003} and key not in left[3][1003].text
    assert left[3][1003].n_chars == len(left[3][1003].text)
    assert left[4][1004].n_tokens == 0 and all(r.n_tokens == len(r.ids) for r in left[4].values())
