"""WARC round trips, URL rules and embedding groups against brute force over small rows."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np

from strata.llm.embeddings import ON_A_LIST, pivot_count, vector_groups
from strata.llm.url_filter import GlobAutomaton, UrlRule, host_rule, judge_urls
from strata.llm.warc import read_records, write_archives


def test_archived_pages_come_back_as_they_were(spark, scratch):
    pages = [(1, "http://a/é", "same"), (2, None, "same"), (3, "http://b\n", None), (4, "u", ""), (5, "v", "x\r\n\r\ny" * 9000),
             (None, "n", "same"), (7, "w", "WARC/1.1")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = write_archives(df, f"{scratch}/warc")
    rows = {r.record_id: r for r in read_records(index).collect()}
    assert len(rows) == len(pages) == index.count()
    for page_id, _, html in pages:
        row, payload = rows[None if page_id is None else str(page_id)], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload == (payload if row.record_type == "response" else None)
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {"1": "2", None: "2", "3": "4"}
    one = read_records(index.filter("record_id = '5'")).collect()
    assert [r.payload for r in one] == [pages[4][2].encode()]


def test_patterns_match_like_regular_expressions():
    patterns = ["*.b/**", "a?c", "**zz**", "*", "", "**/x*y", "q" * 70 + "*", "a*a*a"]
    texts = ["", "a.b/", "abc", "a/c", "a.b/zz", "x/x/xy", "q" * 70, "q" * 71, "aéa.a", "/" * 300 + "xzy", "aaaa", "."]
    as_regex = lambda p: re.compile("".join({"**": ".*", "*": "[^/]*", "?": "[^/]"}.get(t, re.escape(t)) for t in re.findall(r"\*\*|\*|.", p)), re.S)
    expected = [next((i for i, p in enumerate(patterns) if as_regex(p).fullmatch(t)), -1) for t in texts]
    assert GlobAutomaton(patterns).first_match(texts).tolist() == expected


def test_longest_host_rule_wins(spark):
    rules = [UrlRule("**.exe", "block"), host_rule("com", "/", "allow"), host_rule("x.com", "/en/", "block")]
    urls = ["http://x.com/en/1", "http://WWW.x.com/en/?q", "http://ax.com/en/", "http://x.com", "http://y.org/a.exe", "no url", None,
            "http://y.com/a.exe", "http://y.org/x.com/en/"]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(df, rules).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("x.com/en/", "block"), ("x.com/en/", "block"), ("com/", "allow"), (None, "allow"), (None, "block"), (None, "allow"),
        (None, "allow"), ("com/", "allow"), (None, "allow")]


def test_vector_groups_are_those_of_all_pairs(spark, monkeypatch):
    from strata.llm import embeddings

    monkeypatch.setattr(embeddings, "TILE", 40)  # so that crowded lists are cut into tiles
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(60, 24))
    rows = [*centers, *(centers[0] + rng.normal(size=(150, 24)) * 0.1), *(centers[1:20] + rng.normal(size=(19, 24)) * 0.05), *centers[:9]]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    vectors = [*[r.tolist() for r in rows], *odd]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = np.arange(len(rows))
    for _ in range(20):
        component = np.array([component[n].min() for n in near])
    found = {r.vec_id: r for r in vector_groups(df).collect()}
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.9 * (near.sum() - len(rows))
    assert np.mean([found[i].component_id == component[i] for i in range(len(rows))]) > 0.95
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(len(rows), len(vectors)))


def test_vectors_are_compared_with_as_many_others_in_larger_tables():
    for vectors in (10**5, 10**6, 10**7, 10**9):
        pivots = pivot_count(vectors, 5)
        assert vectors * 10 / (pivots * (pivots - 1) / 2) <= 1.1 * ON_A_LIST


def test_near_vectors_are_found_with_many_pivots(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(1500, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    near = 0.96 * base + np.sqrt(1 - 0.96**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]))]
    found = vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), pivots=700).collect()
    assert sum(r.component_id == r.vec_id % 1500 for r in found if r.vec_id >= 1500) >= 0.9 * 1500
