"""Graph jobs against brute-force models on small hand-built lines."""

from __future__ import annotations

import random
from collections import deque

import pytest

from strata.operators.triangles import triangle_counts
from strata.plans import graph as G

LINES = [
    (1, "1 2 3 "),       # trailing blank is not a neighbour
    (2, "2 3  3"),       # doubled blank, duplicate neighbour
    (3, "1 4"),          # vertex 1 on a second line
    (4, "5"),            # isolated vertex, no neighbours
    (5, ""),             # blank line
    (6, "3 1 3"),        # cycle back to 1, self loop on 3
    (7, "4 6"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "line_no bigint, value string")


@pytest.fixture()
def names(spark):
    return spark.createDataFrame([(1, "ONE"), (5, "FIVE "), (6, "SIX")], "hero_id bigint, name string")


def test_edges_keep_duplicates_and_isolated(lines):
    got = sorted(lines.transform(G.graph_edges).collect(), key=lambda r: (r[0], r[1] or -1))
    assert [tuple(r) for r in got] == [(1, 2), (1, 3), (1, 4), (2, 3), (2, 3), (3, 1), (3, 3),
                                       (4, 6), (5, None)]


def test_degree_counts_tokens_not_distinct(lines):
    got = dict(G.graph_degree(lines).collect())
    assert got == {1: 3, 2: 2, 3: 2, 4: 1, 5: 0}
    raw = dict(G.graph_degree(lines, count_blank=True).collect())
    assert raw[1] == 4 and raw[2] == 3


def test_most_least_and_with_degree(lines, names):
    deg = G.graph_degree(lines)
    assert [tuple(r) for r in G.graph_most_connected(deg, names).collect()] == [(1, 3, "ONE")]
    assert [tuple(r) for r in G.graph_least_connected(deg, names).collect()] == [(5, 0, "FIVE ")]
    assert sorted(r[0] for r in G.graph_with_degree(deg, 2).collect()) == [2, 3]


def bfs_model(edges, source, max_depth):
    adj = {}
    for s, d in edges:
        if d is not None:
            adj.setdefault(s, []).append(d)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        if dist[v] == max_depth:
            continue
        for w in adj.get(v, []):
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    return dist


def test_distances_match_model(lines):
    edges = G.graph_edges(lines)
    got = dict(G.graph_distances(edges, 1, 10).collect())
    assert got == bfs_model([tuple(r) for r in edges.collect()], 1, 10)
    assert dict(G.graph_distances(edges, 1, 1).collect()) == {1: 0, 2: 1, 3: 1, 4: 1}


def test_random_graphs_match_model(spark):
    rng = random.Random(7)
    for trial in range(3):
        n = 40
        text = [(i, " ".join(str(x) for x in [v] + [rng.randrange(n + 5) for _ in range(rng.randrange(4))]))
                for i, v in enumerate(range(n))]
        lines = spark.createDataFrame(text, "line_no bigint, value string")
        edges = G.graph_edges(lines)
        pairs = [tuple(r) for r in edges.collect()]
        depth = 3 + trial
        assert dict(G.graph_distances(edges, 0, depth).collect()) == bfs_model(pairs, 0, depth)


def test_separation_counts_edges_into_target(lines):
    edges = G.graph_edges(lines)
    # 1 -> 3 at level 1; edges into 3 from level 0 ({1}): one.  2 -> 3 twice is from level 1.
    assert tuple(G.graph_separation(edges, 1, 3, 10).collect()[0]) == (1, 1)
    # 6 is reached through 4 at level 2.
    assert tuple(G.graph_separation(edges, 1, 6, 10).collect()[0]) == (2, 1)
    assert tuple(G.graph_separation(edges, 1, 6, 1).collect()[0]) == (None, 0)
    assert tuple(G.graph_separation(edges, 1, 1, 10).collect()[0]) == (0, 0)
    assert tuple(G.graph_separation(edges, 1, 5, 10).collect()[0]) == (None, 0)


def test_hub_edges_split_without_changing_distances(spark):
    from strata.operators.bfs import bfs_levels
    rng = random.Random(11)
    text = [(0, " ".join(["0"] + [str(rng.randrange(1, 80)) for _ in range(60)]))]
    text += [(i, " ".join(str(x) for x in [i] + [rng.randrange(80) for _ in range(2)])) for i in range(1, 80)]
    lines = spark.createDataFrame(text, "line_no bigint, value string")
    edges = G.graph_edges(lines)
    pairs = [tuple(r) for r in edges.collect()]
    split = bfs_levels(edges, 0, 6, rows_per_task=4)
    got = {r.id: d for d, level in enumerate(split) for r in level.collect()}
    assert got == bfs_model(pairs, 0, 6)


def random_edges(seed, vertices=40, count=150):
    rng = random.Random(seed)
    pairs = [(rng.randrange(vertices), rng.randrange(vertices)) for _ in range(count)]
    # A hub, repeated edges, and vertices without any edge.
    return pairs + [(0, v) for v in range(1, vertices)] + pairs[:20] + [(vertices, None), (vertices + 1, vertices + 1)]


def influence_model(pairs, damping=0.85):
    ids = sorted({v for pair in pairs for v in pair if v is not None})
    links = {(a, b) for a, b in pairs if b is not None and a != b}
    out = {v: [b for a, b in links if a == v] for v in ids}
    score = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(300):
        idle = sum(score[v] for v in ids if not out[v])
        new = dict.fromkeys(ids, (1 - damping + damping * idle) / len(ids))
        for v in ids:
            for w in out[v]:
                new[w] += damping * score[v] / len(out[v])
        score = new
    return score


def test_influence_is_the_fixed_point(spark, monkeypatch):
    pairs = random_edges(3)
    edges = spark.createDataFrame(pairs, "src long, dst long")
    names = spark.createDataFrame([(0, "HUB"), (0 + 7, "SEVEN ")], "hero_id long, name string")
    want = influence_model(pairs)
    rows = G.graph_influence(edges, names).collect()
    assert {r.id: r.score for r in rows} == pytest.approx(want, rel=1e-3)
    assert {r.id: r.name for r in rows if r.name} == {0: "HUB", 7: "SEVEN "}
    assert sum(r.score for r in rows) == pytest.approx(1)


def test_influence_does_not_depend_on_how_hubs_are_sliced(spark):
    from strata.operators.influence import influence
    pairs = {(a, b) for a, b in random_edges(4) if b is not None and a != b}
    edges = spark.createDataFrame(sorted(pairs), "src long, dst long")
    vertices = spark.createDataFrame([(v,) for v in sorted({v for p in pairs for v in p})], "id long")
    assert dict(influence(vertices, edges, rows_per_task=4).collect()) == pytest.approx(influence_model(pairs), rel=1e-3)


def test_triangles_match_all_triples(spark):
    pairs = random_edges(5)
    near = {}
    for a, b in pairs:
        near.setdefault(a, set())
        if b is not None:
            near.setdefault(b, set())
            if a != b:
                near[a].add(b)
                near[b].add(a)
    want = {v: (len(k), sum(b in near[a] for a in k for b in k if a < b)) for v, k in near.items()}
    rows = G.graph_clustering(spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert {r.id: (r.neighbours, r.triangles) for r in rows} == want
    for r in rows:
        assert r.clustering == pytest.approx(r.triangles / (r.neighbours * (r.neighbours - 1) / 2) if r.neighbours > 1 else 0)


def test_both_ends_of_edges_share_one_shuffle_of_lists(spark):
    counts = triangle_counts(spark.createDataFrame([(a, b) for a in range(6) for b in range(a)], "src long, dst long"))
    assert {(r.neighbours, r.triangles) for r in counts.collect()} == {(5, 10)}
    ran = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in ran


def test_triangles_ignore_nulls_loops_and_repeats(spark):
    pairs = [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (None, 1), (1, None), (None, None), (4, 4)]
    counts = triangle_counts(spark.createDataFrame(pairs, "src long, dst long"))
    assert sorted(map(tuple, counts.collect())) == [(1, 2, 1), (2, 2, 1), (3, 2, 1)]


def test_graph_jobs_on_no_lines(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    assert G.graph_clustering(edges).collect() == []
    assert G.graph_influence(edges, spark.createDataFrame([], "hero_id long, name string")).collect() == []
