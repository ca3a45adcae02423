"""Near-duplicate vectors, found through a pivot-permutation index.

A vector is described by its nearest reference points, the pivots, in order of
nearness.  The index has a list for every two pivots, of the vectors that have
both among their nearest; so two vectors on one list share at least two pivots.
Vectors on a list are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import lowest_keys
from strata.llm.storage import stored
from strata.llm.tiles import sorted_groups, tiled
from strata.operators.skew import shuffle_parts

# Pivots of a small table, vectors on an average list of a large one, and vectors that each pivot is chosen from.
LEAST_PIVOTS = 128
ON_A_LIST = 64
CHOICE = 32
# Pivots closer than this cosine would split a crowd of near duplicates between them.
PIVOT_CLOSENESS = 0.6
# Vectors of one list that one task compares with as many others.
TILE = 4096


def pivot_count(vectors: int, nearest: int) -> int:
    """How many pivots a table needs for lists of ``ON_A_LIST`` vectors, so that each is compared with as many in any table."""
    pairs = nearest * (nearest - 1) // 2
    return max(LEAST_PIVOTS, ceil(sqrt(2 * vectors * pairs / ON_A_LIST)))


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows of length one, in double precision; short ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(vectors), size))
    rows[np.arange(size) < lengths[:, None]] = flat
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` rows that are not close to one chosen before; fewer if there are no more."""
    chosen = rows[:1]
    for row in rows[1:]:
        if len(chosen) == count:
            break
        if (chosen @ row).max() < PIVOT_CLOSENESS:
            chosen = np.vstack([chosen, row])
    return chosen


def near_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs whose cosine reaches the threshold."""
    found = [np.nonzero(left[i : i + 512] @ right.T >= threshold) for i in range(0, len(left), 512)]
    return (np.concatenate([a + 512 * i for i, (a, _) in enumerate(found)] or [np.zeros(0, np.int64)]),
            np.concatenate([b for _, b in found] or [np.zeros(0, np.int64)]))


def _on_first_list(a: np.ndarray, b: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
    """Whether ``pair`` are the two lowest pivots that each two rows share: a pair is counted on that list only."""
    shared = np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a, np.iinfo(a.dtype).max)
    lowest = np.sort(shared, axis=1)[:, :2]
    return (lowest[:, 0] == pair[0]) & (lowest[:, 1] == pair[1])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest row that each row is connected to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def vector_links(classes: DataFrame, size: int, threshold: float, pivots: int, nearest: int) -> DataFrame:
    """Rows ``a, b, n``: with a = b, that a has n more links; else that a and b are connected.

    ``classes`` has distinct vectors with their ``id`` and number of ``copies``.
    """
    sample = (classes.orderBy(F.xxhash64("id"), "id").limit(CHOICE * pivots).select("vector")).toArrow()
    if not sample.num_rows:
        return classes.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0).cast("long").alias("n"))
    points = choose_pivots(unit_rows(sample.column(0).combine_chunks(), size), pivots)
    k, number = min(nearest, len(points)), np.int16 if len(points) < 1 << 15 else np.int32
    pairs = list(combinations(range(k), 2)) or [(0, 0)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                near = np.argsort(-(unit_rows(part.column("vector"), size) @ points.T), axis=1, kind="stable")[:, :k]
                near = np.sort(near, axis=1)
                keys = np.stack([near[:, i] * len(points) + near[:, j] for i, j in pairs], axis=1)
                row = pa.array(np.repeat(np.arange(part.num_rows), len(pairs)))
                sets = pa.array([r.tobytes() for r in near.astype(number)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), part.column("id").take(row), part.column("copies").take(row),
                     part.column("vector").take(row), sets.take(row)],
                    names=["list", "id", "copies", "vector", "near"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["list", "tile"]):
            if group.num_rows < 2:
                continue
            group = group.combine_chunks()
            ids, copies, part = (group.column(c).to_numpy() for c in ("id", "copies", "slice"))
            near = np.frombuffer(b"".join(group.column("near").to_pylist()), dtype=number).reshape(len(ids), k)
            rows = unit_rows(group.column("vector").chunk(0), size)
            pair = divmod(group.column("list")[0].as_py(), len(points))
            sides = [np.flatnonzero(part == s) for s in np.unique(part)]
            across = group.column("tile")[0].as_py() % 2 == 1
            if across and len(sides) < 2:
                continue
            a, b = near_pairs(rows[sides[0]], rows[sides[-1]], threshold)
            a, b = sides[0][a], sides[-1][b]
            if not across:
                a, b = a[a < b], b[a < b]
            if k > 1:
                first = np.concatenate([_on_first_list(near[a[i : i + 100_000]], near[b[i : i + 100_000]], pair)
                                        for i in range(0, len(a), 100_000)] or [np.zeros(0, bool)])
                a, b = a[first], b[first]
            links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
            root, some = _roots(len(ids), a, b), links > 0
            joined = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[some], ids[joined]])), pa.array(np.concatenate([ids[some], ids[root[joined]]])),
                 pa.array(np.concatenate([links[some], np.zeros(joined.sum(), np.int64)]))], names=["a", "b", "n"])

    placed = classes.select("id", "copies", "vector").mapInArrow(
        describe, f"list long, id long, copies long, vector {classes.schema['vector'].dataType.simpleString()}, near binary")
    parts = shuffle_parts(classes.sparkSession)
    return (tiled(placed, "list", "id", TILE).repartition(parts, "list", "tile").sortWithinPartitions("list", "tile")
            .mapInArrow(compare, "a long, b long, n long"))


def vector_groups(df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                  pivots: int | None = None, nearest: int = 5) -> DataFrame:
    """``key, n_links, component_id`` of each row: vectors are linked when their cosine is ``threshold`` or more.

    ``n_links`` counts the other rows linked directly, and ``component_id`` is
    the smallest key reachable over links.  Links are found among vectors that
    share two of their ``nearest`` pivots; none below the threshold is taken.
    By default the number of ``pivots`` grows with the square root of the table, which keeps the
    lists short; they are chosen from a sample of ``CHOICE`` times as many vectors.
    Equal vectors are compared once, by a 64-bit hash, and count as often as
    they occur.  Null, empty and zero vectors, and those with a null or
    non-finite component, have no links.  A shorter vector counts as filled up with zeros.
    """
    value = F.col(vector)
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    usable = F.coalesce(F.forall(value, finite) & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = df.select(F.col(key).alias("key"), value.alias("vector"), F.when(usable, F.xxhash64(value)).alias("id"))
    classes = stored(rows.filter("id is not null").groupBy("id").agg(
        F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")), "vectors")
    size, distinct = classes.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    size, pivots = size or 1, pivots or pivot_count(distinct, nearest)
    links = stored(vector_links(classes, size, threshold, pivots, nearest), "vector-links")
    counts = stored(links.filter("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")), "vector-counts")
    named = stored(lowest_keys(classes, links.select("a", "b")).join(classes.select("id", "copies"), "id")
                   .join(counts, "id", "left").select(
                       "id", "component_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")), "vector-names")
    return rows.select("key", "id").join(named, "id", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("id").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
