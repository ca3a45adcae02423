"""Breadth-first search over an edge table, one distributed join per level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.skew import shuffle_parts
from strata.session import checkpoint_root


# Out-edges of one source handled by one task per level; a hub with more is
# spread over ceil(out_degree / ROWS_PER_TASK) slices.
ROWS_PER_TASK = 1 << 20


def bfs_levels(edges: DataFrame, source: int, max_depth: int, stop_at: int | None = None,
               src: str = "src", dst: str = "dst", rows_per_task: int = ROWS_PER_TASK) -> list[DataFrame]:
    """Vertices by hop count from ``source``: element i holds ``id`` of distance i.

    Each level joins the frontier with the edges, drops vertices already seen
    (an anti-join against the earlier levels) and is checkpointed, so the plan
    of a level never contains the plans of the levels before it.  The loop
    ends at ``max_depth``, at an empty frontier, or once ``stop_at`` is reached.

    Duplicate edges do not change distances, so the adjacency is deduplicated
    once and partitioned once by (source, slice) for all levels; each level
    then moves only the frontier.  A hub source's edges are cut into slices by
    a hash of the target, and a hub in the frontier is copied to each of its
    slices, so no task joins more than about ``rows_per_task`` of one
    vertex's edges.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = shuffle_parts(spark)
    distinct_edges = (edges.filter(F.col(dst).isNotNull())
                      .select(F.col(src).alias("_from"), F.col(dst).alias("id"))
                      .distinct())
    hubs = (distinct_edges.groupBy("_from").agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > rows_per_task)
            .select("_from", F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_s"))
            .checkpoint(eager=True))
    no_hubs = hubs.isEmpty()
    if no_hubs:
        adjacency = distinct_edges.repartition(parts, "_from").withColumn("_slice", F.lit(0)).persist()
    else:
        adjacency = (distinct_edges.join(hubs, "_from", "left")
                     .select("_from", "id", F.pmod(F.xxhash64("id"), F.coalesce(F.col("_s"), F.lit(1)))
                             .cast("int").alias("_slice"))
                     .repartition(parts, "_from", "_slice")
                     .persist())
    start = spark.range(1).select(F.lit(source).cast("bigint").alias("id"))
    levels = [start]
    frontier = start
    for _ in range(max_depth):
        if stop_at is not None and stop_at == source:
            break
        seen = reduce(DataFrame.unionByName, levels)
        sliced = frontier.select(F.col("id").alias("_from"), F.lit(0).alias("_slice"))
        if not no_hubs:
            sliced = (frontier.select(F.col("id").alias("_from"))
                      .join(hubs, "_from", "left")
                      .select("_from", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_s"), F.lit(1)) - 1))
                              .alias("_slice")))
        reached = (sliced.join(adjacency, ["_from", "_slice"])
                   .select("id").distinct()
                   .join(seen, "id", "left_anti")
                   .checkpoint(eager=True))
        if reached.isEmpty():
            break
        levels.append(reached)
        frontier = reached
        if stop_at is not None and not reached.filter(F.col("id") == stop_at).isEmpty():
            break
    adjacency.unpersist()
    return levels


def bfs_distances(edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """``id, distance`` for every vertex within ``max_depth`` hops of ``source``."""
    levels = bfs_levels(edges, source, max_depth)
    return reduce(DataFrame.unionByName,
                  [lvl.withColumn("distance", F.lit(d).cast("int")) for d, lvl in enumerate(levels)])
