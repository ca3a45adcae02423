"""Walks along successor pointers, one distributed step per iteration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def follow_chains(nodes: DataFrame, starts: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Walk from every start along ``succ`` until a missing or already visited node.

    ``nodes`` has ``id, succ, weight`` (``succ`` null, or not a node, at a chain's end);
    ``starts`` has ``id``.  Returns per start: ``steps`` (nodes visited, start
    included), ``total`` (sum of their weights) and ``last`` (the final node).
    Every live walk advances one node per iteration through one join with the
    table of steps, which is made once; each walk carries the ids it has visited,
    so a walk that runs into a cycle stops at the first repeat.  Finished walks
    are set aside, so later iterations only touch live ones, and each iteration's
    walks are checkpointed to keep plans short.
    """
    checkpoint_root(nodes.sparkSession)
    weight = F.coalesce(F.col("weight"), F.lit(0)).cast("bigint")
    known = nodes.select(F.col("id").alias("succ"), weight.alias("w"), F.lit(True).alias("_known"))
    steps = (nodes.select(F.col("id").alias("cur"), "succ").join(known, "succ", "left")
             .select("cur", F.when(F.col("_known"), F.col("succ")).alias("succ"), "w").checkpoint(eager=True))
    live = starts.join(nodes, "id").select(F.col("id").alias("start"), F.col("id").alias("cur"), F.array("id").alias("seen"),
                                           F.lit(1).cast("bigint").alias("steps"), weight.alias("total"))
    finished = []
    step = 0
    while max_steps is None or step < max_steps:
        step += 1
        moved = live.join(steps, "cur", "left").checkpoint(eager=True)
        ends = F.col("succ").isNull() | F.array_contains("seen", F.col("succ"))
        finished.append(moved.filter(ends).select("start", "steps", "total", F.col("cur").alias("last")))
        live = (moved.filter(~ends)
                .select("start", F.col("succ").alias("cur"), F.array_append("seen", F.col("succ")).alias("seen"),
                        (F.col("steps") + 1).alias("steps"), (F.col("total") + F.col("w")).alias("total")))
        if live.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished)
