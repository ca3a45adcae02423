"""Triangles at each vertex of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``id, neighbours, triangles`` for each vertex that has a neighbour.

    ``edges`` (``src, dst``) may repeat, go either way, and hold self loops or
    nulls; only which two vertices they join matters.

    Each edge is directed from the vertex with fewer neighbours to the one with
    more.  No vertex then has more than about the square root of twice the
    number of edges ahead of it, hubs least of all, so the lists of vertices
    ahead stay short.  The corners that complete an edge to a triangle are
    those ahead of both its ends.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (edges.filter("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .distinct().checkpoint(eager=True))
    degrees = (pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id")
               .agg(F.count(F.lit(1)).alias("neighbours")).checkpoint(eager=True))

    def degree(of: str) -> DataFrame:
        return degrees.select(F.col("id").alias(of), F.col("neighbours").alias(f"_{of}"))

    forward = F.struct("_a", "a") < F.struct("_b", "b")
    directed = (pairs.join(degree("a"), "a").join(degree("b"), "b")
                .select(F.when(forward, F.col("a")).otherwise(F.col("b")).alias("low"),
                        F.when(forward, F.col("b")).otherwise(F.col("a")).alias("high"))
                .checkpoint(eager=True))
    # Both ends of each edge look up their lists.  Grouping leaves these dealt by vertex, as both joins
    # need them, so that one shuffle of the edges serves both; lists that were written first would be dealt anew.
    ahead = directed.groupBy("low").agg(F.collect_list("high").alias("ahead"))
    closed = (directed.join(ahead.select(F.col("low").alias("high"), F.col("ahead").alias("_far")), "high")
              .join(ahead, "low")
              .select("low", "high", F.array_intersect("ahead", "_far").alias("third"))
              .filter(F.size("third") > 0))
    both = F.transform(F.array("low", "high"), lambda v: F.struct(v.alias("id"), F.size("third").alias("n")))
    third = F.transform("third", lambda v: F.struct(v.alias("id"), F.lit(1).alias("n")))
    corners = (closed.select(F.explode(F.concat(both, third)).alias("c")).groupBy(F.col("c.id").alias("id"))
               .agg(F.sum("c.n").alias("triangles")))
    return degrees.join(corners, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))
