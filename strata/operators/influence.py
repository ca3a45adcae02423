"""PageRank by repeated joins, up to a stated accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.bfs import ROWS_PER_TASK
from strata.operators.skew import shuffle_parts
from strata.session import checkpoint_root


def influence(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, most: int = 200,
              rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``id, score`` for each of ``vertices`` (``id``), from distinct ``edges`` (``src, dst``) between them.

    Scores are positive and sum to 1.  A vertex passes on its score in equal
    parts along its edges, or to all vertices if it has none; ``damping`` of a
    score comes from there and the rest is the same for all.  Rounds end once none changes a
    score by more than ``tolerance`` of its value, or after ``most``.

    The edges are partitioned once by source and slice and stay there; each
    round moves only scores.  Edges of a hub are dealt over slices of about
    ``rows_per_task``.  Each round's scores are checkpointed.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    parts = shuffle_parts(spark)
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    scores = (vertices.join(out, "id", "left").select("id", F.coalesce("out", F.lit(0)).alias("out"))
              .checkpoint(eager=True))
    total, idle = scores.agg(F.count(F.lit(1)), F.count_if(F.col("out") == 0)).first()
    if not total:
        return scores.select("id", F.lit(0.0).alias("score"))
    idle /= total
    slices = F.ceil(F.col("out") / rows_per_task).cast("int")
    adjacency = (edges.join(scores.select(F.col("id").alias("src"), slices.alias("_n")), "src")
                 .select("src", F.pmod(F.xxhash64("dst"), F.col("_n")).cast("int").alias("slice"), "dst")
                 .repartition(parts, "src", "slice").persist())
    scores = scores.withColumn("score", F.lit(1.0 / total))
    for _ in range(most):
        shares = scores.filter("out > 0").select(
            F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"),
            (F.col("score") / F.col("out")).alias("share"))
        received = (adjacency.join(shares, ["src", "slice"]).groupBy(F.col("dst").alias("id"))
                    .agg(F.sum("share").alias("received")))
        new = F.lit((1 - damping + damping * idle) / total) + damping * F.coalesce(F.col("received"), F.lit(0.0))
        scores = (scores.join(received, "id", "left").select("id", "out", new.alias("score"), F.col("score").alias("_before"))
                  .checkpoint(eager=True))
        change, idle = scores.agg(F.max(F.abs(F.col("score") - F.col("_before")) / F.col("score")),
                                  F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("score"))), F.lit(0.0))).first()
        scores = scores.drop("_before")
        if change <= tolerance:
            break
    adjacency.unpersist()
    return scores.select("id", "score")
