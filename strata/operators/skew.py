"""Pairs of rows that share a key, with very large keys split over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.session import checkpoint_root

# Rows of one key handled by one task on each side of the pair join.  A key
# with n rows is cut into ceil(n / ROWS_PER_SIDE) slices per side and each
# pair of slices is joined in its own task, so no task forms more than about
# ROWS_PER_SIDE^2 pairs however large the key is.
ROWS_PER_SIDE = 16_384


def shuffle_parts(spark) -> int:
    """The session's shuffle partition count (the default parallelism if it is not a number)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if value.isdigit() else spark.sparkContext.defaultParallelism


def keyed_pairs(rows: DataFrame, key: str, columns: Sequence[str], rows_per_side: int = ROWS_PER_SIDE
                ) -> DataFrame:
    """Every ordered pair of rows with the same ``key``, as ``key, <col>_1..., <col>_2...``.

    Small keys join as they are: their rows are shuffled once, and both sides of
    the join read them.  A key with more than ``rows_per_side`` rows
    is split on a grid: each row is hashed to one of s slices on the left and
    copied to all s slices on the right (and the reverse), keyed by
    (key, left slice, right slice), so every pair is formed exactly once and
    the key's quadratic work is spread over s^2 tasks.

    ``rows`` is read to count the keys and again to deal out small and large ones,
    so it should be cheap to read.  The table of large keys has at most one row per
    ``rows_per_side`` input rows and is written to the checkpoint folder; unless it
    has very many rows, rows find their key in it without a shuffle.

    All rows are hash partitioned explicitly into ``spark.sql.shuffle.partitions``
    parts: adaptive execution sizes partitions by a join's input, and would merge
    them into a few tasks although the join emits quadratically more rows.
    """
    cols = list(columns)
    checkpoint_root(rows.sparkSession)
    rows = rows.select(key, *cols)
    large = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > rows_per_side)
             .select(key, F.ceil(F.col("_n") / rows_per_side).cast("int").alias("_s"))
             .checkpoint(eager=True))
    sizes = bounded_broadcast(large)
    parts = shuffle_parts(rows.sparkSession)

    def side(df: DataFrame, n: int, *keys) -> DataFrame:
        return df.select(key, *keys, *[F.col(c).alias(f"{c}_{n}") for c in cols])

    small = rows.join(sizes, key, "left_anti").repartition(parts, key)
    sliced = rows.join(sizes, key).withColumn("_h", F.pmod(F.xxhash64(*cols), F.col("_s")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = side(sliced, 1, F.col("_h").alias("_a"), every.alias("_b")).repartition(parts, key, "_a", "_b")
    right = side(sliced, 2, every.alias("_a"), F.col("_h").alias("_b")).repartition(parts, key, "_a", "_b")
    return side(small, 1).join(side(small, 2), key).unionByName(left.join(right, [key, "_a", "_b"]).drop("_a", "_b"))
