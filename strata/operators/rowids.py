"""Surrogate keys in a global order, computed without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def assign_row_ids(df: DataFrame, order: Sequence[Column | str], start: int | Column = 1,
                   id_col: str = "id") -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` with no gaps.

    The rows are range-partitioned and sorted on ``order``, then written to
    the checkpoint folder so that the partitioning the ids depend on is fixed.
    Each partition's row count gives its offset (a table with one row per
    partition, broadcast), and a row's id is its offset plus its position in
    the partition.  Rows that tie on every order column are numbered in an
    arbitrary order among themselves.
    """
    checkpoint_root(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")))
    first = start if isinstance(start, Column) else F.lit(start).cast("bigint")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, first + F.col("_offset") + local)
            .drop("_part", "_mono", "_offset"))
