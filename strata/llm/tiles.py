"""Rows that are compared within groups, with large groups cut into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def tiled(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """``rows`` with ``tile`` and ``slice``, so that any two rows of a key share a tile.

    A key with more than ``most`` rows is cut into slices by a hash of
    ``member``.  Each slice has a tile of its own, with an even number, and every
    two slices have one, with an odd number, where only pairs across them are
    new.  A tile has at most about twice ``most`` rows.  Other keys have tile 0 and slice 0.
    """
    crowded = stored(rows.groupBy(key).count().filter(F.col("count") > most)
                     .select(key, F.ceil(F.col("count") / most).cast("int").alias("_n")), "crowded-groups")
    own = F.coalesce(F.pmod(F.xxhash64(member), F.col("_n")).cast("int"), F.lit(0))
    tiles = F.when(F.col("_n").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("_n") - 1),
        lambda other: 2 * (F.least(other, own) * F.col("_n") + F.greatest(other, own)) + (other != own).cast("int")))
    return rows.join(crowded, key, "left").select(*rows.columns, F.explode(tiles).alias("tile"), own.alias("slice"))


def sorted_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """The rows of each group, from batches that are sorted by the columns ``by``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, dtype=bool)
        for column in by:
            values = batch.column(column).to_numpy()
            change[1:] |= values[1:] != values[:-1]
            change[0] |= bool(held) and held[-1].column(column)[-1].as_py() != values[0]
        start = 0
        for cut in np.flatnonzero(change).tolist():
            if cut:
                held.append(batch.slice(start, cut - start))
            yield pa.Table.from_batches(held)
            held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
