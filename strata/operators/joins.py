"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim`` unchanged.

    The check reads at most ``max_rows + 1`` rows per partition, so it stays
    cheap even when the table turns out to be large.  Beyond the bound the
    join is left to the planner: a sort-merge join, or a broadcast that
    adaptive execution picks from measured sizes.  Meant for dimension
    tables read from storage; a frame derived by aggregating facts would be
    computed once more just for the check, so such frames are joined plainly
    and adaptive execution decides from their measured size.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
