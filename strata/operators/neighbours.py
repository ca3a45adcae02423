"""The row before or after each row of the same key, however many rows a key has."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.rowids import assign_row_ids


def with_neighbour(rows: DataFrame, key: str, order: Sequence[str], columns: Mapping[str, str], step: int = -1,
                   position: str | None = None) -> DataFrame:
    """``rows`` with values of the row ``step`` places further on within the same ``key``, null where there is none.

    ``columns`` maps each new column to the one it is taken from; -1 gives the
    row before, 1 the one after.  ``position`` names a column for a row's number within its key, from 1.

    A window over the key would put all rows of a busy key into one task.  Here
    the whole table is sorted by key and order over all tasks and numbered
    without gaps, and each row is joined with the number next to its own.
    ``order`` must be unique within a key, and the key not null.
    """
    numbered = assign_row_ids(rows, [key, *order], id_col="_row")
    other = numbered.select((F.col("_row") - step).alias("_row"), key, *[F.col(old).alias(new) for new, old in columns.items()])
    joined = numbered.join(other, ["_row", key], "left")
    if position is not None:
        first = numbered.groupBy(key).agg(F.min("_row").alias("_first"))
        joined = joined.join(first, key).withColumn(position, F.col("_row") - F.col("_first") + 1).drop("_first")
    return joined.drop("_row")
