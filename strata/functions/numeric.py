"""Numeric helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_mean(total: Column, count: Column) -> Column:
    """``total / count`` truncated toward zero to a whole number; null when ``count`` is 0.

    -7 over 2 gives -3, as integer division in most languages does, not the
    floor -4.
    """
    return F.when(count > 0, (total.cast("double") / count).cast("bigint"))

