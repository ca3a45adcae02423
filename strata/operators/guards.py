"""Input checks that report on a job's input before it runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("strata")


class EmptyInputError(ValueError):
    """Raised when a job that must not run on nothing gets no rows."""


def check_not_empty(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``is_valid`` (at least one row)."""
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("is_valid", F.col("row_count") > 0))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Stop with :class:`EmptyInputError` when ``df`` has no rows; else return it.

    ``isEmpty`` reads at most one row, so the guard costs one short job.
    """
    if df.isEmpty():
        log.error("no input rows for %s; stopping", what)
        raise EmptyInputError(f"no input rows for {what}")
    return df
