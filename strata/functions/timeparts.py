"""Calendar parts of a timestamp column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "hour": F.hour,
    "minute": F.minute,
    "second": lambda c: F.second(c).cast("int"),
}


def time_part(ts: Column | str, part: str) -> Column:
    """One calendar part (year, month, day, hour, minute or second) of ``ts``."""
    if part not in PARTS:
        raise ValueError(f"unknown time part {part!r}; expected one of {list(PARTS)}")
    col = F.col(ts) if isinstance(ts, str) else ts
    return PARTS[part](col).cast("int")


def time_parts(df: DataFrame, ts: str, parts: Sequence[str]) -> DataFrame:
    """Add one column per requested part of timestamp column ``ts``."""
    return df.withColumns({p: time_part(ts, p) for p in parts})


def year_start(year: int) -> Column:
    """Midnight of 1 January ``year`` as a wall-clock timestamp literal.

    Year filters are written as timestamp bounds so they reach the Parquet
    scan as pushed predicates; ``year(ts) >= y`` would not.
    """
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock(text: str) -> Column:
    """A wall-clock timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(text).cast("timestamp_ntz")
