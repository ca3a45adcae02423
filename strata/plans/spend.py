"""Spending per customer over a purchases table (``customer_id, item_id, spent``).

Amounts are exact decimals, so totals do not drift the way binary floats do
once sums pass a few hundred thousand.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spend_total(purchases: DataFrame) -> DataFrame:
    """Exact sum per customer, then rounded to cents (half away from zero)."""
    return (purchases.groupBy("customer_id")
            .agg(F.round(F.sum("spent"), 2).cast("decimal(20,2)").alias("spent_total")))


def spend_total_prerounded(purchases: DataFrame) -> DataFrame:
    """Each amount rounded to cents first, then summed exactly."""
    return (purchases.groupBy("customer_id")
            .agg(F.sum(F.round("spent", 2)).cast("decimal(20,2)").alias("spent_total")))


def rounded_mean(total_units: str, count: str, scale: int) -> Column:
    """Exact mean rounded half away from zero to ``scale`` places.

    ``total_units`` is an exact sum in units of 10^-scale and ``count`` the
    number of values; the quotient is rounded with integer division, so no
    intermediate rounding can move the last digit.
    """
    quotient = F.expr(f"(abs({total_units}) * 2 + {count}) div ({count} * 2)")
    signed = F.when(F.col(total_units) < 0, -quotient).otherwise(quotient)
    return F.when(F.col(count) > 0, signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale)))


def spend_average(purchases: DataFrame) -> DataFrame:
    """Mean amount per purchase per customer, to four places."""
    units = (F.col("spent") * F.lit(10_000)).cast("decimal(38,0)")
    return (purchases.groupBy("customer_id")
            .agg(F.sum(units).alias("_units"), F.count("spent").alias("_n"))
            .select("customer_id", rounded_mean("_units", "_n", 4).cast("decimal(20,4)").alias("average_value")))
