"""Latest earlier value per key, split over order buckets so no key fills one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.session import checkpoint_root

# Order-value buckets of a busy key: its rows are cut into this many ranges of
# the order column, each handled by its own window partition.
BUCKETS = 4096

# Rows of one key that a single window partition handles; busy keys have more.
ROWS_AT_ONCE = 4096


def latest_before(rows: DataFrame, key: str, order: str, value: str, is_source: str,
                  out: str = "latest", buckets: int = BUCKETS, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """For every row, ``value`` of the last row before it (by ``order``) with the same
    ``key`` among rows where ``is_source`` is true; null when there is none.

    Step one takes the last source value within (key, bucket) windows, where a
    bucket is a slice of the order column's range.  Keys of at most ``rows_at_once``
    rows have a single bucket and are done.  For busy keys, step two carries each
    bucket's last source value forward over the preceding buckets of the same
    key, on a table with at most ``buckets`` rows per key, and fills the rows
    that found nothing in their own bucket.  ``order`` must be unique per key.

    ``rows`` is read several times, so it should be cheap to read.
    """
    checkpoint_root(rows.sparkSession)
    lo = rows.agg(F.min(order)).scalar()
    hi = rows.agg(F.max(order)).scalar()
    width = F.greatest((hi - lo) / F.lit(buckets), F.lit(1.0))
    bucket = F.floor((F.col(order) - lo) / width).cast("int")
    busy = bounded_broadcast(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows_at_once)
                             .select(key, F.lit(True).alias("_busy")).checkpoint(eager=True))
    # Rows without a key or an order value are never carried to, so that they stay in buckets of their own.
    whole = F.col("_busy").isNull() & F.col(key).isNotNull() & F.col(order).isNotNull()
    bucketed = rows.join(busy, key, "left").withColumn("_bucket", F.when(whole, 0).otherwise(bucket)).drop("_busy")
    source_value = F.when(F.col(is_source), F.col(value))
    inside = Window.partitionBy(key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.last(source_value, ignorenulls=True).over(inside))
    last_in_bucket = (rows.join(busy, key, "left_semi").groupBy(key, bucket.alias("_bucket"))
                      .agg(F.max_by(source_value, F.when(F.col(is_source), F.col(order))).alias("_last")))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(key, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (local.join(carry, [key, "_bucket"], "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_bucket", "_local", "_carry"))
