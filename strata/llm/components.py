"""Connected components of a link table, by large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``id, component_id`` for each id in a link, the component named by its smallest id.

    Every round joins each vertex's neighbours to the smallest of them, first
    the larger neighbours and then the smaller ones, until each component is a
    star around its smallest id; that takes a number of rounds that grows with
    the logarithm of the longest path.  Links may repeat and go either way;
    self-links and links with a null end are ignored.  Each round is written to
    the shared work folder.
    """
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = stored(links.filter("a != b").distinct(), "links")
    state = _fingerprint(links)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")), "links-low")
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(large.distinct(), "links")
        least = stored(links.groupBy("a").agg(F.min("b").alias("low")), "links-low")
        small = links.join(least, "a")
        links = stored(small.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                    F.col("low").alias("b")).unionAll(least.select("a", F.col("low").alias("b")))
                       .distinct(), "links")
        state, before = _fingerprint(links), state
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())


def lowest_keys(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component_id`` for each row of ``classes``: the smallest ``key`` reachable over ``links`` of ids ``a, b``."""
    joined = connected_components(links)
    named = stored(classes.select("id", "key").join(joined, "id", "left")
                   .select("id", "key", F.coalesce("component_id", "id").alias("component")), "components")
    lowest = stored(named.groupBy("component").agg(F.min("key").alias("component_id")), "component-keys")
    return stored(named.join(lowest, "component").select("id", "component_id"), "component-names")


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
