"""Word counts over text, with ASCII or Unicode word splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.spread import spread
from strata.sources.files import read_table

# Runs of characters that are not ASCII letters, digits or underscore.
ASCII_SEPARATORS = r"[^A-Za-z0-9_]+"
# Runs of characters that are not Unicode letters, digits or underscore.
UNICODE_SEPARATORS = r"[^\p{L}\p{N}_]+"
NON_ASCII = r"[^\x00-\x7F]"


def words(text, separators: str):
    """Exploded non-empty pieces of ``text`` split on ``separators``."""
    return F.explode(F.split(text, separators))


def word_count_ascii(lines: DataFrame, column: str = "value", keep_empty: bool = False) -> DataFrame:
    """Split on ASCII non-word runs, lower-case, count; empty pieces dropped unless kept."""
    pieces = (spread(lines).select(words(F.col(column), ASCII_SEPARATORS).alias("piece"))
              .select(F.lower("piece").alias("word")))
    if not keep_empty:
        pieces = pieces.filter(F.col("word") != "")
    return pieces.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_unicode(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lower-case with Unicode rules, split on Unicode non-word runs, count.

    Each counted word's label then loses its non-ASCII characters; counts are
    not merged, so two words can end with one label.  Empty labels are dropped.
    """
    counts = (spread(lines).select(words(F.lower(F.col(column)), UNICODE_SEPARATORS).alias("word"))
              .filter(F.col("word") != "")
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return (counts.select(F.regexp_replace("word", NON_ASCII, "").alias("word"), "count")
            .filter(F.col("word") != ""))


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select(F.col("text").alias("value"))


def word_count_ascii_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count_ascii(_texts(spark, root))


def word_count_unicode_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count_unicode(_texts(spark, root))


WORD_COUNT_ASCII_SQL = r"""
SELECT lower(w) AS word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS w FROM documents WHERE text IS NOT NULL)
WHERE w <> '' GROUP BY 1
"""

WORD_COUNT_UNICODE_SQL = r"""
WITH c AS (
  SELECT w, count(*) AS n
  FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^\pL\pN_]+')) AS w FROM documents WHERE text IS NOT NULL)
  WHERE w <> '' GROUP BY 1)
SELECT regexp_replace(w, '[^\x00-\x7F]', '', 'g') AS word, n AS count FROM c
WHERE regexp_replace(w, '[^\x00-\x7F]', '', 'g') <> ''
"""
