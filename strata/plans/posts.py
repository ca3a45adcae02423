"""Jobs over the raw lines of a post stream (``line_id, received_at, value``).

A line is a post when, trimmed, it is a JSON object with a non-null
``data.id``; keep-alive blanks and truncated lines are not posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.jsonparse import with_parsed
from strata.operators.skew import shuffle_parts
from strata.plans.words import UNICODE_SEPARATORS
from strata.sources.files import read_table

POST = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ])),
])
# Leading or trailing white space, including carriage returns and tabs.
EDGE_SPACE = r"^\s+|\s+$"


def trimmed(value: Column) -> Column:
    return F.regexp_replace(value, EDGE_SPACE, "")


def is_blank(value: Column) -> Column:
    return trimmed(value) == ""


def parse_posts(lines: DataFrame) -> DataFrame:
    """Valid post lines with ``post_id``, ``text``, ``author_id`` and ``created_at`` added."""
    return (with_parsed(lines, trimmed(F.col("value")), POST, "_p")
            .filter(F.col("_p.data.id").isNotNull())
            .withColumn("post_id", F.col("_p.data.id"))
            .withColumn("text", F.col("_p.data.text"))
            .withColumn("author_id", F.col("_p.data.author_id"))
            .withColumn("created_at", F.col("_p.data.created_at"))
            .drop("_p"))


def text_word_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Unicode lower-case, split on non-word runs, drop empty words, count."""
    return (texts.select(F.explode(F.split(F.lower(F.col(column)), UNICODE_SEPARATORS)).alias("word"))
            .filter(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id with the text of its earliest line."""
    return posts.groupBy("post_id").agg(F.min_by("text", "line_id").alias("text"))


def post_word_count(lines: DataFrame) -> DataFrame:
    """Word frequencies over distinct posts (a redelivered post counts once).

    Posts are dealt over all tasks by id, so that few long texts do not end up in one.
    """
    posts = parse_posts(lines).select("post_id", "line_id", "text").repartition(shuffle_parts(lines.sparkSession), "post_id")
    return text_word_counts(distinct_posts(posts))


def post_distinct_authors_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival day: exact valid lines and a HyperLogLog count of distinct authors."""
    return (parse_posts(lines).groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.approx_count_distinct("author_id", rsd).alias("authors")))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_lines")


def post_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return post_word_count(_lines(spark, root))


def post_distinct_authors_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return post_distinct_authors_approx(_lines(spark, root))


POST_WORD_COUNT_SQL = r"""
WITH v AS (
  SELECT line_id, trim(value, E' \t\r\n') AS t FROM post_lines),
p AS (
  SELECT line_id, t FROM v
  WHERE t <> '' AND json_valid(t) AND json_type(t) = 'OBJECT' AND json_extract_string(t, '$.data.id') IS NOT NULL),
d AS (SELECT json_extract_string(t, '$.data.id') AS id, arg_min(json_extract_string(t, '$.data.text'), line_id) AS text
      FROM p GROUP BY 1),
w AS (SELECT unnest(regexp_split_to_array(lower(text), '[^\pL\pN_]+')) AS word FROM d WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY 1
"""
