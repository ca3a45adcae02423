"""Streaming jobs over the raw post stream: relay, keyword rules, word counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.isotime import iso_utc
from strata.functions.jsonparse import is_json
from strata.operators.asof import latest_before
from strata.operators.joins import bounded_broadcast
from strata.operators.neighbours import with_neighbour
from strata.operators.topn import top_n_per_group
from strata.plans.posts import is_blank, parse_posts
from strata.plans.words import UNICODE_SEPARATORS
from strata.session import checkpoint_root, work_dir
from strata.sources.schemas import POST_LINES
from strata.streaming.common import batches_written, file_stream, latest_batch, run_available, table_stream, write_batch

# Keyword rules of the sample job: (rule id, rule text), and the ids removed.
SAMPLE_RULES = [("1", "dalan el"), ("2", "#rin"), ("3", "zu ner"), ("4", "ven"), ("5", "mitor ka")]
SAMPLE_REMOVED = ["3"]

# Runs of Unicode white space.
SPACES = r"(?U)\s+"


def relay_batch(lines: DataFrame, topic: str) -> tuple[DataFrame, DataFrame]:
    """(forwarded, rejected) lines of one batch: blanks dropped, non-JSON rejected."""
    kept = lines.filter(~is_blank(F.col("value")))
    parsed = kept.withColumn("_ok", is_json(F.col("value")))
    forwarded = parsed.filter("_ok").select("line_id", F.lit(topic).alias("topic"), "value")
    rejected = (parsed.filter(~F.col("_ok"))
                .select("line_id", "value", F.lit("not valid JSON").alias("reject_reason")))
    return forwarded, rejected


def stream_relay(lines: DataFrame, topic: str, checkpoint: str, sink: str, rejects: str,
                 sink_format: str = "parquet", sink_options: dict[str, str] | None = None) -> DataFrame:
    """Forward every valid JSON line unchanged, without a key, to ``topic``.

    With ``sink_format="kafka"`` each batch is sent to Kafka (``value`` and
    ``topic`` columns; at-least-once); with a file format each batch replaces
    its own partition of ``sink``.  Invalid lines go to ``rejects``.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        forwarded, rejected = relay_batch(batch, topic)
        if sink_format == "kafka":
            (forwarded.select("topic", "value").write.format("kafka")
             .options(**(sink_options or {})).save())
        else:
            write_batch(forwarded, sink, batch_id, sink_format)
        write_batch(rejected, rejects, batch_id)

    query = (lines.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)
    if sink_format == "kafka":
        return lines.sparkSession.read.parquet(rejects)
    columns = "line_id bigint, topic string, value string"
    return lines.sparkSession.read.schema(columns).format(sink_format).load(sink).drop("batch_id")


def post_words(posts: DataFrame) -> DataFrame:
    """Distinct lower-cased white-space separated words of each post line."""
    words = F.array_distinct(F.filter(F.split(F.lower(F.col("text")), SPACES), lambda w: w != ""))
    return posts.select("line_id", "post_id", F.explode(words).alias("word"))


def active_rules(rules: DataFrame, removed: DataFrame) -> DataFrame:
    """Rules minus removed ids, as (rule_id, word, words) with each rule's distinct words."""
    kept = rules.join(removed, "rule_id", "left_anti")
    words = F.array_distinct(F.filter(F.split(F.lower(F.col("value")), SPACES), lambda w: w != ""))
    return (kept.select("rule_id", words.alias("ws"))
            .filter(F.size("ws") > 0)
            .select("rule_id", F.explode("ws").alias("word"), F.size("ws").alias("words")))


def rule_matches(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """(line_id, post_id, rule_id) for each post line whose words include all of a rule's.

    Post words join rule words on the word itself, and a rule matches when
    the number of joined words equals its word count.
    """
    hits = post_words(posts).join(bounded_broadcast(rules), "word")
    return (hits.groupBy("line_id", "post_id", "rule_id", "words").agg(F.count(F.lit(1)).alias("found"))
            .filter(F.col("found") == F.col("words"))
            .select("line_id", "post_id", "rule_id"))


def stream_rule_filter(lines: DataFrame, rules: DataFrame | Callable[[], DataFrame],
                       removed: DataFrame | Callable[[], DataFrame], checkpoint: str, output: str) -> DataFrame:
    """Posts matching at least one active rule, one row per post line and rule.

    ``rules`` (``rule_id, value``) and ``removed`` (``rule_id``) may be
    functions returning the current tables; they are then read again for
    every micro-batch, so rules added or removed while the stream runs apply
    from the next batch on.
    """
    def current(table):
        return table() if callable(table) else table

    def emit(batch: DataFrame, batch_id: int) -> None:
        active = active_rules(current(rules), current(removed))
        write_batch(rule_matches(parse_posts(batch), active), output, batch_id)

    query = (lines.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)
    return lines.sparkSession.read.schema("line_id bigint, post_id string, rule_id string").parquet(output).drop("batch_id")


# A hashtag without its sign.
HASHTAG = r"#([\p{L}\p{N}_]+)"

# What a post's line adds to a count, or takes back from it.
CHANGES = "post_id string, line_id bigint, hour string, value string, change int, batch_id bigint"


def changes_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """All changes written by :func:`first_line_changes` under ``folder``, also those of posts without a value."""
    return spark.read.schema(CHANGES).parquet(f"{folder}/changes")


def first_line_changes(posts: DataFrame, folder: str) -> DataFrame:
    """A stream of what each post's first line adds (``hour, value, change``), from ``post_id, line_id, hour, value``.

    The first line of every post seen so far is kept in the state of a streaming
    aggregate, so a redelivered post adds nothing, in whichever batch and order its
    lines arrive.  A line that turns out to be earlier replaces what its post has
    added, which is looked up among the earlier changes.  All changes available now are
    written under ``folder`` and returned as a new stream of files, which a
    second query can aggregate further.
    """
    spark = posts.sparkSession
    # The current time is the same throughout a batch, also when the batch is run again.
    line = F.struct("line_id", "read_at", "hour", "value")
    firsts = (posts.withColumn("read_at", F.current_timestamp()).groupBy("post_id")
              .agg(F.min(line).alias("line"), F.min("read_at").alias("since"), F.max("read_at").alias("until"))
              .withColumn("now", F.current_timestamp()))

    def emit(batch: DataFrame, batch_id: int) -> None:
        changed = (batch.filter(F.col("line.read_at") == F.col("now"))
                   .select("post_id", "line.line_id", "line.hour", "line.value", F.lit(1).alias("change"),
                           ((F.col("since") != F.col("now")) | (F.col("until") != F.col("now"))).alias("known"))).persist()
        changes, known = changed.drop("known"), changed.filter("known").select("post_id")
        if not known.isEmpty():
            earlier = changes_so_far(spark, folder).filter((F.col("batch_id") < batch_id) & (F.col("change") == 1))
            replaced = (earlier.join(known, "post_id", "left_semi").groupBy("post_id")
                        .agg(F.min(F.struct("line_id", "hour", "value")).alias("line")))
            changes = changes.unionByName(replaced.select("post_id", "line.*", F.lit(-1).alias("change")))
        write_batch(changes, f"{folder}/changes", batch_id)
        changed.unpersist()

    run_available(firsts.writeStream.outputMode("update").foreachBatch(emit)
                  .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    changes = file_stream(spark, f"{folder}/changes", spark.createDataFrame([], CHANGES).schema)
    return changes.filter("value != ''").select("hour", "value", "change")


def stream_post_word_count(lines: DataFrame, folder: str) -> DataFrame:
    """Word counts over distinct posts, each with the text of its first line, across batches and restarts.

    State, checkpoints and results are kept under ``folder``.
    """
    posts = parse_posts(lines).select("post_id", "line_id", F.lit("").alias("hour"), F.col("text").alias("value"))
    words = (first_line_changes(posts, f"{folder}/first")
             .select(F.explode(F.split(F.lower("value"), UNICODE_SEPARATORS)).alias("word"), "change").filter("word != ''"))
    counts = words.groupBy("word").agg(F.sum("change").alias("count"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter("count > 0"), f"{folder}/counts", batch_id)

    query = (counts.writeStream.outputMode("complete").foreachBatch(emit)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    return latest_batch(lines.sparkSession, f"{folder}/counts", "word string, count bigint")


def stream_trending_hashtags(lines: DataFrame, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` hashtags that most posts of each hour use, kept current over the stream.

    A post counts in the hour in which its first line arrived, once for each of its
    hashtags, whatever their case.  Posts' first lines and one counter per hour and hashtag
    are kept in state; after every batch the whole ranking is written, and the
    latest one is the current answer.  Everything is kept under ``folder``, where a
    restart goes on.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), F.lit(1)), F.lower))
    posts = parse_posts(lines).select(
        "post_id", "line_id", F.date_trunc("hour", "received_at").cast("timestamp_ntz").cast("string").alias("hour"),
        F.coalesce(F.concat_ws(" ", tags), F.lit("")).alias("value"))
    counts = (first_line_changes(posts, f"{folder}/first")
              .select("hour", F.explode(F.split("value", " ")).alias("hashtag"), "change")
              .groupBy("hour", "hashtag").agg(F.sum("change").alias("posts")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        best = top_n_per_group(batch.filter("posts > 0"), ["hour"], "posts", n, "row_number", tie_break=["hashtag"])
        write_batch(best.withColumn("hour", F.col("hour").cast("timestamp_ntz")), f"{folder}/ranked", batch_id)

    query = (counts.writeStream.outputMode("complete").foreachBatch(emit)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    return latest_batch(lines.sparkSession, f"{folder}/ranked", "hour timestamp_ntz, hashtag string, posts bigint, rank int")


# A silence longer than this ends an author's session, in seconds.
SILENCE = 30 * 60
SESSIONS = "author_id string, started timestamp, ended timestamp, posts bigint"


def sessions_of(posts: DataFrame, silence: int = SILENCE) -> DataFrame:
    """Each author's sessions from ``author_id, at, posts``: runs of posts no more than ``silence`` seconds apart."""
    counted = posts.groupBy("author_id", "at").agg(F.sum("posts").alias("posts")).filter("posts > 0")
    compared = with_neighbour(counted, "author_id", ["at"], {"_before": "at"})
    begins = F.col("_before").isNull() | (F.unix_micros("at") - F.unix_micros("_before") > silence * 1_000_000)
    # The last beginning up to a post names its session.
    starts = latest_before(compared.withColumns({"begins": begins, "order": F.unix_micros("at")}).checkpoint(eager=True),
                           "author_id", "order", "at", "begins", out="_started")
    return (starts.groupBy("author_id", F.when(F.col("begins"), F.col("at")).otherwise(F.col("_started")).alias("started"))
            .agg(F.max("at").alias("ended"), F.sum("posts").alias("posts")))


def stream_author_sessions(lines: DataFrame, folder: str, silence: int = SILENCE) -> DataFrame:
    """When each author posted, in sessions that end with a long silence, kept current over the stream.

    A post counts at the time that its first line says it was written, however
    late it arrives, and may then extend a session or join two.  Each batch works out
    the sessions of its own authors anew from all their posts, and an author's
    latest ones count.  Everything is kept under ``folder``, where a restart goes on.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    written = F.unix_micros(iso_utc(F.col("created_at"))).cast("string")
    posts = parse_posts(lines).select(
        "post_id", "line_id", F.coalesce(F.when(F.col("author_id").isNotNull(), written), F.lit("")).alias("hour"),
        F.when(F.col("author_id").isNotNull() & written.isNotNull(), F.concat(F.lit("@"), F.col("author_id"))).alias("value"))
    changes = first_line_changes(posts.withColumn("value", F.coalesce("value", F.lit(""))), f"{folder}/first")

    def posts_of(changes: DataFrame) -> DataFrame:
        return changes.select(F.substring("value", 2, 1 << 30).alias("author_id"),
                              F.timestamp_micros(F.col("hour").cast("bigint")).alias("at"), F.col("change").cast("bigint").alias("posts"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        authors = posts_of(batch).select("author_id").distinct()
        everything = posts_of(changes_so_far(spark, f"{folder}/first").filter("value != ''"))
        sessions = sessions_of(everything.join(authors, "author_id", "left_semi"), silence)
        # An author whose posts were all taken back keeps a row without a session.
        write_batch(authors.join(sessions, "author_id", "left"), f"{folder}/sessions", batch_id)

    run_available(changes.writeStream.foreachBatch(emit).option("checkpointLocation", f"{folder}/checkpoint")
                  .trigger(availableNow=True).start())
    rows = batches_written(spark, f"{folder}/sessions", f"{SESSIONS}, batch_id bigint")
    latest = rows.groupBy("author_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["author_id", "batch_id"]).filter("posts > 0").select("author_id", "started", "ended", "posts")


def _post_stream(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, "post_lines", POST_LINES)


def _rules(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rules = spark.createDataFrame(SAMPLE_RULES, "rule_id string, value string")
    removed = spark.createDataFrame([(r,) for r in SAMPLE_REMOVED], "rule_id string")
    return rules, removed


def stream_relay_job(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "stream_relay")
    return stream_relay(_post_stream(spark, root), "sample-posts", f"{folder}/checkpoint", f"{folder}/topic",
                        f"{folder}/rejects")


def stream_rule_filter_job(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "stream_rule_filter")
    rules, removed = _rules(spark, root)
    return stream_rule_filter(_post_stream(spark, root), rules, removed, f"{folder}/checkpoint", f"{folder}/matches")


def stream_post_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_post_word_count(_post_stream(spark, root), work_dir(spark, "stream_post_word_count"))


def stream_trending_hashtags_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_trending_hashtags(_post_stream(spark, root), work_dir(spark, "stream_trending_hashtags"))


def stream_author_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_author_sessions(_post_stream(spark, root), work_dir(spark, "stream_author_sessions"))


FIRST_LINES_CTE = r"""
WITH p AS (
  SELECT line_id, received_at, trim(value, E' \t\r\n')::JSON AS j FROM post_lines
  WHERE json_valid(trim(value, E' \t\r\n')) AND json_type(trim(value, E' \t\r\n')::JSON) = 'OBJECT'),
r AS (SELECT *, row_number() OVER (PARTITION BY json_extract_string(j, '$.data.id') ORDER BY line_id) AS nth FROM p
      WHERE json_extract_string(j, '$.data.id') IS NOT NULL),
d AS (SELECT received_at, json_extract_string(j, '$.data.id') AS id, json_extract_string(j, '$.data.text') AS text,
             json_extract_string(j, '$.data.author_id') AS author_id, json_extract_string(j, '$.data.created_at') AS written
      FROM r WHERE nth = 1)
"""

STREAM_TRENDING_HASHTAGS_SQL = FIRST_LINES_CTE + r"""
, t AS (SELECT DISTINCT id, date_trunc('hour', received_at) AS hour, lower(unnest(regexp_extract_all(text, '#([\pL\pN_]+)', 1))) AS hashtag
        FROM d),
c AS (SELECT hour, hashtag, count(*) AS posts FROM t GROUP BY 1, 2)
SELECT hour, hashtag, posts, CAST(row_number() OVER (PARTITION BY hour ORDER BY posts DESC, hashtag) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""

STREAM_AUTHOR_SESSIONS_SQL = FIRST_LINES_CTE + r"""
, w AS (SELECT author_id, try_strptime(written, '%Y-%m-%dT%H:%M:%S.%fZ') AS sent FROM d
        WHERE author_id IS NOT NULL AND regexp_full_match(written, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[.]\d{1,6}Z')),
s AS (SELECT *, coalesce(sent - lag(sent) OVER a > INTERVAL 30 MINUTE, true) AS begins FROM w WHERE sent IS NOT NULL
      WINDOW a AS (PARTITION BY author_id ORDER BY sent)),
n AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY author_id ORDER BY sent RANGE UNBOUNDED PRECEDING) AS nth FROM s)
SELECT author_id, min(sent) AS started, max(sent) AS ended, count(*) AS posts FROM n GROUP BY author_id, nth
"""
