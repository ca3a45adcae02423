"""Artist ETL over stored top-artist API responses.

A response body is ``{"items": [{"name", "genres": [...], "popularity",
"followers": {"total"}, "id"}, ...]}``; error bodies have no ``items``.  The
daily load flattens every usable response to one row per genre, fills gaps
with fixed defaults, numbers the rows and appends them as a snapshot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.jsonparse import with_parsed
from strata.operators.neighbours import with_neighbour
from strata.operators.rowids import assign_row_ids
from strata.session import checkpoint_root, work_dir
from strata.sources.files import read_table

ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("followers", T.StructType([T.StructField("total", T.LongType())])),
    T.StructField("id", T.StringType()),
])
BODY = T.StructType([T.StructField("items", T.ArrayType(ITEM))])

# Filler for missing text, spelled as the stored artists table has always had it.
MISSING_TEXT = "Undefinded"
DEFAULTS = {"artist_name": MISSING_TEXT, "genre": MISSING_TEXT, "popularity": 0, "followers_amount": 0}


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Responses with ``items`` parsed (null unless the body is a JSON object with an items array)."""
    return with_parsed(responses, F.col("body"), BODY, "_b").withColumn("items", F.col("_b.items")).drop("_b")


def artist_flatten(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``items`` of every usable response."""
    return flatten_items(parse_bodies(responses), keep)


def flatten_items(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``items`` of responses that are parsed already."""
    item = F.col("item")
    return (parsed.filter(F.col("items").isNotNull())
            .select(*keep, "response_id", F.posexplode("items").alias("pos", "item"))
            .select(*keep, "response_id", (F.col("pos") + 1).cast("int").alias("item_pos"),
                    item["name"].alias("artist_name"), item["genres"].alias("genres"),
                    item["popularity"].alias("popularity"),
                    item["followers"]["total"].cast("bigint").alias("followers_amount"),
                    item["id"].alias("artist_id")))


def artist_explode_genres(artists: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per genre; an empty or null list keeps one row with null genre."""
    return (artists.select(*keep, "response_id", "item_pos", "artist_name", "popularity", "followers_amount",
                           F.posexplode_outer("genres").alias("gpos", "genre"))
            .select(*keep, "response_id", "item_pos",
                    (F.col("gpos") + 1).cast("int").alias("genre_pos"),
                    "artist_name", "genre", "popularity", "followers_amount"))


def fill_missing(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Replace nulls by per-column defaults; empty strings are kept."""
    return df.fillna(defaults or DEFAULTS)


def check_not_empty(responses: DataFrame) -> DataFrame:
    """Per response: number of items (0 without a usable items array) and whether it is > 0."""
    n = F.coalesce(F.size("items"), F.lit(0)).cast("bigint")
    return (parse_bodies(responses)
            .select("response_id", F.when(F.col("items").isNull(), F.lit(0)).otherwise(n).cast("bigint")
                    .alias("row_count"))
            .withColumn("is_valid", F.col("row_count") > 0))


def artist_latest_snapshot(responses: DataFrame) -> DataFrame:
    """Latest values per artist id: newest fetch, then greatest response id, then first position."""
    items = artist_flatten(responses, keep=("fetched_at",)).filter(F.col("artist_id").isNotNull())
    newest = F.max_by(F.struct("fetched_at", "artist_name", "genres", "popularity", "followers_amount"),
                      F.struct("fetched_at", "response_id", (-F.col("item_pos")).alias("neg_pos")))
    return (items.groupBy("artist_id").agg(newest.alias("v"))
            .select("artist_id", "v.fetched_at", "v.artist_name", "v.genres", "v.popularity",
                    "v.followers_amount"))


def artist_genre_counts(responses: DataFrame) -> DataFrame:
    """Distinct artists and (item, genre) occurrences per exact genre text."""
    pairs = (artist_flatten(responses).filter(F.col("artist_id").isNotNull())
             .select("artist_id", F.explode("genres").alias("genre"))
             .filter(F.col("genre").isNotNull()))
    per_artist = pairs.groupBy("genre", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    return per_artist.groupBy("genre").agg(F.count(F.lit(1)).alias("artists"), F.sum("n").alias("items"))


def artist_list_changes(responses: DataFrame) -> DataFrame:
    """Artists that entered, left, rose or fell between each account's consecutive usable responses.

    An artist's place in a list is its first one there; items without an id are
    ignored, and an empty list is a list.  The earlier list is handed on to the
    later response, where both meet by response and artist, so that no account's
    history is gathered in one task.
    """
    checkpoint_root(responses.sparkSession)
    usable = (parse_bodies(responses).filter(F.col("items").isNotNull())
              .select("account_id", "response_id", "fetched_at", "items").checkpoint(eager=True))
    places = (flatten_items(usable).filter(F.col("artist_id").isNotNull())
              .groupBy("response_id", "artist_id").agg(F.min("item_pos").alias("place")))
    lists = with_neighbour(usable.select("account_id", "response_id", "fetched_at"), "account_id", ["fetched_at", "response_id"],
                           {"before": "response_id"}).filter(F.col("before").isNotNull())
    none = F.lit(None).cast("int")
    sides = lists.select("account_id", "response_id", F.explode(F.array(
        F.struct(F.col("before").alias("of"), F.lit(False).alias("late")),
        F.struct(F.col("response_id").alias("of"), F.lit(True).alias("late")))).alias("side"))
    met = (places.withColumnRenamed("response_id", "of")
           .join(sides.select("account_id", "response_id", "side.*"), "of")
           .groupBy("account_id", "response_id", "artist_id")
           .agg(F.max(F.when(F.col("late"), none).otherwise(F.col("place"))).alias("old_position"),
                F.max(F.when(F.col("late"), F.col("place"))).alias("new_position")))
    old, new = F.col("old_position"), F.col("new_position")
    change = F.when(old.isNull(), "entered").when(new.isNull(), "left").when(new < old, "up").otherwise("down")
    return (met.filter(~old.eqNullSafe(new))
            .select("account_id", "response_id", "artist_id", "old_position", "new_position", change.alias("change")))


def _last_key(spark: SparkSession, target: str) -> int:
    try:
        value = spark.read.parquet(target).agg(F.max("my_top_artist")).first()[0]
    except AnalysisException:
        return 0
    return int(value or 0)


def artist_load(responses: DataFrame, target: str, quarantine: str | None = None) -> DataFrame:
    """Append every usable, non-empty response to ``target`` as numbered rows.

    Rows are numbered from one past the largest stored ``my_top_artist`` in
    order of fetch time, response, item position and genre position.
    Responses without items are skipped; unusable bodies go to
    ``quarantine`` with a reason.  Returns the appended rows.
    """
    spark = responses.sparkSession
    checkpoint_root(spark)
    parsed = parse_bodies(responses).checkpoint(eager=True)
    if quarantine is not None:
        (parsed.filter(F.col("items").isNull())
         .select("response_id", "fetched_at", "status", "body",
                 F.lit("no items array in body").alias("reject_reason"))
         .write.mode("append").parquet(quarantine))
    rows = fill_missing(artist_explode_genres(flatten_items(parsed, keep=("fetched_at",)), keep=("fetched_at",)))
    numbered = assign_row_ids(rows, ["fetched_at", "response_id", "item_pos", "genre_pos"],
                              start=_last_key(spark, target) + 1, id_col="my_top_artist")
    out = numbered.select("my_top_artist", "artist_name", F.col("genre").alias("artist_genre"),
                          F.col("popularity").alias("artist_popularity"),
                          F.col("followers_amount").alias("artist_followers_amount"))
    if out.isEmpty():
        return out
    out.write.mode("append").parquet(target)
    return out


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "artist_responses")


def artist_flatten_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_flatten(_responses(spark, root)).drop("artist_id")


def artist_explode_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_explode_genres(artist_flatten(_responses(spark, root)))


def artist_fill_missing_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_missing(artist_explode_genres(artist_flatten(_responses(spark, root))))


def check_not_empty_job(spark: SparkSession, root: str) -> DataFrame:
    return check_not_empty(_responses(spark, root))


def artist_latest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_latest_snapshot(_responses(spark, root))


def artist_genre_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_genre_counts(_responses(spark, root))


def artist_list_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_list_changes(_responses(spark, root))


def artist_load_job(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "artist_load")
    return artist_load(_responses(spark, root), f"{folder}/artists", f"{folder}/quarantine")


ITEMS_CTE = """
WITH parsed AS (
  SELECT response_id, fetched_at, body::JSON AS b FROM artist_responses
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.items') = 'ARRAY'),
items AS (
  SELECT response_id, fetched_at, CAST(generate_subscripts(json_extract(b, '$.items[*]'), 1) AS INTEGER) AS item_pos,
         unnest(json_extract(b, '$.items[*]')) AS it
  FROM parsed),
flat AS (
  SELECT response_id, fetched_at, item_pos, it->>'name' AS artist_name,
         CAST(it->'genres' AS VARCHAR[]) AS genres, CAST(it->>'popularity' AS INTEGER) AS popularity,
         CAST(it->'followers'->>'total' AS BIGINT) AS followers_amount, it->>'id' AS artist_id
  FROM items)
"""

ARTIST_FLATTEN_SQL = ITEMS_CTE + """
SELECT response_id, item_pos, artist_name, genres, popularity, followers_amount FROM flat
"""

CHECK_NOT_EMPTY_SQL = """
SELECT response_id,
       CAST(CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.items') = 'ARRAY'
                 THEN json_array_length(body::JSON, '$.items') ELSE 0 END AS BIGINT) AS row_count,
       CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.items') = 'ARRAY'
                 THEN json_array_length(body::JSON, '$.items') ELSE 0 END > 0 AS is_valid
FROM artist_responses
"""

ARTIST_GENRE_COUNTS_SQL = ITEMS_CTE + """
, g AS (SELECT artist_id, unnest(genres) AS genre FROM flat WHERE artist_id IS NOT NULL)
SELECT genre, count(DISTINCT artist_id) AS artists, count(*) AS items FROM g WHERE genre IS NOT NULL GROUP BY 1
"""

ARTIST_LIST_CHANGES_SQL = ITEMS_CTE + """
, r AS (SELECT account_id, p.response_id, lag(p.response_id) OVER (PARTITION BY account_id ORDER BY p.fetched_at, p.response_id) AS before
        FROM parsed p JOIN artist_responses a ON a.response_id = p.response_id),
l AS (SELECT response_id, artist_id, min(item_pos) AS place FROM flat WHERE artist_id IS NOT NULL GROUP BY 1, 2),
old AS (SELECT r.account_id, r.response_id, l.artist_id, l.place FROM r JOIN l ON l.response_id = r.before),
new AS (SELECT r.account_id, r.response_id, l.artist_id, l.place FROM r JOIN l ON l.response_id = r.response_id
        WHERE r.before IS NOT NULL)
SELECT account_id, response_id, artist_id, old.place AS old_position, new.place AS new_position,
       CASE WHEN old.place IS NULL THEN 'entered' WHEN new.place IS NULL THEN 'left'
            WHEN new.place < old.place THEN 'up' ELSE 'down' END AS change
FROM old FULL JOIN new USING (account_id, response_id, artist_id) WHERE old.place IS DISTINCT FROM new.place
"""
