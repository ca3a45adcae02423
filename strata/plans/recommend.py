"""Movie recommendations: a factor model of ratings, and each user's best unrated movies by it.

The model predicts a rating as the mean, plus how much milder the user and better
liked the movie is than others, plus how well the user's and the movie's
factors agree.  It is kept as two tables, one of users and one of movies.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.operators.rowids import assign_row_ids
from strata.plans.ratings import fold_blocks
from strata.session import checkpoint_root, work_dir
from strata.sources.files import read_table

log = logging.getLogger("strata")

# Ratings worth of doubt about a user's or a movie's mean.
DAMPING = 10.0
RANK = 8
# Movies that are held in memory and compared with the users at a time.
SLAB = 250_000
# Movies compared in one step; after each, users may turn out to need no more.
STEP = 2048


def _biases(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Damped mean of what is ``left`` of the ratings of each ``key``."""
    return rows.groupBy(key).agg((F.sum("left") / (F.count(F.lit(1)) + DAMPING)).alias(name))


def fit_ratings(train: DataFrame, folder: str, rank: int = RANK, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Fit the model on ``train`` (``user_id, movie_id, rating``) and save it under ``folder``.

    Returns its tables, read back: ``users`` (``user_id, base, factors``) and
    ``movies`` (``movie_id, base, factors``).  A user's base holds the mean.
    """
    spark = train.sparkSession
    checkpoint_root(spark)
    rated = train.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"))
    mean = rated.agg(F.coalesce(F.avg("rating"), F.lit(0.0))).first()[0]
    centred = rated.withColumn("left", F.col("rating") - mean)
    movies = assign_row_ids(_biases(centred, "movie_id", "liked"), ["movie_id"], id_col="movie").checkpoint(eager=True)
    centred = centred.join(movies, "movie_id").withColumn("left", F.col("left") - F.col("liked"))
    users = assign_row_ids(_biases(centred, "user_id", "mild"), ["user_id"], id_col="user").checkpoint(eager=True)
    rest = (centred.join(users, "user_id")
            .select(F.col("user").cast("int").alias("user"), F.col("movie").cast("int").alias("movie"),
                    (F.col("left") - F.col("mild")).cast("float").alias("left")).checkpoint(eager=True))
    if rest.isEmpty():
        none = spark.createDataFrame([], "id int, features array<float>")
        user_factors = movie_factors = none
    else:
        model = ALS(rank=rank, maxIter=8, regParam=0.3, userCol="user", itemCol="movie", ratingCol="left", seed=seed,
                    coldStartStrategy="nan").fit(rest)
        user_factors, movie_factors = model.userFactors, model.itemFactors
    (users.join(user_factors, F.col("user") == F.col("id"))
     .select("user_id", (F.lit(mean) + F.col("mild")).alias("base"), F.col("features").alias("factors"))
     .write.parquet(f"{folder}/users"))
    (movies.join(movie_factors, F.col("movie") == F.col("id"))
     .select("movie_id", F.col("liked").alias("base"), F.col("features").alias("factors"))
     .write.parquet(f"{folder}/movies"))
    return load_model(spark, folder)


def load_model(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The user and movie tables of a saved model."""
    return (spark.read.schema("user_id long, base double, factors array<float>").parquet(f"{folder}/users"),
            spark.read.schema("movie_id long, base double, factors array<float>").parquet(f"{folder}/movies"))


def recommend(users: DataFrame, movies: DataFrame, rated: DataFrame, k: int = 10, slab: int = SLAB) -> DataFrame:
    """``user_id, movie_id, predicted_rating, rank``: each user's ``k`` best movies that have no row in ``rated``.

    Movies are ordered by the highest rating that any user could give them, and
    users take them in that order, many users and movies at a time.  They stop once no
    movie further on can beat their ``k`` best, so that most pairs are never formed.  At most ``slab``
    movies are in memory; more are taken in turns, in which users carry on
    with the best that they have.  Ties go to the smaller movie id.
    """
    spark = users.sparkSession
    checkpoint_root(spark)
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda s, x: s + x * x))
    reach = users.agg(F.coalesce(F.max(length), F.lit(0.0))).first()[0]
    movies = movies.withColumn("most", F.col("base") + length * reach)
    ranked = assign_row_ids(movies, [F.desc("most"), "movie_id"], start=0, id_col="place").checkpoint(eager=True)
    total = ranked.count()
    seen = rated.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    state = (users.join(seen, "user_id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>")))
             .withColumns({"best": F.array().cast("array<bigint>"), "scores": F.array().cast("array<double>")}))
    for start in range(0, total, slab):
        part = ranked.filter(F.col("place").between(start, start + slab - 1)).orderBy("place").toPandas()
        held = spark.sparkContext.broadcast((
            part["movie_id"].to_numpy(), part["base"].to_numpy(), np.array(part["factors"].tolist(), dtype=np.float64),
            part["most"].to_numpy()))
        state = state.mapInArrow(_compare(held, k), state.schema).checkpoint(eager=True)
    pairs = F.explode(F.arrays_zip("best", "scores", F.sequence(F.lit(1), F.size("best"))))
    return (state.filter(F.size("best") > 0).select("user_id", pairs.alias("p"))
            .select("user_id", F.col("p.best").alias("movie_id"), F.col("p.scores").alias("predicted_rating"),
                    F.col("p")["2"].alias("rank")))


def _compare(held, k: int):
    """A step over user rows that extends their ``best`` movies and ``scores`` by those in ``held``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, liked, factors, most = held.value
        by_id = np.argsort(ids)
        for batch in batches:
            if not batch.num_rows:
                continue
            base = batch.column("base").to_numpy()
            own = np.array(batch.column("factors").to_pylist(), dtype=np.float64)
            seen, best, scores = ([np.array(x) for x in batch.column(c).to_pylist()] for c in ("seen", "best", "scores"))
            hidden = []
            for movies in seen:
                at = np.minimum(np.searchsorted(ids, movies, sorter=by_id), len(ids) - 1) if len(movies) else np.zeros(0, dtype=int)
                hidden.append(np.sort(by_id[at][ids[by_id[at]] == movies]) if len(movies) else at)
            going = np.arange(len(base))
            for start in range(0, len(ids), STEP):
                going = np.array([u for u in going if len(best[u]) < k or base[u] + most[start] >= scores[u][-1]], dtype=int)
                if not len(going):
                    break
                stop = min(len(ids), start + STEP)
                found = base[going, None] + liked[start:stop] + own[going] @ factors[start:stop].T
                for u, row in zip(going, found):
                    a, b = np.searchsorted(hidden[u], (start, stop))
                    row[hidden[u][a:b] - start] = -np.inf
                    some = np.flatnonzero(row >= (np.partition(row, -k)[-k] if len(row) > k else -np.inf))
                    some = some[row[some] > -np.inf]
                    movies = np.concatenate([best[u], ids[start + some]]).astype(np.int64)
                    rating = np.concatenate([scores[u], row[some]])
                    order = np.lexsort([movies, -rating])[:k]
                    best[u], scores[u] = movies[order], rating[order]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["best"] = pa.array([x.astype(np.int64) for x in best], pa.list_(pa.int64()))
            columns["scores"] = pa.array([x.astype(np.float64) for x in scores], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def recommendation_gain(recommended: DataFrame, held_out: DataFrame) -> DataFrame:
    """One row: the mean rating of all ``held_out`` rows, that of those recommended, and how many each are."""
    hit = held_out.join(recommended.select("user_id", "movie_id", F.lit(True).alias("hit")), ["user_id", "movie_id"], "left")
    return hit.agg(F.count(F.lit(1)).alias("held_out"), F.avg("rating").alias("mean_rating"), F.count("hit").alias("recommended"),
                   F.avg(F.when(F.col("hit"), F.col("rating"))).alias("recommended_rating"))


def movie_recommendations(ratings: DataFrame, movies: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """Ten movies for every user from a model of all but the latest fifth of the ratings.

    The model is saved under ``folder``, and so is its report, which compares the
    held-out ratings of recommended movies with all held-out ones.  Users and
    movies count from their first rating before the held-out ones.
    """
    checkpoint_root(ratings.sparkSession)
    blocks = fold_blocks(ratings, 5).checkpoint(eager=True)
    train, held_out = blocks.filter("block < 5"), blocks.filter("block = 5")
    best = recommend(*fit_ratings(train, f"{folder}/model"), train, k)
    recommendation_gain(best, held_out).write.json(f"{folder}/report")
    log.info("saved the rating model and its report under %s", folder)
    titles = bounded_broadcast(movies.select("movie_id", F.col("movie_title").alias("title")))
    return best.join(titles, "movie_id", "left").select("user_id", "movie_id", "title", "predicted_rating", "rank")


def movie_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_recommendations(read_table(spark, root, "taste_ratings"), read_table(spark, root, "movies"),
                                 work_dir(spark, "movie_recommendations"))
