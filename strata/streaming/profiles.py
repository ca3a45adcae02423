"""Profile service state carried across micro-batches of the request log."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.plans.profiles import profile_outcomes, profile_snapshot
from strata.session import checkpoint_root, work_dir
from strata.sources.schemas import PROFILE_REQUESTS
from strata.streaming.common import run_available, table_stream, write_batch

OUTCOMES = "seq bigint, user_id string, op string, status string, name string, email string, age int"
# The last request applied for each user of a batch, and the record that it left, if any.
STATE = "user_id string, last_seq bigint, exists boolean, name string, email string, age int, batch_id bigint"
# Status of a request whose seq is at or below the last one applied for its user.
STALE = "STALE"


def known_users(spark: SparkSession, path: str, users: DataFrame, batch_id: int) -> DataFrame:
    """What earlier batches left of ``users``: ``user_id, last_seq, exists, name, email, age``."""
    try:
        state = spark.read.schema(STATE).parquet(path)
    except AnalysisException:
        state = spark.createDataFrame([], STATE)
    latest = F.max_by(F.struct("last_seq", "exists", "name", "email", "age"), "batch_id")
    return (state.filter(F.col("batch_id") < batch_id).join(users, "user_id", "left_semi")
            .groupBy("user_id").agg(latest.alias("s")).select("user_id", "s.*"))


def stream_profile_state(requests: DataFrame, folder: str) -> DataFrame:
    """Per-request outcomes, with each user's record and last applied seq carried from batch to batch.

    A stored record enters the next batch as a create before the user's new
    requests; the batch is then replayed like a whole log, which splits busy users
    over tasks.  Only users of the batch are looked up and written, and each batch
    replaces its own earlier output if it runs again.  Everything is kept under ``folder``.
    """
    spark = requests.sparkSession
    checkpoint_root(spark)
    fields = ["seq", "received_at", "op", "user_id", "name", "email", "age"]

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*fields).checkpoint(eager=True)
        firsts = batch.groupBy("user_id").agg(F.min("seq").alias("first_seq"))
        known = known_users(spark, f"{folder}/state", firsts.select("user_id"), batch_id).checkpoint(eager=True)
        # Few users send late requests, so that a batch is seldom shuffled to find these.
        behind = known.join(firsts, "user_id").filter("first_seq <= last_seq").select("user_id", "last_seq").checkpoint(eager=True)
        placed = batch.join(bounded_broadcast(behind), "user_id", "left")
        late = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
        carried = known.filter("exists").select(
            F.col("last_seq").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit("create").alias("op"),
            "user_id", "name", "email", "age")
        log = placed.filter(~late).select(*fields).unionByName(carried).checkpoint(eager=True)
        outcomes = profile_outcomes(log).join(carried.select("user_id", "seq"), ["user_id", "seq"], "left_anti")
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("name", "string"), ("email", "string"), ("age", "int"))]
        stale = placed.filter(late).select("seq", "user_id", F.lower(F.trim("op")).alias("op"), F.lit(STALE).alias("status"), *nothing)
        write_batch(outcomes.unionByName(stale), f"{folder}/outcomes", batch_id)
        last = log.groupBy("user_id").agg(F.max("seq").alias("last_seq"))
        write_batch(last.join(profile_snapshot(log).withColumn("exists", F.lit(True)), "user_id", "left")
                    .select("user_id", "last_seq", F.coalesce("exists", F.lit(False)).alias("exists"), "name", "email", "age"),
                    f"{folder}/state", batch_id)

    run_available(requests.writeStream.foreachBatch(emit).option("checkpointLocation", f"{folder}/checkpoint")
                  .trigger(availableNow=True).start())
    return spark.read.schema(OUTCOMES).parquet(f"{folder}/outcomes").drop("batch_id")


# Size of the request files of one batch.  Each batch has a fixed cost and looks its users up in what all
# earlier ones left, so that batches of single small files would take longer and longer.
BATCH_BYTES = 256 << 20


def stream_profile_state_job(spark: SparkSession, root: str) -> DataFrame:
    requests = table_stream(spark, root, "profile_requests", PROFILE_REQUESTS, max_bytes_per_trigger=BATCH_BYTES)
    return stream_profile_state(requests, work_dir(spark, "stream_profile_state"))
