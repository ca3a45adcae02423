"""Profile service state replayed from its request log.

Requests apply in ``seq`` order.  ``create`` stores the whole record and
overwrites any earlier one; ``update`` replaces the whole record only for a
user who was created before; ``get`` reads it; other operations change
nothing.  Missing text becomes '' and a missing age 0.

The replay needs no per-user loop: a user exists from their first create
on, so an update or get succeeds exactly when its seq is after that first
create (a per-user minimum), the final record is the last effective write
(a per-user ``max_by``), and the record a get reads is the latest effective
write before it (:func:`latest_before`).  All three split hot users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.asof import latest_before
from strata.operators.neighbours import with_neighbour
from strata.session import checkpoint_root
from strata.sources.files import read_table

OK, NOT_FOUND, SUCCESS, UNIMPLEMENTED = "OK", "NOT_FOUND", "SUCCESS", "UNIMPLEMENTED"


def _record():
    return F.struct(F.coalesce(F.col("name"), F.lit("")).alias("name"),
                    F.coalesce(F.col("email"), F.lit("")).alias("email"),
                    F.coalesce(F.col("age"), F.lit(0)).cast("int").alias("age"))


def replay(requests: DataFrame) -> DataFrame:
    """Requests with ``op`` normalised, ``first_create`` of the user, ``status``,
    ``rec`` (the request's own record) and ``is_write`` (create or effective update)."""
    reqs = requests.select("seq", "received_at", "user_id", F.lower(F.trim("op")).alias("op"),
                           _record().alias("rec"))
    first = (reqs.filter(F.col("op") == "create").groupBy("user_id")
             .agg(F.min("seq").alias("first_create")))
    known = F.col("first_create").isNotNull() & (F.col("first_create") < F.col("seq"))
    status = (F.when(F.col("op") == "create", SUCCESS)
              .when(F.col("op").isin("get", "update"), F.when(known, SUCCESS).otherwise(NOT_FOUND))
              .otherwise(UNIMPLEMENTED))
    return (reqs.join(first, "user_id", "left")
            .withColumn("status", status)
            .withColumn("is_write", (F.col("op") == "create") | ((F.col("op") == "update") & known)))


def profile_snapshot(requests: DataFrame) -> DataFrame:
    """Final record of every user with at least one create.

    A user's last create or update is never before their first create, so it
    always took effect; one partial aggregate finds it without a join.
    """
    writes = (requests.select("seq", "user_id", F.lower(F.trim("op")).alias("op"), _record().alias("rec"))
              .filter(F.col("op").isin("create", "update")))
    return (writes.groupBy("user_id").agg(F.max_by("rec", "seq").alias("r"), F.count_if(F.col("op") == "create").alias("creates"))
            .filter("creates > 0")
            .select("user_id", "r.name", "r.email", "r.age"))


def profile_lookup(keys: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The stored record, or NOT_FOUND, for each distinct key."""
    return (keys.select("user_id").distinct()
            .join(snapshot, "user_id", "left")
            .select("user_id", F.when(F.col("name").isNotNull(), OK).otherwise(NOT_FOUND).alias("status"),
                    "name", "email", "age"))


def profile_outcomes(requests: DataFrame) -> DataFrame:
    """Each request's status and the record it stored or read.

    The replayed log is written once to the checkpoint folder: the as-of
    lookup reads it several times (order range, in-bucket window, bucket
    carry), and each read would otherwise scan and replay the log again.
    """
    checkpoint_root(requests.sparkSession)
    replayed = replay(requests).checkpoint(eager=True)
    looked_up = latest_before(replayed, "user_id", "seq", "rec", "is_write", out="seen")
    ok = F.col("status") == SUCCESS
    record = (F.when(ok & F.col("op").isin("create", "update"), F.col("rec"))
              .when(ok & (F.col("op") == "get"), F.col("seen")))
    return (looked_up.withColumn("r", record)
            .select("seq", "user_id", "op", "status", "r.name", "r.email", "r.age"))


def profile_churn(requests: DataFrame) -> DataFrame:
    """Per day of arrival: creates, successful updates, and gets answered NOT_FOUND."""
    replayed = replay(requests)
    op, ok = F.col("op"), F.col("status") == SUCCESS
    return (replayed.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.when(op == "create", 1)).alias("creates"),
                 F.count(F.when((op == "update") & ok, 1)).alias("updates"),
                 F.count(F.when((op == "get") & (F.col("status") == NOT_FOUND), 1)).alias("missed_gets")))


def profile_history(requests: DataFrame) -> DataFrame:
    """Every version of every user's record and when it was valid; the last one has no end.

    A create or successful update starts a version if it changes the stored
    record in any field.  Users' logs are sorted and numbered over all tasks, so
    a busy user's requests and versions are spread like any others.
    """
    writes = replay(requests).filter("is_write").select("user_id", "seq", "received_at", "rec")
    compared = with_neighbour(writes, "user_id", ["seq"], {"_before": "rec"})
    changed = compared.filter(~F.col("rec").eqNullSafe(F.col("_before"))).drop("_before")
    versions = with_neighbour(changed, "user_id", ["seq"], {"valid_to": "received_at", "_next": "seq"}, step=1, position="version")
    return versions.select("user_id", "version", "rec.name", "rec.email", "rec.age", F.col("received_at").alias("valid_from"),
                           "valid_to", F.col("_next").isNull().alias("is_current"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_requests")


def profile_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_snapshot(_requests(spark, root))


def profile_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    requests = _requests(spark, root)
    keys = requests.filter(F.lower(F.trim("op")) == "get").select("user_id")
    return profile_lookup(keys, profile_snapshot(requests))


def profile_churn_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_churn(_requests(spark, root))


def profile_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_outcomes(_requests(spark, root))


def profile_history_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_history(_requests(spark, root))


REPLAY_CTE = """
WITH r AS (
  SELECT seq, received_at, user_id, lower(trim(op)) AS op, coalesce(name, '') AS name, coalesce(email, '') AS email,
         CAST(coalesce(age, 0) AS INTEGER) AS age FROM profile_requests),
f AS (SELECT user_id, min(seq) AS first_create FROM r WHERE op = 'create' GROUP BY 1),
s AS (
  SELECT r.*, CASE WHEN op = 'create' THEN 'SUCCESS'
                   WHEN op IN ('get', 'update') THEN
                     CASE WHEN f.first_create < r.seq THEN 'SUCCESS' ELSE 'NOT_FOUND' END
                   ELSE 'UNIMPLEMENTED' END AS status
  FROM r LEFT JOIN f USING (user_id)),
w AS (SELECT * FROM s WHERE status = 'SUCCESS' AND op IN ('create', 'update'))
"""

PROFILE_SNAPSHOT_SQL = REPLAY_CTE + """
SELECT user_id, arg_max(name, seq) AS name, arg_max(email, seq) AS email, arg_max(age, seq) AS age
FROM w GROUP BY 1
"""

PROFILE_LOOKUP_SQL = REPLAY_CTE + """
, snap AS (SELECT user_id, arg_max(name, seq) AS name, arg_max(email, seq) AS email, arg_max(age, seq) AS age
           FROM w GROUP BY 1),
k AS (SELECT DISTINCT user_id FROM r WHERE op = 'get')
SELECT k.user_id, CASE WHEN snap.user_id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
       snap.name, snap.email, snap.age
FROM k LEFT JOIN snap USING (user_id)
"""

PROFILE_OUTCOMES_SQL = REPLAY_CTE + """
, g AS (
  SELECT s.seq, (SELECT arg_max(struct_pack(name := w.name, email := w.email, age := w.age), w.seq)
                 FROM w WHERE w.user_id = s.user_id AND w.seq < s.seq) AS rec
  FROM s WHERE s.op = 'get' AND s.status = 'SUCCESS')
SELECT s.seq, s.user_id, s.op, s.status,
       CASE WHEN s.status = 'SUCCESS' AND s.op IN ('create', 'update') THEN s.name
            WHEN s.status = 'SUCCESS' AND s.op = 'get' THEN g.rec.name END AS name,
       CASE WHEN s.status = 'SUCCESS' AND s.op IN ('create', 'update') THEN s.email
            WHEN s.status = 'SUCCESS' AND s.op = 'get' THEN g.rec.email END AS email,
       CASE WHEN s.status = 'SUCCESS' AND s.op IN ('create', 'update') THEN s.age
            WHEN s.status = 'SUCCESS' AND s.op = 'get' THEN g.rec.age END AS age
FROM s LEFT JOIN g USING (seq)
"""

PROFILE_CHURN_SQL = REPLAY_CTE + """
SELECT CAST(received_at AS DATE) AS day,
       count(*) FILTER (WHERE op = 'create') AS creates,
       count(*) FILTER (WHERE op = 'update' AND status = 'SUCCESS') AS updates,
       count(*) FILTER (WHERE op = 'get' AND status = 'NOT_FOUND') AS missed_gets
FROM s GROUP BY 1
"""

PROFILE_HISTORY_SQL = REPLAY_CTE + """
, c AS (SELECT *, lag(seq) OVER p AS before, lag(name) OVER p AS old_name, lag(email) OVER p AS old_email, lag(age) OVER p AS old_age
        FROM w WINDOW p AS (PARTITION BY user_id ORDER BY seq)),
d AS (SELECT * FROM c WHERE before IS NULL OR name <> old_name OR email <> old_email OR age <> old_age)
SELECT user_id, row_number() OVER v AS version, name, email, age, received_at AS valid_from,
       lead(received_at) OVER v AS valid_to, lead(seq) OVER v IS NULL AS is_current
FROM d WINDOW v AS (PARTITION BY user_id ORDER BY seq)
"""
