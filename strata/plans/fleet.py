"""Fleet event ETL: landed JSON lines routed to positions, periods and lifecycle.

Each line of a landed file is one event envelope::

    {"event", "on", "at", "organization_id",
     "data": {"id", "start", "finish", "location": {"lat", "lng", "at"}}}

A line feeds up to two routes: positions (vehicle events other than
register/deregister), periods (operating-period events) and lifecycle (every
event but update).  A line is usable when it is a JSON object, its verb and
entity are known, its ids fit the target columns, and every field its routes
need is present with times in strict ``...ss.fffZ`` form.  Unusable lines go
to a reject table with a reason instead of stopping the load.

Lines are parsed once (``from_json`` with a declared schema) into a
classified frame that every route selects from.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.isotime import iso_utc
from strata.functions.jsonparse import with_parsed
from strata.operators.rowids import assign_row_ids
from strata.session import checkpoint_root, work_dir
from strata.sources.files import read_table
from strata.sources.sinks import sink_raw_archive

# The target's domains: event verbs, entity types, and column widths.
EVENTS = ["create", "update", "delete", "register", "deregister"]
ENTITIES = ["vehicle", "operating_period"]
MAX_ID_LENGTH = 100
MAX_ORGANIZATION_LENGTH = 50

ENVELOPE = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("on", T.StringType()),
    T.StructField("at", T.StringType()),
    T.StructField("organization_id", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("start", T.StringType()),
        T.StructField("finish", T.StringType()),
        T.StructField("location", T.StructType([
            T.StructField("lat", T.DoubleType()),
            T.StructField("lng", T.DoubleType()),
            T.StructField("at", T.StringType()),
        ])),
    ])),
])

OUTPUTS = ["positions", "periods", "lifecycle", "rejects", "archive"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse and classify fleet lines (``file_key, line_no, value``).

    Adds ``j`` (the parsed envelope), ``is_object``, the parsed times
    ``at_ts, location_at, start_ts, finish_ts``, route flags ``to_positions,
    to_periods, to_lifecycle``, and ``reject_reason`` (null for usable lines).
    """
    j = F.col("j")
    e, o, d, org = j["event"], j["on"], j["data"], j["organization_id"]
    loc = d["location"]
    parsed = with_parsed(lines, F.col("value"), ENVELOPE, "j")
    to_positions = (o == "vehicle") & ~e.isin("register", "deregister")
    to_periods = o == "operating_period"
    to_lifecycle = e != "update"
    reason = (F.when(F.regexp_replace(F.col("value"), r"^\s+|\s+$", "") == "", "blank line")
              .when(~F.coalesce(F.col("is_object"), F.lit(False)), "not a JSON object")
              .when(e.isNull() | ~e.isin(EVENTS), "unknown event")
              .when(o.isNull() | ~o.isin(ENTITIES), "unknown entity type")
              .when(d["id"].isNull(), "missing data.id")
              .when(F.length(d["id"]) > MAX_ID_LENGTH, f"data.id longer than {MAX_ID_LENGTH}")
              .when(F.length(org) > MAX_ORGANIZATION_LENGTH,
                    f"organization_id longer than {MAX_ORGANIZATION_LENGTH}")
              .when(F.col("to_positions") & (loc["lat"].isNull() | loc["lng"].isNull()), "missing location")
              .when(F.col("to_positions") & loc["at"].isNull(), "missing location time")
              .when(F.col("to_positions") & F.col("location_at").isNull(), "bad location time")
              .when(F.col("to_periods") & (d["start"].isNull() | d["finish"].isNull()), "missing start or finish")
              .when(F.col("to_periods") & (F.col("start_ts").isNull() | F.col("finish_ts").isNull()),
                    "bad start or finish time")
              .when(F.col("to_lifecycle") & org.isNull(), "missing organization_id")
              .when(F.col("to_lifecycle") & j["at"].isNull(), "missing event time")
              .when(F.col("to_lifecycle") & F.col("at_ts").isNull(), "bad event time"))
    return (parsed
            .withColumn("is_object", j.isNotNull())
            .withColumns({
                "at_ts": iso_utc(j["at"]),
                "location_at": iso_utc(loc["at"]),
                "start_ts": iso_utc(d["start"]),
                "finish_ts": iso_utc(d["finish"]),
                "to_positions": F.coalesce(to_positions, F.lit(False)),
                "to_periods": F.coalesce(to_periods, F.lit(False)),
                "to_lifecycle": F.coalesce(to_lifecycle, F.lit(False)),
            })
            .withColumn("reject_reason", reason))


def _usable() -> Column:
    return F.col("reject_reason").isNull()


def positions_of(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable vehicle lines other than register/deregister, timed by the location."""
    loc = F.col("j.data.location")
    return (classified.filter(_usable() & F.col("to_positions"))
            .select(*keep, F.col("j.data.id").alias("id"), loc["lat"].alias("lat"), loc["lng"].alias("lng"),
                    F.col("location_at").alias("at")))


def periods_of(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable operating-period lines of any event, deletes included."""
    return (classified.filter(_usable() & F.col("to_periods"))
            .select(*keep, F.col("j.data.id").alias("id"), F.col("start_ts").alias("start"),
                    F.col("finish_ts").alias("finish")))


def lifecycle_of(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable lines whose event is not update, with the id in the entity's column."""
    on = F.col("j.on")
    return (classified.filter(_usable() & F.col("to_lifecycle"))
            .select(*keep, F.col("j.event").alias("event_type"), on.alias("entity_type"),
                    F.col("at_ts").alias("at"), F.col("j.organization_id").alias("organization_id"),
                    F.when(on == "vehicle", F.col("j.data.id")).alias("vehicle_id"),
                    F.when(on == "operating_period", F.col("j.data.id")).alias("operating_period_id")))


def rejects_of(classified: DataFrame) -> DataFrame:
    """Unusable lines, unchanged, with the first reason found."""
    return (classified.filter(~_usable())
            .select("file_key", "line_no", "value", "reject_reason"))


def fleet_positions(lines: DataFrame) -> DataFrame:
    return positions_of(classify_lines(lines))


def fleet_periods(lines: DataFrame) -> DataFrame:
    return periods_of(classify_lines(lines))


def fleet_lifecycle(lines: DataFrame) -> DataFrame:
    return lifecycle_of(classify_lines(lines))


def fleet_rejects(lines: DataFrame) -> DataFrame:
    return rejects_of(classify_lines(lines))


def fleet_parse_times(lines: DataFrame) -> DataFrame:
    """The four event times of every JSON-object line, null where not strict ISO UTC."""
    return (classify_lines(lines).filter(F.col("is_object"))
            .select("file_key", "line_no", F.col("at_ts").alias("at"), "location_at",
                    F.col("start_ts").alias("start"), F.col("finish_ts").alias("finish")))


def check_constraints(df: DataFrame, enums: dict[str, list[str]], max_lengths: dict[str, int],
                      required: tuple[str, ...] = ()) -> DataFrame:
    """Mark rows that break column domains or widths: adds ``ok`` and ``reject_reason``.

    ``reject_reason`` lists every failed check, or is null when all pass.
    A null in a domain, width-checked or required column fails.
    """
    checks = []
    for col, allowed in enums.items():
        checks.append(F.when(~F.coalesce(F.col(col).isin(allowed), F.lit(False)), f"{col} not in domain"))
    for col, width in max_lengths.items():
        checks.append(F.when(F.col(col).isNull(), f"{col} missing")
                      .when(F.length(col) > width, f"{col} longer than {width}"))
    for col in required:
        checks.append(F.when(F.col(col).isNull(), f"{col} missing"))
    reasons = F.concat_ws("; ", *checks)
    return (df.withColumn("reject_reason", F.when(reasons != "", reasons))
            .withColumn("ok", F.col("reject_reason").isNull()))


def fleet_check_constraints(lines: DataFrame) -> DataFrame:
    """Lifecycle candidates (JSON objects, event not update, with data.id) checked
    against the lifecycle table's domains and widths."""
    rows = (classify_lines(lines)
            .filter(F.col("is_object") & (F.coalesce(F.col("j.event"), F.lit("")) != "update")
                    & F.col("j.data.id").isNotNull())
            .select("file_key", "line_no", F.col("j.event").alias("event_type"),
                    F.col("j.on").alias("entity_type"), F.col("j.organization_id").alias("organization_id"),
                    F.col("j.data.id").alias("entity_id")))
    checked = check_constraints(rows, {"event_type": EVENTS, "entity_type": ENTITIES},
                                {"entity_id": MAX_ID_LENGTH, "organization_id": MAX_ORGANIZATION_LENGTH})
    return checked.select("file_key", "line_no", "event_type", "entity_type", "organization_id", "ok",
                          "reject_reason")


def fleet_assign_event_ids(lines: DataFrame, start: int = 1) -> DataFrame:
    """Lifecycle rows numbered from ``start`` in (file_key, line_no) order, no gaps."""
    rows = lifecycle_of(classify_lines(lines), keep=("file_key", "line_no"))
    numbered = assign_row_ids(rows, ["file_key", "line_no"], start=start, id_col="id")
    return numbered.select("id", "file_key", "line_no", "event_type", "entity_type", "at", "organization_id",
                           "vehicle_id", "operating_period_id")


def fleet_vehicle_last_position(lines: DataFrame) -> DataFrame:
    """Latest position per vehicle: greatest location time, then file_key, then line_no."""
    rows = positions_of(classify_lines(lines), keep=("file_key", "line_no"))
    latest = F.max_by(F.struct("lat", "lng", "at"), F.struct("at", "file_key", "line_no"))
    return rows.groupBy("id").agg(latest.alias("p")).select("id", "p.lat", "p.lng", "p.at")


def fleet_org_daily_events(lines: DataFrame) -> DataFrame:
    """Lifecycle events per organisation, UTC day of the envelope time, and event type."""
    classified = classify_lines(lines).withColumn("day", F.to_date(F.substring(F.col("j.at"), 1, 10)))
    rows = lifecycle_of(classified, keep=("day",))
    return rows.groupBy("organization_id", "day", "event_type").agg(F.count(F.lit(1)).alias("events"))


# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1, lng1, lat2, lng2):
    """Haversine distance in kilometres between two points given in degrees (null if any is null)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    clamped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))


def fleet_vehicle_daily_distance(lines: DataFrame) -> DataFrame:
    """Per vehicle and UTC day of the location time: positions reported and the
    great-circle distance in km between consecutive positions, in order of
    location time, then file key, then line.

    The window is partitioned by vehicle and day, so even the busiest vehicle
    is split into one task per day.
    """
    rows = (positions_of(classify_lines(lines), keep=("file_key", "line_no"))
            .withColumn("day", F.to_date(F.substring(F.date_format(
                F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("at")), "yyyy-MM-dd"), 1, 10))))
    order = Window.partitionBy("id", "day").orderBy("at", "file_key", "line_no")
    step = great_circle_km(F.lag("lat").over(order), F.lag("lng").over(order), F.col("lat"), F.col("lng"))
    return (rows.withColumn("step", step)
            .groupBy("id", "day")
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.round(F.coalesce(F.sum("step"), F.lit(0.0)), 6).alias("distance_km")))


# Length of the shortest time block that positions are grouped by, in microseconds: an hour.
BLOCK_MICROS = 3_600_000_000


def _blocks(start: Column, finish: Column) -> Column:
    """``(level, block, whole)`` for blocks that together cover a span of microseconds.

    A block of level n lasts 2^n hours.  A whole one lies within the span, and at
    most two of each level are needed; the hours in which the span starts or
    finishes are covered in part.
    """
    def hour(t: Column) -> Column:
        return F.call_function("div", t - F.pmod(t, F.lit(BLOCK_MICROS)), F.lit(BLOCK_MICROS))

    def ceil_shift(x: Column, n: Column) -> Column:
        return -F.call_function("shiftright", -x, n)

    first, last = -hour(-start), hour(finish)

    def of_level(n: Column) -> Column:
        low, high = ceil_shift(first, n), F.call_function("shiftright", last, n)

        def block(number: Column, odd: Column) -> Column:
            return F.when((low < high) & (F.pmod(odd, F.lit(2)) == 1),
                          F.struct(n.alias("level"), number.alias("block"), F.lit(True).alias("whole")))

        return F.array_compact(F.array(block(low, low), block(high - 1, high)))

    ends = F.array_distinct(F.array(hour(start), last))
    partly = F.transform(ends, lambda b: F.struct(F.lit(0).alias("level"), b.alias("block"), F.lit(False).alias("whole")))
    partly = F.filter(partly, lambda b: (b["block"] < first) | (b["block"] == last) & (F.pmod(finish, F.lit(BLOCK_MICROS)) > 0))
    return F.concat(partly, F.flatten(F.transform(F.sequence(F.lit(0), F.lit(40)), of_level)))


def fleet_period_vehicles(lines: DataFrame) -> DataFrame:
    """For each current operating period, the vehicles of its organisation that reported a position while it ran.

    The last line of a period counts, unless it deletes it or lacks a time.
    Positions and periods meet by organisation and block of time.  A period is
    cut into few blocks, however long it lasts: for those that lie within it, each vehicle seen
    there is kept once, and only in its first and last hour are times compared.
    """
    checkpoint_root(lines.sparkSession)
    loc = F.struct(F.col("j.event").alias("event"), F.col("j.organization_id").alias("organization_id"),
                   F.col("start_ts").alias("start"), F.col("finish_ts").alias("finish"))
    needed = (classify_lines(lines)
              .select("file_key", "line_no", F.col("j.on").alias("on"), F.col("j.data.id").alias("id"), loc.alias("line"),
                      F.when(_usable() & F.col("to_positions"), F.unix_micros("location_at")).alias("t"))
              .filter((F.col("on") == "operating_period") & F.col("id").isNotNull() | F.col("t").isNotNull())
              .checkpoint(eager=True))
    periods = (needed.filter(F.col("on") == "operating_period").groupBy(F.col("id").alias("period_id"))
               .agg(F.max_by("line", F.struct("file_key", "line_no")).alias("line")).select("period_id", "line.*")
               .filter(~F.col("event").eqNullSafe("delete") & F.col("start").isNotNull() & F.col("finish").isNotNull())
               .drop("event").checkpoint(eager=True))
    spans = (periods.select("period_id", "organization_id", F.unix_micros("start").alias("s"), F.unix_micros("finish").alias("f"))
             .filter("s < f").select("*", F.explode(_blocks(F.col("s"), F.col("f"))).alias("b"))
             .select("period_id", "organization_id", "s", "f", "b.*").checkpoint(eager=True))
    highest = spans.agg(F.coalesce(F.max("level"), F.lit(0))).first()[0]
    seen = (needed.filter(F.col("t").isNotNull())
            .select("line.organization_id", F.col("id").alias("vehicle_id"), "t",
                    F.call_function("div", F.col("t") - F.pmod("t", F.lit(BLOCK_MICROS)), F.lit(BLOCK_MICROS)).alias("hour")))
    levels = F.explode(F.sequence(F.lit(0), F.lit(highest))).alias("level")
    present = (seen.select("organization_id", "vehicle_id", "hour").distinct().select("*", levels)
               .select("organization_id", "vehicle_id", "level", F.expr("shiftright(hour, level)").alias("block")).distinct())
    within = spans.filter("whole").join(present, ["organization_id", "level", "block"]).select("period_id", "vehicle_id")
    partly = (spans.filter("not whole").join(seen.withColumnRenamed("hour", "block"), ["organization_id", "block"])
              .filter("s <= t and t < f").select("period_id", "vehicle_id"))
    counts = within.unionAll(partly).distinct().groupBy("period_id").agg(F.count(F.lit(1)).alias("vehicles"))
    return (periods.join(counts, "period_id", "left")
            .select("period_id", "organization_id", "start", "finish", F.coalesce("vehicles", F.lit(0)).alias("vehicles")))


def fleet_size_daily(lines: DataFrame) -> DataFrame:
    """Vehicles that each organisation had registered at the end of each day, for days with at least one.

    A vehicle's last event of a day decides; it then stays where it is until the
    vehicle's next day with an event.  Only joining and leaving vehicles
    are added up, and each organisation's running total is carried over days without any.
    """
    day = F.to_date(F.substring(F.col("j.at"), 1, 10))
    rows = (lifecycle_of(classify_lines(lines).withColumn("day", day), keep=("file_key", "line_no", "day"))
            .filter((F.col("entity_type") == "vehicle") & F.col("event_type").isin("register", "deregister")))
    last = F.max_by(F.when(F.col("event_type") == "register", F.col("organization_id")), F.struct("at", "file_key", "line_no"))
    checkpoint_root(lines.sparkSession)
    daily = rows.groupBy("vehicle_id", "day").agg(last.alias("organization_id")).checkpoint(eager=True)
    until = F.lead("day").over(Window.partitionBy("vehicle_id").orderBy("day"))
    stays = daily.select("organization_id", "day", until.alias("until")).filter(F.col("organization_id").isNotNull())
    steps = F.explode(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))))
    changes = (stays.select("organization_id", steps.alias("s")).select("organization_id", "s.*").filter(F.col("day").isNotNull())
               .groupBy("organization_id", "day").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("organization_id").orderBy("day")
    end = F.date_add(daily.agg(F.max("day")).scalar(), 1)
    totals = (changes.select("organization_id", "day", F.sum("n").over(order).alias("vehicles"),
                             F.lead("day").over(order).alias("next"))
              .filter("vehicles > 0").withColumn("next", F.coalesce(F.col("next"), end)))
    return totals.select("organization_id", F.explode(F.sequence(F.col("day"), F.date_sub("next", 1))).alias("day"), "vehicles")


def fleet_encounters(lines: DataFrame, within_km: float = 1.0, within_seconds: int = 300) -> DataFrame:
    """Pairs of vehicles that reported positions near each other at about the same time.

    Positions are grouped by time and by cubes through the earth, which have no
    seams at the date line or the poles.  Each lies in one group and is copied
    to the few others that it is near to, so that only positions of the same group
    are compared.
    """
    micros = within_seconds * 1_000_000
    checkpoint_root(lines.sparkSession)
    lat, lng = F.radians("lat"), F.radians("lng")
    seen = (positions_of(classify_lines(lines)).filter(~F.isnan("lat") & ~F.isnan("lng")).distinct()
            .withColumns({"t": F.unix_micros("at"), "x": F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.cos(lng),
                          "y": F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.sin(lng), "z": F.lit(EARTH_RADIUS_KM) * F.sin(lat)})
            .checkpoint(eager=True))
    # A little more than the limit, for distances that rounding puts below it.
    reach = {"x": within_km * 1.001, "y": within_km * 1.001, "z": within_km * 1.001, "t": float(micros)}

    def cell(value: Column, axis: str) -> Column:
        return F.floor(value / (2 * reach[axis])).alias(f"c{axis}")

    own = seen.select("id", "lat", "lng", "at", "t", *[cell(F.col(axis), axis) for axis in reach])
    near = seen.select("id", "lat", "lng", "at", "t", *reach.keys() - {"t"})
    for axis in reach:
        both = F.array_distinct(F.array(*[cell(F.col(axis) + sign * reach[axis], axis) for sign in (-1, 1)]))
        near = near.select("*", F.explode(both).alias(f"c{axis}"))
    near = near.select(*[F.col(c).alias(f"{c}_b") for c in ("id", "lat", "lng", "at", "t")], *[f"c{axis}" for axis in reach])
    away = great_circle_km(F.col("lat"), F.col("lng"), F.col("lat_b"), F.col("lng_b"))
    met = (own.join(near, [f"c{axis}" for axis in reach])
           .filter((F.col("id") < F.col("id_b")) & (F.abs(F.col("t") - F.col("t_b")) <= micros))
           .select(F.col("id").alias("vehicle_a"), F.col("id_b").alias("vehicle_b"),
                   F.greatest("at", "at_b").alias("met"), away.alias("km"))
           .filter(F.col("km") <= within_km))
    return met.groupBy("vehicle_a", "vehicle_b").agg(F.min("met").alias("first_met"), F.max("met").alias("last_met"),
                                                     F.min("km").alias("closest_km"))


def ingest_after_cursor(lines: DataFrame, cursor: str | None) -> DataFrame:
    """Lines of files whose key sorts strictly after ``cursor`` (all files when None)."""
    if cursor is None:
        return lines
    return lines.filter(F.col("file_key") > F.lit(cursor))


# The incremental load ------------------------------------------------------------

def _read_marker(spark: SparkSession, path: str) -> str | None:
    try:
        row = spark.read.parquet(path).agg(F.max("cursor")).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def load_summary(classified: DataFrame, old_cursor: str | None) -> DataFrame:
    """Rows per output and the cursor after the load, from the classified batch."""
    usable = _usable()
    counts = classified.agg(
        F.count(F.when(usable & F.col("to_positions"), 1)).alias("positions"),
        F.count(F.when(usable & F.col("to_periods"), 1)).alias("periods"),
        F.count(F.when(usable & F.col("to_lifecycle"), 1)).alias("lifecycle"),
        F.count(F.when(~usable, 1)).alias("rejects"),
        F.count(F.lit(1)).alias("archive"),
        F.coalesce(F.max("file_key"), F.lit(old_cursor).cast("string")).alias("cursor"))
    pairs = ", ".join(f"'{name}', {name}" for name in OUTPUTS)
    return counts.select(F.expr(f"stack({len(OUTPUTS)}, {pairs})").alias("output", "rows"), "cursor")


def write_outputs(classified: DataFrame, sink_root: str, batch_key: str) -> None:
    """Write the five outputs of one batch under partition ``load_key = batch_key``.

    The archive keeps the raw lines under ``source_key``.  Each output
    replaces only its own ``load_key`` partition, so writing the
    same batch again after a failure leaves exactly one copy.
    """
    tables = {
        "positions": positions_of(classified, keep=("file_key", "line_no")),
        "periods": periods_of(classified, keep=("file_key", "line_no")),
        "lifecycle": lifecycle_of(classified, keep=("file_key", "line_no")),
        "rejects": rejects_of(classified),
    }
    sink_raw_archive(classified.select("file_key", "line_no", "value"), f"{sink_root}/archive",
                     batch_key=batch_key)
    for name, df in tables.items():
        (df.withColumn("load_key", F.lit(batch_key))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_key").parquet(f"{sink_root}/{name}"))


def fleet_load(lines: DataFrame, sink_root: str) -> DataFrame:
    """One incremental run over ``lines`` (``file_key, line_no, value``) into ``sink_root``.

    Reads only files whose key sorts after the stored cursor, writes the five
    outputs, then stores the new cursor.  Cursors and batch ranges are
    appended to small logs whose greatest key is the current value.  The key range of a batch is recorded
    before any write; if a run fails part-way, the next run redoes exactly
    that range (its writes replace the partial ones) before taking new files.
    Returns one row per output with the rows written and the cursor.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    stored = _read_marker(spark, f"{sink_root}/_cursor")
    pending = _read_marker(spark, f"{sink_root}/_pending")
    batch = ingest_after_cursor(lines, stored)
    if pending is not None and (stored is None or pending > stored):
        batch = batch.filter(F.col("file_key") <= F.lit(pending))
    classified = classify_lines(batch).checkpoint(eager=True)
    if classified.isEmpty():
        return load_summary(classified, stored)
    batch_range = classified.agg(F.max("file_key").alias("cursor"))
    batch_key = batch_range.first()[0]
    batch_range.write.mode("append").parquet(f"{sink_root}/_pending")
    write_outputs(classified, sink_root, batch_key)
    batch_range.write.mode("append").parquet(f"{sink_root}/_cursor")
    return load_summary(classified, stored)


# Jobs over a folder of tables ------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fleet_files").select("file_key", "line_no", "value")


def fleet_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_positions(_lines(spark, root))


def fleet_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_periods(_lines(spark, root))


def fleet_lifecycle_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_lifecycle(_lines(spark, root))


def fleet_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_rejects(_lines(spark, root))


def fleet_parse_times_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_parse_times(_lines(spark, root))


def fleet_check_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_check_constraints(_lines(spark, root))


def fleet_assign_event_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_assign_event_ids(_lines(spark, root), 1)


def fleet_vehicle_last_position_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_vehicle_last_position(_lines(spark, root))


def fleet_org_daily_events_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_org_daily_events(_lines(spark, root))


def fleet_vehicle_daily_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_vehicle_daily_distance(_lines(spark, root))


def fleet_period_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_period_vehicles(_lines(spark, root))


def fleet_size_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_size_daily(_lines(spark, root))


def fleet_encounters_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_encounters(_lines(spark, root))


def fleet_ingest_after_cursor_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_after_cursor(_lines(spark, root), "data/2024-04-01T00-00-00")


def fleet_load_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_load(_lines(spark, root), work_dir(spark, "fleet_load"))


FLEET_INGEST_AFTER_CURSOR_SQL = """
SELECT file_key, line_no, value FROM fleet_files WHERE file_key > 'data/2024-04-01T00-00-00'
"""

FLEET_VEHICLE_DAILY_DISTANCE_SQL = """
WITH j AS (
  SELECT file_key, line_no, value,
         json_extract_string(value, '$.event') AS event, json_extract_string(value, '$.data.id') AS id,
         json_extract_string(value, '$.organization_id') AS org,
         json_extract_string(value, '$.at') AS at_text,
         json_extract_string(value, '$.data.location.at') AS loc_text
  FROM fleet_files
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.on') = 'vehicle'),
p AS (
  SELECT id, file_key, line_no,
         CAST(json_extract(value, '$.data.location.lat') AS DOUBLE) AS lat,
         CAST(json_extract(value, '$.data.location.lng') AS DOUBLE) AS lng,
         CASE WHEN regexp_full_match(loc_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}Z')
              THEN try_strptime(rpad(replace(loc_text, 'Z', ''), 26, '0'), '%Y-%m-%dT%H:%M:%S.%f') END AS loc_at,
         CASE WHEN regexp_full_match(at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}Z')
              THEN try_strptime(rpad(replace(at_text, 'Z', ''), 26, '0'), '%Y-%m-%dT%H:%M:%S.%f') END AS env_at,
         event, org
  FROM j
  WHERE event IN ('create', 'update', 'delete') AND id IS NOT NULL AND length(id) <= 100
    AND coalesce(length(org), 0) <= 50
    AND json_type(value, '$.data.location.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND json_type(value, '$.data.location.lng') IN ('DOUBLE', 'UBIGINT', 'BIGINT')),
u AS (SELECT * FROM p WHERE loc_at IS NOT NULL AND (event = 'update' OR (org IS NOT NULL AND env_at IS NOT NULL))),
s AS (
  SELECT id, CAST(loc_at AS DATE) AS day, lat, lng, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
  FROM u WINDOW w AS (PARTITION BY id, CAST(loc_at AS DATE) ORDER BY loc_at, file_key, line_no)),
h AS (
  SELECT id, day, pow(sin((radians(lat) - radians(plat)) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lng) - radians(plng)) / 2), 2) AS h
  FROM s),
d AS (SELECT id, day, 2 * 6371.0 * asin(sqrt(CASE WHEN h > 1.0 THEN 1.0 ELSE h END)) AS step FROM h)
SELECT id, day, count(*) AS positions, round(coalesce(sum(step), 0.0), 6) AS distance_km FROM d GROUP BY 1, 2
"""
