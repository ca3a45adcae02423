"""Declared schemas of the job inputs.

Reading with a declared schema pins column types, so a file written with a
drifted type fails at the scan instead of producing silently different
answers further down the plan.
"""

from pyspark.sql import types as T

TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

ZONES = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("movie_title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("video_release_date", T.StringType()),
    T.StructField("info_url", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

READINGS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("measure_type", T.StringType()),
    T.StructField("temperature", T.FloatType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])

HERO_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

HERO_NAMES = T.StructType([
    T.StructField("hero_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

FLEET_FILES = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

ARTIST_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

PROFILE_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

POST_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

BY_TABLE = {
    "trips": TRIPS,
    "zones": ZONES,
    "ratings": RATINGS,
    "taste_ratings": RATINGS,
    "movies": MOVIES,
    "readings": READINGS,
    "hero_lines": HERO_LINES,
    "hero_names": HERO_NAMES,
    "fleet_files": FLEET_FILES,
    "artist_responses": ARTIST_RESPONSES,
    "listing_pages": LISTING_PAGES,
    "profile_requests": PROFILE_REQUESTS,
    "post_lines": POST_LINES,
    "documents": DOCUMENTS,
}
