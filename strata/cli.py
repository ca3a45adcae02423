"""Command line: run one job over a folder of tables and show or write its result.

    python -m strata trip_top_zones /data/tables --show 20
    python -m strata fleet_rejects /data/tables --output /data/out/rejects --format parquet

Inside ``spark-submit`` the job uses the submitted session; ``--local`` starts
a local one instead.  Outputs are never written over an existing path.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import (
    artists, demand, fares, fleet, graph, listings, posts, profiles, ratings, recommend, trip_table, trips, weather, words)
from strata.session import local_session
from strata.streaming import posts as post_streams
from strata.streaming import profiles as profile_streams
from strata.streaming import trips as trip_streams

MODULES = (trips, trip_table, fares, demand, weather, words, graph, ratings, recommend, fleet, artists, listings, profiles, posts,
           trip_streams, post_streams, profile_streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, root)`` of the job modules, by name."""
    found = {}
    for module in MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_job") and not attr.startswith("_") and callable(value):
                found[attr[: -len("_job")]] = value
    return found


def main(argv: list[str] | None = None) -> int:
    table = jobs()
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run one job over a folder of tables.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here (must not exist yet)")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--local", action="store_true", help="start a local session")
    args = parser.parse_args(argv)
    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    result = table[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
