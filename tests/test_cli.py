"""The command-line runner finds every job and writes results without replacing data."""

from __future__ import annotations

import os

import pytest

from strata.cli import main


def test_writes_output_once(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    assert main(["trip_top_zones", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 60
    with pytest.raises(Exception):
        main(["trip_top_zones", sf001, "--output", out])
