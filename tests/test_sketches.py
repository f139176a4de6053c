"""Quantiles from merged sketches against the values themselves, made up for the test."""

from __future__ import annotations

import datetime

import numpy as np

from tests.compare import exchanges
from tests.conftest import data_dir
from windrose.operators import sketches, telemetry
from windrose.sources.tables import Tables

SHARES = {"low": 0.05, "median": 0.5, "high": 0.95}


def test_merged_days_tell_quantiles_of_all_values(spark):
    random = np.random.default_rng(8)
    start = datetime.datetime(2025, 3, 1)
    values = {t: random.gamma(2, 100 * (i + 1), 6000) for i, t in enumerate("AB")}
    rows = [(t, start + datetime.timedelta(minutes=10 * i), float(v), None) for t, own in values.items() for i, v in enumerate(own)]
    rows += [("A", start, float("nan"), None), ("C", start, None, None)]
    readings = spark.createDataFrame(rows, "turbine_id string, timestamp timestamp_ntz, power_kw double, rotor_rpm double")
    days = sketches.daily_sketches(readings, ["power_kw", "rotor_rpm"]).cache()
    assert days.count() == 2 * 42  # 6000 readings are 41 days and two thirds

    found = {r.turbine_id: r for r in sketches.sketched_quantiles(days, ["turbine_id", "signal"], SHARES).collect()}
    assert sorted(found) == ["A", "B"]
    for turbine, own in values.items():
        assert (found[turbine].signal, found[turbine].n) == ("power_kw", 6000)
        for name, share in SHARES.items():
            assert abs((own <= found[turbine][name]).mean() - share) < 0.03

    # A single day is small enough to be exact.
    day = days.where(f"turbine_id = 'A' and day = '{start.date()}'")
    (first,) = sketches.sketched_quantiles(day, ["turbine_id"], SHARES).collect()
    assert first.n == 144 and first.median == np.sort(values["A"][:144])[71]


def test_no_readings(spark):
    empty = spark.createDataFrame([], "turbine_id string, timestamp timestamp_ntz, power_kw double")
    assert sketches.sketched_quantiles(sketches.daily_sketches(empty, ["power_kw"]), ["signal"], SHARES).collect() == []


def test_days_that_lie_together_are_not_moved(spark):
    readings = telemetry.ingest_by_day(Tables(spark, data_dir("sf0.001")).readings())
    assert exchanges(sketches.daily_sketches(readings)) == 1
