"""Measured power curves, the account of deliveries and cross-validation on hand-made rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.conftest import data_dir
from windrose import jobs
from windrose.operators import curves, deliveries
from windrose.schema import READINGS_SCHEMA

READING = "turbine_id string, wind_speed double, power_kw double, availability double"
ASSET = "turbine_id string, model string"


def test_the_curve_is_the_exact_median_of_each_model_and_bin(spark):
    rows = [("a", 7.0, p, 1.0) for p in (10.0, 10.2, 10.9, 900.0)] + [("b", 7.49, 10.4, 1.0), ("a", 7.5, 5.0, 1.0)]
    rows += [("x", 7.1, 1.0, 1.0), ("x", 7.2, 4.0, 1.0), ("a", 7.0, 1.0, 0.5), ("a", None, 1.0, 1.0), ("a", 7.0, None, 1.0)]
    assets = spark.createDataFrame([("a", " HX"), ("b", "hx")], ASSET)
    curve = curves.measured_power_curve(curves.producing_readings(spark.createDataFrame(rows, READING), assets)).collect()
    found = {(r.model, r.wind_bin): (r.readings, r.power_kw_median) for r in curve}
    assert found == {("hx", 7.0): (5, 10.4), ("hx", 7.5): (1, 5.0), (None, 7.0): (2, 2.5)}
    assert [r.ideal_power_kw for r in curve if r.wind_bin == 7.0] == pytest.approx([3000 * (4.25 / 9) ** 3] * 2)


def test_turbines_are_rated_against_their_own_model(spark):
    rows = [("a", 7.0, 100.0, 1.0), ("b", 7.0, 300.0, 1.0), ("x", 7.0, 5.0, 1.0), ("y", 1.0, 0.0, 1.0)]
    readings = curves.producing_readings(spark.createDataFrame(rows, READING), spark.createDataFrame([("a", "m"), ("b", "m")], ASSET))
    labels = spark.createDataFrame([("a", "sensor_drift")], "turbine_id string, fault_type string")
    found = curves.performance_index(readings, curves.measured_power_curve(readings), labels).orderBy("position").collect()
    assert [(r.turbine_id, r.performance_index, r.fault_type) for r in found] == [
        ("a", 0.5, "sensor_drift"), ("x", 1.0, "none"), ("b", 1.5, "none"), ("y", None, "none"),
    ]


def test_every_delivery_is_a_reading_a_repeat_or_a_correction(spark):
    start = datetime(2024, 5, 1, 10, 50)

    def delivery(minutes: int, late: float, power: float | None) -> dict:
        at = start + timedelta(minutes=minutes)
        own = {"timestamp": at, "turbine_id": "a", "power_kw": power, "received_at": at + timedelta(hours=late)}
        return {f.name: own.get(f.name, "none" if f.name == "fault_type" else 1.0) for f in READINGS_SCHEMA.fields}

    nan = float("nan")
    rows = [delivery(0, 0, nan), delivery(0, 0, nan), delivery(0, 2.1, 7.0), delivery(0, 2.2, 7.0), delivery(200, 0, None)]
    found = deliveries.delivery_audit(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()
    # Deadlines are 13:00 for the first hour; 10:50 + 2.2 h is past it. Hours 11, 12 and 13 are empty.
    assert [tuple(r) for r in found] == [("a", 5, 2, 1, 2, 1, 3, 3)]


def test_a_window_length_carries_through_the_whole_job(spark):
    path = data_dir("sf0.001")
    rows = jobs.window_comparison(spark, path).collect()
    found = {w: {r.turbine_id: r for r in rows if r.window_rows == w} for w in (24, 72)}
    alone = {r.turbine_id: (r.priority_rank, r.priority_score) for r in jobs.ranking(spark, path).collect()}
    assert {t: (r.priority_rank, r.priority_score) for t, r in found[24].items()} == alone
    for t, r in found[24].items():
        assert found[72][t].loss_mwh_total == pytest.approx(r.loss_mwh_total)
        assert found[72][t].complete_rows <= r.complete_rows  # a longer warm-up, and holes that last longer
    assert len(rows) == 2 * len(alone)
