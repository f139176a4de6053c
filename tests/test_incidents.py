"""Alarm episodes, outages, loss by cause and comparisons on hand-made rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from windrose.operators import comparisons, incidents


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 5, 1 + hour // 24, hour % 24, minute)


def test_an_episode_ends_with_an_unflagged_or_missing_hour(spark):
    rows = [("a", at(h), f, s) for h, f, s in [(0, 1, 0.7), (1, 1, 0.9), (2, 1, 0.9), (3, 0, 0.1), (4, 1, 0.8), (6, 1, 0.6)]]
    rows += [("b", at(23), 1, 0.5), ("b", at(24), 1, 0.6)]
    scored = spark.createDataFrame(rows, "turbine_id string, timestamp timestamp_ntz, anomaly_flag int, anomaly_score double")
    found = incidents.alarm_episodes(scored).orderBy("turbine_id", "episode_start").collect()
    assert [tuple(r) for r in found] == [
        ("a", at(0), at(2), 3, 0.9, at(1)),
        ("a", at(4), at(4), 1, 0.8, at(4)),
        ("a", at(6), at(6), 1, 0.6, at(6)),
        ("b", at(23), at(24), 2, 0.6, at(24)),
    ]


def test_an_outage_spans_hours_and_ends_with_a_gap_in_the_readings(spark):
    times = [(0, 40, 1.0), (0, 50, 0.0), (1, 0, 0.0), (1, 5, 0.0), (1, 15, None), (1, 25, 0.0), (1, 40, 0.0)]
    clean = spark.createDataFrame(
        [("a", at(h, m), v) for h, m, v in times], "turbine_id string, timestamp timestamp_ntz, availability double"
    )
    hourly = spark.createDataFrame(
        [("a", at(0), 600.0), ("a", at(1), 1200.0)], "turbine_id string, timestamp timestamp_ntz, expected_power_kw double"
    )
    found = incidents.availability_outages(clean, hourly).orderBy("outage_start").collect()
    assert [(r.outage_start, r.outage_end, r.readings) for r in found] == [
        (at(0, 50), at(1, 15), 3),
        (at(1, 25), at(1, 35), 1),
        (at(1, 40), at(1, 50), 1),
    ]
    assert [r.expected_kwh for r in found] == pytest.approx([100 + 300, 200, 200])
    assert found[0].outage_hours == pytest.approx(25 / 60)


def test_every_cause_has_a_row_and_shares_sum_to_one(spark):
    columns = (
        "aero_risk double, mech_risk double, anomaly_risk double, risk_score double, power_gap_pct double, "
        "power_gap_kw double, availability double"
    )
    rows = [(0.1, 0.5, 0.0, 0.3, 0.0, 1000.0, 1.0), (0.0, 0.0, 0.2, 0.1, 0.0, 3000.0, 1.0), (0.0, 0.0, 0.2, 0.1, 0.0, None, 1.0)]
    found = {r.fault_code: r for r in incidents.loss_by_cause(spark.createDataFrame(rows, columns)).collect()}
    assert set(found) == set(incidents.FAULT_CODES)
    assert (found["gearbox"].hours, found["gearbox"].loss_mwh, found["gearbox"].loss_eur) == (1, 1.0, 50.0)
    assert (found["sensor"].hours, found["sensor"].loss_share) == (2, 0.75)
    assert (found["combined"].hours, found["combined"].loss_mwh) == (0, 0.0)
    empty = incidents.loss_by_cause(spark.createDataFrame([], columns)).collect()
    assert [(r.hours, r.loss_share) for r in empty] == [(0, None)] * 5


def test_models_merge_case_and_spaces_and_weigh_turbines_alike(spark):
    risk = spark.createDataFrame(
        [("a", 0.2, 0.4), ("a", 0.4, None), ("b", 0.9, 0.8), ("c", 0.5, None)],
        "turbine_id string, anomaly_score double, risk_score double",
    )
    labels = spark.createDataFrame([("b", "sensor_drift")], "turbine_id string, fault_type string")
    assets = spark.createDataFrame([("a", " HX "), ("b", "hx"), ("z", "other")], "turbine_id string, model string")
    found = {r.model: tuple(r)[1:] for r in comparisons.model_reliability(risk, labels, assets).collect()}
    assert set(found) == {"hx", None}
    assert found["hx"] == pytest.approx((2, 1, 0.5, 0.6, 0.6))
    assert found[None] == (1, 0, 0.0, 0.5, None)


def test_score_histograms_count_faulty_rows_in_two_groups(spark):
    scored = spark.createDataFrame(
        [("a", 0.0, 0.0), ("a", 1.0, 0.0), ("b", 0.5, 0.25)],
        "turbine_id string, anomaly_score double, anomaly_persistence_24h double",
    )
    labels = spark.createDataFrame([("b", "sensor_drift")], "turbine_id string, fault_type string")
    rows = comparisons.score_histogram(scored, labels).collect()
    assert len(rows) == 2 * 3 * 40
    counts = {(r.measure, r.grp, r.bin): r["count"] for r in rows if r["count"]}
    assert counts == {
        ("anomaly_score", "healthy", 1): 1,
        ("anomaly_score", "healthy", 40): 1,
        ("anomaly_score", "faulty", 21): 1,
        ("anomaly_score", "sensor_drift", 21): 1,
        ("anomaly_persistence_24h", "healthy", 21): 2,
        ("anomaly_persistence_24h", "faulty", 21): 1,
        ("anomaly_persistence_24h", "sensor_drift", 21): 1,
    }
