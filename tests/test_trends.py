"""Explanations, normal temperatures, onsets and plan timing against plain Python on made-up rows."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from windrose.operators import explain, forest, trends
from windrose.params import FEATURE_COLUMNS

START = datetime.datetime(2025, 3, 28)


def hour(i: float) -> datetime.datetime:
    return START + datetime.timedelta(hours=i)


def test_temperature_model_equals_least_squares(spark):
    rng = random.Random(2)
    rows = [("a", hour(i), rng.uniform(0, 3000), rng.uniform(5, 40)) for i in range(100)]
    rows = [(t, h, p, n, 20 + 0.01 * p + 0.5 * n + rng.gauss(0, 1)) for t, h, p, n in rows]
    rows += [("one load", hour(i), 500.0, float(i), 50.0 + i) for i in range(100)] + [("short", hour(1), 1.0, 2.0, 3.0), ("new", hour(99), 1.0, 2.0, 3.0)]
    rows += [("a", hour(200), None, 1.0, 1.0)]
    columns = "turbine_id string, timestamp timestamp_ntz, power_kw double, nacelle_temp_c double, gear_oil_temp_c double"
    df = spark.createDataFrame(rows, columns)
    found = {r.turbine_id: r for r in trends.normal_temperature_model(df, str(hour(70))).collect()}
    own = np.array([r[2:] for r in rows if r[0] == "a" and r[2] is not None])
    design = np.column_stack([np.ones(len(own)), own[:, :2]])
    want, *_ = np.linalg.lstsq(design[:70], own[:70, 2], rcond=None)
    off = own[:, 2] - design @ want
    a = found["a"]
    assert (a.hours_fitted, a.hours_checked) == (70, 30)
    assert [a.intercept, a.per_kw, a.per_degree] == pytest.approx(list(want), rel=1e-6)
    assert a.error_sd == pytest.approx(np.sqrt((off[:70] ** 2).mean())) and a.excess_mean == pytest.approx(off[70:].mean())
    assert all(found[t].per_kw is None and found[t].error_sd is None for t in ("one load", "short", "new"))
    hotter = df.withColumn("gear_oil_temp_c", F.expr(f"gear_oil_temp_c + if(timestamp >= '{hour(70)}', 5, 0)"))
    assert {r.turbine_id: r for r in trends.normal_temperature_model(hotter, str(hour(70))).collect()}["a"].excess_mean == pytest.approx(a.excess_mean + 5)


def test_onset_equals_a_search_over_all_splits(spark):
    rng = random.Random(3)
    gaps = {
        "shifted": [0.1 + rng.gauss(0, 0.02) + (0.3 if i >= 61 else 0) for i in range(130)],
        "noise": [rng.random() for _ in range(60)],
        "constant": [0.25] * 80,
        "short": [rng.random() for _ in range(47)],
        "steps": [0.0] * 24 + [1.0] * 24,
    }
    rows = [(t, hour(i), 100.0, g) for t, own in gaps.items() for i, g in enumerate(own)]
    rows += [("idle", hour(1), 0.0, 0.5), ("noise", hour(-5), 100.0, None)]
    df = spark.createDataFrame(rows, "turbine_id string, timestamp timestamp_ntz, expected_power_kw double, power_gap_pct double")
    found = {r.turbine_id: r for r in trends.degradation_onset(df.repartition(3)).collect()}
    assert found["idle"].hours == 0 and found["idle"].onset is None
    for turbine, own in gaps.items():
        own, r = np.array(own), found[turbine]
        assert r.hours == len(own)
        if turbine in ("constant", "short"):
            assert r.onset is None and r.shift is None and r.explained is None
            continue
        left = [(own[:k].var() * k + own[k:].var() * (len(own) - k), k) for k in range(24, len(own) - 23)]
        rest, k = min(left)
        assert r.onset == hour(k)
        assert [r.gap_before, r.gap_after, r.shift] == pytest.approx([own[:k].mean(), own[k:].mean(), own[k:].mean() - own[:k].mean()])
        assert r.explained == pytest.approx(1 - rest / (own.var() * len(own)))
    assert found["shifted"].onset == hour(61)


def test_plans_meet_the_last_finished_hour(spark):
    rng = random.Random(5)
    hours = [("a", hour(i), rng.random(), rng.choice(["high", "low", None])) for i in range(120) if not 30 <= i < 90] + [("b", hour(50), None, "low")]
    plans = [(i, "a", hour(rng.uniform(-5, 130)), rng.choice([" High", "low", None, "urgent"])) for i in range(80)]
    plans += [(100, "a", hour(3), "low"), (101, "b", hour(50.99), "low"), (102, "b", hour(51), None), (103, "c", hour(9), "low"), (103, "c", hour(9), "low")]
    diagnosed = spark.createDataFrame(hours, "turbine_id string, timestamp timestamp_ntz, risk_score double, urgency string")
    records = spark.createDataFrame(plans, "plan_id long, turbine_id string, created_at timestamp_ntz, urgency string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # its clocks change within these rows
    try:
        found = {r.plan_id: r for r in trends.plan_timing(records, diagnosed).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(found) == 84
    for plan_id, turbine, made, urgency in plans:
        known = [h for h in hours if h[0] == turbine and h[1] + datetime.timedelta(hours=1) <= made]
        last = max(known, key=lambda h: h[1], default=(None,) * 4)
        r, stated = found[plan_id], (urgency or "low").strip().lower()
        assert (r.risk_hour, r.risk_score, r.rule_urgency, r.plan_urgency) == (*last[1:], stated)
        assert r.agrees == (None if last[3] is None else stated == last[3])
        if last[1]:
            assert r.data_age_hours == pytest.approx((made - last[1]).total_seconds() / 3600 - 1, abs=1e-6)


def test_the_feature_that_is_off_explains_the_flag(spark):
    rng = random.Random(6)
    names = list(FEATURE_COLUMNS)
    rows = [("t", hour(i), *[rng.gauss(0, 1) if n != "yaw_abs" else 3.0 for n in names]) for i in range(600)]
    for i, name in ((100, names[0]), (200, names[5])):
        rows[i] = ("t", hour(i), *[50.0 if n == name else 3.0 if n == "yaw_abs" else 0.0 for n in names])
    df = spark.createDataFrame(rows, f"turbine_id string, timestamp timestamp_ntz, {', '.join(f'{n} double' for n in names)}")
    scored, model = forest.detect_anomalies(df)
    planted = F.col("timestamp").isin(F.lit(str(hour(100))).cast("timestamp_ntz"), F.lit(str(hour(200))).cast("timestamp_ntz"))
    scored = scored.withColumn("anomaly_flag", F.when(planted, 1).otherwise(F.col("anomaly_flag")))
    found = explain.explain_flags(scored, model).collect()
    hours = {r.timestamp for r in found}
    assert len(found) == 11 * scored.filter("anomaly_flag = 1").count() == 11 * len(hours) > 0
    for one in hours:
        own = sorted((r for r in found if r.timestamp == one), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, 12)) and sum(r.credit for r in own) == pytest.approx(1)
        assert own == sorted(own, key=lambda r: (-r.credit, r.feature)) and all(r.credit >= 0 for r in own)
        assert all(r.credit == 0 for r in own if r.feature == "yaw_abs")
    first = {r.timestamp: (r.feature, r.value) for r in found if r.position == 1}
    assert first[hour(100)] == (names[0], 50.0) and first[hour(200)] == (names[5], 50.0)
