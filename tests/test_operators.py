"""Operators on small hand-built tables with hand-computed expected values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrose.functions.columns import hash_unit, ramp, round_half_up
from windrose.functions.groups import normalize_columns
from windrose.operators import  features, impact, priority, records, risk, telemetry
from windrose.operators.forest import rolling_frame
from windrose.params import RiskParams
from windrose.schema import READINGS_SCHEMA

T0 = dt.datetime(2025, 3, 3, 0, 0)


def readings(spark, rows):
    """rows: (turbine, minutes after T0, wind, power, received minutes) with other signals fixed."""
    data = [
        (T0 + dt.timedelta(minutes=m), tid, w, p, 10.0, 35.0, 55.0, 1.0, "none", T0 + dt.timedelta(minutes=r))
        for tid, m, w, p, r in rows
    ]
    return spark.createDataFrame(data, READINGS_SCHEMA)


def col_values(df, c, order="timestamp"):
    return [r[c] for r in df.orderBy(order).collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v is not None and math.isclose(v, e, rel_tol=tol, abs_tol=tol), (values, expected)


def test_power_curve(spark):
    winds = [-1.0, 0.0, 2.0, 3.0, 6.0, 7.5, 12.0, 15.0, 25.0, 30.0, None]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(winds)], "i int, wind_speed double")
    out = telemetry.add_expected_power(df.withColumn("power_kw", F.lit(0.0)))
    approx(col_values(out, "expected_power_kw", "i"), [0, 0, 0, 0, 111.111111, 375, 3000, 3000, 0, 0, None])


def test_gap_and_loss(spark):
    # expected, actual, availability -> gap kW, gap fraction, loss kWh, loss EUR
    cases = [
        (3000.0, 2400.0, 1.0, 600.0, 0.2, 600.0, 30.0),
        (3000.0, 2400.0, 0.5, 600.0, 0.2, 300.0, 15.0),
        (375.0, 400.0, 1.0, 0.0, 0.0, 0.0, 0.0),
        (0.0, 10.0, 1.0, 0.0, 0.0, 0.0, 0.0),
        (3000.0, None, 1.0, None, None, None, None),
        (None, None, None, None, 0.0, None, None),
    ]
    wind = {3000.0: 13.0, 375.0: 7.5, 0.0: 1.0, None: None}
    df = spark.createDataFrame(
        [(i, wind[c[0]], c[1], c[2]) for i, c in enumerate(cases)], "i int, wind_speed double, power_kw double, availability double"
    )
    out = impact.hourly_energy_loss(telemetry.add_expected_power(df))
    approx(col_values(out, "power_gap_kw", "i"), [c[3] for c in cases])
    approx(col_values(out, "power_gap_pct", "i"), [c[4] for c in cases])
    approx(col_values(out, "loss_kwh", "i"), [c[5] for c in cases])
    approx(col_values(out, "loss_eur", "i"), [c[6] for c in cases])


def test_resample_and_fill_gaps(spark):
    # Wind 1 at 00:10 and 3 at 00:50 average to 2; hours 1-2 are empty; 5 at 03:00.
    df = readings(spark, [("T1", 10, 1.0, 0.0, 15), ("T1", 50, 3.0, 0.0, 55), ("T1", 180, 5.0, 0.0, 185)])
    filled = telemetry.fill_hour_gaps(telemetry.hourly_means(df))
    rows = filled.orderBy("timestamp").collect()
    assert [r["timestamp"] for r in rows] == [T0 + dt.timedelta(hours=h) for h in range(4)]
    approx([r["wind_speed"] for r in rows], [2.0, None, None, 5.0])
    assert [r["fault_type"] for r in rows] == ["none", None, None, "none"]


def test_latest_delivery_wins_and_nan_is_null(spark):
    df = readings(spark, [("T1", 0, 5.0, 100.0, 5), ("T1", 0, 5.0, 200.0, 90), ("T1", 0, 5.0, 100.0, 5),
                          ("T1", 10, float("nan"), 50.0, 12)])
    out = telemetry.ingest_telemetry(df).orderBy("timestamp").collect()
    assert len(out) == 2
    assert out[0]["power_kw"] == 200.0
    assert out[1]["wind_speed"] is None


def test_ingest_ignores_row_order_and_partitioning(spark):
    rows = [("T1", m, float(m % 7), float(m), m + (30 if m % 3 else 1)) for m in range(0, 600, 10)]
    rows += [("T1", m, 1.0, -5.0, m + 2) for m in range(0, 600, 30)]
    a = telemetry.hourly_means(readings(spark, rows)).orderBy("timestamp").collect()
    b = telemetry.hourly_means(readings(spark, list(reversed(rows))).repartition(5)).orderBy("timestamp").collect()
    assert a == b


def _series(spark, values):
    data = [(T0 + dt.timedelta(hours=i), "T1", v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "timestamp timestamp_ntz, turbine_id string, y double")


def test_trend_warm_up_and_hole(spark):
    frame = rolling_frame()
    pos = F.row_number().over(features.series_window()).cast("double")

    def slopes(values):
        df = _series(spark, values).withColumn("_pos", pos)
        return col_values(df.withColumn("s", features.guarded_slope("y", F.col("_pos"), frame, 6)), "s")

    s = slopes([2.0 * i for i in range(1, 41)])
    approx(s, [None] * 5 + [2.0] * 35)
    holed = [2.0 * i for i in range(1, 41)]
    holed[9] = None
    approx(slopes(holed), [None] * 5 + [2.0] * 4 + [None] * 24 + [2.0] * 7)


def test_gap_instability(spark):
    df = _series(spark, [0.0, 0.1, 0.2, 0.3])
    out = df.withColumn("s", F.coalesce(F.stddev_samp("y").over(rolling_frame()), F.lit(0.0)))
    approx(col_values(out, "s"), [0.0, 0.070711, 0.1, 0.129099])


def test_persistence_divides_by_full_window(spark):
    df = _series(spark, [1.0, 1.0, 0.0])
    out = df.withColumn("p", F.sum("y").over(rolling_frame()) / 24.0)
    approx(col_values(out, "p"), [1 / 24, 2 / 24, 2 / 24])


def test_oil_ramp(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([60.0, 65.0, 72.5, 80.0, 90.0, None])], "i int, x double")
    approx(col_values(df.withColumn("r", ramp("x", 65, 80)), "r", "i"), [0, 0, 0.5, 1, 1, None])


def test_minmax_keeps_or_fills_missing(spark):
    df = spark.createDataFrame([(0, 2.0), (1, 4.0), (2, None)], "i int, x double")
    kept = normalize_columns(df, [], {"x": "m"})
    approx(col_values(kept, "m", "i"), [0.0, 1.0, None])
    filled = normalize_columns(df, [], {"x": "m"}, fill_null=True)
    approx(col_values(filled, "m", "i"), [0.5, 1.0, 0.0])
    const = spark.createDataFrame([(0, 3.0), (1, 3.0), (2, None)], "i int, x double")
    approx(col_values(normalize_columns(const, [], {"x": "m"}), "m", "i"), [0.0, 0.0, None])


def test_risk_score_and_levels(spark):
    p = RiskParams()
    df = spark.createDataFrame([(0.233, 0.018, 0.0), (0.023, 0.153, 0.0)], "a double, m double, n double")
    score = df.select(round_half_up(p.w_aero * F.col("a") + p.w_mech * F.col("m") + p.w_anomaly * F.col("n"), 3).alias("s"))
    assert [r["s"] for r in score.collect()] == [0.122, 0.057]
    lv = spark.createDataFrame([(i, v) for i, v in enumerate([0.0, 0.25, 0.5, 0.75, 1.0, None])], "i int, s double")
    got = col_values(lv.withColumn("l", risk.risk_level(F.col("s"))), "l", "i")
    assert got == ["low", "medium", "high", "critical", "critical", None]


def test_risk_weights_are_checked():
    with pytest.raises(ValueError):
        RiskParams(w_aero=-0.1).validate()
    with pytest.raises(ValueError):
        RiskParams(oil=type(RiskParams().oil)(80.0, 65.0)).validate()
    with pytest.warns(UserWarning):
        RiskParams(w_aero=0.6).validate()


def test_latest_known_versus_last_row(spark):
    data = [(T0, "T1", 1.0), (T0 + dt.timedelta(hours=1), "T1", None)]
    df = spark.createDataFrame(data, "timestamp timestamp_ntz, turbine_id string, aero_risk double")
    known = df.groupBy("turbine_id").agg(risk.latest_non_null("aero_risk").alias("v")).first()["v"]
    last = df.orderBy(F.col("timestamp").desc()).first()["aero_risk"]
    assert known == 1.0 and last is None


def test_derived_criticality(spark):
    df = spark.createDataFrame([("WTG-01",), ("WTG-02",), ("WTG-07",)], "turbine_id string")
    out = priority.turbine_criticality(df, None).orderBy("turbine_id").collect()
    assert [r["criticality"] for r in out] == [0.74, 0.58, 0.91]
    assert {r["source"] for r in out} == {"derived"}
    u = df.select(hash_unit("turbine_id").alias("u")).collect()
    assert all(0 <= r["u"] < 1 for r in u)


def test_priority_blend_and_rank(spark):
    risk_rows = spark.createDataFrame([("A", 0.6), ("B", 0.4), ("C", 0.2)], "turbine_id string, risk_score double")
    loss = spark.createDataFrame([("A", 100.0), ("B", 200.0)], "turbine_id string, loss_mwh_total double")
    crit = spark.createDataFrame([("A", 0.3), ("B", 1.0), ("C", 0.65)], "turbine_id string, criticality double")
    out = {r["turbine_id"]: r for r in priority.prioritize(risk_rows, loss, crit).collect()}
    approx([out[t]["priority_score"] for t in "ABC"], [0.675, 0.75, 0.075])
    assert [out[t]["priority_rank"] for t in "ABC"] == [2, 1, 3]


def test_priority_ties_and_empty(spark):
    risk_rows = spark.createDataFrame([("B", 0.5), ("A", 0.5)], "turbine_id string, risk_score double")
    empty_loss = spark.createDataFrame([], "turbine_id string, loss_mwh_total double")
    crit = spark.createDataFrame([("A", 0.5), ("B", 0.5)], "turbine_id string, criticality double")
    out = priority.prioritize(risk_rows, empty_loss, crit).orderBy("priority_rank").collect()
    assert [r["turbine_id"] for r in out] == ["A", "B"]
    none = priority.prioritize(risk_rows.limit(0), empty_loss, crit)
    assert none.count() == 0


DIAGNOSES = [
    (0.798, 0.022, 1.0, 0.606, 0.3, "combined", "medium"),
    (0.5, 0.9, 0.5, 0.65, 0.0, "gearbox", "high"),
    (0.4, 0.4, 0.4, 0.35, 0.201, "pitch_or_yaw", "medium"),
    (0.4, 0.1, 0.1, 0.349, 0.2, "minor_aero", "low"),
    (0.1, 0.3, 0.3, 0.2, 0.0, "gearbox", "low"),
    (0.1, None, 0.4, None, 0.0, "sensor", "low"),
    (0.0, 0.0, 0.0, 0.0, 0.0, "minor_aero", "low"),
    (None, 0.9, 0.9, 0.9, 0.0, "combined", "high"),
    (None, 0.2, 0.3, 0.1, 0.5, "pitch_or_yaw", "low"),
]


def test_rounding_is_half_up_in_both_directions(spark):
    df = spark.createDataFrame([(0.5005,), (0.6495,), (0.285,)], "x double")
    got = [r["r"] for r in df.select(round_half_up("x", 3).alias("r")).collect()]
    assert got == [0.501, 0.65, 0.285]


def test_clean_plan_text(spark):
    # Made-up plan text with typographic punctuation.
    text = "“Hot” — 70°C…"
    df = spark.createDataFrame([(1, text, text, None)], "plan_id long, fault_hypothesis string, recommended_action string, rationale string")
    out = records.clean_plan_text(df).first()
    assert out["fault_hypothesis"] == '"Hot" - 70°C...'
    assert out["rationale"] is None
    twice = records.clean_plan_text(records.clean_plan_text(df)).first()
    assert twice["recommended_action"] == out["recommended_action"]


@pytest.mark.parametrize(
    "text,steps",
    [
        ("(1) Stop. (2) Inspect.", ["1. Stop.", "2. Inspect."]),
        ("1. Stop. 2. inspect.", ["1. Stop. 2. inspect."]),
        ("1) Stop. 2) Inspect.", ["1) Stop. 2) Inspect."]),
        ("9. Drain. 10. Refill. 20. Log.", ["9. Drain. 10. Refill.", "20. Log."]),
        ("  a\n\n b ", ["a", "b"]),
        ("", []),
    ],
)
def test_split_plan_steps(spark, text, steps):
    df = spark.createDataFrame([(1, text)], "plan_id long, recommended_action string")
    out = records.split_plan_steps(df).orderBy("step_no").collect()
    assert [r["step_text"] for r in out] == steps
    assert [r["step_no"] for r in out] == list(range(1, len(steps) + 1))


def test_assess_risk_keeps_warm_up_rows_missing(spark):
    """A row without a trend has no mech subscore and no risk score, but keeps its aero subscore."""
    cols = ["gap_roll_mean_24h", "pitch_roll_std_24h", "yaw_abs", "gear_oil_temp_roll_mean_24h", "vib_trend_24h",
            "anomaly_score", "anomaly_persistence_24h"]
    schema = T.StructType([T.StructField("turbine_id", T.StringType()), T.StructField("timestamp", T.TimestampNTZType())]
                          + [T.StructField(c, T.DoubleType()) for c in cols])
    df = spark.createDataFrame(
        [("T1", T0, 0.2, 0.05, 0.2, 70.0, None, 0.0, 0.0), ("T1", T0 + dt.timedelta(hours=1), 0.1, 0.0, 0.1, 60.0, 1.0, 1.0, 1 / 24)],
        schema,
    )
    out = risk.assess_risk(df).orderBy("timestamp").collect()
    assert out[0]["mech_risk"] is None and out[0]["risk_score"] is None and out[0]["risk_level"] is None
    assert out[0]["aero_risk"] is not None
    assert all(0 <= r["aero_risk"] <= 1 for r in out)
