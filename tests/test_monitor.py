"""The live risk monitor against one assessment of the whole table, with other batches, late hours, silences and a restart."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from windrose.operators.features import build_features
from windrose.operators.telemetry import hourly_expected_power
from windrose.schema import READINGS_SCHEMA
from windrose.streaming.hourly import counted
from windrose.streaming.monitor import MONITOR_COLUMNS, RiskBaseline, RiskMonitor

START = datetime.datetime(2025, 3, 3)


def readings():
    """Made-up readings of four turbines: one is silent for two days, one for ten hours, one starts late."""
    rng = random.Random(4)
    rows = []
    for t in range(4):
        for h in range(200):
            if (t == 1 and 90 <= h < 140) or (t == 2 and 150 <= h < 160) or (t == 3 and h < 120) or rng.random() < 0.005:
                continue
            time = START + datetime.timedelta(hours=h, minutes=rng.randrange(60))
            wind, power = rng.uniform(2, 14), rng.choice([None, *[rng.uniform(0, 3000)] * 6])
            late = 5 if rng.random() < 0.005 else rng.choice([0, 0, 1.5])
            rows.append({
                "timestamp": time, "turbine_id": f"S1-{t}", "wind_speed": wind, "power_kw": power, "rotor_rpm": 10 + wind,
                "nacelle_temp_c": 30.0 + wind, "gear_oil_temp_c": rng.uniform(50, 85), "availability": 1.0, "fault_type": "none",
                "received_at": time + datetime.timedelta(hours=late),
            })  # fmt: off
    return sorted(rows, key=lambda r: r["received_at"])


def land(spark, rows, folder, number):
    spark.createDataFrame([tuple(r[f.name] for f in READINGS_SCHEMA) for r in rows], READINGS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/part-{number:03d}"
    )


def rounded(df):
    return sorted(
        tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select("turbine_id", "timestamp", *MONITOR_COLUMNS).collect()
    )


@pytest.mark.parametrize("slices, turned", [(2, False), (5, False), (3, True)])
def test_monitor_equals_one_assessment(spark, tmp_path, slices, turned):
    rows = readings()
    whole = spark.createDataFrame([tuple(r[f.name] for f in READINGS_SCHEMA) for r in rows], READINGS_SCHEMA)
    features = build_features(hourly_expected_power(counted(whole))).persist()
    baseline = RiskBaseline.fit(features)
    baseline.save(spark, str(tmp_path / "baseline"))
    source = str(tmp_path / "source")
    bounds = [len(rows) * i // slices for i in range(slices + 1)]
    parts = [rows[a:b] for a, b in zip(bounds, bounds[1:])]
    for i, part in enumerate(parts[::-1] if turned else parts):
        land(spark, part, source, i)
        # Each start is a restart that goes on from the stored progress and model.
        monitor = RiskMonitor(str(tmp_path / "sink"), RiskBaseline.load(spark, str(tmp_path / "baseline")))
        monitor.start(spark, f"{source}/part-*/*.parquet").awaitTermination()
    later = F.col("timestamp") >= F.lit(baseline.until).cast("timestamp_ntz")
    want = rounded(baseline.assess(features).filter(later))
    assert len(want) > 100 and rounded(monitor.assessed(spark)) == want
    alerts = monitor.assessed(spark).groupBy("alert").agg(F.collect_set("risk_level").alias("levels")).collect()
    assert all(r.alert == (set(r.levels) <= {"high", "critical"}) for r in alerts if r.alert is not None)


def test_baseline_computes_its_features_once(spark):
    rows = spark.createDataFrame([tuple(r[f.name] for f in READINGS_SCHEMA) for r in readings()], READINGS_SCHEMA)
    features = build_features(hourly_expected_power(counted(rows))).localCheckpoint()
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    RiskBaseline.fit(features.mapInPandas(count, features.schema))
    assert seen.value == features.count()
