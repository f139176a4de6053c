"""Drift, shifted clocks, quarantined values and the stored feature table against plain Python and full rebuilds."""

from __future__ import annotations

import datetime
import math
import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import exchanges
from tests.conftest import data_dir
from windrose.operators import drift, sensors, telemetry
from windrose.operators.features import build_features
from windrose.operators.telemetry import hourly_expected_power
from windrose.params import SIGNAL_COLUMNS
from windrose.plans import feature_table, refresh
from windrose.sources.tables import Tables

START = datetime.datetime(2025, 3, 29)


def at(hours: float) -> datetime.datetime:
    return START + datetime.timedelta(hours=hours)


def plain_drift(old, new):
    old, new = ([v for v in side if v is not None] for side in (old, new))
    if not old or not new:
        return None
    ranked = sorted(old)
    cuts = sorted({next(v for i, v in enumerate(ranked, 1) if 10 * sum(w <= v for w in ranked) >= k * len(old)) for k in range(1, 10)})
    edges = [-math.inf, *cuts, math.inf]
    total = 0.0
    for low, high in zip(edges, edges[1:]):
        o, n = (max(sum(low < v <= high for v in side) / len(side), 0.0001) for side in (old, new))
        total += (n - o) * math.log(n / o)
    return total


def test_drift_equals_a_plain_count_of_the_bins(spark):
    rng = random.Random(1)
    made = {
        "same": [rng.gauss(0, 1) for _ in range(100)] * 2,
        "moved": [rng.gauss(0, 1) for _ in range(100)] + [rng.gauss(3, 1) for _ in range(100)],
        "ties": [float(rng.randrange(4)) for _ in range(200)],
        "far": [1e12, -1e12] + [rng.random() for _ in range(198)],
        "constant": [5.0] * 150 + [6.0] * 50,
        "gaps": [rng.choice([None, rng.random()]) for _ in range(200)],
        "only_new": [None] * 100 + [1.0] * 100,
        "infinite": [math.inf] * 30 + [rng.random() for _ in range(170)],
    }
    rows = [(at(i), *(made[c][i] for c in made)) for i in range(200)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, " + ", ".join(f"{c} double" for c in made)).repartition(5)
    found = {r.feature: r for r in drift.model_drift(df, str(at(100)), list(made)).collect()}
    assert set(found) == set(made)
    for name, values in made.items():
        r, sides = found[name], (values[:100], values[100:])
        assert (r.values_old, r.values_new) == tuple(sum(v is not None for v in s) for s in sides)
        assert (r.null_share_old, r.null_share_new) == tuple(sum(v is None for v in s) / 100 for s in sides)
        want = plain_drift(*([None if v is None else round(v, 9) for v in s] for s in sides))
        assert r.drift == (None if want is None else pytest.approx(want, abs=1e-9)), name
    assert found["same"].drift == 0 and found["moved"].drift > 1
    empty = drift.model_drift(df.where("false"), str(at(100)), ["same"]).collect()
    assert [tuple(r) for r in empty] == [("same", 0, 0, None, None, None)]


def plain_lag(winds, turbine):
    site = [w for t, w in winds.items() if t != turbine and t.split("-")[0] == turbine.split("-")[0]]
    found = {}
    for k in range(-12, 13):
        pairs = []
        for h in range(-20, 220):
            others = [w[h] for w in site if w.get(h) is not None]
            if others and winds[turbine].get(h + k) is not None:
                pairs.append((winds[turbine][h + k], median(others)))
        if len(pairs) >= 24 and all(len(set(side)) > 1 for side in zip(*pairs)):
            found[k] = np.corrcoef(*zip(*pairs))[0, 1]
    if not found:
        return None, None, None
    best = max(found, key=lambda k: (round(found[k], 9), -abs(k), -k))
    return best, found[best], found.get(0)


def test_lag_equals_a_search_over_all_shifts(spark):
    rng = random.Random(2)
    wind = {h: 8 + 5 * math.sin(h / 7) + rng.gauss(0, 2) for h in range(-20, 220)}
    off = {"a-1": 0, "a-2": 0, "a-3": 2, "a-4": -5, "b-1": 0, "c-1": 0, "c-2": 0, "d-1": 0, "d-2": 0}
    winds = {t: {h: wind[h - k] + rng.gauss(0, 0.3) for h in range(200) if rng.random() > 0.2} for t, k in off.items()}
    winds["a-2"] = {h: v for h, v in winds["a-2"].items() if not 40 < h < 120}  # longer than any shift
    winds["c-1"] = dict.fromkeys(range(200), 4.0)
    winds["d-1"] = {h: wind[h] for h in range(20)}
    winds["e-1"] = {3: None}
    rows = [(t, at(h), v) for t, own in winds.items() for h, v in own.items()]
    df = spark.createDataFrame(rows, "turbine_id string, timestamp timestamp_ntz, wind_speed double").repartition(4)
    found = {r.turbine_id: r for r in sensors.neighbour_lag(df).collect()}
    assert set(found) == set(winds)
    for turbine in winds:
        lag, best, unshifted = plain_lag(winds, turbine)
        r = found[turbine]
        assert r.lag_hours == lag, turbine
        assert [r.correlation, r.correlation_unshifted] == [None if v is None else pytest.approx(v) for v in (best, unshifted)]
    assert [found[t].lag_hours for t in ("a-1", "a-3", "a-4", "b-1", "c-1")] == [0, 2, -5, None, None]


def plain_quarantine(rows):
    """Reasons by (turbine, time, signal); ``rows`` are dictionaries."""
    found = {}
    for turbine in {r["turbine_id"] for r in rows}:
        own = sorted((r for r in rows if r["turbine_id"] == turbine), key=lambda r: r["timestamp"])
        for signal in ("wind_speed", "nacelle_temp_c", "gear_oil_temp_c"):
            start = 0
            for i in range(1, len(own) + 1):
                if i < len(own) and own[i][signal] == own[start][signal]:
                    continue
                long = own[i - 1]["timestamp"] - own[start]["timestamp"] >= datetime.timedelta(minutes=50)
                if own[start][signal] and i - start >= 6 and long:
                    found |= {(turbine, r["timestamp"], signal): "frozen" for r in own[start:i]}
                start = i
        for r in own:
            for signal in SIGNAL_COLUMNS:
                v = r[signal]
                low, high = {"wind_speed": (0, 60), "rotor_rpm": (0, math.inf), "availability": (0, 1)}.get(signal, (-math.inf, math.inf))
                if v is not None and (math.isinf(v) or not low <= v <= high):
                    found[turbine, r["timestamp"], signal] = "out_of_range"
    return found


def test_quarantine_equals_a_walk_over_all_readings(spark):
    rng = random.Random(3)
    rows = []
    for turbine in ("a", "b", "c"):
        held: dict[str, float | None] = {}
        for i in range(900):  # six days, so that runs cross midnight
            for signal in SIGNAL_COLUMNS:
                if signal not in held or rng.random() < 0.15:
                    held[signal] = rng.choice([rng.random(), 7.0, 0.0, None, -1.0, 61.0, math.inf])
            if rng.random() > 0.1:
                rows.append({"turbine_id": turbine, "timestamp": at(i / 6), **held, "fault_type": "none"})
    # A sensor that stands still for more than a whole day.
    rows += [{"turbine_id": "d", "timestamp": at(i / 6), **dict.fromkeys(SIGNAL_COLUMNS, 0.5), "fault_type": "none"} for i in range(400)]
    schema = "turbine_id string, timestamp timestamp_ntz, " + ", ".join(f"{s} double" for s in SIGNAL_COLUMNS) + ", fault_type string"
    df = spark.createDataFrame(rows, schema).repartition(6)
    out = sensors.quarantined_values(df)
    found = out.collect()
    want = plain_quarantine(rows)
    assert {(r.turbine_id, r.timestamp, r.signal): r.reason for r in found} == want and len(found) == len(want)
    values = {(r["turbine_id"], r["timestamp"]): r for r in rows}
    assert all(values[r.turbine_id, r.timestamp][r.signal] == r.value for r in found)
    rest = sensors.without_quarantined(df, out)
    assert rest.columns == df.columns and rest.count() == len(rows)
    assert sensors.quarantined_values(rest).isEmpty()
    for r in rest.collect():
        for s in SIGNAL_COLUMNS:
            assert r[s] == (None if (r.turbine_id, r.timestamp, s) in want else values[r.turbine_id, r.timestamp][s])


def test_suspects_are_found_where_readings_are_cleaned(spark):
    clean = sensors.with_suspects(telemetry.ingest_by_day(Tables(spark, data_dir("sf0.001")).readings()))
    assert exchanges(clean) == 1
    clean = clean.cache()
    suspicious = clean.where("size(suspects) > 0")
    assert 0 < suspicious.count() < clean.count() / 5
    found = sensors.quarantined_values(clean)
    plain = clean.drop("day", "suspects")
    assert sorted(found.collect()) == sorted(sensors.quarantined_values(plain).collect())
    rest = sensors.without_quarantined(clean, found)
    assert rest.columns == plain.columns
    assert rest.exceptAll(sensors.without_quarantined(plain, found)).isEmpty() and rest.count() == plain.count()


def rounded(df):
    return {(r.turbine_id, r.timestamp): tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_updated_features_equal_a_full_rebuild(spark, tmp_path):
    raw = Tables(spark, data_dir("sf0.001")).readings()
    low, high = raw.agg(F.min("received_at"), F.max("received_at")).first()
    cutoff = low + (high - low) * 0.9
    early = refresh.split_by_arrival(raw, cutoff)[0]
    table = f"file://{tmp_path}/features"
    feature_table.build(early, table)
    before = rounded(feature_table.read(spark, table))
    want = rounded(build_features(hourly_expected_power(raw)).select(*feature_table.COLUMNS))
    for _ in range(2):  # taking in the same deliveries again changes nothing
        recomputed = {tuple(r) for r in feature_table.update(spark, table, raw, cutoff).collect()}
        found = rounded(feature_table.read(spark, table))
        assert found == want
    assert before != want
    kept = set(want) - recomputed
    assert kept and all(before[key] == want[key] for key in kept)
