"""Job-level laws: exports round-trip, rankings are consistent, scenarios are independent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from windrose import jobs
from windrose.operators import reports, telemetry, trace
from windrose.schema import TRACE_SCHEMA
from windrose.sources.tables import Tables


def test_priority_csv_reads_back_equal(spark):
    path = data_dir("sf0.001")
    ranked = jobs.prioritize(spark, path).orderBy("turbine_id").collect()
    back = jobs.export_priority_csv(spark, path).orderBy("turbine_id").collect()
    assert ranked == back


def test_fleet_run_laws(spark):
    rows = jobs.fleet_health_run(spark, data_dir("sf0.001")).orderBy("priority_rank").collect()
    assert [r["priority_rank"] for r in rows] == list(range(1, len(rows) + 1))
    scores = [r["priority_score"] for r in rows]
    assert all(0 <= s <= 1 for s in scores)
    assert scores == sorted(scores, reverse=True)


def test_plans_and_trace_shape(spark):
    p = jobs.stages(spark, data_dir("sf0.01"))
    plans = p.plans.collect()
    steps = p.trace.orderBy("seq").collect()
    assert len(steps) == 3 + 5 * len(plans)
    assert sum(1 for s in steps if s["step"] == "tool_call") == 1 + 2 * len(plans)
    assert [s["seq"] for s in steps] == list(range(1, len(steps) + 1))
    assert all((s["tool"] is None) == (s["step"] != "tool_call") for s in steps)
    assert all((s["content"] is None) == (s["step"] == "tool_call") for s in steps)


def test_weight_sensitivity_skips_rejected_sets(spark):
    path = data_dir("sf0.01")
    out = jobs.weight_sensitivity(spark, path)
    statuses = {r["set_name"]: r["status"] for r in jobs.validate_weight_sets(spark, path).collect()}
    names = {r["set_name"] for r in out.select("set_name").distinct().collect()}
    assert names == {k for k, v in statuses.items() if v != "rejected"}
    per_set = out.groupBy("set_name").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m")).collect()
    assert all(r["n"] == r["m"] for r in per_set)


def test_trace_summary_lines(spark):
    # Made-up audit steps for the test.
    t0 = dt.datetime(2025, 3, 3)
    rows = [
        (1, 1, "tool_call", "get_priority_ranking", [{"key": "top_n", "value": "3"}], None, "s", t0),
        (1, 2, "tool_result", None, None, '[{"a": 1}, {"a": 2}]', "s", t0),
        (1, 3, "ai_message", None, None, "  Ranking received. \n", "s", t0),
        (1, 4, "tool_result", None, None, '{"turbine_id": "T1", "risk_score": 0.9, "note": null, "x": 1}', "s", t0),
        (1, 5, "tool_result", None, None, "not json {", "s", t0),
        (1, 6, "ai_message", None, None, "   ", "s", t0),
        (1, 6, "ai_message", None, None, "   ", "s", t0),
    ]
    df = spark.createDataFrame(rows, TRACE_SCHEMA)
    out = {r["seq"]: r["detail"] for r in trace.trace_summary(df).collect()}
    assert out == {
        1: "top_n=3",
        2: "2 record(s)",
        3: "Ranking received.",
        4: "turbine_id: T1, risk_score: 0.9, note: None",
        5: "not json {",
    }
    stats = trace.trace_stats(df).first()
    assert (stats["steps"], stats["call_steps"], stats["ranking_calls"], stats["top_n"]) == (6, 1, 1, 3)


def test_histogram_counts_cover_values(spark):
    p = jobs.stages(spark, data_dir("sf0.01"))
    hist = reports.signal_histogram(p.hourly, p.labels)
    sums = {(r["signal"], r["grp"]): r["n"] for r in hist.groupBy("signal", "grp").agg(F.sum("count").alias("n")).collect()}
    assert sums[("wind_speed", "all")] == p.hourly.filter(F.col("wind_speed").isNotNull()).count()
    assert hist.groupBy("signal", "grp").count().filter(F.col("count") != 40).count() == 0


def test_ingest_is_the_same_from_csv_and_json(spark):
    """Readings delivered as CSV or JSON (several files) ingest to the same clean rows as Parquet."""
    from windrose.session import new_work_dir
    from windrose.sources.tables import read_readings

    path = data_dir("sf0.001")
    raw = Tables(spark, path).readings()
    base = new_work_dir(spark, "formats")
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    raw.repartition(3).write.option("header", True).option("timestampNTZFormat", micros).csv(f"{base}/csv")
    raw.repartition(2).write.option("timestampNTZFormat", micros).json(f"{base}/json")
    want = telemetry.ingest_telemetry(raw).orderBy("turbine_id", "timestamp").collect()
    for fmt in ("csv", "json"):
        got = telemetry.ingest_telemetry(read_readings(spark, f"{base}/{fmt}", fmt)).orderBy("turbine_id", "timestamp")
        assert got.collect() == want, fmt
