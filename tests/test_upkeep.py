"""Refresh and streaming on folders given as URIs, exports, parameter checks and plan texts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from windrose import jobs
from windrose.operators.telemetry import hourly_means
from windrose.params import Ramp, RiskParams
from windrose.plans import refresh
from windrose.sources.tables import Tables
from windrose.streaming.hourly import HourlyStream, counted


def rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.fillna(-1.0).collect())


def deliveries(spark):
    raw = Tables(spark, data_dir("sf0.001")).readings()
    bounds = raw.agg(F.min("received_at"), F.max("received_at")).first()
    early, late = refresh.split_by_arrival(raw, bounds[0] + (bounds[1] - bounds[0]) * 0.7)
    return raw, early, late


@pytest.mark.parametrize("stopped", [False, True])
def test_refresh_keeps_all_hours_of_a_table_named_by_uri(spark, tmp_path, monkeypatch, stopped):
    raw, early, late = deliveries(spark)
    table, work = f"file://{tmp_path}/hourly", f"file://{tmp_path}/work"
    refresh.build_hourly_table(early, table)
    if stopped:  # after the overwrite has removed partitions, before it has written the new ones
        def stop(spark, staged, table_dir):
            system, folder = refresh.file_system(spark, table_dir)
            for day in spark.read.parquet(staged).select("date").distinct().collect():
                system.delete(spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/date={day[0]}"), True)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(refresh, "_swap_in", stop)
            refresh.merge_deliveries(spark, table, raw, late, work)
    refresh.merge_deliveries(spark, table, raw, late, work)
    expected = hourly_means(raw).select(*refresh.HOURLY_COLUMNS)
    assert rows(refresh.read_hourly_table(spark, table)) == rows(expected)


def test_stream_keeps_all_hours_of_a_table_named_by_uri(spark, tmp_path):
    raw, early, late = deliveries(spark)
    for i, part in enumerate((early, late)):
        part.write.parquet(f"{tmp_path}/source/{i}")
    stream = HourlyStream(f"file://{tmp_path}/sink")
    stream.start(spark, f"{tmp_path}/source/*/*.parquet", max_files_per_trigger=1).awaitTermination()
    assert rows(stream.hourly(spark)) == rows(hourly_means(counted(raw)).select(*refresh.HOURLY_COLUMNS))


def test_split_time_does_not_depend_on_the_time_zone(spark):
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            scored = jobs.score_new_readings(spark, data_dir("sf0.001"))
            found.append(tuple(scored.agg(F.min("timestamp"), F.count("*")).first()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and isinstance(found[0][0], dt.datetime)


@pytest.mark.parametrize("name", ["gap", "oil", "anomaly", "pitch_std", "vib_trend"])
def test_inverted_ramps_are_rejected(name):
    with pytest.raises(ValueError, match=name):
        RiskParams(**{name: Ramp(1.0, 1.0)}).validate()


def test_second_export_replaces_the_first(spark):
    first = jobs.export_plan_records(spark, data_dir("sf0.001"))
    files, n = set(first.inputFiles()), first.count()
    second = jobs.export_plan_records(spark, data_dir("sf0.001"))
    assert second.count() == n and not files & set(second.inputFiles())
    assert {f.rsplit("/", 1)[0] for f in files} == {f.rsplit("/", 1)[0] for f in second.inputFiles()}
