"""Lists and series for people to look through, worked out by hand on a few made-up rows."""

from __future__ import annotations

import datetime
import json

import pytest

from tests.conftest import data_dir
from windrose import jobs
from windrose.operators import priority, reports
from windrose.params import RiskParams


def hour(i: int) -> datetime.datetime:
    return datetime.datetime(2025, 3, 1) + datetime.timedelta(hours=i)


@pytest.fixture(scope="module")
def ranked(spark):
    rows = [
        ("N-1", 1, 0.61, 0.5, 9.0), ("N-2", 2, 0.6, 0.4, 5.0), ("S-1", 3, 0.351, None, 2.0), ("S-2", 4, 0.35, 0.1, 0.0), ("S-3", 5, None, 0.0, 0.0),
    ]
    return spark.createDataFrame(rows, "turbine_id string, priority_rank long, priority_score double, risk_score_mean double, loss_mwh_total double")


@pytest.fixture(scope="module")
def labels(spark):
    rows = [("N-1", "yaw_misalignment", True), ("N-2", "none", False), ("S-1", "none", False), ("S-2", "yaw_misalignment", True)]
    return spark.createDataFrame(rows, "turbine_id string, fault_type string, is_faulty boolean")


def test_bands_begin_above_their_bounds(ranked):
    bands = {r.turbine_id: r.priority_band for r in priority.priority_band(ranked).collect()}
    assert bands == {"N-1": "high", "N-2": "medium", "S-1": "medium", "S-2": "low", "S-3": "low"}


def test_ranking_shows_fault_labels(ranked, labels):
    found = {r.turbine_id: (r.fault_type, r.fault_label, r.is_faulty) for r in reports.attach_labels(ranked, labels).collect()}
    assert found["N-1"] == ("yaw_misalignment", "Yaw Misalignment", True)
    assert found["S-3"] == ("none", "None", False)  # no label known


def test_sites_add_up_to_the_fleet(spark, ranked, labels):
    assets = spark.createDataFrame([("N-1", "North"), ("N-2", "North"), ("S-1", "North"), ("S-2", None)], "turbine_id string, site_id string")
    found = {r.site_id: r for r in reports.risk_by_site(ranked, labels, assets).collect()}
    assert {s: (r.is_total, r.turbines, r.faulty_turbines, r.loss_mwh_total, r.best_rank) for s, r in found.items()} == {
        "North": (False, 3, 1, 16.0, 1), "S": (False, 2, 1, 0.0, 4), None: (True, 5, 2, 16.0, 1)
    }
    assert [found[s].risk_mean for s in ("North", "S", None)] == pytest.approx([0.45, 0.05, 0.25])


def test_contributions_are_weighted_means(spark):
    row = spark.createDataFrame([("a", 0.5, 0.2, 1.0, 0.4)], "turbine_id string, aero_mean double, mech_mean double, anomaly_mean double, risk_mean double")
    r = reports.subscore_contributions(row, RiskParams(w_aero=0.5, w_mech=0.3, w_anomaly=0.2)).first()
    assert list(r[1:]) == pytest.approx([0.25, 0.06, 0.2, 0.51, 0.4])


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(t, hour(i), i % 2, 0.1 * i, 10.0 * i, 25.0 if i else None, 50.0 + i, 12.0, 8.0, 0.2) for t in ("b", "a", "c") for i in range(5)]
    columns = (
        "turbine_id string, timestamp timestamp_ntz, anomaly_flag int, anomaly_score double, power_kw double, expected_power_kw double,"
        " gear_oil_temp_c double, rotor_rpm double, wind_speed double, power_gap_pct double"
    )
    return spark.createDataFrame(rows, columns).repartition(4)


def test_first_flagged_hours_in_order(scored):
    found = [(r.position, r.turbine_id, r.timestamp) for r in reports.flagged_hours(scored, 3).collect()]
    assert sorted(found) == [(1, "a", hour(1)), (2, "a", hour(3)), (3, "b", hour(1))]


def test_series_of_one_turbine(scored):
    found = sorted(reports.turbine_series(scored, "b").collect(), key=lambda r: r.timestamp)
    assert {r.turbine_id for r in found} == {"b"}
    assert [r.underperforming for r in found] == [None, True, True, False, False]


def test_one_series_for_each_fault_type(spark, scored):
    kinds = spark.createDataFrame([("c", "none"), ("b", "none"), ("a", "overheating")], "turbine_id string, fault_type string")
    found = reports.representative_series(scored, kinds, rows=2).collect()
    assert sorted((r.fault_type, r.turbine_id, r.row_number, r.timestamp) for r in found) == [
        ("none", "b", 1, hour(0)), ("none", "b", 2, hour(1)), ("overheating", "a", 1, hour(0)), ("overheating", "a", 2, hour(1))
    ]


def test_one_row_in_twenty_scores_above_the_threshold(spark):
    folder = data_dir("sf0.001")
    r = jobs.approx_flag_threshold(spark, folder).first()
    assert r.n_train == jobs.model_ready_rows(spark, folder).groupBy().sum("complete_rows").first()[0]
    assert r.share_above == pytest.approx(0.05, abs=2 / r.n_train) and 0 < r.threshold_approx < 1
