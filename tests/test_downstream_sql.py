"""Jobs downstream of the anomaly model against DuckDB, fed the same scored rows.

The forest's output cannot be stated in SQL, but everything computed from it
can: the scored feature rows are materialised once, handed to DuckDB, and
each downstream job is recomputed there from its definition.
"""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from windrose import jobs
from windrose.operators import records, reports
from windrose.sources.tables import Tables

RAMP = "greatest(0e0, least(1e0, ({x} - {lo}) / ({hi} - {lo})))"


def ramp(x, lo, hi):
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE {RAMP.format(x=x, lo=lo, hi=hi)} END"


def clip(x):
    return f"CASE WHEN ({x}) IS NULL THEN NULL ELSE greatest(0e0, least(1e0, {x})) END"


ASSESS_SQL = f"""
WITH a AS (
  SELECT *,
    {clip(f"0.6e0 * {ramp('gap_roll_mean_24h', '0.1e0', '0.25e0')} + 0.25e0 * {ramp('pitch_roll_std_24h', '0e0', '0.15e0')} + 0.15e0 * {ramp('yaw_abs', '0.1e0', '0.25e0')}")} AS aa,
    {clip(f"0.7e0 * {ramp('gear_oil_temp_roll_mean_24h', '65e0', '80e0')} + 0.3e0 * {ramp('abs(vib_trend_24h)', '0e0', '2e0')}")} AS am,
    {clip(f"0.6e0 * {ramp('anomaly_score', '0.4e0', '0.7e0')} + 0.4e0 * {clip('anomaly_persistence_24h')}")} AS an
  FROM scored
),
b AS (
  SELECT *, min(aa) OVER () AS la, max(aa) OVER () AS ha, min(am) OVER () AS lm, max(am) OVER () AS hm,
         min(an) OVER () AS ln, max(an) OVER () AS hn FROM a
),
c AS (
  SELECT *,
    {clip("0.7e0 * aa + 0.3e0 * CASE WHEN aa IS NULL THEN NULL WHEN ha <= la THEN 0e0 ELSE (aa - la) / (ha - la) END")} AS aero_risk,
    {clip("0.7e0 * am + 0.3e0 * CASE WHEN am IS NULL THEN NULL WHEN hm <= lm THEN 0e0 ELSE (am - lm) / (hm - lm) END")} AS mech_risk,
    {clip("0.7e0 * an + 0.3e0 * CASE WHEN an IS NULL THEN NULL WHEN hn <= ln THEN 0e0 ELSE (an - ln) / (hn - ln) END")} AS anomaly_risk
  FROM b
),
d AS (SELECT *, {clip("0.5e0 * aero_risk + 0.3e0 * mech_risk + 0.2e0 * anomaly_risk")} AS risk_score FROM c)
SELECT turbine_id, timestamp, anomaly_score, anomaly_persistence_24h, aero_risk, mech_risk, anomaly_risk, risk_score,
       CASE WHEN risk_score IS NULL THEN NULL WHEN risk_score < 0.25 THEN 'low' WHEN risk_score < 0.5 THEN 'medium'
            WHEN risk_score < 0.75 THEN 'high' ELSE 'critical' END AS risk_level
FROM d"""

RISK_SUMMARY_SQL = """
WITH s AS (
  SELECT turbine_id, avg(risk_score) AS risk_score_mean, max(risk_score) AS risk_score_max,
         arg_max(aero_risk, timestamp) FILTER (WHERE aero_risk IS NOT NULL) AS aero_risk_latest,
         arg_max(mech_risk, timestamp) FILTER (WHERE mech_risk IS NOT NULL) AS mech_risk_latest,
         arg_max(anomaly_risk, timestamp) FILTER (WHERE anomaly_risk IS NOT NULL) AS anomaly_risk_latest,
         arg_max(risk_score, timestamp) FILTER (WHERE risk_score IS NOT NULL) AS risk_score_latest,
         arg_max(risk_level, timestamp) FILTER (WHERE risk_level IS NOT NULL) AS risk_level_latest
  FROM risk GROUP BY turbine_id
)
SELECT *, row_number() OVER (ORDER BY risk_score_mean DESC NULLS LAST, turbine_id) AS position FROM s"""

PRIORITIZE_SQL = """
WITH s AS (
  SELECT r.turbine_id, avg(r.risk_score) AS risk_score_mean, max(r.risk_score) AS risk_score_max
  FROM risk r GROUP BY r.turbine_id
),
j AS (
  SELECT s.*, coalesce(l.loss_mwh_total, 0e0) AS loss_mwh_total, c.criticality
  FROM s LEFT JOIN loss l USING (turbine_id) LEFT JOIN crit c USING (turbine_id)
),
z AS (SELECT *, coalesce(risk_score_mean, 0e0) AS r0, loss_mwh_total AS l0, coalesce(criticality, 0e0) AS c0 FROM j),
n AS (
  SELECT *,
    CASE WHEN max(r0) OVER () <= min(r0) OVER () THEN 0e0 ELSE (r0 - min(r0) OVER ()) / (max(r0) OVER () - min(r0) OVER ()) END AS risk_norm,
    CASE WHEN max(l0) OVER () <= min(l0) OVER () THEN 0e0 ELSE (l0 - min(l0) OVER ()) / (max(l0) OVER () - min(l0) OVER ()) END AS loss_norm,
    CASE WHEN max(c0) OVER () <= min(c0) OVER () THEN 0e0 ELSE (c0 - min(c0) OVER ()) / (max(c0) OVER () - min(c0) OVER ()) END AS criticality_norm
  FROM z
),
p AS (SELECT *, greatest(0e0, least(1e0, 0.5e0 * risk_norm + 0.35e0 * loss_norm + 0.15e0 * criticality_norm)) AS priority_score FROM n)
SELECT turbine_id, risk_score_mean, risk_score_max, loss_mwh_total, criticality, risk_norm, loss_norm, criticality_norm,
       priority_score, row_number() OVER (ORDER BY priority_score DESC, turbine_id) AS priority_rank
FROM p"""

FLEET_KPIS_SQL = """
SELECT count(DISTINCT r.turbine_id) AS turbines,
       (SELECT count(*) FROM labels WHERE is_faulty AND turbine_id IN (SELECT turbine_id FROM risk)) AS faulty_turbines,
       avg(r.availability) AS availability_mean, coalesce(sum(r.power_gap_kw), 0e0) / 1000e0 AS lost_mwh_unweighted,
       (SELECT avg(m) FROM (SELECT avg(risk_score) AS m FROM risk GROUP BY turbine_id)) AS risk_mean
FROM risk r"""

SUBSCORES_BY_TURBINE_SQL = """
WITH s AS (SELECT turbine_id, avg(aero_risk) AS aero_mean, avg(mech_risk) AS mech_mean, avg(anomaly_risk) AS anomaly_mean,
                  avg(risk_score) AS risk_mean FROM risk GROUP BY turbine_id)
SELECT *, row_number() OVER (ORDER BY risk_mean DESC NULLS LAST, turbine_id) AS position FROM s"""

SUBSCORES_BY_FAULT_SQL = """
SELECT coalesce(l.fault_type, 'none') AS fault_type, count(*) AS hours, avg(aero_risk) AS aero_mean,
       avg(mech_risk) AS mech_mean, avg(anomaly_risk) AS anomaly_mean, avg(risk_score) AS risk_mean
FROM risk r LEFT JOIN labels l USING (turbine_id) GROUP BY coalesce(l.fault_type, 'none')"""

RISK_DISTRIBUTION_SQL = """
SELECT false AS is_total, risk_level, count(*) AS rows, avg(risk_score) AS risk_mean, max(risk_score) AS risk_max,
       NULL::DOUBLE AS critical_share
FROM risk GROUP BY risk_level
UNION ALL
SELECT true, NULL, count(*), avg(risk_score), max(risk_score), count(*) FILTER (WHERE risk_level = 'critical') / count(*)
FROM risk"""

FLAG_RATE_SQL = """
SELECT 'turbine' AS scope, turbine_id, count(*) AS hours, sum(anomaly_flag) AS flagged, sum(anomaly_flag) / count(*) AS flag_rate
FROM scored GROUP BY turbine_id
UNION ALL SELECT 'fleet', NULL, count(*), sum(anomaly_flag), sum(anomaly_flag) / count(*) FROM scored"""

DETECTION_SQL = """
SELECT coalesce(l.fault_type, 'none') AS fault_type, count(DISTINCT s.turbine_id) AS turbines, count(*) AS hours,
       avg(anomaly_score) AS anomaly_score_mean, sum(anomaly_flag) / count(*) AS flag_rate
FROM scored s LEFT JOIN labels l USING (turbine_id) GROUP BY coalesce(l.fault_type, 'none')"""

R3 = "floor({c} * 1000e0 + 0.5001e0) / 1000e0"

DIAGNOSE_SQL = f"""
WITH r AS (
  SELECT turbine_id, timestamp, {R3.format(c='aero_risk')} AS aero_risk, {R3.format(c='mech_risk')} AS mech_risk,
         {R3.format(c='anomaly_risk')} AS anomaly_risk, {R3.format(c='risk_score')} AS risk_score,
         {R3.format(c='power_gap_pct')} AS power_gap_pct
  FROM risk
),
d AS (
  SELECT *,
    CASE WHEN aero_risk IS NULL THEN 'aero'
         WHEN aero_risk >= coalesce(mech_risk, -1e300) AND aero_risk >= coalesce(anomaly_risk, -1e300) THEN 'aero'
         WHEN coalesce(mech_risk, -1e300) >= coalesce(anomaly_risk, -1e300) THEN 'mech' ELSE 'anomaly' END AS dom,
    (CASE WHEN aero_risk > 0.5 THEN 1 ELSE 0 END) + (CASE WHEN mech_risk > 0.5 THEN 1 ELSE 0 END)
      + (CASE WHEN anomaly_risk > 0.5 THEN 1 ELSE 0 END) AS above
  FROM r
)
SELECT turbine_id, timestamp, aero_risk, mech_risk, anomaly_risk, risk_score, power_gap_pct,
       CASE WHEN risk_score >= 0.65 THEN 'high' WHEN risk_score >= 0.35 THEN 'medium' ELSE 'low' END AS urgency,
       CASE WHEN above >= 2 THEN 'combined' WHEN dom = 'mech' THEN 'gearbox'
            WHEN dom = 'aero' AND power_gap_pct > 0.2 THEN 'pitch_or_yaw' WHEN dom = 'aero' THEN 'minor_aero'
            ELSE 'sensor' END AS fault_code
FROM d"""

DETAILS_SQL = f"""
SELECT turbine_id, timestamp, {R3.format(c='risk_score')} AS risk_score, risk_level,
       {R3.format(c='aero_risk')} AS aero_risk, {R3.format(c='mech_risk')} AS mech_risk,
       {R3.format(c='anomaly_risk')} AS anomaly_risk, {R3.format(c='power_gap_pct')} AS power_gap_pct,
       floor(gear_oil_temp_c * 10e0 + 0.5001e0) / 10e0 AS gear_oil_temp_c, {R3.format(c='anomaly_score')} AS anomaly_score,
       anomaly_flag
FROM risk QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp DESC) = 1"""

COVERAGE_SQL = """
WITH p AS (SELECT * FROM plan_records QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY created_at) = 1),
l AS (SELECT turbine_id, lower(trim(urgency)) AS urgency FROM p
      QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY created_at DESC, plan_id DESC) = 1)
SELECT r.turbine_id, r.priority_rank, l.turbine_id IS NOT NULL AS has_plan, l.urgency
FROM prio r LEFT JOIN l USING (turbine_id)"""

SENSITIVITY_SQL = """
WITH s AS (SELECT turbine_id, avg(aero_risk) AS a, avg(mech_risk) AS m, avg(anomaly_risk) AS n FROM risk GROUP BY turbine_id),
w AS (SELECT * FROM weight_sets WHERE w_aero >= 0 AND w_mech >= 0 AND w_anomaly >= 0),
x AS (SELECT w.set_name, s.turbine_id,
             CASE WHEN a IS NULL OR m IS NULL OR n IS NULL THEN NULL
                  ELSE greatest(0e0, least(1e0, w_aero * a + w_mech * m + w_anomaly * n)) END AS risk
      FROM s, w)
SELECT *, row_number() OVER (PARTITION BY set_name ORDER BY risk DESC NULLS LAST, turbine_id) AS rank,
       row_number() OVER (PARTITION BY set_name ORDER BY risk DESC NULLS LAST, turbine_id) <= 5 AS in_top5
FROM x"""


@pytest.fixture(scope="module")
def stage(spark):
    path = data_dir("sf0.01")
    p = jobs.stages(spark, path)
    t = Tables(spark, path)
    con = duckdb.connect()
    tables = {
        "scored": p.scored,
        "risk": p.risk,
        "loss": p.loss,
        "crit": p.criticality,
        "labels": p.labels,
        "prio": p.priority,
        "plan_records": t.plan_records(),
        "weight_sets": t.weight_sets(),
    }
    for name, df in tables.items():
        con.register(name, df.toPandas())
    return p, t, con


def check(df, con, sql):
    assert_same_rows(df, con.execute(sql).fetchdf())


def test_assess_risk(stage):
    p, _, con = stage
    cols = ["turbine_id", "timestamp", "anomaly_score", "anomaly_persistence_24h", "aero_risk", "mech_risk",
            "anomaly_risk", "risk_score", "risk_level"]
    check(p.risk.select(*cols), con, ASSESS_SQL)


def test_risk_summary(stage):
    p, _, con = stage
    check(p.risk_summary, con, RISK_SUMMARY_SQL)


def test_prioritize(stage):
    p, _, con = stage
    check(p.priority, con, PRIORITIZE_SQL)


def test_fleet_kpis(stage):
    p, _, con = stage
    check(reports.fleet_kpis(p.risk, p.labels), con, FLEET_KPIS_SQL)


def test_subscores(stage):
    p, _, con = stage
    check(reports.subscores_by_turbine(p.risk), con, SUBSCORES_BY_TURBINE_SQL)
    check(reports.subscores_by_fault(p.risk, p.labels), con, SUBSCORES_BY_FAULT_SQL)


def test_risk_distribution(stage):
    p, _, con = stage
    check(reports.risk_distribution(p.risk), con, RISK_DISTRIBUTION_SQL)


def test_flag_rate_and_detection(stage):
    p, _, con = stage
    check(reports.flag_rate(p.scored), con, FLAG_RATE_SQL)
    check(reports.detection_by_fault(p.scored, p.labels), con, DETECTION_SQL)


def test_plan_coverage(stage):
    p, t, con = stage
    check(records.plan_coverage(p.priority, t.plan_records()), con, COVERAGE_SQL)


def test_weight_sensitivity(stage):
    p, t, con = stage
    check(reports.weight_sensitivity(reports.subscores_by_turbine(p.risk), t.weight_sets()), con, SENSITIVITY_SQL)
