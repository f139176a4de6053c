"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds one ``<table>.parquet`` per input table
(``scada_readings``, ``turbine_assets``, ``fault_plans``, ``weight_sets``,
``plan_records``, ``agent_trace``). Jobs that write exports put them in a new
folder under the session's checkpoint directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.operators import (
    actions, comparisons, curves, deliveries, drift, explain, fault_types, faults, features, forest, impact, incidents, priority, records,
    reports, sensors, sketches, telemetry, trace, trends, validation,
)
from windrose.plans.fleet import FleetJob
from windrose.plans.windows import compare_windows
from windrose.schema import PLAN_RECORDS_SCHEMA
from windrose.session import checkpoint_root, new_work_dir, publish, stage
from windrose.sources import sinks
from windrose.sources.tables import Tables

def stages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> FleetJob:
    t = Tables(spark, data_dir)
    return FleetJob(spark, t.readings(), t.assets(), out_dir=out_dir)


# ---------------------------------------------------------------- telemetry


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid delivery per (turbine, reading time), NaN as NULL, labels defaulted;
    written as the clean readings table."""
    clean = telemetry.ingest_telemetry(Tables(spark, data_dir).readings())
    return stage(clean, os.path.join(new_work_dir(spark, "clean_readings"), "clean_readings"))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of the six signals per turbine with the hour's first label."""
    return telemetry.hourly_means(Tables(spark, data_dir).readings())


def fill_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means plus an all-missing row for each empty hour inside a turbine's span."""
    return telemetry.fill_hour_gaps(telemetry.hourly_means(Tables(spark, data_dir).readings()))


def hourly_expected_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled hourly table with expected power, capacity factor and power gap."""
    return telemetry.hourly_expected_power(Tables(spark, data_dir).readings())


def validate_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required-column check and negative-rpm counts per turbine."""
    return telemetry.validate_telemetry(telemetry.hourly_expected_power(Tables(spark, data_dir).readings()))


def hourly_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability-weighted energy and money lost per turbine hour."""
    hourly = telemetry.hourly_expected_power(Tables(spark, data_dir).readings())
    return impact.hourly_energy_loss(hourly).select(
        "turbine_id", "timestamp", "power_gap_kw", "availability", "loss_kwh", "loss_eur"
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 24-row health features per turbine."""
    return features.build_features(telemetry.hourly_expected_power(Tables(spark, data_dir).readings()))


def model_ready_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine: hourly, feature, complete and incomplete row counts."""
    p = stages(spark, data_dir)
    return reports.model_ready_rows(p.hourly, p.features, features.complete_rows(p.features))


# ---------------------------------------------------------------- model


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet isolation forest: scaled score, flag and 24-row persistence per feature row.

    The fitted model and threshold and the scored table are written to a new run folder.
    """
    out = new_work_dir(spark, "anomalies")
    p = stages(spark, data_dir)
    publish(p.scored, os.path.join(out, "scored"))
    p.model.save(spark, os.path.join(out, "forest"))
    return p.scored.select(
        "turbine_id", "timestamp", "anomaly_score", "anomaly_flag", "anomaly_persistence_24h"
    )


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest as a node table, with the training size and flag cut on every row."""
    p = stages(spark, data_dir)
    model = forest.fit_forest(p.features)
    nodes = spark.createDataFrame(model.nodes)
    g = model.groups.iloc[0]
    return nodes.withColumns(
        {"psi": F.lit(int(g["psi"])), "n_train": F.lit(int(g["n_train"])), "threshold": F.lit(float(g["threshold"]))}
    )


def approx_flag_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approximate 95th-percentile cut of training scores, and the share of training rows above it."""
    p = stages(spark, data_dir)
    train = p.features.filter(features.complete_rows(p.features))
    scored = forest.raw_scores(train, p.model)
    cut = F.lit(float(p.model.groups["threshold"].iloc[0]))
    return scored.agg(
        F.first(cut).alias("threshold_approx"),
        F.count(F.lit(1)).alias("n_train"),
        F.avg((F.col("_iso_score") > cut).cast("int")).alias("share_above"),
    )


def score_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on feature rows before a split time, store the model, load it and score the later rows."""
    p = stages(spark, data_dir)
    feats = p.features
    split = F.lit(features.split_time(feats)).cast("timestamp_ntz")
    model = forest.fit_forest(feats.filter(F.col("timestamp") < split))
    path = new_work_dir(spark, "forest")
    model.save(spark, path)
    stored = forest.ForestModel.load(spark, path)
    later = feats.filter(F.col("timestamp") >= split)
    return forest.score_rows(later, stored, with_persistence=False).select(
        "turbine_id", "timestamp", "anomaly_score", "anomaly_flag"
    )


# ---------------------------------------------------------------- risk, loss, priority


def assess_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid aerodynamic, mechanical and anomaly risk per hourly row.

    The risk table and the per-turbine risk summary are written to a new run folder.
    """
    out = new_work_dir(spark, "risk")
    p = stages(spark, data_dir)
    publish(p.risk, os.path.join(out, "risk"))
    p.risk_summary.write.mode("errorifexists").parquet(os.path.join(out, "risk_summary"))
    return p.risk.select(
        "turbine_id", "timestamp", "anomaly_score", "anomaly_persistence_24h", "aero_risk", "mech_risk",
        "anomaly_risk", "risk_score", "risk_level",
    )


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine mean and max risk with the latest known risk values."""
    return stages(spark, data_dir).risk_summary


def loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-turbine loss summary, not written anywhere (input of other reports)."""
    return impact.loss_summary(telemetry.hourly_expected_power(Tables(spark, data_dir).readings()))


def estimate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and money lost per turbine, written as the loss summary table."""
    return stage(loss_summary(spark, data_dir), os.path.join(new_work_dir(spark, "loss"), "loss_summary"))


def loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbines by energy lost, largest first, with their share of the fleet loss."""
    return reports.loss_ranking(loss_summary(spark, data_dir))


def turbine_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Criticality per turbine with readings: the register's value, else a hash stand-in."""
    t = Tables(spark, data_dir)
    return priority.turbine_criticality(t.readings(), t.assets())


def ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maintenance ranking, not written anywhere (input of other reports)."""
    return stages(spark, data_dir).priority


def prioritize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maintenance ranking, written as the priority table."""
    return publish(ranking(spark, data_dir), os.path.join(new_work_dir(spark, "priority"), "priority"))


def priority_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking with a high / medium / low band."""
    return priority.priority_band(ranking(spark, data_dir)).select(
        "turbine_id", "priority_rank", "priority_score", "priority_band"
    )


def top_priority(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The top-n turbines for maintenance (the content of the fleet report)."""
    return priority.top_priority(ranking(spark, data_dir), n).select(
        "priority_rank", "turbine_id", "priority_score", "risk_score_mean", "loss_mwh_total", "criticality"
    )


def ranking_json(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top-n ranked turbines as JSON records."""
    return actions.ranking_records(ranking(spark, data_dir), n)


# ---------------------------------------------------------------- plans


def turbine_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest risk snapshot per turbine, rounded, with a JSON copy."""
    return actions.turbine_details(stages(spark, data_dir).risk)


def top_with_details(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top-n ranked turbines with their latest snapshot."""
    p = stages(spark, data_dir)
    return actions.top_with_details(p.priority, actions.turbine_details(p.risk), n).select(
        "priority_rank", "turbine_id", "priority_score", "risk_score", "risk_level", "aero_risk", "mech_risk",
        "anomaly_risk", "power_gap_pct", "gear_oil_temp_c", "anomaly_score", "anomaly_flag",
    )


def diagnose_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based urgency and fault class for every hourly risk row."""
    r = actions.rounded_snapshot(
        stages(spark, data_dir).risk.select(
            "turbine_id", "timestamp", "aero_risk", "mech_risk", "anomaly_risk", "risk_score", "power_gap_pct"
        )
    )
    return actions.diagnose(r)


def action_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans for the top three ranked turbines; the plans table and the decision trace are written."""
    out = new_work_dir(spark, "plans")
    p = stages(spark, data_dir)
    plans = stage(p.plans, os.path.join(out, "plans"))
    actions.decision_trace(plans, p.priority, p.risk, (), p.plan_params.top_n).write.mode("errorifexists").parquet(
        os.path.join(out, "decision_trace")
    )
    return plans


def decision_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit table of the rule-based planning run."""
    return stages(spark, data_dir).trace


# ---------------------------------------------------------------- reports


def fault_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-truth label per turbine with display label and faulty flag."""
    return stages(spark, data_dir).labels


def distinct_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct turbine ids: all, faulty and healthy cohorts."""
    return reports.distinct_turbines(telemetry.ingest_telemetry(Tables(spark, data_dir).readings()))


def cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly power against wind for the faulty and healthy cohorts."""
    p = stages(spark, data_dir)
    return reports.cohort_rows(p.hourly, distinct_turbines(spark, data_dir))


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline fleet figures."""
    p = stages(spark, data_dir)
    return reports.fleet_kpis(p.risk, p.labels)


def production_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet production summary over the hourly table."""
    return reports.production_summary(telemetry.hourly_expected_power(Tables(spark, data_dir).readings()))


def availability_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean availability per turbine, lowest first."""
    return reports.availability_by_turbine(telemetry.hourly_expected_power(Tables(spark, data_dir).readings()))


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine x date availability matrix in long form."""
    return reports.daily_availability(telemetry.hourly_expected_power(Tables(spark, data_dir).readings()))


def signal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty-bin histograms of hourly signals, overall and per fault type."""
    p = stages(spark, data_dir)
    return reports.signal_histogram(p.hourly, p.labels)


def gap_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean relative power gap per turbine with its fault label."""
    p = stages(spark, data_dir)
    return reports.gap_by_turbine(p.hourly, p.labels)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the six signals and the relative gap."""
    return reports.correlation_matrix(telemetry.hourly_expected_power(Tables(spark, data_dir).readings()))


def flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hours flagged, per turbine and for the fleet."""
    return reports.flag_rate(stages(spark, data_dir).scored)


def flagged_hours(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n flagged hours in series order."""
    return reports.flagged_hours(stages(spark, data_dir).scored, n)


def detection_by_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean anomaly score and flag rate per fault type."""
    p = stages(spark, data_dir)
    return reports.detection_by_fault(p.scored, p.labels)


def turbine_series(spark: SparkSession, data_dir: str, turbine_id: str = "S000-T0001") -> DataFrame:
    """One turbine's hourly series with its anomaly score."""
    return reports.turbine_series(stages(spark, data_dir).scored, turbine_id)


def representative_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """First week of hourly rows of one turbine per fault type."""
    p = stages(spark, data_dir)
    return reports.representative_series(p.hourly, p.labels)


def subscores_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean subscores and risk per turbine."""
    return reports.subscores_by_turbine(stages(spark, data_dir).risk)


def subscores_by_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean subscores and risk per fault type."""
    p = stages(spark, data_dir)
    return reports.subscores_by_fault(p.risk, p.labels)


def subscore_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted subscore shares of each turbine's mean risk."""
    return reports.subscore_contributions(reports.subscores_by_turbine(stages(spark, data_dir).risk))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per risk level plus a total row."""
    return reports.risk_distribution(stages(spark, data_dir).risk)


def ranking_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking with the latest subscores and fault labels."""
    p = stages(spark, data_dir)
    return reports.ranking_with_labels(p.priority, p.risk, p.labels)


def validate_weight_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each named risk-weight set."""
    return reports.validate_weight_sets(Tables(spark, data_dir).weight_sets())


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-ranking of turbines under each accepted weight set."""
    p = stages(spark, data_dir)
    return reports.weight_sensitivity(reports.subscores_by_turbine(p.risk), Tables(spark, data_dir).weight_sets())


# ---------------------------------------------------------------- faults


def validate_fault_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every planned fault before injection."""
    return faults.validate_fault_plans(Tables(spark, data_dir).fault_plans())


def inject_faults(spark: SparkSession, data_dir: str, scenario: str = "mixed_faults") -> DataFrame:
    """Clean readings with one scenario's faults applied and relabelled."""
    t = Tables(spark, data_dir)
    out = faults.inject_faults(telemetry.ingest_telemetry(t.readings()), t.fault_plans(), scenario)
    return out.select(*telemetry.HOURLY_COLUMNS)


def fault_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fault scenario, the whole job on the fleet with that scenario's faults, run independently."""
    from windrose.plans.backtest import fault_backtest as run

    t = Tables(spark, data_dir)
    return run(spark, t.readings(), t.assets(), t.fault_plans())


# ---------------------------------------------------------------- stored plans and traces


def clean_plan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored plan texts with typographic punctuation made plain."""
    return records.clean_plan_text(Tables(spark, data_dir).plan_records())


def split_plan_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per numbered step of each stored plan."""
    return records.split_plan_steps(Tables(spark, data_dir).plan_records())


def union_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored plans in one comparison table."""
    return records.union_plans(Tables(spark, data_dir).plan_records())


def urgency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored plans per urgency for each scenario."""
    return records.urgency_counts(Tables(spark, data_dir).plan_records())


def plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked turbines with whether a stored plan exists and its latest urgency."""
    return records.plan_coverage(ranking(spark, data_dir), Tables(spark, data_dir).plan_records())


def trace_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per planning run: steps and calls per tool."""
    return trace.trace_stats(Tables(spark, data_dir).trace())


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable line per audit-trace step."""
    return trace.trace_summary(Tables(spark, data_dir).trace())


def validate_agent_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan the assistant submitted, checked against what its tools had told it in the same run."""
    return trace.validate_plans(Tables(spark, data_dir).trace())


# ---------------------------------------------------------------- exports and the whole run


def _export_dir(spark: SparkSession, name: str) -> str:
    """A folder of this Spark application, so a later export replaces only what the application itself wrote."""
    return os.path.join(checkpoint_root(spark), f"exports-{spark.sparkContext.applicationId}", name)


def export_priority_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking as a CSV folder with a header and read it back."""
    ranked = ranking(spark, data_dir)
    path = _export_dir(spark, "priority_ranking")
    sinks.write_csv(ranked, path, replace=True)
    return sinks.read_csv(spark, path, ranked.schema)


def export_plan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored plans as JSON Lines per scenario and as one CSV; returns the CSV read back."""
    plans = records.distinct_plans(Tables(spark, data_dir).plan_records())
    base = _export_dir(spark, "plan_records")
    sinks.write_json_lines(plans, os.path.join(base, "json"), partition_by="scenario", replace=True)
    flat = plans.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in records.EXPORT_COLUMNS])
    sinks.write_csv(flat, os.path.join(base, "csv"), replace=True)
    schema = PLAN_RECORDS_SCHEMA.__class__([PLAN_RECORDS_SCHEMA[c] for c in records.EXPORT_COLUMNS])
    back = sinks.read_csv(spark, os.path.join(base, "csv"), schema)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in records.EXPORT_COLUMNS])


def fleet_health_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job; writes every stage table and export, returns the labelled ranking."""
    from windrose.plans.run import run_fleet_job

    t = Tables(spark, data_dir)
    return run_fleet_job(spark, t.readings(), t.assets(), new_work_dir(spark, "fleet_health_run"))



def risk_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and for the fleet: turbines, faulty turbines, mean risk, MWh lost, best rank."""
    p = stages(spark, data_dir)
    return reports.risk_by_site(p.ranking(), p.labels, Tables(spark, data_dir).assets())


def loss_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy lost per turbine model, free-text model variants merged."""
    return reports.loss_by_model(loss_summary(spark, data_dir), Tables(spark, data_dir).assets())


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of flagged hours per turbine, one row per incident."""
    return incidents.alarm_episodes(stages(spark, data_dir).scored)


def availability_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of zero availability with the energy that was expected in them."""
    readings = Tables(spark, data_dir).readings()
    return incidents.availability_outages(telemetry.ingest_telemetry(readings), telemetry.hourly_expected_power(readings))


def loss_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and money lost per diagnosed fault code."""
    return incidents.loss_by_cause(stages(spark, data_dir).risk)


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine model: share of faulty turbines, mean anomaly score and mean risk."""
    p = stages(spark, data_dir)
    return comparisons.model_reliability(p.risk, p.labels, p.assets)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty-bin histograms of anomaly score and flag persistence, healthy against faulty."""
    p = stages(spark, data_dir)
    return comparisons.score_histogram(p.scored, p.labels)


def faulty_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """First week of actual and expected power of every faulty turbine and one healthy one."""
    p = stages(spark, data_dir)
    return comparisons.faulty_first_week(p.hourly, p.labels)


def neighbour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each turbine's signals stray from those of its site in the same hours."""
    return comparisons.neighbour_deviation(telemetry.hourly_means(Tables(spark, data_dir).readings()))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine, an account of all raw deliveries: repeats, corrections, late ones, missing values, empty hours."""
    return deliveries.delivery_audit(Tables(spark, data_dir).readings())


def _producing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return curves.producing_readings(telemetry.ingest_telemetry(t.readings()), t.assets())


def measured_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median power per turbine model and half-metre wind bin, beside the ideal curve."""
    return curves.measured_power_curve(_producing_readings(spark, data_dir))


def performance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbines by their output against the measured curve of their model; the curve is written as a table."""
    readings = _producing_readings(spark, data_dir)
    curve = stage(curves.measured_power_curve(readings), new_work_dir(spark, "power_curve"))
    return curves.performance_index(readings, curve, fault_labels(spark, data_dir))


def window_comparison(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (24, 72)) -> DataFrame:
    """The maintenance ranking with rolling features over 24 and over 72 rows, each from its own run."""
    t = Tables(spark, data_dir)
    return compare_windows(spark, t.readings(), t.assets(), windows)


def cross_validate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rate and separation per fault type, each turbine judged by a forest that has not seen it."""
    p = stages(spark, data_dir)
    return validation.cross_validate(p.features, p.labels)


def learn_fault_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fault each turbine has by a classifier learned from other turbines, beside its label."""
    p = stages(spark, data_dir)
    signatures = stage(fault_types.turbine_signature(p.hourly), new_work_dir(spark, "turbine-signatures"))
    return fault_types.learn_fault_types(signatures, p.labels)


def calibrate_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All weights of the three risk subscores, judged by how well they tell faulty turbines apart; the best are marked."""
    p = stages(spark, data_dir)
    subscores = stage(reports.subscores_by_turbine(p.risk), new_work_dir(spark, "subscores"))
    return validation.calibrate_weights(subscores, p.labels)


def plan_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urgency of live plans against that of rule-based plans for the same turbines."""
    return records.plan_agreement(Tables(spark, data_dir).plan_records())


# ---------------------------------------------------------------- causes and trends


def flag_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features made the anomaly model isolate each flagged hour."""
    p = stages(spark, data_dir)
    return explain.explain_flags(p.scored, p.model)


def normal_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gearbox's normal oil temperature for its load, and how much hotter it runs lately."""
    return trends.normal_temperature_model(stages(spark, data_dir).hourly)


def degradation_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour from which each turbine's power gap changed for good."""
    return trends.degradation_onset(stages(spark, data_dir).hourly)


def plan_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored plan beside the risk its turbine showed when the plan was made."""
    return trends.plan_timing(Tables(spark, data_dir).plan_records(), diagnose_hours(spark, data_dir))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature, how far the latest rows have strayed from those the model is fitted on, to tell when to refit."""
    rows = stages(spark, data_dir).features.select("timestamp", *features.feature_columns())
    return drift.model_drift(stage(rows, new_work_dir(spark, "drift-rows")))


# ---------------------------------------------------------------- sensors and clocks


def neighbour_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbines whose clock is off, found by comparing their wind with that of their site at shifted hours."""
    return sensors.neighbour_lag(telemetry.hourly_means(Tables(spark, data_dir).readings()))


def signal_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual range of each signal per turbine and month, from daily sketches that are written as a table.

    Quantiles of any other period or group come from the same table, so the readings need not be read again. They are within
    the error that ``sketches.K`` states, and vary within it from run to run.
    """
    daily = sketches.daily_sketches(telemetry.ingest_by_day(Tables(spark, data_dir).readings()))
    daily = stage(daily, os.path.join(new_work_dir(spark, "signal-sketches"), "daily_sketches"))
    monthly = daily.withColumn("month", F.trunc("day", "month"))
    return sketches.sketched_quantiles(monthly, ["turbine_id", "month", "signal"], {"p05": 0.05, "median": 0.5, "p95": 0.95})


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible and frozen sensor values with their reason.

    They are written as one table and the remaining readings as another, which the other jobs read like any delivery.
    """
    out = new_work_dir(spark, "quarantine")
    clean = sensors.with_suspects(telemetry.ingest_by_day(Tables(spark, data_dir).readings()))
    clean = stage(clean, os.path.join(out, "clean_readings"))
    found = stage(sensors.quarantined_values(clean), os.path.join(out, "quarantined_values"))
    sensors.without_quarantined(clean, found).write.parquet(os.path.join(out, "scada_readings.parquet"))
    return found
