"""The published batch run: every stage table and export written to one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.operators import records
from windrose.plans.fleet import FleetJob
from windrose.sources import sinks


def run_fleet_job(
    spark: SparkSession, readings: DataFrame, assets: DataFrame | None, out_dir: str, scenario: str = "fleet"
) -> DataFrame:
    """Run the whole job and write its outputs under ``out_dir``.

    Written: hourly, features, scored, risk and priority tables (Parquet),
    risk and loss summaries, the ranking as CSV with a header, the plans as
    JSON Lines (per scenario) and CSV, the decision trace and the forest.
    Returns one row per ranked turbine with its loss and fault label.
    """
    p = FleetJob(spark, readings, assets, out_dir=out_dir)
    p.risk_summary.write.mode("errorifexists").parquet(os.path.join(out_dir, "risk_summary"))
    p.loss.write.mode("errorifexists").parquet(os.path.join(out_dir, "loss_summary"))
    p.model.save(spark, os.path.join(out_dir, "forest"))
    sinks.write_csv(p.priority, os.path.join(out_dir, "priority_ranking_csv"))
    plans = p.plans.withColumns({"scenario": F.lit(scenario), "agent_mode": F.lit("rules")})
    plans = plans.persist()
    sinks.write_json_lines(plans, os.path.join(out_dir, "plans_json"), partition_by="scenario")
    flat = plans.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in records.EXPORT_COLUMNS])
    sinks.write_csv(flat, os.path.join(out_dir, "plans_csv"))
    p.trace.write.mode("errorifexists").parquet(os.path.join(out_dir, "decision_trace"))
    plans.unpersist()
    return p.ranking()
