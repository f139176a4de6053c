"""DuckDB SQL stating the result of a job, per job name, over the input tables as views.

Each statement lives beside the operator it checks; this module only names them.
Queries whose results depend on the isolation forest have no SQL here.
"""

from __future__ import annotations

from windrose.operators import (
    comparisons, curves, deliveries, features, impact, incidents, priority, records, reports, telemetry, trace,
)
from windrose.streaming import hourly as stream


def oracle_sql() -> dict[str, str]:
    return {
        "ingest_telemetry": telemetry.LATEST_READINGS_SQL,
        "resample_hourly": telemetry.HOURLY_MEANS_SQL,
        "fill_hour_gaps": telemetry.FILLED_HOURS_SQL,
        "hourly_expected_power": telemetry.HOURLY_EXPECTED_POWER_SQL,
        "validate_telemetry": telemetry.NEGATIVE_RPM_COUNTS_SQL,
        "build_features": features.ROLLING_FEATURES_SQL,
        "model_ready_rows": features.MODEL_READY_COUNTS_SQL,
        "hourly_energy_loss": impact.HOURLY_ENERGY_LOSS_SQL,
        "estimate_impact": impact.LOSS_SUMMARY_SQL,
        "loss_ranking": impact.LOSS_RANKING_SQL,
        "turbine_criticality": priority.TURBINE_CRITICALITY_SQL,
        "fault_labels": reports.FAULT_LABELS_SQL,
        "distinct_turbines": reports.DISTINCT_TURBINES_SQL,
        "cohort_rows": reports.COHORT_ROWS_SQL,
        "production_summary": reports.PRODUCTION_SUMMARY_SQL,
        "availability_by_turbine": reports.AVAILABILITY_BY_TURBINE_SQL,
        "daily_availability": reports.DAILY_AVAILABILITY_SQL,
        "gap_by_turbine": reports.GAP_BY_TURBINE_SQL,
        "correlation_matrix": reports.CORRELATION_MATRIX_SQL,
        "signal_histogram": reports.SIGNAL_HISTOGRAM_SQL,
        "validate_weight_sets": reports.WEIGHT_SET_STATUS_SQL,
        "clean_plan_text": records.PLAIN_PLAN_TEXT_SQL,
        "split_plan_steps": records.PLAN_STEPS_SQL,
        "union_plans": records.PLANS_COMPARISON_SQL,
        "urgency_counts": records.URGENCY_COUNTS_SQL,
        "export_plan_records": records.PLAN_EXPORT_SQL,
        "trace_stats": trace.TRACE_STATS_SQL,
        "validate_agent_plans": trace.PLAN_VALIDATION_SQL,
        "loss_by_model": reports.LOSS_BY_MODEL_SQL,
        "availability_outages": incidents.OUTAGES_SQL,
        "faulty_first_week": comparisons.FAULTY_FIRST_WEEK_SQL,
        "neighbour_deviation": comparisons.NEIGHBOUR_DEVIATION_SQL,
        "delivery_audit": deliveries.DELIVERY_AUDIT_SQL,
        "measured_power_curve": curves.MEASURED_CURVE_SQL,
        "performance_index": curves.PERFORMANCE_INDEX_SQL,
        "plan_agreement": records.PLAN_AGREEMENT_SQL,
        "refresh_hourly_means": telemetry.HOURLY_MEANS_SQL,
        "stream_hourly_telemetry": stream.STREAM_HOURLY_SQL,
        "stream_daily_loss": stream.STREAM_DAILY_LOSS_SQL,
    }
