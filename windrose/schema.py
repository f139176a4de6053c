"""Declared schemas of the input tables and name checks for stage tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("turbine_id", T.StringType(), True),
        T.StructField("wind_speed", T.DoubleType(), True),
        T.StructField("power_kw", T.DoubleType(), True),
        T.StructField("rotor_rpm", T.DoubleType(), True),
        T.StructField("nacelle_temp_c", T.DoubleType(), True),
        T.StructField("gear_oil_temp_c", T.DoubleType(), True),
        T.StructField("availability", T.DoubleType(), True),
        T.StructField("fault_type", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

ASSETS_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.StringType(), True),
        T.StructField("site_id", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("rated_kw", T.DoubleType(), True),
        T.StructField("criticality", T.DoubleType(), True),
        T.StructField("commissioned_on", T.DateType(), True),
        T.StructField("hub_height_m", T.DoubleType(), True),
    ]
)

FAULT_PLANS_SCHEMA = T.StructType(
    [
        T.StructField("scenario", T.StringType(), True),
        T.StructField("turbine_id", T.StringType(), True),
        T.StructField("fault_type", T.StringType(), True),
        T.StructField("severity", T.DoubleType(), True),
    ]
)

WEIGHT_SETS_SCHEMA = T.StructType(
    [
        T.StructField("set_name", T.StringType(), True),
        T.StructField("w_aero", T.DoubleType(), True),
        T.StructField("w_mech", T.DoubleType(), True),
        T.StructField("w_anomaly", T.DoubleType(), True),
    ]
)

PLAN_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("plan_id", T.LongType(), True),
        T.StructField("scenario", T.StringType(), True),
        T.StructField("agent_mode", T.StringType(), True),
        T.StructField("turbine_id", T.StringType(), True),
        T.StructField("urgency", T.StringType(), True),
        T.StructField("fault_hypothesis", T.StringType(), True),
        T.StructField("recommended_action", T.StringType(), True),
        T.StructField("rationale", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("step", T.StringType(), True),
        T.StructField("tool", T.StringType(), True),
        T.StructField(
            "input",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType(), True),
                        T.StructField("value", T.StringType(), True),
                    ]
                )
            ),
            True,
        ),
        T.StructField("content", T.StringType(), True),
        T.StructField("scenario", T.StringType(), True),
        T.StructField("logged_at", T.TimestampNTZType(), True),
    ]
)

# Columns an hourly table must carry before features are built.
HOURLY_REQUIRED = (
    "turbine_id",
    "timestamp",
    "power_kw",
    "expected_power_kw",
    "power_gap_kw",
    "power_gap_pct",
    "nacelle_temp_c",
    "gear_oil_temp_c",
    "rotor_rpm",
    "availability",
)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "table") -> None:
    """Raise ValueError naming every missing column; extra columns are fine."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")
