"""An account of raw deliveries before anything is cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.functions.columns import delivery_deadline, hour_start
from windrose.operators.telemetry import READING_COLUMNS
from windrose.params import SIGNAL_COLUMNS


def delivery_audit(raw: DataFrame, lateness_hours: float = 2.0) -> DataFrame:
    """Per turbine: deliveries, readings, repeats, corrections, late deliveries, missing values and empty hours.

    A repeat equals another delivery in every column; a correction is a further, different delivery of a reading. Raw
    rows are shuffled once, on turbine and hour; all later steps but the last work inside that partitioning.
    """
    missing = sum(
        (F.coalesce(F.isnan(c) | F.col(c).isNull(), F.lit(True)).cast("long") for c in SIGNAL_COLUMNS), F.lit(0).cast("long")
    )
    n = F.col("n")
    rows = raw.select(*READING_COLUMNS, hour_start("timestamp").alias("hour")).repartition("turbine_id", "hour")
    distinct = rows.groupBy("turbine_id", "hour", *[c for c in READING_COLUMNS if c != "turbine_id"]).agg(
        F.count(F.lit(1)).alias("n")
    )
    late = F.col("received_at") >= delivery_deadline("timestamp", lateness_hours)
    readings = distinct.groupBy("turbine_id", "hour", "timestamp").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(late, n).otherwise(0)).alias("late"),
        F.sum(missing * n).alias("missing"),
    )
    hours = readings.groupBy("turbine_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"), *[F.sum(c).alias(c) for c in ("n", "versions", "late", "missing")]
    )
    span = F.timestamp_diff("HOUR", F.min("hour"), F.max("hour")) + 1
    return hours.groupBy("turbine_id").agg(
        F.sum("n").alias("deliveries"),
        F.sum("readings").alias("readings"),
        (F.sum("n") - F.sum("versions")).alias("repeats"),
        (F.sum("versions") - F.sum("readings")).alias("corrections"),
        F.sum("late").alias("late_deliveries"),
        F.sum("missing").alias("missing_values"),
        (span - F.count(F.lit(1))).alias("empty_hours"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL

_MISSING = " + ".join(f"CAST({c} IS NULL OR isnan({c}) AS BIGINT)" for c in SIGNAL_COLUMNS)

DELIVERY_AUDIT_SQL = f"""
WITH versions AS (
  SELECT turbine_id, count(*) AS versions FROM (SELECT DISTINCT * FROM scada_readings) GROUP BY turbine_id
),
counted AS (
  SELECT turbine_id, count(*) AS deliveries, count(DISTINCT timestamp) AS readings,
         count(*) FILTER (WHERE received_at >= date_trunc('hour', timestamp) + INTERVAL 3 HOUR) AS late_deliveries,
         CAST(sum({_MISSING}) AS BIGINT) AS missing_values,
         date_diff('hour', min(timestamp), max(timestamp)) + 1 - count(DISTINCT date_trunc('hour', timestamp)) AS empty_hours
  FROM scada_readings GROUP BY turbine_id
)
SELECT turbine_id, deliveries, readings, deliveries - versions AS repeats, versions - readings AS corrections,
       late_deliveries, missing_values, empty_hours
FROM counted JOIN versions USING (turbine_id)"""
