"""Turbines against each other: by model, by site, and faulty ones against healthy ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.operators.reports import LABELS_ONLY_CTE, attach_labels, histogram
from windrose.operators.telemetry import HOURLY_EXPECTED_CTE, HOURLY_MEANS_CTE

NEIGHBOUR_SIGNALS = ("wind_speed", "power_kw", "rotor_rpm", "nacelle_temp_c", "gear_oil_temp_c")


def model_reliability(risk: DataFrame, labels: DataFrame, assets: DataFrame) -> DataFrame:
    """Per turbine model: turbines, the share of faulty ones, and mean anomaly score and risk.

    Every turbine weighs the same. Case and outer spaces don't make two models; unregistered turbines have model NULL.
    """
    per = risk.groupBy("turbine_id").agg(F.avg("anomaly_score").alias("score"), F.avg("risk_score").alias("risk"))
    models = assets.select("turbine_id", F.lower(F.trim("model")).alias("model"))
    found = attach_labels(per, labels).join(models, "turbine_id", "left").groupBy("model").agg(
        F.count(F.lit(1)).alias("turbines"),
        F.count_if("is_faulty").alias("faulty_turbines"),
        F.avg("score").alias("anomaly_score_mean"),
        F.avg("risk").alias("risk_score_mean"),
    )
    share = (F.col("faulty_turbines") / F.col("turbines")).alias("faulty_share")
    return found.select("model", "turbines", "faulty_turbines", share, "anomaly_score_mean", "risk_score_mean")


def score_histogram(scored: DataFrame, labels: DataFrame, bins: int = 40) -> DataFrame:
    """Histograms of anomaly score and flag persistence for healthy and faulty turbines and for each fault type."""
    measures = ("anomaly_score", "anomaly_persistence_24h")
    rows = attach_labels(scored.select("turbine_id", *measures), labels)
    groups = F.when(F.col("is_faulty"), F.array(F.lit("faulty"), "fault_type")).otherwise(F.array(F.lit("healthy")))
    return histogram(rows, "measure", measures, groups, bins)


def faulty_first_week(hourly: DataFrame, labels: DataFrame, rows: int = 168) -> DataFrame:
    """The first ``rows`` hours of every faulty turbine and of the first healthy one, as numbered panels."""
    first = F.row_number().over(Window.partitionBy("is_faulty").orderBy("turbine_id"))
    shown = labels.withColumn("first", first).where("is_faulty or first = 1")
    # One row per turbine shown.
    panel = F.row_number().over(Window.orderBy("is_faulty", "fault_type", "turbine_id")).cast("long")
    shown = shown.select("turbine_id", "fault_label", panel.alias("panel"))
    hour = F.row_number().over(Window.partitionBy("turbine_id").orderBy("timestamp")).cast("long")
    series = hourly.select("turbine_id", "timestamp", "expected_power_kw", "power_kw", hour.alias("hour_number"))
    return series.where(F.col("hour_number") <= rows).join(shown, "turbine_id").select(
        "turbine_id", "hour_number", "panel", "fault_label", "timestamp", "expected_power_kw", "power_kw",
        (F.col("expected_power_kw") > F.col("power_kw")).alias("underperforming"),
    )


def neighbour_deviation(hourly: DataFrame, signals: Sequence[str] = NEIGHBOUR_SIGNALS) -> DataFrame:
    """How far each turbine's hourly signals lie from the median of its site in the same hour.

    The site is the turbine id up to the first '-'. A group to take the median of is one site in one hour.
    """
    site = F.substring_index("turbine_id", "-", 1)
    beside = Window.partitionBy("site", "timestamp")
    rows = hourly.withColumn("site", site)
    apart = rows.select("turbine_id", *[(F.col(s) - F.median(s).over(beside)).alias(s) for s in signals])
    sums = []
    for s in signals:
        sums += [F.count(s).alias(f"n_{s}"), F.avg(s).alias(f"mean_{s}"), F.avg(F.abs(s)).alias(f"abs_{s}")]
    each = [
        F.struct(
            F.lit(s).alias("signal"),
            F.col(f"n_{s}").alias("hours"),
            F.col(f"mean_{s}").alias("deviation_mean"),
            F.col(f"abs_{s}").alias("deviation_abs_mean"),
        )
        for s in signals
    ]
    return apart.groupBy("turbine_id").agg(*sums).select("turbine_id", F.inline(F.array(*each))).where("hours > 0")


# ---------------------------------------------------------------- the same results in DuckDB SQL

NEIGHBOUR_DEVIATION_SQL = "WITH " + HOURLY_MEANS_CTE + """,
long AS (
""" + "\n  UNION ALL ".join(
    f"SELECT turbine_id, timestamp, '{s}' AS signal, {s} AS v FROM hourly WHERE {s} IS NOT NULL" for s in NEIGHBOUR_SIGNALS
) + """
),
apart AS (
  SELECT turbine_id, signal, v - median(v) OVER (PARTITION BY split_part(turbine_id, '-', 1), timestamp, signal) AS d
  FROM long
)
SELECT turbine_id, signal, count(*) AS hours, avg(d) AS deviation_mean, avg(abs(d)) AS deviation_abs_mean
FROM apart GROUP BY turbine_id, signal"""

FAULTY_FIRST_WEEK_SQL = "WITH " + HOURLY_EXPECTED_CTE + "," + LABELS_ONLY_CTE + """,
shown AS (
  SELECT turbine_id, fault_label, row_number() OVER (ORDER BY is_faulty, fault_type, turbine_id) AS panel
  FROM (SELECT *, row_number() OVER (PARTITION BY is_faulty ORDER BY turbine_id) AS first FROM labels)
  WHERE is_faulty OR first = 1
),
series AS (SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp) AS hour_number FROM expected)
SELECT turbine_id, hour_number, panel, fault_label, timestamp, expected_power_kw, power_kw,
       expected_power_kw > power_kw AS underperforming
FROM series JOIN shown USING (turbine_id) WHERE hour_number <= 168"""
