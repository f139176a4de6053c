"""Power curves as measured in the field, and turbines rated against the curve of their own model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.functions.columns import expected_power
from windrose.operators.reports import LABELS_ONLY_CTE, attach_labels
from windrose.operators.telemetry import LATEST_READINGS_CTE
from windrose.params import TurbineSpec


def producing_readings(clean: DataFrame, assets: DataFrame) -> DataFrame:
    """Readings at full availability that have wind and power: turbine_id, model, wind_bin, power_kw.

    Bins are half a metre per second wide and named by their lower end. Case and outer spaces don't make two models;
    unregistered turbines have model NULL.
    """
    rows = clean.where("availability = 1 and wind_speed is not null and power_kw is not null")
    rows = rows.select("turbine_id", (F.floor(F.col("wind_speed") * 2) / 2).alias("wind_bin"), "power_kw")
    models = assets.select("turbine_id", F.lower(F.trim("model")).alias("model"))
    return rows.join(models, "turbine_id", "left").select("turbine_id", "model", "wind_bin", "power_kw")


def measured_power_curve(readings: DataFrame, spec: TurbineSpec = TurbineSpec()) -> DataFrame:
    """Exact median power per model and wind bin of ``producing_readings``, beside the ideal curve at mid-bin.

    A bin may hold a large share of all readings, so its median isn't taken in one task: counts per kilowatt tell
    in which kilowatt the middle lies, and only the distinct values in there are put in order.
    """
    values = readings.groupBy("model", "wind_bin", "power_kw").agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("step", F.floor("power_kw"))
    steps = values.groupBy("model", "wind_bin", "step").agg(F.sum("n").alias("in_step"))
    curve = Window.partitionBy("model", "wind_bin")
    steps = steps.withColumns({"upto": F.sum("in_step").over(curve.orderBy("step")), "readings": F.sum("in_step").over(curve)})
    low, high = F.floor((F.col("readings") + 1) / 2), F.floor(F.col("readings") / 2) + 1  # ranks of the middle values
    middle = steps.where((F.col("upto") >= low) & (F.col("upto") - F.col("in_step") < high)).select(
        F.col("model").alias("m"), F.col("wind_bin").alias("b"), F.col("step").alias("s"),
        (F.col("upto") - F.col("in_step")).alias("before"), "readings",
    )
    same = F.col("model").eqNullSafe(F.col("m")) & (F.col("wind_bin") == F.col("b")) & (F.col("step") == F.col("s"))
    inside = Window.partitionBy("model", "wind_bin", "step").orderBy("power_kw")
    ranked = values.join(middle, same).withColumn("upto", F.col("before") + F.sum("n").over(inside))

    def value_at(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col("power_kw")))

    return ranked.groupBy("model", "wind_bin").agg(
        F.first("readings").alias("readings"),
        ((value_at(low) + value_at(high)) / 2).alias("power_kw_median"),
        expected_power(F.col("wind_bin") + 0.25, spec).alias("ideal_power_kw"),
    )


def performance_index(readings: DataFrame, curve: DataFrame, labels: DataFrame) -> DataFrame:
    """Turbines by mean power over the mean of what their model's measured curve gives for the same winds, worst first."""
    per_bin = readings.groupBy("turbine_id", "model", "wind_bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("power_kw").alias("kw")
    )
    medians = curve.select(F.col("model").alias("m"), F.col("wind_bin").alias("b"), "power_kw_median")
    against = per_bin.join(medians, F.col("model").eqNullSafe(F.col("m")) & (F.col("wind_bin") == F.col("b")))
    rated = against.groupBy("turbine_id", "model").agg(
        F.sum("n").alias("readings"),
        (F.sum("kw") / F.sum("n")).alias("power_kw_mean"),
        (F.sum(F.col("power_kw_median") * F.col("n")) / F.sum("n")).alias("curve_kw_mean"),
    )
    index = F.when(F.col("curve_kw_mean") > 0, F.col("power_kw_mean") / F.col("curve_kw_mean"))
    rated = rated.withColumn("performance_index", index)
    # One row per turbine.
    order = Window.orderBy(F.col("performance_index").asc_nulls_last(), "turbine_id")
    rated = rated.withColumn("position", F.row_number().over(order).cast("long"))
    return attach_labels(rated, labels).drop("fault_label", "is_faulty")


# ---------------------------------------------------------------- the same results in DuckDB SQL

MEASURED_CURVE_CTE = LATEST_READINGS_CTE + """,
producing AS (
  SELECT l.turbine_id, lower(trim(a.model)) AS model, floor(l.wind_speed * 2) / 2 AS wind_bin, l.power_kw
  FROM latest l LEFT JOIN turbine_assets a ON a.turbine_id = l.turbine_id
  WHERE l.availability = 1 AND l.wind_speed IS NOT NULL AND l.power_kw IS NOT NULL
),
curve AS (
  SELECT model, wind_bin, count(*) AS readings, median(power_kw) AS power_kw_median
  FROM producing GROUP BY model, wind_bin
)"""

MEASURED_CURVE_SQL = "WITH " + MEASURED_CURVE_CTE + """
SELECT model, wind_bin, readings, power_kw_median,
       CASE WHEN wind_bin + 0.25e0 < 3e0 OR wind_bin + 0.25e0 >= 25e0 THEN 0e0
            WHEN wind_bin + 0.25e0 >= 12e0 THEN 3000e0
            ELSE 3000e0 * power((wind_bin + 0.25e0 - 3e0) / 9e0, 3) END AS ideal_power_kw
FROM curve"""

PERFORMANCE_INDEX_SQL = "WITH " + MEASURED_CURVE_CTE + "," + LABELS_ONLY_CTE + """,
rated AS (
  SELECT p.turbine_id, p.model, count(*) AS readings, avg(p.power_kw) AS power_kw_mean,
         avg(c.power_kw_median) AS curve_kw_mean
  FROM producing p JOIN curve c ON c.model IS NOT DISTINCT FROM p.model AND c.wind_bin = p.wind_bin
  GROUP BY p.turbine_id, p.model
),
indexed AS (SELECT *, CASE WHEN curve_kw_mean > 0 THEN power_kw_mean / curve_kw_mean END AS performance_index FROM rated)
SELECT i.*, row_number() OVER (ORDER BY performance_index ASC NULLS LAST, i.turbine_id) AS position,
       coalesce(l.fault_type, 'none') AS fault_type
FROM indexed i LEFT JOIN labels l ON l.turbine_id = i.turbine_id"""
