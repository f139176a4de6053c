"""Rolling per-turbine health features over the hourly table.

Frames count rows, not hours: each row sees itself and the 23 rows before it
(``WINDOW_ROWS`` in general). All rolling expressions share one window
specification, so Spark plans one exchange by turbine and one sort for all of
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrose.operators.telemetry import HOURLY_COLUMNS_SQL, HOURLY_EXPECTED_CTE
from windrose.params import FEATURE_COLUMNS, WINDOW_ROWS
from windrose.schema import HOURLY_REQUIRED, require_columns


def feature_columns() -> list[str]:
    """The 11 model features, in model order."""
    return list(FEATURE_COLUMNS)


def split_time(rows: DataFrame, share: float = 0.7) -> str | None:
    """The full hour at which ``share`` of the rows' time span has passed, as text; None without rows.

    As text, since a literal of a Python time would depend on the session's time zone.
    """
    low, high = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    return low and str((low + (high - low) * share).replace(minute=0, second=0, microsecond=0))


def series_window(by: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*by, "turbine_id").orderBy("timestamp")


def rolling_frame(by: Sequence[str] = (), rows: int = WINDOW_ROWS) -> Window:
    return series_window(by).rowsBetween(-(rows - 1), Window.currentRow)


def guarded_slope(y: str, x: Column, frame: Window, min_rows: int) -> Column:
    """Least-squares slope of y against row position; NULL unless the frame has
    at least ``min_rows`` rows and no NULL y (one hole voids the slope until it
    leaves the frame)."""
    n_rows = F.count(F.lit(1)).over(frame)
    n_vals = F.count(F.col(y)).over(frame)
    return F.when((n_rows >= min_rows) & (n_vals == n_rows), F.regr_slope(F.col(y), x).over(frame))


def build_features(hourly: DataFrame, by: Sequence[str] = (), window: int = WINDOW_ROWS) -> DataFrame:
    """Hourly rows to feature rows: gap, temperature, rpm and instability over ``window`` rows.

    Rows whose rolling gap mean or max is NULL are dropped; all hourly columns pass through.
    """
    require_columns(hourly, HOURLY_REQUIRED, "hourly table")
    frame = rolling_frame(by, window)
    min_rows = max(2, window // 4)
    suffix = f"_{window}h"
    pos = F.row_number().over(series_window(by)).cast("double")
    df = hourly.withColumn("_pos", pos)
    x = F.col("_pos")
    df = df.withColumns(
        {
            "gap_roll_mean" + suffix: F.avg("power_gap_pct").over(frame),
            "gap_roll_max" + suffix: F.max("power_gap_pct").over(frame),
            "nacelle_temp_roll_mean" + suffix: F.avg("nacelle_temp_c").over(frame),
            "nacelle_temp_trend" + suffix: guarded_slope("nacelle_temp_c", x, frame, min_rows),
            "gear_oil_temp_roll_mean" + suffix: F.avg("gear_oil_temp_c").over(frame),
            "gear_oil_temp_trend" + suffix: guarded_slope("gear_oil_temp_c", x, frame, min_rows),
            "vib_roll_mean" + suffix: F.avg("rotor_rpm").over(frame),
            "vib_trend" + suffix: guarded_slope("rotor_rpm", x, frame, min_rows),
            "yaw_abs": F.abs(F.col("power_gap_pct")),
            "pitch_roll_std" + suffix: F.coalesce(F.stddev_samp("power_gap_pct").over(frame), F.lit(0.0)),
        }
    )
    df = df.drop("_pos")
    return df.filter(F.col("gap_roll_mean" + suffix).isNotNull() & F.col("gap_roll_max" + suffix).isNotNull())


def complete_rows(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """True where all 11 model features are non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- the same results in DuckDB SQL


def _slope_sql(y: str) -> str:
    return (
        f"CASE WHEN count(*) OVER w >= 6 AND count({y}) OVER w = count(*) OVER w "
        f"THEN regr_slope({y}, pos) OVER w END"
    )


def features_cte(expected_cte: str) -> str:
    """CTE chain ending in ``features`` over a CTE chain ending in ``expected``."""
    return expected_cte + f""",
positioned AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp) AS DOUBLE) AS pos FROM expected
),
rolled AS (
  SELECT *,
         avg(power_gap_pct) OVER w AS gap_roll_mean_24h,
         max(power_gap_pct) OVER w AS gap_roll_max_24h,
         avg(nacelle_temp_c) OVER w AS nacelle_temp_roll_mean_24h,
         {_slope_sql("nacelle_temp_c")} AS nacelle_temp_trend_24h,
         avg(gear_oil_temp_c) OVER w AS gear_oil_temp_roll_mean_24h,
         {_slope_sql("gear_oil_temp_c")} AS gear_oil_temp_trend_24h,
         avg(rotor_rpm) OVER w AS vib_roll_mean_24h,
         {_slope_sql("rotor_rpm")} AS vib_trend_24h,
         abs(power_gap_pct) AS yaw_abs,
         coalesce(stddev_samp(power_gap_pct) OVER w, 0e0) AS pitch_roll_std_24h
  FROM positioned
  WINDOW w AS (PARTITION BY turbine_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
features AS (
  SELECT * EXCLUDE (pos) FROM rolled WHERE gap_roll_mean_24h IS NOT NULL AND gap_roll_max_24h IS NOT NULL
)"""


COMPLETE_ROW_SQL = " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS)

ROLLING_FEATURES_SQL = "WITH " + features_cte(HOURLY_EXPECTED_CTE) + f"""
SELECT {HOURLY_COLUMNS_SQL}, expected_power_kw, expected_capacity_factor, power_gap_kw, power_gap_pct,
       gap_roll_mean_24h, gap_roll_max_24h, nacelle_temp_roll_mean_24h, nacelle_temp_trend_24h,
       gear_oil_temp_roll_mean_24h, gear_oil_temp_trend_24h, vib_roll_mean_24h, vib_trend_24h, yaw_abs,
       pitch_roll_std_24h
FROM features"""

MODEL_READY_COUNTS_SQL = "WITH " + features_cte(HOURLY_EXPECTED_CTE) + f""",
h AS (SELECT turbine_id, count(*) AS hourly_rows FROM expected GROUP BY turbine_id),
f AS (SELECT turbine_id, count(*) AS feature_rows, count(*) FILTER (WHERE {COMPLETE_ROW_SQL}) AS complete_rows
      FROM features GROUP BY turbine_id)
SELECT h.turbine_id, h.hourly_rows, coalesce(f.feature_rows, 0) AS feature_rows,
       coalesce(f.complete_rows, 0) AS complete_rows,
       coalesce(f.feature_rows, 0) - coalesce(f.complete_rows, 0) AS incomplete_rows
FROM h LEFT JOIN f USING (turbine_id)"""
