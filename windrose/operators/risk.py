"""Hybrid risk per hourly row and its per-turbine summary.

Each subsystem gets an absolute score from fixed ramps and a relative score
from min-max scaling over the whole table ("fleet-relative" means all turbines
and all hours), blended 70/30. The risk score blends the three subscores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.functions.columns import clip01, ramp
from windrose.functions.groups import normalize_columns
from windrose.params import WINDOW_ROWS, RiskParams
from windrose.schema import require_columns

SUBSCORES = ("aero_risk", "mech_risk", "anomaly_risk")
RISK_COLUMNS = (*SUBSCORES, "risk_score", "risk_level")


def absolute_scores(df: DataFrame, params: RiskParams = RiskParams(), window: int = WINDOW_ROWS) -> DataFrame:
    """Aerodynamic, mechanical and anomaly absolute scores (NULL terms make NULL sums)."""
    sfx = f"_{window}h"
    p = params
    aero = clip01(
        0.60 * ramp("gap_roll_mean" + sfx, p.gap.low, p.gap.high)
        + 0.25 * ramp("pitch_roll_std" + sfx, p.pitch_std.low, p.pitch_std.high)
        + 0.15 * ramp("yaw_abs", p.gap.low, p.gap.high)
    )
    mech = clip01(
        0.70 * ramp("gear_oil_temp_roll_mean" + sfx, p.oil.low, p.oil.high)
        + 0.30 * ramp(F.abs(F.col("vib_trend" + sfx)), p.vib_trend.low, p.vib_trend.high)
    )
    anom = clip01(
        0.60 * ramp("anomaly_score", p.anomaly.low, p.anomaly.high)
        + 0.40 * clip01("anomaly_persistence" + sfx)
    )
    return df.withColumns({"_abs_aero": aero, "_abs_mech": mech, "_abs_anom": anom})


def risk_level(score: F.Column) -> F.Column:
    """Left-closed bins; NULL stays NULL."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score < 0.25, "low")
        .when(score < 0.50, "medium")
        .when(score < 0.75, "high")
        .otherwise("critical")
    )


def assess_risk(
    scored: DataFrame,
    by: Sequence[str] = (),
    params: RiskParams = RiskParams(),
    window: int = WINDOW_ROWS,
) -> DataFrame:
    """Feature + anomaly rows to risk rows: three subscores, risk score and level."""
    params.validate()
    sfx = f"_{window}h"
    require_columns(
        scored,
        ["gap_roll_mean" + sfx, "pitch_roll_std" + sfx, "yaw_abs", "gear_oil_temp_roll_mean" + sfx,
         "vib_trend" + sfx, "anomaly_score", "anomaly_persistence" + sfx],
        "scored feature table",
    )
    df = absolute_scores(scored, params, window)
    df = normalize_columns(df, by, {"_abs_aero": "_rel_aero", "_abs_mech": "_rel_mech", "_abs_anom": "_rel_anom"})
    return blend_risk(df, params)


def blend_risk(df: DataFrame, params: RiskParams = RiskParams()) -> DataFrame:
    """Subscores, risk score and level from the absolute (``_abs_``) and relative (``_rel_``) scores, which are dropped."""
    a, r = params.w_absolute, params.w_relative
    df = df.withColumns(
        {
            "aero_risk": clip01(a * F.col("_abs_aero") + r * F.col("_rel_aero")),
            "mech_risk": clip01(a * F.col("_abs_mech") + r * F.col("_rel_mech")),
            "anomaly_risk": clip01(a * F.col("_abs_anom") + r * F.col("_rel_anom")),
        }
    )
    df = df.withColumn(
        "risk_score",
        clip01(params.w_aero * F.col("aero_risk") + params.w_mech * F.col("mech_risk")
               + params.w_anomaly * F.col("anomaly_risk")),
    )
    df = df.withColumn("risk_level", risk_level(F.col("risk_score")))
    return df.drop("_abs_aero", "_abs_mech", "_abs_anom", "_rel_aero", "_rel_mech", "_rel_anom")


def latest_non_null(c: str) -> F.Column:
    """Value of ``c`` in the latest row where it is not NULL."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("timestamp")))


def risk_summary(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per turbine: mean and max risk and the latest known value of each risk column."""
    out = risk.groupBy(*by, "turbine_id").agg(
        F.avg("risk_score").alias("risk_score_mean"),
        F.max("risk_score").alias("risk_score_max"),
        *[latest_non_null(c).alias(f"{c}_latest") for c in RISK_COLUMNS],
    )
    w = Window.partitionBy(*by).orderBy(F.col("risk_score_mean").desc_nulls_last(), F.col("turbine_id"))
    return out.withColumn("position", F.row_number().over(w).cast("long"))
