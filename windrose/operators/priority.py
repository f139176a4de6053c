"""Maintenance priority: a weighted blend of normalised risk, loss and criticality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.functions.columns import clip01, hash_unit, round_half_up
from windrose.functions.groups import normalize_columns
from windrose.params import PriorityParams

PRIORITY_COLUMNS = [
    "turbine_id",
    "risk_score_mean",
    "risk_score_max",
    "loss_mwh_total",
    "criticality",
    "risk_norm",
    "loss_norm",
    "criticality_norm",
    "priority_score",
    "priority_rank",
]


def derived_criticality(turbine_id: F.Column, params: PriorityParams = PriorityParams()) -> F.Column:
    """Reproducible stand-in: low + (high - low) * u(id), to 2 decimals, u from MD5 of the id."""
    span = params.criticality_high - params.criticality_low
    return round_half_up(F.lit(params.criticality_low) + F.lit(span) * hash_unit(turbine_id), 2)


def turbine_criticality(
    turbines: DataFrame, assets: DataFrame | None, params: PriorityParams = PriorityParams()
) -> DataFrame:
    """One criticality per turbine id in ``turbines``: the register's value, else derived.

    Ids match the register exactly. ``source`` is 'asset' or 'derived'.
    """
    ids = turbines.select("turbine_id").distinct()
    if assets is not None:
        reg = assets.select("turbine_id", F.col("criticality").alias("_asset_crit")).filter(
            F.col("_asset_crit").isNotNull()
        )
        ids = ids.join(reg, "turbine_id", "left")
    else:
        ids = ids.withColumn("_asset_crit", F.lit(None).cast("double"))
    return ids.select(
        "turbine_id",
        F.coalesce(F.col("_asset_crit"), derived_criticality(F.col("turbine_id"), params)).alias("criticality"),
        F.when(F.col("_asset_crit").isNotNull(), F.lit("asset")).otherwise(F.lit("derived")).alias("source"),
    )


def prioritize(
    risk: DataFrame,
    loss: DataFrame,
    criticality: DataFrame,
    by: Sequence[str] = (),
    params: PriorityParams = PriorityParams(),
) -> DataFrame:
    """Rank turbines with at least one risk row.

    Mean risk, MWh lost (0 without a loss row) and criticality are min-max
    scaled across the ranked turbines, NULL first set to 0; ties in the score
    go to the smaller turbine id, and ranks are never shared.
    """
    keys = [*by, "turbine_id"]
    summary = risk.groupBy(*keys).agg(
        F.avg("risk_score").alias("risk_score_mean"), F.max("risk_score").alias("risk_score_max")
    )
    summary = summary.join(loss.select(*keys, "loss_mwh_total"), keys, "left").withColumn(
        "loss_mwh_total", F.coalesce(F.col("loss_mwh_total"), F.lit(0.0))
    )
    crit_keys = [k for k in keys if k in criticality.columns]
    summary = summary.join(criticality.select(*crit_keys, "criticality"), crit_keys, "left")
    summary = normalize_columns(
        summary,
        by,
        {"risk_score_mean": "risk_norm", "loss_mwh_total": "loss_norm", "criticality": "criticality_norm"},
        fill_null=True,
    )
    summary = summary.withColumn(
        "priority_score",
        clip01(
            params.w_risk * F.col("risk_norm")
            + params.w_loss * F.col("loss_norm")
            + params.w_criticality * F.col("criticality_norm")
        ),
    )
    # One row per turbine: ranking a fleet is a small, turbine-grain window.
    w = Window.partitionBy(*by).orderBy(F.col("priority_score").desc(), F.col("turbine_id"))
    summary = summary.withColumn("priority_rank", F.row_number().over(w).cast("long"))
    return summary.select(*by, *PRIORITY_COLUMNS)


def priority_band(priority: DataFrame) -> DataFrame:
    """'high' above 0.6, 'medium' above 0.35, else 'low'."""
    s = F.col("priority_score")
    return priority.withColumn(
        "priority_band", F.when(s > 0.6, "high").when(s > 0.35, "medium").otherwise("low")
    )


def top_priority(priority: DataFrame, n: int = 5) -> DataFrame:
    """The ranks 1..n (fewer if the fleet is smaller)."""
    return priority.filter(F.col("priority_rank") <= n)


# ---------------------------------------------------------------- the same results in DuckDB SQL

TURBINE_CRITICALITY_SQL = """
WITH ids AS (SELECT DISTINCT turbine_id FROM scada_readings),
reg AS (SELECT turbine_id, criticality FROM turbine_assets WHERE criticality IS NOT NULL)
SELECT i.turbine_id,
       coalesce(r.criticality,
                floor((0.3e0 + 0.7e0 * CAST(('0x' || substr(md5(i.turbine_id), 1, 8)) AS UBIGINT) / 4294967296e0)
                      * 100e0 + 0.5001e0) / 100e0) AS criticality,
       CASE WHEN r.criticality IS NOT NULL THEN 'asset' ELSE 'derived' END AS source
FROM ids i LEFT JOIN reg r USING (turbine_id)"""
