"""Energy and money lost against the expected power curve.

Loss is the power gap weighted by availability: an hour the turbine was not
available loses nothing by underperforming. An hour counts as one hour, so kW
equals kWh.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.operators.telemetry import HOURLY_EXPECTED_CTE
from windrose.params import PRICE_EUR_PER_MWH


def hourly_energy_loss(hourly: DataFrame, price_eur_per_mwh: float = PRICE_EUR_PER_MWH) -> DataFrame:
    """Add ``loss_kwh = max(power_gap_kw * availability, 0)`` and its price ``loss_eur``."""
    gap, avail = F.col("power_gap_kw"), F.col("availability")
    loss = F.when(gap.isNull() | avail.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(gap * avail, F.lit(0.0))
    )
    return hourly.withColumn("loss_kwh", loss).withColumn(
        "loss_eur", F.col("loss_kwh") / F.lit(1000.0) * F.lit(float(price_eur_per_mwh))
    )


def loss_summary(
    hourly: DataFrame, by: Sequence[str] = (), price_eur_per_mwh: float = PRICE_EUR_PER_MWH
) -> DataFrame:
    """Per turbine: total kWh (0 if none), EUR, mean hourly kWh and total MWh."""
    with_loss = hourly if "loss_kwh" in hourly.columns else hourly_energy_loss(hourly, price_eur_per_mwh)
    out = with_loss.groupBy(*by, "turbine_id").agg(
        F.coalesce(F.sum("loss_kwh"), F.lit(0.0)).alias("loss_kwh_total"),
        F.avg("loss_kwh").alias("loss_kwh_mean_hourly"),
    )
    return out.select(
        *by,
        "turbine_id",
        "loss_kwh_total",
        (F.col("loss_kwh_total") / F.lit(1000.0) * F.lit(float(price_eur_per_mwh))).alias("loss_eur_total"),
        "loss_kwh_mean_hourly",
        (F.col("loss_kwh_total") / F.lit(1000.0)).alias("loss_mwh_total"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL

LOSS_CTE = HOURLY_EXPECTED_CTE + """,
losses AS (
  SELECT *, CASE WHEN power_gap_kw IS NULL OR availability IS NULL THEN NULL
                 ELSE greatest(power_gap_kw * availability, 0e0) END AS loss_kwh
  FROM expected
),
loss_summary AS (
  SELECT turbine_id, coalesce(sum(loss_kwh), 0e0) AS loss_kwh_total,
         coalesce(sum(loss_kwh), 0e0) / 1000e0 * 50e0 AS loss_eur_total,
         avg(loss_kwh) AS loss_kwh_mean_hourly,
         coalesce(sum(loss_kwh), 0e0) / 1000e0 AS loss_mwh_total
  FROM losses GROUP BY turbine_id
)"""

HOURLY_ENERGY_LOSS_SQL = "WITH " + LOSS_CTE + """
SELECT turbine_id, timestamp, power_gap_kw, availability, loss_kwh, loss_kwh / 1000e0 * 50e0 AS loss_eur
FROM losses"""

LOSS_SUMMARY_SQL = "WITH " + LOSS_CTE + "\nSELECT * FROM loss_summary"

LOSS_RANKING_SQL = "WITH " + LOSS_CTE + """
SELECT row_number() OVER (ORDER BY loss_mwh_total DESC NULLS LAST, turbine_id) AS position,
       turbine_id, loss_mwh_total, loss_eur_total,
       CASE WHEN sum(loss_mwh_total) OVER () <> 0 THEN loss_mwh_total / sum(loss_mwh_total) OVER () END AS fleet_share
FROM loss_summary"""
