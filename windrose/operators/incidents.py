"""Incidents: runs of flagged hours, outages, and what each kind of fault costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.functions.columns import hour_start
from windrose.operators import actions, impact
from windrose.operators.telemetry import HOURLY_EXPECTED_CTE
from windrose.params import PRICE_EUR_PER_MWH

#: A reading lasts until the next one of its turbine, but no longer than this.
READING_SPAN = "INTERVAL 10 MINUTE"
FAULT_CODES = ("combined", "gearbox", "pitch_or_yaw", "minor_aero", "sensor")


def alarm_episodes(scored: DataFrame) -> DataFrame:
    """One row per run of flagged hours that follow each other without a break."""
    flagged = scored.filter(F.col("anomaly_flag") == 1).select("turbine_id", "timestamp", "anomaly_score")
    w = Window.partitionBy("turbine_id").orderBy("timestamp")
    # Hours of one run less their position are all the same hour.
    run = F.col("timestamp") - F.make_dt_interval(hours=F.row_number().over(w))
    return (
        flagged.withColumn("run", run)
        .groupBy("turbine_id", "run")
        .agg(
            F.min("timestamp").alias("episode_start"),
            F.max("timestamp").alias("episode_end"),
            F.count(F.lit(1)).alias("hours"),
            F.max("anomaly_score").alias("peak_score"),
            F.min_by("timestamp", F.struct(-F.col("anomaly_score"), "timestamp")).alias("peak_hour"),
        )
        .drop("run")
    )


def availability_outages(clean: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row per unbroken span of readings with availability 0, with the energy expected in it.

    Readings are first drawn together within their hour, so that no task holds all raw readings of a turbine. What is
    left per turbine are a few pieces an hour, which are then put together.
    """
    span = F.expr(READING_SPAN)
    ts = F.col("timestamp")
    out = F.coalesce(F.col("availability") == 0, F.lit(False))
    readings = clean.select("turbine_id", "timestamp", hour_start("timestamp").alias("hour"), out.alias("out"))
    readings = readings.repartition("turbine_id", "hour")

    in_hour = Window.partitionBy("turbine_id", "hour").orderBy("timestamp")
    breaks = (F.lag("out").over(in_hour) != F.col("out")) | (F.lag("timestamp").over(in_hour) + span < ts)
    pieces = (
        readings.withColumn("break", F.coalesce(breaks, F.lit(False)).cast("int"))
        .withColumn("piece", F.sum("break").over(in_hour))
        .groupBy("turbine_id", "hour", "piece")
        .agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"), F.first("out").alias("out"))
    )

    w = Window.partitionBy("turbine_id").orderBy("start")
    full = F.col("last") + span
    pieces = pieces.withColumn("end", F.least(full, F.coalesce(F.lead("start").over(w), full)))
    follows = F.lag("out").over(w) & (F.lag("end").over(w) == F.col("start"))
    pieces = pieces.withColumn("new", (~F.coalesce(follows, F.lit(False))).cast("int")).filter("out")
    pieces = pieces.withColumn("outage", F.sum("new").over(w))

    expected = hourly.select("turbine_id", F.col("timestamp").alias("hour"), "expected_power_kw")
    pieces = pieces.join(expected, ["turbine_id", "hour"], "left")
    found = pieces.groupBy("turbine_id", "outage").agg(
        F.min("start").alias("outage_start"),
        F.max("end").alias("outage_end"),
        F.sum("n").alias("readings"),
        F.coalesce(F.sum(_hours("start", "end") * F.col("expected_power_kw")), F.lit(0.0)).alias("expected_kwh"),
    )
    return found.select(
        "turbine_id", "outage_start", "outage_end", "readings",
        _hours("outage_start", "outage_end").alias("outage_hours"), "expected_kwh",
    )


def _hours(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(3.6e9)


def loss_by_cause(risk: DataFrame, price_eur_per_mwh: float = PRICE_EUR_PER_MWH) -> DataFrame:
    """Hours, energy and money lost per diagnosed fault code; codes without hours have zeros."""
    lost = impact.hourly_energy_loss(risk).select(
        "aero_risk", "mech_risk", "anomaly_risk", "risk_score", "power_gap_pct", "loss_kwh"
    )
    rows = actions.diagnose(actions.rounded_snapshot(lost)).select("fault_code", "loss_kwh")
    # One pass with a pair of sums for each code gives all codes a row, with or without hours.
    sums = []
    for code in FAULT_CODES:
        own = F.col("fault_code") == code
        sums += [F.count_if(own).alias(f"n_{code}"), F.coalesce(F.sum(F.when(own, F.col("loss_kwh"))), F.lit(0.0)).alias(f"kwh_{code}")]
    total = sum((F.col(f"kwh_{code}") for code in FAULT_CODES), F.lit(0.0)) / 1000.0
    each = [
        F.struct(
            F.lit(code).alias("fault_code"),
            F.col(f"n_{code}").alias("hours"),
            (F.col(f"kwh_{code}") / 1000.0).alias("loss_mwh"),
            total.alias("total"),
        )
        for code in FAULT_CODES
    ]
    return rows.agg(*sums).select(F.inline(F.array(*each))).select(
        "fault_code",
        "hours",
        "loss_mwh",
        (F.col("loss_mwh") * float(price_eur_per_mwh)).alias("loss_eur"),
        F.when(F.col("total") != 0, F.col("loss_mwh") / F.col("total")).alias("loss_share"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL

OUTAGES_SQL = "WITH " + HOURLY_EXPECTED_CTE + """,
lasting AS (
  SELECT turbine_id, timestamp AS s, coalesce(availability = 0, false) AS out,
         least(timestamp + INTERVAL 10 MINUTE,
               coalesce(lead(timestamp) OVER t, timestamp + INTERVAL 10 MINUTE)) AS e
  FROM latest WINDOW t AS (PARTITION BY turbine_id ORDER BY timestamp)
),
marked AS (
  SELECT *, CASE WHEN lag(out) OVER t AND lag(e) OVER t = s THEN 0 ELSE 1 END AS fresh
  FROM lasting WINDOW t AS (PARTITION BY turbine_id ORDER BY s)
),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY turbine_id ORDER BY s) AS run FROM marked WHERE out)
SELECT r.turbine_id, min(s) AS outage_start, max(e) AS outage_end, count(*) AS readings,
       date_diff('microsecond', min(s), max(e)) / 3.6e9 AS outage_hours,
       coalesce(sum(date_diff('microsecond', s, e) / 3.6e9 * x.expected_power_kw), 0e0) AS expected_kwh
FROM runs r LEFT JOIN expected x ON x.turbine_id = r.turbine_id AND x.timestamp = date_trunc('hour', r.s)
GROUP BY r.turbine_id, run"""
