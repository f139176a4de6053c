"""Hourly means and daily loss maintained from readings that arrive as a stream.

A delivery counts if it arrives within the allowed lateness of its hour:
``received_at < hour start + 1 hour + lateness``; later deliveries are dropped.
The rule depends only on the row, so it does not depend on batch sizes.

Each micro-batch (``foreachBatch``):

1. appends its counted deliveries to a delivery log, partitioned by date
   and batch id and written with dynamic overwrite, so a replayed batch rewrites
   exactly its own files;
2. makes the hours of every date it touches anew from the whole log of that date
   (latest delivery per reading) and replaces those dates of the hourly table;
3. optionally recomputes the daily loss of the touched dates.

Progress lives in the checkpoint folder, so a restart neither loses nor
double-counts a batch. Per-batch work is bounded by the touched dates, not by
the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrose.functions.columns import delivery_deadline, hour_start, nan_to_null
from windrose.operators.impact import hourly_energy_loss
from windrose.operators.telemetry import (
    HOURLY_COLUMNS_SQL,
    HOURLY_MEANS_BODY,
    READING_COLUMNS,
    add_expected_power,
    hourly_means,
    latest_readings_cte,
)
from windrose.params import NO_FAULT, PRICE_EUR_PER_MWH, SIGNAL_COLUMNS
from windrose.plans.refresh import read_hourly_table
from windrose.schema import READINGS_SCHEMA
from windrose.session import file_system


def counted(readings: DataFrame, lateness_hours: float = 2.0) -> DataFrame:
    """Deliveries within the allowed lateness, NaN as NULL and labels defaulted."""
    clean = readings.select(
        "timestamp",
        "turbine_id",
        *[nan_to_null(c).alias(c) for c in SIGNAL_COLUMNS],
        F.coalesce(F.col("fault_type"), F.lit(NO_FAULT)).alias("fault_type"),
        "received_at",
    )
    return clean.filter(F.col("received_at") < delivery_deadline("timestamp", lateness_hours))


def daily_loss(hourly: DataFrame, price_eur_per_mwh: float = PRICE_EUR_PER_MWH) -> DataFrame:
    """Per turbine and date: hours, kWh lost (0 if none) and its price."""
    losses = hourly_energy_loss(add_expected_power(hourly), price_eur_per_mwh)
    out = losses.groupBy("turbine_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("hours"), F.coalesce(F.sum("loss_kwh"), F.lit(0.0)).alias("loss_kwh")
    )
    return out.withColumn("loss_eur", F.col("loss_kwh") / F.lit(1000.0) * F.lit(float(price_eur_per_mwh)))


def _replace_dates(rows: DataFrame, table_dir: str, *by: str) -> None:
    """Write ``rows`` in place of those partitions of the table that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table_dir)


class HourlyStream:
    """Folders of one streaming deployment: delivery log, hourly table, daily loss, checkpoint."""

    def __init__(self, root: str):
        self.root = root
        self.log_dir = os.path.join(root, "deliveries")
        self.hourly_dir = os.path.join(root, "hourly")
        self.daily_dir = os.path.join(root, "daily_loss")
        self.checkpoint_dir = os.path.join(root, "checkpoint")

    def hourly(self, spark: SparkSession) -> DataFrame:
        return read_hourly_table(spark, self.hourly_dir)

    def daily(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.daily_dir).select("turbine_id", "date", "hours", "loss_kwh", "loss_eur")

    def process_batch(self, batch: DataFrame, batch_id: int, with_daily_loss: bool) -> None:
        spark = batch.sparkSession
        batch = batch.withColumns({"date": F.to_date(hour_start("timestamp")), "batch_id": F.lit(batch_id).cast("long")})
        _replace_dates(batch, self.log_dir, "date", "batch_id")
        # The batch's own folders tell its dates, so that its files are read only once.
        system, own = file_system(spark, f"{self.log_dir}/date=*/batch_id={batch_id}")
        days = [status.getPath().getParent().toString() for status in system.globStatus(own) or []]
        if not days:
            return
        log = spark.read.option("basePath", self.log_dir).parquet(*days).filter(F.col("batch_id") <= batch_id)
        # A date's log holds all deliveries of its hours, so nothing has to be looked up in the table or merged with it.
        hours = hourly_means(log.select(*READING_COLUMNS)).withColumn("date", F.to_date("timestamp"))
        _replace_dates(hours.hint("rebalance", F.col("date")), self.hourly_dir, "date")
        if with_daily_loss:
            # By the partition column, so that other days are not read.
            dates = [F.lit(day.rpartition("=")[2]).cast("date") for day in days]
            day_rows = spark.read.parquet(self.hourly_dir).filter(F.col("date").isin(dates)).drop("date")
            _replace_dates(daily_loss(day_rows), self.daily_dir, "date")

    def start(
        self,
        spark: SparkSession,
        source_dir: str,
        lateness_hours: float = 2.0,
        max_files_per_trigger: int | None = None,
        with_daily_loss: bool = False,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start the stream over Parquet files arriving in ``source_dir``."""
        reader = spark.readStream.schema(READINGS_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = counted(reader.parquet(source_dir), lateness_hours)
        writer = (
            stream.writeStream.foreachBatch(lambda df, i: self.process_batch(df, i, with_daily_loss))
            .option("checkpointLocation", self.checkpoint_dir)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


# ---------------------------------------------------------------- the same results in DuckDB SQL
# The final tables after the whole readings table has streamed, with the
# default lateness of 2 hours.

COUNTED_HOURLY_CTE = latest_readings_cte(
    "WHERE received_at < date_trunc('hour', timestamp) + INTERVAL 3 HOUR"
) + HOURLY_MEANS_BODY

STREAM_HOURLY_SQL = "WITH " + COUNTED_HOURLY_CTE + f"\nSELECT {HOURLY_COLUMNS_SQL} FROM hourly"

STREAM_DAILY_LOSS_SQL = "WITH " + COUNTED_HOURLY_CTE + """,
gaps AS (
  SELECT *, CASE WHEN wind_speed IS NULL THEN NULL
                 WHEN wind_speed < 3e0 OR wind_speed >= 25e0 THEN 0e0
                 WHEN wind_speed >= 12e0 THEN 3000e0
                 ELSE 3000e0 * power((wind_speed - 3e0) / 9e0, 3) END AS e
  FROM hourly
),
losses AS (
  SELECT turbine_id, CAST(timestamp AS DATE) AS date,
         CASE WHEN e IS NULL OR power_kw IS NULL OR availability IS NULL THEN NULL
              ELSE greatest(greatest(e - power_kw, 0e0) * availability, 0e0) END AS loss_kwh
  FROM gaps
)
SELECT turbine_id, date, count(*) AS hours, coalesce(sum(loss_kwh), 0e0) AS loss_kwh,
       coalesce(sum(loss_kwh), 0e0) / 1000e0 * 50e0 AS loss_eur
FROM losses GROUP BY turbine_id, date"""
