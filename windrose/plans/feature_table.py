"""A stored feature table that takes in new deliveries without a full rebuild.

The folder holds two tables, both partitioned by date: ``hourly``, the hourly
means, and ``features``. New deliveries first change hours of the former. A
feature row sees its own hour and the hours before it in its frame, so only rows
up to a frame's length after a changed hour are computed again, from the stored
hours. An update that stopped partway is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.functions.columns import hour_start
from windrose.operators.features import build_features
from windrose.operators.telemetry import HOURLY_COLUMNS, add_expected_power, fill_hour_gaps
from windrose.params import WINDOW_ROWS
from windrose.plans import refresh
from windrose.session import new_work_dir, stage

#: Columns of the feature table.
COLUMNS = (
    *HOURLY_COLUMNS, "expected_power_kw", "expected_capacity_factor", "power_gap_kw", "power_gap_pct", "gap_roll_mean_24h",
    "gap_roll_max_24h", "nacelle_temp_roll_mean_24h", "nacelle_temp_trend_24h", "gear_oil_temp_roll_mean_24h",
    "gear_oil_temp_trend_24h", "vib_roll_mean_24h", "vib_trend_24h", "yaw_abs", "pitch_roll_std_24h",
)


def build(deliveries: DataFrame, folder: str) -> None:
    """Create both tables in a new ``folder``."""
    refresh.build_hourly_table(deliveries, f"{folder}/hourly")
    hourly = fill_hour_gaps(refresh.read_hourly_table(deliveries.sparkSession, f"{folder}/hourly"))
    rows = build_features(add_expected_power(hourly)).select(*COLUMNS, F.to_date("timestamp").alias("date"))
    rows.write.partitionBy("date").parquet(f"{folder}/features")


def read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/features").select(*COLUMNS)


def _spans(deliveries: DataFrame, cutoff) -> DataFrame:
    """Each turbine's first and last hour over all deliveries, and over those received before ``cutoff``."""
    early = F.col("received_at") < F.lit(str(cutoff)).cast("timestamp_ntz")
    hour = hour_start("timestamp")
    return deliveries.groupBy("turbine_id").agg(
        F.min(hour).alias("first"), F.max(hour).alias("last"),
        F.min(F.when(early, hour)).alias("old_first"), F.max(F.when(early, hour)).alias("old_last"),
    )


#: Hours that a turbine's span has gained, with or without readings.
_GAINED = """
case when old_first is null then sequence(first, last, interval 1 hour)
     else concat(if(first < old_first, sequence(first, old_first - interval 1 hour, interval 1 hour), array()),
                 if(last > old_last, sequence(old_last + interval 1 hour, last, interval 1 hour), array())) end"""


def update(spark: SparkSession, folder: str, deliveries: DataFrame, cutoff) -> DataFrame:
    """Take in what was received from ``cutoff`` on; ``deliveries`` holds all deliveries so far.

    Returns the hours (turbine_id, timestamp) whose feature rows were computed again. All others are left as they were.
    """
    new = refresh.split_by_arrival(deliveries, cutoff)[1]
    refresh.merge_deliveries(spark, f"{folder}/hourly", deliveries, new, f"{folder}/hourly-work")

    spans = _spans(deliveries, cutoff)
    gained = spans.select("turbine_id", F.explode(F.expr(_GAINED)).alias("timestamp"))
    changed = refresh.touched_hours(new).union(gained).distinct().withColumnRenamed("timestamp", "changed")
    # The frames of all rows to compute: as many hours again before each changed hour as come after it.
    reach = F.expr(f"sequence(changed - interval {WINDOW_ROWS - 1} hour, changed + interval {WINDOW_ROWS - 1} hour, interval 1 hour)")
    hours = changed.select("turbine_id", "changed", F.explode(reach).alias("timestamp"))
    hours = hours.groupBy("turbine_id", "timestamp").agg(F.max(F.col("timestamp") >= F.col("changed")).alias("affected"))
    inside = F.col("timestamp").between(F.col("first"), F.col("last"))
    hours = hours.join(spans, "turbine_id").where(inside).select("turbine_id", "timestamp", "affected")
    hours = stage(hours, new_work_dir(spark, "affected-hours"))

    stored = hours.join(refresh.read_hourly_table(spark, f"{folder}/hourly"), ["turbine_id", "timestamp"], "left")
    rows = build_features(add_expected_power(stored)).where("affected")
    affected = hours.where("affected").select("turbine_id", "timestamp")
    refresh.upsert_hours(spark, f"{folder}/features", rows, affected, f"{folder}/features-work", COLUMNS)
    return affected
