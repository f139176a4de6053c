"""Incremental upkeep of the hourly table from late or corrected deliveries.

The hourly table is stored as Parquet partitioned by ``date`` (the calendar
date of the hour). A merge recomputes every (turbine, hour) that a new
delivery touches from *all* deliveries of that hour (latest delivery per
reading wins) and replaces only those rows; the other hours are kept as they
are. Only the touched date partitions are rewritten, with dynamic partition
overwrite, after the new partition contents have been staged. A merge that
stopped partway through the overwrite is finished from its staged partitions by
the next merge with the same work folder, so no hour is lost.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.functions.columns import hour_start
from windrose.operators.telemetry import HOURLY_COLUMNS, hourly_means
from windrose.session import file_system, path_exists

#: Marks staged partitions that the table holds.
APPLIED = "_APPLIED"
KEY = ("turbine_id", "timestamp")


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", F.to_date("timestamp"))


def write_hourly_table(hourly: DataFrame, table_dir: str) -> None:
    """Create a new hourly table, partitioned by date; fails if ``table_dir`` exists."""
    _with_date(hourly.select(*HOURLY_COLUMNS)).write.mode("errorifexists").partitionBy("date").parquet(table_dir)


def read_hourly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*HOURLY_COLUMNS)


def build_hourly_table(deliveries: DataFrame, table_dir: str) -> None:
    """Create the target from a set of deliveries (resample of their latest rows)."""
    write_hourly_table(hourly_means(deliveries), table_dir)


def touched_hours(deliveries: DataFrame) -> DataFrame:
    """Distinct (turbine_id, hour) keys that some delivery falls in."""
    return deliveries.select("turbine_id", hour_start("timestamp").alias("timestamp")).distinct()


def upsert_hours(
    spark: SparkSession, table_dir: str, recomputed: DataFrame, touched: DataFrame, work_dir: str,
    columns: Sequence[str] = HOURLY_COLUMNS,
) -> None:
    """Replace the touched (turbine, hour) rows of the table with ``recomputed``; ``columns`` are the table's.

    Rows of touched hours that ``recomputed`` does not hold are removed; every
    other row is kept. Only date partitions holding a touched hour are
    rewritten, and only in a table this module created (``write_hourly_table``
    or a first upsert).
    """
    touched = _with_date(touched).persist()
    dates = [r["date"] for r in touched.select("date").distinct().collect()]
    if not dates:
        touched.unpersist()
        return
    finish_pending(spark, table_dir, work_dir)
    current = spark.read.parquet(table_dir) if path_exists(spark, table_dir) else None
    fresh = _with_date(recomputed.select(*columns))
    if current is not None:
        kept = current.filter(F.col("date").isin(dates)).join(touched, [*KEY, "date"], "left_anti")
        fresh = fresh.unionByName(kept.select(*columns, "date"))
    staged = os.path.join(work_dir, f"staged-{uuid.uuid4().hex[:12]}")
    fresh.write.mode("errorifexists").partitionBy("date").parquet(staged)
    _swap_in(spark, staged, table_dir)
    touched.unpersist()


def _swap_in(spark: SparkSession, staged: str, table_dir: str) -> None:
    """Replace the table's partitions that ``staged`` holds, and mark it as applied."""
    (
        spark.read.parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(table_dir)
    )
    system, marker = file_system(spark, f"{staged}/{APPLIED}")
    system.create(marker).close()


def finish_pending(spark: SparkSession, table_dir: str, work_dir: str) -> None:
    """Apply staged partitions that are complete but were not marked as applied."""
    system, folder = file_system(spark, work_dir)
    if not system.exists(folder):
        return
    for status in system.listStatus(folder):
        staged = status.getPath().toString()
        if path_exists(spark, f"{staged}/_SUCCESS") and not path_exists(spark, f"{staged}/{APPLIED}"):
            _swap_in(spark, staged, table_dir)


def recompute_hours(all_deliveries: DataFrame, touched: DataFrame) -> DataFrame:
    """Hourly means of the touched hours from every delivery that falls in them."""
    hits = all_deliveries.withColumn("_hour", hour_start("timestamp")).join(
        touched.select("turbine_id", F.col("timestamp").alias("_hour")), ["turbine_id", "_hour"], "left_semi"
    )
    return hourly_means(hits.drop("_hour"))


def merge_deliveries(
    spark: SparkSession,
    table_dir: str,
    all_deliveries: DataFrame,
    new_deliveries: DataFrame,
    work_dir: str,
) -> None:
    """Merge ``new_deliveries`` into the hourly table at ``table_dir``.

    ``all_deliveries`` holds every delivery so far, the new ones included; the
    touched hours are recomputed from it.
    """
    touched = touched_hours(new_deliveries)
    upsert_hours(spark, table_dir, recompute_hours(all_deliveries, touched), touched, work_dir)


def split_by_arrival(deliveries: DataFrame, cutoff) -> Sequence[DataFrame]:
    """Deliveries received before and from ``cutoff``."""
    cut = F.lit(str(cutoff)).cast(deliveries.schema["received_at"].dataType)
    before = deliveries.filter(F.col("received_at") < cut)
    after = deliveries.filter(F.col("received_at") >= cut)
    return before, after
