"""The whole ranking job with rolling features of several lengths, side by side."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.operators.features import complete_rows
from windrose.params import model_features
from windrose.plans.fleet import FleetJob


def compare_windows(spark: SparkSession, readings: DataFrame, assets: DataFrame | None, windows: Sequence[int]) -> DataFrame:
    """One row per window length and turbine: its rank and what led to it, with its fault label.

    Each length has its own forest and its own bounds; a turbine's complete rows are those that the forest can score.
    """

    def ranked(rows: int) -> DataFrame:
        job = FleetJob(spark, readings, assets, window=rows)
        complete = complete_rows(job.features, model_features(rows))
        counts = job.features.groupBy("turbine_id").agg(F.count_if(complete).alias("complete_rows"))
        return job.ranking().join(counts, "turbine_id", "left").select(
            F.lit(rows).cast("long").alias("window_rows"), "turbine_id",
            F.coalesce("complete_rows", F.lit(0)).cast("long").alias("complete_rows"), "risk_score_mean",
            "loss_mwh_total", "priority_score", "priority_rank", "fault_type",
        )

    return reduce(DataFrame.unionByName, map(ranked, windows))
