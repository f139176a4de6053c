"""Watching the fleet live: risk of hours from streamed readings, judged by a baseline frozen on earlier data.

The baseline holds the anomaly model, its flag cut and all bounds for scaling;
nothing in it changes while readings stream in. Each micro-batch first brings
the hourly table up to date and then assesses, per turbine, the hours from its
first changed one on. How far back rolling values reach is kept per turbine, so
a batch reads recent hours only, however long the stream has run.

Every batch writes its state and its rows to folders of its own number. A
batch that is repeated after a stop replaces them, so nothing is lost or counted twice.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.functions.columns import clip01, hour_start
from windrose.functions.groups import minmax_scale
from windrose.operators import forest
from windrose.operators.features import build_features, split_time
from windrose.operators.risk import absolute_scores, blend_risk
from windrose.operators.telemetry import HOURLY_COLUMNS, add_expected_power, fill_hour_gaps
from windrose.params import WINDOW_ROWS, RiskParams
from windrose.session import new_work_dir, path_exists, stage
from windrose.streaming.hourly import HourlyStream

ABSOLUTE = {"aero": "_abs_aero", "mech": "_abs_mech", "anom": "_abs_anom"}
MONITOR_COLUMNS = ("anomaly_score", "anomaly_flag", "aero_risk", "mech_risk", "anomaly_risk", "risk_score", "risk_level")
#: Hours with a power gap that are remembered per turbine; changes further back are assessed from its first hour on.
REMEMBERED = 3 * WINDOW_ROWS


@dataclass(frozen=True)
class RiskBaseline:
    """What earlier data fixes: the anomaly model with its cut, bounds of all scaled values, and where that data ends."""

    model: forest.ForestModel
    bounds: dict[str, float | None]
    until: str

    @classmethod
    def fit(cls, features: DataFrame, until: str | None = None) -> RiskBaseline:
        """Fit on the feature rows before ``until``, by default those of the first 70% of their time span."""
        # Both are read several times, and take long to compute from raw readings.
        work = new_work_dir(features.sparkSession, "risk-baseline")
        features = stage(features, f"{work}/features")
        until = until or split_time(features)
        old = features.filter(F.col("timestamp") < F.lit(until).cast("timestamp_ntz"))
        scored, model = forest.detect_anomalies(old, persist=lambda rows: stage(rows, f"{work}/scored"))
        raw = features.sparkSession.read.parquet(f"{work}/scored")
        scores = raw.agg(F.min("_iso_score").alias("_lo"), F.max("_iso_score").alias("_hi")).first().asDict()
        risks = absolute_scores(scored)
        found = risks.agg(*(f(c).alias(f"{end}_{name}") for name, c in ABSOLUTE.items() for end, f in (("lo", F.min), ("hi", F.max))))
        return cls(model, {**scores, **found.first().asDict()}, until)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store everything under ``path``, which must not exist yet."""
        self.model.save(spark, os.path.join(path, "model"))
        text = json.dumps({"bounds": self.bounds, "until": self.until})
        spark.createDataFrame([(text,)], "baseline string").write.mode("errorifexists").parquet(os.path.join(path, "bounds"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskBaseline:
        stored = json.loads(spark.read.parquet(os.path.join(path, "bounds")).first()["baseline"])
        return cls(forest.ForestModel.load(spark, os.path.join(path, "model")), **stored)

    def assess(self, features: DataFrame, params: RiskParams = RiskParams()) -> DataFrame:
        """Score and assess feature rows without refitting; scaled values stay within [0, 1]."""
        scored = forest.score_between(features, self.model, self.bounds["_lo"], self.bounds["_hi"])
        df = absolute_scores(scored.withColumn("anomaly_score", clip01("anomaly_score")), params)

        def scaled(name: str, source: str) -> F.Column:
            low, high = (F.lit(self.bounds[f"{end}_{name}"]).cast("double") for end in ("lo", "hi"))
            return F.greatest(F.lit(0.0), F.least(F.lit(1.0), minmax_scale(F.col(source), low, high)))

        relative = {f"_rel_{n}": F.when(F.col(c).isNotNull(), scaled(n, c)) for n, c in ABSOLUTE.items()}
        return blend_risk(df.withColumns(relative), params)


class RiskMonitor(HourlyStream):
    """An hourly stream that also keeps the assessed hours of the fleet."""

    def __init__(self, root: str, baseline: RiskBaseline):
        super().__init__(root)
        self.baseline = baseline
        self.assessed_dir, self.state_dir = os.path.join(root, "assessed"), os.path.join(root, "turbines")

    def assessed(self, spark: SparkSession) -> DataFrame:
        """The assessed hours after the baseline's data, with ``alert`` for high and critical risk."""
        rows = spark.read.parquet(self.assessed_dir)
        rows = rows.filter(F.col("timestamp") >= F.lit(self.baseline.until).cast("timestamp_ntz"))
        latest = F.max_by(F.struct("present", *MONITOR_COLUMNS), "batch_id").alias("row")
        rows = rows.groupBy("turbine_id", "timestamp").agg(latest).filter("row.present").select("turbine_id", "timestamp", "row.*")
        return rows.select("turbine_id", "timestamp", *MONITOR_COLUMNS, F.col("risk_level").isin("high", "critical").alias("alert"))

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Per turbine, its first and last hour and the latest hours with a power gap, before this batch."""
        for i in range(batch_id - 1, -1, -1):  # batches without readings have left none
            if path_exists(spark, f"{self.state_dir}/{i}/_SUCCESS"):
                return spark.read.parquet(f"{self.state_dir}/{i}")
        schema = "turbine_id string, first_hour timestamp_ntz, last_hour timestamp_ntz, with_gap array<timestamp_ntz>"
        return spark.createDataFrame([], schema)

    def process_batch(self, batch: DataFrame, batch_id: int, with_daily_loss: bool) -> None:
        super().process_batch(batch, batch_id, with_daily_loss)
        spark = batch.sparkSession
        changed = batch.groupBy("turbine_id").agg(F.min(hour_start("timestamp")).alias("changed"))
        # The row before needs WINDOW_ROWS - 1 flags, and the first of these as many hours. An hour with a power gap always
        # has a feature row, so that many such hours reach back far enough.
        state = self._state(spark, batch_id)
        ranges = changed.join(state, "turbine_id", "left").withColumn("since", F.expr("least(changed, last_hour + INTERVAL 1 HOUR)"))
        back = f"get(filter(with_gap, h -> h < since), {WINDOW_ROWS - 2})"
        start = F.expr(f"least(coalesce({back}, first_hour, since), since) - INTERVAL {WINDOW_ROWS - 1} HOURS")
        ranges = ranges.withColumn("start", start).persist()
        earliest = ranges.agg(F.to_date(F.min("start"))).first()[0]
        if earliest is None:
            ranges.unpersist()
            return
        hourly = spark.read.parquet(self.hourly_dir).filter(F.col("date") >= F.lit(earliest)).select(*HOURLY_COLUMNS)
        hourly = hourly.join(ranges.select("turbine_id", "start"), "turbine_id").filter("timestamp >= start").select(*HOURLY_COLUMNS)
        hourly = add_expected_power(hourly).persist()
        # An empty hour before the range stands for all that a turbine has there.
        before = ranges.filter("first_hour < start").select("turbine_id", F.expr("start - INTERVAL 1 HOUR").alias("timestamp"))
        rows = hourly.select(*HOURLY_COLUMNS).unionByName(before, allowMissingColumns=True)
        filled = add_expected_power(fill_hour_gaps(rows))
        found = self.baseline.assess(build_features(filled)).select("turbine_id", "timestamp", *MONITOR_COLUMNS, F.lit(True).alias("present"))
        # Hours without a feature row are written too, as they may have had one before.
        hours = filled.select("turbine_id", "timestamp").join(ranges.select("turbine_id", "since"), "turbine_id")
        hours = hours.filter("timestamp >= since").drop("since").join(found, ["turbine_id", "timestamp"], "left")
        hours = hours.withColumn("present", F.coalesce("present", F.lit(False)))
        hours.write.mode("overwrite").parquet(f"{self.assessed_dir}/batch_id={batch_id}")

        new = hourly.groupBy("turbine_id").agg(
            F.min("timestamp").alias("lowest"),
            F.max("timestamp").alias("highest"),
            F.collect_list(F.when(F.col("power_gap_pct").isNotNull(), F.col("timestamp"))).alias("found"),
        )
        merged = state.join(ranges.select("turbine_id", "start"), "turbine_id", "left").join(new, "turbine_id", "full").select(
            "turbine_id",
            F.least("first_hour", "lowest").alias("first_hour"),
            F.greatest("last_hour", "highest").alias("last_hour"),
            F.expr(
                f"""slice(sort_array(concat(filter(coalesce(with_gap, array()), h -> start is null or h < start),
                coalesce(found, array())), false), 1, {REMEMBERED}) as with_gap"""
            ),
        )
        merged.write.mode("overwrite").parquet(f"{self.state_dir}/{batch_id}")
        hourly.unpersist()
        ranges.unpersist()
