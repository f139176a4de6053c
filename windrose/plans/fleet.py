"""The whole fleet-health job as one composed plan.

raw readings -> hourly means (gap-filled) -> expected power and gap -> rolling
features -> isolation-forest scores -> hybrid risk -> energy loss -> priority
rank -> action plans and decision trace.

Each stage is built once. With an output folder its table is written as Parquet
and read back; without one it is persisted, and later jobs of the session reuse it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.operators import actions, forest, impact, priority, reports, risk, telemetry
from windrose.operators.features import build_features
from windrose.params import WINDOW_ROWS, ForestParams, PlanParams, PriorityParams, RiskParams, TurbineSpec
from windrose.session import stage


class FleetJob:
    """Lazily built stage tables of one fleet run (or one run per ``by`` group)."""

    def __init__(
        self,
        spark: SparkSession,
        readings: DataFrame | None,
        assets: DataFrame | None = None,
        by: Sequence[str] = (),
        out_dir: str | None = None,
        fill_gaps: bool = True,
        spec: TurbineSpec = TurbineSpec(),
        forest_params: ForestParams = ForestParams(),
        risk_params: RiskParams = RiskParams(),
        priority_params: PriorityParams = PriorityParams(),
        plan_params: PlanParams = PlanParams(),
        window: int = WINDOW_ROWS,
        means: DataFrame | None = None,
    ):
        """``means`` are hourly means with the label as delivered, if they exist already; readings aren't needed then."""
        self.spark = spark
        self.readings = readings
        self.assets = assets
        self.by = tuple(by)
        self.out_dir = out_dir
        self.fill_gaps = fill_gaps
        self.spec = spec
        self.forest_params = forest_params
        self.risk_params = risk_params.validate()
        self.priority_params = priority_params
        self.plan_params = plan_params
        self.window = window
        self.means = means
        self._persisted: list[DataFrame] = []

    def _persist(self, df: DataFrame) -> DataFrame:
        self._persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        """Give back the memory and disk of the persisted stages, once no result of this job is needed any more."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if self.out_dir:
            return stage(df, os.path.join(self.out_dir, name))
        return self._persist(df)

    # ------------------------------------------------------------ stages

    @cached_property
    def hourly_labelled(self) -> DataFrame:
        means = self.means
        if means is None:
            means = telemetry.hourly_means(self.readings, self.by, keep_given_label=True)
        if self.fill_gaps:
            means = telemetry.fill_hour_gaps(means, self.by)
        return self._keep(telemetry.add_expected_power(means, self.spec), "hourly")

    @cached_property
    def hourly(self) -> DataFrame:
        return self.hourly_labelled.drop(telemetry.GIVEN_LABEL)

    @cached_property
    def labels(self) -> DataFrame:
        return reports.fault_labels_from_hourly(self.hourly_labelled, telemetry.GIVEN_LABEL, self.by)

    @cached_property
    def features(self) -> DataFrame:
        return self._keep(build_features(self.hourly, self.by, self.window), "features")

    @cached_property
    def _anomalies(self) -> tuple[DataFrame, forest.ForestModel]:
        scored, model = forest.detect_anomalies(self.features, self.by, self.forest_params, self.window, self._persist)
        return self._keep(scored, "scored"), model

    @property
    def scored(self) -> DataFrame:
        return self._anomalies[0]

    @property
    def model(self) -> forest.ForestModel:
        return self._anomalies[1]

    @cached_property
    def risk(self) -> DataFrame:
        return self._keep(risk.assess_risk(self.scored, self.by, self.risk_params, window=self.window), "risk")

    @cached_property
    def risk_summary(self) -> DataFrame:
        return risk.risk_summary(self.risk, self.by)

    @cached_property
    def loss(self) -> DataFrame:
        return impact.loss_summary(self.hourly, self.by)

    @cached_property
    def criticality(self) -> DataFrame:
        return priority.turbine_criticality(self.hourly, self.assets, self.priority_params)

    @cached_property
    def priority(self) -> DataFrame:
        df = priority.prioritize(self.risk, self.loss, self.criticality, self.by, self.priority_params)
        return self._keep(df, "priority")

    @cached_property
    def plans(self) -> DataFrame:
        return actions.action_plans(self.priority, self.risk, self.by, self.plan_params)

    @cached_property
    def trace(self) -> DataFrame:
        return actions.decision_trace(self.plans, self.priority, self.risk, self.by, self.plan_params.top_n)

    def ranking(self) -> DataFrame:
        """One row per ranked turbine with its loss and fault label."""
        keys = [*self.by, "turbine_id"]
        out = self.priority.select(
            *self.by, "turbine_id", "priority_rank", "priority_score", "risk_score_mean", "criticality"
        )
        out = out.join(self.loss.select(*keys, "loss_mwh_total"), keys, "left")
        out = out.join(self.labels.select(*keys, "fault_type"), keys, "left")
        return out.select(
            *self.by, "turbine_id", "priority_rank", "priority_score", "risk_score_mean", "loss_mwh_total",
            "criticality", F.coalesce(F.col("fault_type"), F.lit("none")).alias("fault_type"),
        )
