"""Learned fault types, calibrated risk weights and the check of submitted plans, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import json

import numpy as np
import pytest

from windrose.operators import trace

FAULTS = ("none", "gearbox_degradation", "yaw_misalignment")


def fold(turbine: str) -> int:
    return int(hashlib.md5(turbine.encode()).hexdigest()[:8], 16) % 5


# ---------------------------------------------------------------- fault types


def signatures(spark, labels: dict[str, str]):
    """Two figures per turbine, drawn around a different place for each fault; one figure is missing here and there."""
    random = np.random.default_rng(5)
    places = {"none": (1.0, 60.0), "gearbox_degradation": (0.8, 68.0), "yaw_misalignment": (0.85, 60.0)}
    rows = []
    for i, turbine in enumerate(sorted(labels)):
        output, oil = places[FAULTS[i % 3]]
        rows.append((turbine, float(output + 0.02 * random.normal()), None if i % 17 == 0 else float(oil + random.normal())))
    return spark.createDataFrame(rows, "turbine_id string, part_output double, oil_temp double")


def labelled(spark, labels: dict[str, str]):
    return spark.createDataFrame(list(labels.items()), "turbine_id string, fault_type string")


# ---------------------------------------------------------------- risk weights


def share_won(risks: list[tuple[float, bool]]) -> float | None:
    pairs = [(f > h) + (f == h) / 2 for (f, bad), (h, good) in itertools.product(risks, risks) if bad and not good]
    return sum(pairs) / len(pairs) if pairs else None


# ---------------------------------------------------------------- submitted plans


def run_of(*calls: tuple[str, dict, str | None]) -> list[tuple]:
    """The steps of one run: each call and, unless None, its result."""
    steps = []
    for tool, given, result in calls:
        steps.append(("tool_call", tool, list(given.items()), None))
        if result is not None:
            steps.append(("tool_result", None, None, result))
    return steps


def plan(turbine: str | None, urgency: str | None, **other: str | None) -> tuple:
    texts = {"fault_hypothesis": "worn seal", "recommended_action": "replace it", "rationale": "oil is hot"} | other
    return "submit_action_plan", {"turbine_id": turbine, "urgency": urgency} | texts, "ok"


def details(turbine: str, result: object) -> tuple:
    return "get_turbine_details", {"turbine_id": turbine}, result if isinstance(result, str) else json.dumps(result)


def test_plans_are_checked_against_what_came_before(spark):
    ranking = "get_priority_ranking"
    runs = [
        run_of(
            (ranking, {}, '[{"turbine_id": "A"}, {\'turbine_id\': \'B\'}]'),
            details("A", {"risk_score": 0.7}), plan("A", " High"),
            details("A", {"risk_score": "0.1"}), details("A", '{"risk_score": 0.1'), details("A", [{"risk_score": 0.1}]), plan("A", "low", rationale=" \n"),
            plan("B", "low"), plan("C", None), details("C", {"risk_score": 0}), plan("C", "low"), plan(None, "low"),
        ),
        run_of(plan("A", "low"), (ranking, {}, '[{"turbine_id": "A"}, {"turb'), plan("A", "low"), plan("B", "low")),
        run_of((ranking, {}, None), plan("A", "low")),
    ]
    rows = [(i, j, *step) for i, steps in enumerate(runs) for j, step in enumerate(steps, 1)]
    rows += rows[:9]  # steps written twice
    steps = spark.createDataFrame(rows, "run_id long, seq long, step string, tool string, input array<struct<key string, value string>>, content string")
    found = trace.validate_plans(steps).orderBy("run_id", "seq").collect()
    assert [(r.run_id, r.turbine_id, r.complete, r.ranked, r.risk_score, r.rule_urgency, r.agrees) for r in found] == [
        (0, "A", True, True, 0.7, "high", True),
        (0, "A", False, True, 0.7, "high", False),
        (0, "B", True, True, None, None, None),
        (0, "C", False, False, None, None, None),
        (0, "C", True, False, 0.0, "low", True),
        (0, None, False, None, None, None, None),
        (1, "A", True, None, None, None, None),
        (1, "A", True, True, None, None, None),
        (1, "B", True, None, None, None, None),
        (2, "A", True, None, None, None, None),
    ]
