"""Jobs over the audit trace of planning runs: per-run statistics and readable step lines.

Steps written twice are identical rows with the same (run_id, seq); each
counts once.
"""

from __future__ import annotations

import json
import re
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrose.params import PlanParams

TOOLS = ("get_priority_ranking", "get_turbine_details", "submit_action_plan")


def distinct_steps(trace: DataFrame) -> DataFrame:
    return trace.dropDuplicates(["run_id", "seq"])


def input_value(key: str) -> F.Column:
    """Value under ``key`` in a call's key/value input list (first occurrence)."""
    return F.get(F.filter(F.col("input"), lambda kv: kv.key == F.lit(key)), 0).value


def trace_stats(trace: DataFrame) -> DataFrame:
    """Per run: steps, call steps, calls per tool and the top_n of its first ranking call."""
    steps = distinct_steps(trace)
    is_call = F.col("step") == "tool_call"
    ranking_call = is_call & (F.col("tool") == TOOLS[0])
    return steps.groupBy("run_id").agg(
        F.count_distinct("seq").alias("steps"),
        F.count_if(is_call).alias("call_steps"),
        F.count_if(ranking_call).alias("ranking_calls"),
        F.count_if(is_call & (F.col("tool") == TOOLS[1])).alias("detail_calls"),
        F.count_if(is_call & (F.col("tool") == TOOLS[2])).alias("submit_calls"),
        F.min_by(F.struct(input_value("top_n").alias("v")), F.when(ranking_call, F.col("seq"))).v.alias("_top_n"),
    ).select(
        "run_id", "steps", "call_steps", "ranking_calls", "detail_calls", "submit_calls",
        F.expr("try_cast(_top_n AS BIGINT)").alias("top_n"),
    )


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers are shown as they are written, so their value isn't needed.
_JSON = json.JSONDecoder(parse_constant=_no_json, parse_int=len, parse_float=len)
_SPACE = re.compile(r"[ \t\r\n]*")


def result_text(content: str | None, width: int = 100, entries: int = 3, entry_width: int = 25) -> str:
    """A tool's result in one line: the number of records, the first entries of an object, or the start of other text.

    Strings are shown without quotes and escapes, constants as True, False and None, and all else as it is written. A key
    that comes twice keeps its first place and its last value.
    """

    def value(start: int) -> tuple[object, str, int]:
        found, end = _JSON.raw_decode(content, start)
        plain = isinstance(found, (str, bool)) or found is None
        return found, str(found) if plain else content[start:end], _SPACE.match(content, end).end()

    content = content or ""
    try:
        start = _SPACE.match(content).end()
        whole, text, end = value(start)
        if end < len(content):
            return content[:width]
    except (ValueError, RecursionError):
        return content[:width]
    if isinstance(whole, list):
        return f"{len(whole)} record(s)"
    if not isinstance(whole, dict):
        return text[:width]
    shown: dict[str, str] = {}
    at = _SPACE.match(content, start + 1).end()
    while content[at] != "}":
        key, _, at = value(at)
        _, shown[key], at = value(_SPACE.match(content, at + 1).end())
        if content[at] == ",":
            at = _SPACE.match(content, at + 1).end()
    return ", ".join(f"{key}: {text[:entry_width]}" for key, text in list(shown.items())[:entries])


def trace_summary(trace: DataFrame, call_width: int = 100, result_width: int = 100, message_width: int = 120) -> DataFrame:
    """One readable line per step: call arguments, result shape, or message text, shortened."""
    steps = distinct_steps(trace)
    step, content = F.col("step"), F.col("content")
    call = F.substring(
        F.coalesce(
            F.array_join(F.transform(F.col("input"), lambda kv: F.concat(kv.key, F.lit("="), F.coalesce(kv.value, F.lit("")))), ", "),
            F.lit(""),
        ),
        1,
        call_width,
    )

    def results(texts: pd.Series) -> pd.Series:
        return pd.Series([result_text(text, result_width) for text in texts], dtype=object)

    result = F.pandas_udf(results, "string")(F.when(step == "tool_result", content))
    message = F.substring(F.regexp_replace(F.coalesce(content, F.lit("")), r"^\s+|\s+$", ""), 1, message_width)
    detail = F.when(step == "tool_call", call).when(step == "tool_result", result).when(step == "ai_message", message)
    out = steps.select("run_id", "seq", step.alias("kind"), "tool", detail.alias("detail"))
    keep = F.col("kind").isin("tool_call", "tool_result") | ((F.col("kind") == "ai_message") & (F.col("detail") != ""))
    return out.filter(keep)


PLAN_FIELDS = ("turbine_id", "urgency", "fault_hypothesis", "recommended_action", "rationale")


def validate_plans(trace: DataFrame, params: PlanParams = PlanParams()) -> DataFrame:
    """Each submitted plan checked against what the tools had answered before it in the same run.

    complete: all fields are there and none is blank. ranked: an earlier ranking names the turbine in quotes; NULL if none does
    but one is missing or cut short, as it may have named it. risk_score: from the latest earlier details of that turbine that
    have one as a number. agrees: the plan's urgency is the one that the planning rules give for that risk. Runs are short, so
    all steps of one are looked at together.
    """
    steps = distinct_steps(trace.repartition("run_id"))
    run = Window.partitionBy("run_id").orderBy("seq")
    follows = (F.lead("seq").over(run) == F.col("seq") + 1) & (F.lead("step").over(run) == "tool_result")
    steps = steps.withColumn("result", F.when(follows, F.lead("content").over(run)))
    calls = steps.where(F.col("step") == "tool_call").select(
        "run_id", "seq", "tool", "result", *(input_value(name).alias(name) for name in PLAN_FIELDS)
    )

    earlier = run.rowsBetween(Window.unboundedPreceding, -1)
    rankings = F.collect_list(F.when(F.col("tool") == TOOLS[0], F.coalesce("result", F.lit("")))).over(earlier)
    details = F.when(F.col("tool") == TOOLS[1], F.try_parse_json("result"))
    number = F.schema_of_variant(F.variant_get(details, "$.risk_score", "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    known = F.when(number, F.try_variant_get(details, "$.risk_score", "double"))
    of_turbine = Window.partitionBy("run_id", "turbine_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    plans = calls.withColumn("rankings", rankings).withColumn("known", known)
    plans = plans.withColumn("risk_score", F.when(F.col("turbine_id").isNotNull(), F.last("known", ignorenulls=True).over(of_turbine)))

    def named(ranking: Column) -> Column:
        return F.contains(ranking, F.concat(F.lit("'"), "turbine_id", F.lit("'"))) | F.contains(ranking, F.concat(F.lit('"'), "turbine_id", F.lit('"')))

    whole = (F.size("rankings") > 0) & F.forall("rankings", lambda ranking: F.endswith(ranking, F.lit("]")))
    score = F.col("risk_score")
    rule = F.when(score >= params.high_at, "high").when(score >= params.medium_at, "medium").when(score.isNotNull(), "low")
    filled = [F.coalesce(F.col(name).rlike(r"\S"), F.lit(False)) for name in PLAN_FIELDS]
    return plans.where(F.col("tool") == TOOLS[2]).select(
        "run_id",
        "seq",
        "turbine_id",
        "urgency",
        reduce(Column.__and__, filled).alias("complete"),
        F.when(F.exists("rankings", named), True).when(F.col("turbine_id").isNotNull() & whole, False).alias("ranked"),
        "risk_score",
        rule.alias("rule_urgency"),
        (F.lower(F.trim("urgency")) == rule).alias("agrees"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL

TRACE_STATS_SQL = """
WITH steps AS (SELECT * FROM agent_trace QUALIFY row_number() OVER (PARTITION BY run_id, seq ORDER BY logged_at) = 1)
SELECT run_id, count(DISTINCT seq) AS steps,
       count(*) FILTER (WHERE step = 'tool_call') AS call_steps,
       count(*) FILTER (WHERE step = 'tool_call' AND tool = 'get_priority_ranking') AS ranking_calls,
       count(*) FILTER (WHERE step = 'tool_call' AND tool = 'get_turbine_details') AS detail_calls,
       count(*) FILTER (WHERE step = 'tool_call' AND tool = 'submit_action_plan') AS submit_calls,
       TRY_CAST(arg_min(list_filter(input, lambda kv: kv.key = 'top_n')[1].value, seq)
                FILTER (WHERE step = 'tool_call' AND tool = 'get_priority_ranking') AS BIGINT) AS top_n
FROM steps GROUP BY run_id"""


PLAN_VALIDATION_SQL = """
WITH steps AS (SELECT * FROM agent_trace QUALIFY row_number() OVER (PARTITION BY run_id, seq ORDER BY logged_at) = 1),
calls AS (
    SELECT c.run_id, c.seq, c.tool, r.content AS result,
           list_filter(c.input, lambda kv: kv.key = 'turbine_id')[1].value AS turbine_id,
           list_filter(c.input, lambda kv: kv.key = 'urgency')[1].value AS urgency,
           list_bool_and(list_transform(['turbine_id', 'urgency', 'fault_hypothesis', 'recommended_action', 'rationale'],
               lambda k: coalesce(regexp_matches(list_filter(c.input, lambda kv: kv.key = k)[1].value, '\\S'), false))) AS complete
    FROM steps c LEFT JOIN steps r ON r.run_id = c.run_id AND r.seq = c.seq + 1 AND r.step = 'tool_result'
    WHERE c.step = 'tool_call'),
rankings AS (
    SELECT p.run_id, p.seq,
           bool_or(coalesce(contains(r.result, '"' || p.turbine_id || '"') OR contains(r.result, chr(39) || p.turbine_id || chr(39)), false)) AS named,
           bool_and(coalesce(r.result LIKE '%]', false)) AS whole
    FROM calls p JOIN calls r ON r.run_id = p.run_id AND r.seq < p.seq AND r.tool = 'get_priority_ranking'
    WHERE p.tool = 'submit_action_plan' GROUP BY ALL),
scores AS (
    SELECT run_id, seq, turbine_id, CAST(json_extract_string(result, '$.risk_score') AS DOUBLE) AS risk_score
    FROM (SELECT * FROM calls WHERE tool = 'get_turbine_details' AND json_valid(result))
    WHERE json_type(result) = 'OBJECT' AND json_type(result, '$.risk_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')),
latest AS (
    SELECT p.run_id, p.seq, arg_max(s.risk_score, s.seq) AS risk_score
    FROM calls p JOIN scores s ON s.run_id = p.run_id AND s.turbine_id = p.turbine_id AND s.seq < p.seq
    WHERE p.tool = 'submit_action_plan' GROUP BY ALL)
SELECT p.run_id, p.seq, p.turbine_id, p.urgency, p.complete,
       CASE WHEN k.named THEN true WHEN p.turbine_id IS NOT NULL AND k.whole THEN false END AS ranked,
       l.risk_score,
       CASE WHEN l.risk_score >= 0.65 THEN 'high' WHEN l.risk_score >= 0.35 THEN 'medium'
            WHEN l.risk_score IS NOT NULL THEN 'low' END AS rule_urgency,
       lower(trim(p.urgency)) = rule_urgency AS agrees
FROM calls p LEFT JOIN rankings k USING (run_id, seq) LEFT JOIN latest l USING (run_id, seq)
WHERE p.tool = 'submit_action_plan'"""
