"""Jobs over stored maintenance plans: normalise, split, count and compare them.

Stored plans may have been exported twice; rows that share a ``plan_id`` are
copies, so every job first keeps one row per plan id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXT_FIELDS = ("fault_hypothesis", "recommended_action", "rationale")
# Typographic characters and their plain forms: en dash, em dash, left and
# right single quotes, left and right double quotes, bullet, ellipsis.
TYPOGRAPHIC = "–—‘’“”•"
PLAIN = "--''\"\"*"
ELLIPSIS = "…"


def distinct_plans(records: DataFrame) -> DataFrame:
    """One row per plan id."""
    return records.dropDuplicates(["plan_id"])


def clean_text(c: F.Column) -> F.Column:
    """Typographic punctuation to plain ASCII; every other character unchanged."""
    return F.replace(F.translate(c, TYPOGRAPHIC, PLAIN), F.lit(ELLIPSIS), F.lit("..."))


def clean_plan_text(records: DataFrame) -> DataFrame:
    plans = distinct_plans(records)
    return plans.select("plan_id", *[clean_text(F.col(c)).alias(c) for c in TEXT_FIELDS])


def step_lines(action: F.Column) -> F.Column:
    """'(n)' becomes 'n.'; a line break replaces the space before each 'n. X'
    where n is digits starting with 2-9 and X is an ASCII capital."""
    numbered = F.regexp_replace(action, r"\((\d+)\)", "$1.")
    return F.regexp_replace(numbered, r" (?=[2-9][0-9]*\. [A-Z])", "\n")


def split_plan_steps(records: DataFrame) -> DataFrame:
    """One row per step of each plan's recommended action, numbered in text order."""
    plans = distinct_plans(records).filter(F.col("recommended_action").isNotNull())
    lines = plans.select(
        "plan_id", F.posexplode(F.split(step_lines(F.col("recommended_action")), "\n")).alias("_pos", "_line")
    )
    lines = lines.withColumn("_line", F.trim(F.col("_line"))).filter(F.col("_line") != "")
    w = Window.partitionBy("plan_id").orderBy("_pos")
    return lines.select(
        "plan_id", F.row_number().over(w).cast("long").alias("step_no"), F.col("_line").alias("step_text")
    )


def union_plans(records: DataFrame) -> DataFrame:
    """All plans in one comparison table: scenario and urgency upper-cased, action cut to 90 characters."""
    plans = distinct_plans(records)
    return plans.select(
        "plan_id",
        F.upper("scenario").alias("scenario"),
        "turbine_id",
        F.upper("urgency").alias("urgency"),
        F.substring("recommended_action", 1, 90).alias("action_short"),
    )


def normalized_urgency(c: F.Column) -> F.Column:
    return F.lower(F.trim(c))


def urgency_counts(records: DataFrame) -> DataFrame:
    """Plans per urgency for each scenario, zeros included; NULL urgency counts as low."""
    plans = distinct_plans(records).select(
        F.lower(F.trim("scenario")).alias("scenario"),
        F.coalesce(normalized_urgency(F.col("urgency")), F.lit("low")).alias("_u"),
    )
    u = F.col("_u")
    out = plans.groupBy("scenario").agg(
        F.count_if(u == "high").alias("high"),
        F.count_if(u == "medium").alias("medium"),
        F.count_if(u == "low").alias("low"),
        F.count_if(~u.isin("high", "medium", "low")).alias("other"),
    )
    return out.withColumn("plans", F.col("high") + F.col("medium") + F.col("low") + F.col("other"))


def plan_coverage(priority: DataFrame, records: DataFrame) -> DataFrame:
    """Every ranked turbine, whether a stored plan exists for it, and that plan's latest urgency."""
    w = Window.partitionBy("turbine_id").orderBy(F.col("created_at").desc(), F.col("plan_id").desc())
    latest = (
        distinct_plans(records)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("turbine_id", normalized_urgency(F.col("urgency")).alias("urgency"), F.lit(True).alias("_has"))
    )
    out = priority.select("turbine_id", "priority_rank").join(latest, "turbine_id", "left")
    return out.select(
        "turbine_id", "priority_rank", F.coalesce(F.col("_has"), F.lit(False)).alias("has_plan"), "urgency"
    )


def plan_agreement(records: DataFrame) -> DataFrame:
    """How often live and rule-based plans give the same turbine the same urgency, per scenario.

    Each turbine's latest plan of either kind counts; turbines without both are left out.
    """
    plans = distinct_plans(records).select(
        F.lower(F.trim("scenario")).alias("scenario"),
        "turbine_id",
        "agent_mode",
        F.coalesce(normalized_urgency(F.col("urgency")), F.lit("low")).alias("urgency"),
        F.struct("created_at", "plan_id").alias("made"),
    )
    latest = [
        F.max_by("urgency", F.when(F.col("agent_mode") == mode, F.col("made"))).alias(f"{mode}_urgency")
        for mode in ("live", "rules")
    ]
    both = plans.groupBy("scenario", "turbine_id").agg(*latest).dropna(subset=["live_urgency", "rules_urgency"])
    pairs = both.groupBy("scenario", "live_urgency", "rules_urgency").agg(F.count(F.lit(1)).alias("turbines"))
    compared = F.sum("turbines").over(Window.partitionBy("scenario"))
    return pairs.select(
        "*",
        (F.col("live_urgency") == F.col("rules_urgency")).alias("agrees"),
        (F.col("turbines") / compared).alias("share"),
    )


EXPORT_COLUMNS = [
    "turbine_id",
    "urgency",
    "fault_hypothesis",
    "recommended_action",
    "rationale",
    "scenario",
    "agent_mode",
]


# ---------------------------------------------------------------- the same results in DuckDB SQL

DISTINCT_PLANS_CTE = """
plans AS (SELECT * FROM plan_records QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY created_at) = 1)"""


def _clean_sql(c: str) -> str:
    return f"replace(translate({c}, '{TYPOGRAPHIC}', '{PLAIN.replace(chr(39), chr(39) * 2)}'), '{ELLIPSIS}', '...')"


PLAIN_PLAN_TEXT_SQL = "WITH " + DISTINCT_PLANS_CTE + f"""
SELECT plan_id, {_clean_sql("fault_hypothesis")} AS fault_hypothesis,
       {_clean_sql("recommended_action")} AS recommended_action, {_clean_sql("rationale")} AS rationale
FROM plans"""

PLAN_STEPS_SQL = "WITH " + DISTINCT_PLANS_CTE + r""",
marked AS (
  SELECT plan_id,
         regexp_replace(regexp_replace(recommended_action, '\(([0-9]+)\)', '\1.', 'g'),
                        ' ([2-9][0-9]*\. [A-Z])', chr(10) || '\1', 'g') AS txt
  FROM plans WHERE recommended_action IS NOT NULL
),
lines AS (
  SELECT plan_id, trim(line) AS line, pos
  FROM marked, unnest(string_split(txt, chr(10))) WITH ORDINALITY AS t(line, pos)
)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY pos) AS step_no, line AS step_text
FROM lines WHERE line <> ''"""

PLANS_COMPARISON_SQL = "WITH " + DISTINCT_PLANS_CTE + """
SELECT plan_id, upper(scenario) AS scenario, turbine_id, upper(urgency) AS urgency,
       substring(recommended_action, 1, 90) AS action_short
FROM plans"""

URGENCY_COUNTS_SQL = "WITH " + DISTINCT_PLANS_CTE + """,
u AS (SELECT lower(trim(scenario)) AS scenario, coalesce(lower(trim(urgency)), 'low') AS u FROM plans)
SELECT scenario, count(*) FILTER (WHERE u = 'high') AS high, count(*) FILTER (WHERE u = 'medium') AS medium,
       count(*) FILTER (WHERE u = 'low') AS low,
       count(*) FILTER (WHERE u NOT IN ('high', 'medium', 'low')) AS other, count(*) AS plans
FROM u GROUP BY scenario"""

PLAN_EXPORT_SQL = "WITH " + DISTINCT_PLANS_CTE + """
SELECT coalesce(turbine_id, '') AS turbine_id, coalesce(urgency, '') AS urgency,
       coalesce(fault_hypothesis, '') AS fault_hypothesis, coalesce(recommended_action, '') AS recommended_action,
       coalesce(rationale, '') AS rationale, coalesce(scenario, '') AS scenario, coalesce(agent_mode, '') AS agent_mode
FROM plans"""

PLAN_AGREEMENT_SQL = "WITH " + DISTINCT_PLANS_CTE + """,
latest AS (
  SELECT lower(trim(scenario)) AS scenario, turbine_id, agent_mode, coalesce(lower(trim(urgency)), 'low') AS urgency
  FROM plans
  QUALIFY row_number() OVER (
    PARTITION BY lower(trim(scenario)), turbine_id, agent_mode ORDER BY created_at DESC, plan_id DESC) = 1
)
SELECT a.scenario, a.urgency AS live_urgency, b.urgency AS rules_urgency, count(*) AS turbines,
       a.urgency = b.urgency AS agrees, count(*) / sum(count(*)) OVER (PARTITION BY a.scenario) AS share
FROM latest a JOIN latest b USING (scenario, turbine_id)
WHERE a.agent_mode = 'live' AND b.agent_mode = 'rules'
GROUP BY a.scenario, a.urgency, b.urgency"""
