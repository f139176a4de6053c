"""What is normal for each turbine, since when it isn't, and what was known when a plan was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.operators.features import split_time
from windrose.operators.records import distinct_plans

#: Rows on either side of a change at least.
SIDE = 24


def normal_temperature_model(hourly: DataFrame, until: str | None = None) -> DataFrame:
    """Each gearbox's oil temperature by power and nacelle temperature, fitted before ``until`` and checked from then on.

    Least squares per turbine from variances and covariances, so that one pass with small partial results is enough.
    ``until`` is by default the hour at which 70% of the rows' time span has passed. Coefficients are NULL where the fitted
    hours don't determine them.
    """
    rows = hourly.dropna(subset=["power_kw", "nacelle_temp_c", "gear_oil_temp_c"])
    old = F.col("timestamp") < F.lit(until or split_time(rows)).cast("timestamp_ntz")
    x, z, y = (F.col(c) for c in ("power_kw", "nacelle_temp_c", "gear_oil_temp_c"))

    def fitted(c: F.Column) -> F.Column:
        return F.when(old, c)

    pairs = {"xx": (x, x), "xz": (x, z), "zz": (z, z), "xy": (x, y), "zy": (z, y), "yy": (y, y)}
    sums = rows.groupBy("turbine_id").agg(
        F.count_if(old).alias("hours_fitted"),
        F.count_if(~old).alias("hours_checked"),
        *(F.covar_pop(fitted(a), fitted(b)).alias(name) for name, (a, b) in pairs.items()),
        *(F.avg(fitted(c)).alias(f"{n}_old") for n, c in (("x", x), ("z", z), ("y", y))),
        *(F.avg(F.when(~old, c)).alias(f"{n}_new") for n, c in (("x", x), ("z", z), ("y", y))),
    )
    # The determinant is that of scaled columns, so that units don't matter.
    known = "hours_fitted >= 3 and xx > 1e-12 and zz > 1e-12 and xx * zz - xz * xz > 1e-9 * xx * zz"
    return (
        sums.withColumn("per_kw", F.expr(f"case when {known} then (xy * zz - zy * xz) / (xx * zz - xz * xz) end"))
        .withColumn("per_degree", F.expr(f"case when {known} then (zy * xx - xy * xz) / (xx * zz - xz * xz) end"))
        .withColumn("intercept", F.expr("y_old - per_kw * x_old - per_degree * z_old"))
        .withColumn("left_over", F.expr("yy - per_kw * xy - per_degree * zy"))
        .select(
            "turbine_id",
            "hours_fitted",
            "hours_checked",
            "intercept",
            "per_kw",
            "per_degree",
            F.expr("case when left_over is not null then sqrt(greatest(left_over, 0)) end").alias("error_sd"),
            F.expr("y_new - intercept - per_kw * x_new - per_degree * z_new").alias("excess_mean"),
        )
    )


def degradation_onset(hourly: DataFrame, side: int = SIDE) -> DataFrame:
    """The hour that best splits each turbine's power gap into two levels, with at least ``side`` rows each.

    The best split leaves the least squared deviation from the two means; sums up to each row give it for all splits. All but
    ``hours`` is NULL for a turbine with too few rows or one constant gap.
    """
    rows = hourly.filter("expected_power_kw > 0 and power_gap_pct is not null")
    turbine = Window.partitionBy("turbine_id")
    before = turbine.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("power_gap_pct")
    # Distances from the turbine's mean: they sum to 0, which keeps the sums small and exact.
    rows = rows.select("turbine_id", "timestamp", gap, F.avg(gap).over(turbine).alias("mean"), F.count(gap).over(turbine).alias("n"))
    rows = rows.withColumn("off", gap - F.col("mean"))
    rows = rows.select("*", F.count("off").over(before).alias("k"), F.sum("off").over(before).alias("sum"))
    gain = F.when((F.col("k") >= side) & (F.col("n") - F.col("k") >= side), F.expr("sum * sum * (1D / k + 1D / (n - k))"))
    found = rows.withColumn("gain", F.round(gain, 9)).groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.max_by(
            F.struct("timestamp", "mean", "n", "k", "sum", gain.alias("gain")),
            F.when(F.col("gain").isNotNull(), F.struct("gain", -F.col("k"))),
        ).alias("best"),
        F.sum(F.col("off") * F.col("off")).alias("spread"),
        (F.max(gap) > F.min(gap)).alias("varies"),
    )
    found = found.withColumn("best", F.when(F.col("varies"), F.col("best")))
    found = found.select(
        "turbine_id",
        "hours",
        F.col("best.timestamp").alias("onset"),
        F.expr("best.mean + best.sum / best.k").alias("gap_before"),
        F.expr("best.mean - best.sum / (best.n - best.k)").alias("gap_after"),
        F.expr("best.gain / spread").alias("explained"),
    )
    found = hourly.select("turbine_id").distinct().join(found, "turbine_id", "left")
    return found.select(
        "turbine_id",
        F.coalesce("hours", F.lit(0)).cast("long").alias("hours"),
        "onset",
        "gap_before",
        "gap_after",
        (F.col("gap_after") - F.col("gap_before")).alias("shift"),
        "explained",
    )


def plan_timing(records: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Each stored plan beside the last risk row of its turbine whose hour had ended when the plan was made.

    Plans meet the risk rows of that one day; only if it has none so early, the last rows of the days before. No turbine's
    whole history has to be sorted.
    """
    plans = distinct_plans(records).select("plan_id", "turbine_id", "created_at", F.lower(F.trim(F.coalesce("urgency", F.lit("low")))).alias("plan_urgency"))
    plans = plans.withColumn("by", F.expr("created_at - INTERVAL 1 HOUR")).withColumn("day", F.to_date("by"))
    row = F.struct(F.col("timestamp").alias("risk_hour"), "risk_score", F.col("urgency").alias("rule_urgency"))
    rows = diagnosed.select("turbine_id", F.to_date("timestamp").alias("day"), row.alias("row"))
    days = rows.groupBy("turbine_id", "day").agg(F.max_by("row", "row.risk_hour").alias("row")).withColumnRenamed("day", "earlier")
    last = F.max_by("row", "row.risk_hour")
    same = plans.join(rows, ["turbine_id", "day"]).filter("row.risk_hour <= by").groupBy("plan_id").agg(last.alias("same"))
    before = plans.join(days, "turbine_id").filter("earlier < day").groupBy("plan_id").agg(last.alias("before"))
    found = plans.join(same, "plan_id", "left").join(before, "plan_id", "left").withColumn("row", F.coalesce("same", "before"))
    # By parts of the interval, as times without a zone must not pass through the session's.
    parts = (("day", 24.0), ("hour", 1.0), ("minute", 1 / 60), ("second", 1 / 3600))
    age = sum(F.expr(f"cast(extract({unit} from created_at - row.risk_hour) as double)") * hours for unit, hours in parts) - 1
    return found.select(
        "plan_id",
        "turbine_id",
        "created_at",
        "row.risk_hour",
        age.alias("data_age_hours"),
        "row.risk_score",
        "plan_urgency",
        "row.rule_urgency",
        (F.col("plan_urgency") == F.col("row.rule_urgency")).alias("agrees"),
    )
