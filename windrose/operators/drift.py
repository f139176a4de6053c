"""How far new feature rows have strayed from those that the anomaly model was fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.functions.columns import nan_to_null
from windrose.operators.features import split_time
from windrose.params import FEATURE_COLUMNS

#: Equal-count bins that the old values are cut into.
BINS = 10
#: Steps between the 1st and 99th percentile in which values are counted to find the cuts.
STEPS = 1000
#: A bin's share counts as this much at least.
LEAST_SHARE = 0.0001


def quantile_cuts(values: DataFrame, bins: int = BINS) -> DataFrame:
    """The exact values that cut each feature's values (feature, value) into ``bins`` parts: feature, cuts.

    Cut k is the smallest value with at least k of ``bins`` parts of all values up to it; equal cuts count once. No task
    sorts a whole feature: counts per step tell in which steps the cuts lie, and only the distinct values in there are put
    in order.
    """
    ends = values.groupBy("feature").agg(F.percentile_approx("value", [0.01, 0.99], 1000).alias("ends"))
    # The ends needn't be exact: what lies outside falls into a step of its own on either side.
    step = F.expr(
        f"case when ends[1] > ends[0] then least(greatest(floor((value - ends[0]) / (ends[1] - ends[0]) * {STEPS}), -1), {STEPS})"
        " else cast(signum(value - ends[0]) as bigint) end"
    )
    placed = values.join(F.broadcast(ends), "feature").select("feature", "value", step.alias("step"))
    # A value is a cut if the values up to it fill another part.
    is_cut = f"least({bins - 1}, {bins} * upto div total) * total > {bins} * (upto - n)"
    feature = Window.partitionBy("feature")
    steps = placed.groupBy("feature", "step").agg(F.count(F.lit(1)).alias("n"))
    steps = steps.select("*", F.sum("n").over(feature.orderBy("step")).alias("upto"), F.sum("n").over(feature).alias("total"))
    steps = steps.where(is_cut).select("feature", "step", (F.col("upto") - F.col("n")).alias("before"), "total")
    inside = placed.join(F.broadcast(steps), ["feature", "step"]).groupBy("feature", "step", "before", "total", "value")
    ranked = inside.agg(F.count(F.lit(1)).alias("n")).withColumn(
        "upto", F.col("before") + F.sum("n").over(Window.partitionBy("feature", "step").orderBy("value"))
    )
    return ranked.where(is_cut).groupBy("feature").agg(F.collect_list("value").alias("cuts"))


def model_drift(rows: DataFrame, since: str | None = None, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature, how differently the rows from ``since`` on spread over the tenths of the rows before it.

    ``drift`` is the population stability index: 0 for equal shares, and never negative. It is NULL if either side has no
    values. ``since`` is by default the hour at which 70% of the rows' time span has passed.
    """
    old = F.col("timestamp") < F.lit(since or split_time(rows)).cast("timestamp_ntz")
    each = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(nan_to_null(c), 9).alias("value")) for c in columns])
    values = rows.select(old.alias("old"), F.inline(each))
    cuts = quantile_cuts(values.where("old and value is not null").select("feature", "value"))
    above = sum(F.coalesce((F.get("cuts", F.lit(i)) < F.col("value")).cast("int"), F.lit(0)) for i in range(BINS - 1))
    binned = values.join(F.broadcast(cuts), "feature", "left").select(
        "feature", "old", F.when(F.col("value").isNotNull(), above).alias("bin")
    )
    # From here on there are at most BINS + 1 rows a feature; missing values have no bin.
    counts = binned.groupBy("feature", "bin").agg(F.count_if("old").alias("old"), F.count_if(~F.col("old")).alias("new"))
    feature = Window.partitionBy("feature")
    totals = {f"values_{side}": F.sum(F.when(F.col("bin").isNotNull(), F.col(side))).over(feature) for side in ("old", "new")}
    shares = counts.withColumns(totals)
    o, n = (F.greatest(F.expr(f"try_divide({side}, values_{side})"), F.lit(LEAST_SHARE)) for side in ("old", "new"))
    found = shares.groupBy("feature").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in totals),
        *(F.expr(f"try_divide(sum(if(bin is null, {side}, 0)), sum({side}))").alias(f"null_share_{side}") for side in ("old", "new")),
        F.sum(F.when(F.col("bin").isNotNull(), (n - o) * F.log(n / o))).alias("drift"),
    )
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("feature"))
    known = (F.col("values_old") > 0) & (F.col("values_new") > 0)
    return names.join(found, "feature", "left").select(
        "feature",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in totals),
        "null_share_old",
        "null_share_new",
        F.when(known, F.col("drift")).alias("drift"),
    )
