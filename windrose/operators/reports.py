"""Fleet reporting: labels, KPIs, availability, distributions and rankings.

Each report is one aggregate or window over a stage table. Reports that rank
whole fleets do so over turbine-grain tables (one row per turbine).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrose.functions.columns import clip01, display_label
from windrose.functions.groups import attach_aggregates
from windrose.operators.telemetry import HOURLY_EXPECTED_CTE, LATEST_READINGS_CTE
from windrose.params import NO_FAULT, SIGNAL_COLUMNS, RiskParams

# ---------------------------------------------------------------- labels


def fault_labels_from_hourly(hourly: DataFrame, given_label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per turbine, the label of its earliest reading whose label was given; 'none' if never.

    ``given_label`` holds, per hour, the earliest such label in that hour.
    """
    lab = F.col(given_label)
    out = hourly.groupBy(*by, "turbine_id").agg(
        F.min_by(lab, F.when(lab.isNotNull(), F.col("timestamp"))).alias("_label")
    )
    return labelled(out.withColumn("fault_type", F.coalesce(F.col("_label"), F.lit(NO_FAULT))).drop("_label"))


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"fault_label": display_label("fault_type"), "is_faulty": F.col("fault_type") != F.lit(NO_FAULT)}
    )


def attach_labels(df: DataFrame, labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add fault_type, fault_label and is_faulty; a turbine without a label is 'none'."""
    lab = labels.select(*by, "turbine_id", F.col("fault_type").alias("_ft"))
    out = df.join(lab, [*by, "turbine_id"], "left")
    out = out.withColumn("fault_type", F.coalesce(F.col("_ft"), F.lit(NO_FAULT))).drop("_ft")
    return labelled(out)


# ---------------------------------------------------------------- fleet figures


def fleet_kpis(risk: DataFrame, labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Turbines, faulty turbines, mean availability, unweighted shortfall (MWh) and mean turbine risk."""
    per_turbine = risk.groupBy(*by, "turbine_id").agg(
        F.avg("risk_score").alias("_risk"),
        F.sum("availability").alias("_av_sum"),
        F.count("availability").alias("_av_n"),
        F.sum("power_gap_kw").alias("_gap"),
    )
    per_turbine = per_turbine.join(labels.select(*by, "turbine_id", "is_faulty"), [*by, "turbine_id"], "left")
    return per_turbine.groupBy(*by).agg(
        F.count(F.lit(1)).alias("turbines"),
        F.count_if(F.coalesce(F.col("is_faulty"), F.lit(False))).alias("faulty_turbines"),
        (F.sum("_av_sum") / F.sum("_av_n")).alias("availability_mean"),
        (F.coalesce(F.sum("_gap"), F.lit(0.0)) / F.lit(1000.0)).alias("lost_mwh_unweighted"),
        F.avg("_risk").alias("risk_mean"),
    )


def production_summary(hourly: DataFrame, rated_mw: float = 3.0) -> DataFrame:
    """Size, span, availability, actual/expected/lost energy, loss ratio and capacity factor."""
    out = hourly.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("turbine_id").alias("turbines"),
        F.count_distinct("timestamp").alias("hours"),
        F.min("timestamp").alias("first_hour"),
        F.max("timestamp").alias("last_hour"),
        F.avg("availability").alias("availability_mean"),
        (F.coalesce(F.sum("power_kw"), F.lit(0.0)) / 1000.0).alias("actual_mwh"),
        (F.coalesce(F.sum("expected_power_kw"), F.lit(0.0)) / 1000.0).alias("expected_mwh"),
        (F.coalesce(F.sum("power_gap_kw"), F.lit(0.0)) / 1000.0).alias("lost_mwh"),
    )
    return out.withColumns(
        {
            "loss_ratio": F.when(F.col("expected_mwh") != 0, F.col("lost_mwh") / F.col("expected_mwh")),
            "capacity_factor": F.try_divide(
                F.col("actual_mwh"), F.lit(rated_mw) * F.col("hours") * F.col("turbines")
            ),
        }
    )


def availability_by_turbine(hourly: DataFrame) -> DataFrame:
    """Mean availability per turbine, lowest first; the fleet figure is the mean of turbine means."""
    per = hourly.groupBy("turbine_id").agg(F.avg("availability").alias("availability_mean"))
    w = Window.orderBy(F.col("availability_mean").asc_nulls_last(), F.col("turbine_id"))
    per = per.withColumn("position", F.row_number().over(w).cast("long"))
    return attach_aggregates(per, [], [F.avg("availability_mean").alias("fleet_availability_mean")])


def daily_availability(hourly: DataFrame) -> DataFrame:
    """Turbine x date mean availability, long form, turbines ordered by their mean of daily means."""
    daily = hourly.groupBy("turbine_id", F.to_date("timestamp").alias("date")).agg(
        F.avg("availability").alias("availability_mean")
    )
    order = daily.groupBy("turbine_id").agg(F.avg("availability_mean").alias("_m"))
    w = Window.orderBy(F.col("_m").asc_nulls_last(), F.col("turbine_id"))
    order = order.withColumn("turbine_order", F.row_number().over(w).cast("long")).drop("_m")
    return daily.join(order, "turbine_id", "left")


HISTOGRAM_SIGNALS = ("wind_speed", "nacelle_temp_c", "gear_oil_temp_c", "rotor_rpm")


def signal_histogram(
    hourly: DataFrame, labels: DataFrame, signals: Sequence[str] = HISTOGRAM_SIGNALS, bins: int = 40
) -> DataFrame:
    """Equal-width bins per signal and group ('all' and each fault type), each group on its own range.

    Bin k holds [low, high); the last bin also holds the maximum, and a
    constant signal is widened by 0.5 either side. Every bin gets a row.
    """
    df = attach_labels(hourly.select("turbine_id", *signals), labels)
    return histogram(df, "signal", signals, F.array(F.lit("all"), "fault_type"), bins)


def histogram(df: DataFrame, name: str, columns: Sequence[str], groups: Column, bins: int) -> DataFrame:
    """Equal-width bins of several ``columns`` per group; a row counts in each group that the array ``groups`` lists.

    Returns ``name`` (of the column), grp, bin, bin_low, bin_high and count.
    """
    df = df.select(groups.alias("grps"), *[F.col(c).cast("double").alias(c) for c in columns])
    # Bounds of all columns in one pass, first per combination of groups.
    ends = [F.struct(F.min(c).alias("_lo"), F.max(c).alias("_hi")).alias(c) for c in columns]
    each = F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c)["_lo"].alias("_lo"), F.col(c)["_hi"].alias("_hi")) for c in columns]))
    bounds = df.groupBy("grps").agg(*ends).select("grps", each).select(name, F.explode("grps").alias("grp"), "_lo", "_hi")
    bounds = bounds.groupBy(name, "grp").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")).filter("_lo is not null")
    long = df.select("grps", F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias("v")) for c in columns])))
    grouped = long.filter(F.col("v").isNotNull()).select(name, "v", F.explode("grps").alias("grp"))
    flat = F.col("_lo") == F.col("_hi")
    bounds = bounds.select(
        name, "grp", F.when(flat, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(flat, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    # One row per column and kind of fault, so it is broadcast; the rows are counted where they are.
    binned = grouped.join(F.broadcast(bounds), [name, "grp"])
    # The bin position is snapped to 9 decimals before flooring, so a value on a
    # bin edge lands in the same bin whatever the last bits of its mean.
    k = F.least(F.floor(F.round((F.col("v") - F.col("_lo")) / width, 9)).cast("long") + 1, F.lit(bins).cast("long"))
    counts = binned.groupBy(name, "grp", k.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select(name, "grp", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    all_bins = all_bins.withColumn("bin", F.col("bin").cast("long"))
    out = all_bins.join(counts, [name, "grp", "bin"], "left")
    return out.select(
        name,
        "grp",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def gap_by_turbine(hourly: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean relative power shortfall per turbine, largest first, with its fault label."""
    per = hourly.groupBy("turbine_id").agg(F.avg("power_gap_pct").alias("gap_pct_mean"))
    w = Window.orderBy(F.col("gap_pct_mean").desc_nulls_last(), F.col("turbine_id"))
    per = per.withColumn("position", F.row_number().over(w).cast("long"))
    return attach_labels(per, labels).select("turbine_id", "gap_pct_mean", "position", "fault_type", "fault_label")


CORRELATION_VARS = (*SIGNAL_COLUMNS, "power_gap_pct")


def correlation_matrix(hourly: DataFrame, variables: Sequence[str] = CORRELATION_VARS) -> DataFrame:
    """Pearson correlation of every ordered pair over rows complete in all variables.

    One aggregate pass computes all covariances and deviations; a constant
    variable or fewer than two rows gives NULL.
    """
    cond = F.lit(True)
    for v in variables:
        cond = cond & F.col(v).isNotNull()
    rows = hourly.filter(cond).select(*variables)
    aggs = []
    for i, a in enumerate(variables):
        aggs.append(F.stddev_samp(a).alias(f"sd_{i}"))
        for j, b in enumerate(variables):
            if j > i:
                aggs.append(F.covar_samp(a, b).alias(f"cov_{i}_{j}"))
    stats = rows.agg(*aggs)
    pairs = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            lo, hi = min(i, j), max(i, j)
            sd_a, sd_b = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            valid = sd_a.isNotNull() & (sd_a > 0) & sd_b.isNotNull() & (sd_b > 0)
            if i == j:
                corr = F.when(valid, F.lit(1.0))
            else:
                corr = F.when(valid, F.col(f"cov_{lo}_{hi}") / (sd_a * sd_b))
            pairs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), corr.alias("corr")))
    return stats.select(F.inline(F.array(*pairs)))


def distinct_turbines(clean: DataFrame) -> DataFrame:
    """Sorted distinct ids: all, with a faulty reading, with a healthy reading."""
    per = clean.groupBy("turbine_id").agg(
        F.max(F.col("fault_type") != NO_FAULT).alias("_faulty"),
        F.max(F.col("fault_type") == NO_FAULT).alias("_healthy"),
    )
    cohorts = per.select(
        "turbine_id",
        F.explode(
            F.filter(
                F.array(
                    F.lit("all"),
                    F.when(F.col("_faulty"), F.lit("faulty")),
                    F.when(F.col("_healthy"), F.lit("healthy")),
                ),
                lambda c: c.isNotNull(),
            )
        ).alias("cohort"),
    )
    w = Window.partitionBy("cohort").orderBy("turbine_id")
    return cohorts.select("cohort", "turbine_id", F.row_number().over(w).cast("long").alias("position"))


def cohort_rows(hourly: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Hourly power against wind for the faulty and healthy cohorts; a turbine in both appears twice."""
    members = cohorts.filter(F.col("cohort").isin("faulty", "healthy")).select("cohort", "turbine_id")
    return members.join(hourly, "turbine_id", "inner").select(
        "cohort", "turbine_id", "timestamp", "wind_speed", "power_kw", "expected_power_kw"
    )


def model_ready_rows(hourly: DataFrame, features: DataFrame, complete) -> DataFrame:
    """Per turbine: hourly rows, feature rows, complete rows and incomplete rows."""
    h = hourly.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("hourly_rows"))
    f = features.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("feature_rows"), F.count_if(complete).alias("complete_rows")
    )
    out = h.join(f, "turbine_id", "left").withColumns(
        {
            "feature_rows": F.coalesce(F.col("feature_rows"), F.lit(0)).cast("long"),
            "complete_rows": F.coalesce(F.col("complete_rows"), F.lit(0)).cast("long"),
        }
    )
    return out.withColumn("incomplete_rows", F.col("feature_rows") - F.col("complete_rows"))


# ---------------------------------------------------------------- anomaly and risk reports


def flag_rate(scored: DataFrame) -> DataFrame:
    """Flag share per turbine plus one fleet row (counts are sums of the turbine rows)."""
    out = scored.rollup("turbine_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("anomaly_flag").cast("long").alias("flagged"),
        F.grouping("turbine_id").alias("_g"),
    )
    return out.select(
        F.when(F.col("_g") == 1, F.lit("fleet")).otherwise(F.lit("turbine")).alias("scope"),
        "turbine_id",
        "hours",
        "flagged",
        (F.col("flagged") / F.col("hours")).alias("flag_rate"),
    )


def detection_by_fault(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean anomaly score and flag rate per ground-truth fault type."""
    df = attach_labels(scored.select("turbine_id", "anomaly_score", "anomaly_flag"), labels)
    return df.groupBy("fault_type").agg(
        F.count_distinct("turbine_id").alias("turbines"),
        F.count(F.lit(1)).alias("hours"),
        F.avg("anomaly_score").alias("anomaly_score_mean"),
        (F.sum("anomaly_flag") / F.count(F.lit(1))).alias("flag_rate"),
    )


def subscores_by_turbine(risk: DataFrame) -> DataFrame:
    """Mean of each subscore and of the risk score per turbine, highest mean risk first."""
    per = risk.groupBy("turbine_id").agg(
        F.avg("aero_risk").alias("aero_mean"),
        F.avg("mech_risk").alias("mech_mean"),
        F.avg("anomaly_risk").alias("anomaly_mean"),
        F.avg("risk_score").alias("risk_mean"),
    )
    w = Window.orderBy(F.col("risk_mean").desc_nulls_last(), F.col("turbine_id"))
    return per.withColumn("position", F.row_number().over(w).cast("long"))


def subscores_by_fault(risk: DataFrame, labels: DataFrame) -> DataFrame:
    """The same means over hourly rows grouped by the turbine's fault type."""
    df = attach_labels(risk.select("turbine_id", "aero_risk", "mech_risk", "anomaly_risk", "risk_score"), labels)
    return df.groupBy("fault_type").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("aero_risk").alias("aero_mean"),
        F.avg("mech_risk").alias("mech_mean"),
        F.avg("anomaly_risk").alias("anomaly_mean"),
        F.avg("risk_score").alias("risk_mean"),
    )


def subscore_contributions(by_turbine: DataFrame, params: RiskParams = RiskParams()) -> DataFrame:
    """Subscore means times their risk weights, and their sum."""
    out = by_turbine.select(
        "turbine_id",
        (params.w_aero * F.col("aero_mean")).alias("aero_contrib"),
        (params.w_mech * F.col("mech_mean")).alias("mech_contrib"),
        (params.w_anomaly * F.col("anomaly_mean")).alias("anomaly_contrib"),
        "risk_mean",
    )
    return out.withColumn(
        "contrib_sum", F.col("aero_contrib") + F.col("mech_contrib") + F.col("anomaly_contrib")
    ).select("turbine_id", "aero_contrib", "mech_contrib", "anomaly_contrib", "contrib_sum", "risk_mean")


def risk_distribution(risk: DataFrame) -> DataFrame:
    """Rows per risk level (NULL is its own level) plus a total row with the critical share."""
    out = risk.rollup("risk_level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("risk_score").alias("risk_mean"),
        F.max("risk_score").alias("risk_max"),
        F.count_if(F.col("risk_level") == "critical").alias("_critical"),
        F.grouping("risk_level").alias("_g"),
    )
    total = F.col("_g") == 1
    return out.select(
        total.alias("is_total"),
        "risk_level",
        "rows",
        "risk_mean",
        "risk_max",
        F.when(total, F.col("_critical") / F.col("rows")).alias("critical_share"),
    )


def ranking_with_labels(priority: DataFrame, risk: DataFrame, labels: DataFrame) -> DataFrame:
    """The ranking with each turbine's latest known subscores and its fault label."""
    latest = risk.groupBy("turbine_id").agg(
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(f"{c}_latest")
            for c in ("aero_risk", "mech_risk", "anomaly_risk")
        ]
    )
    out = priority.select("turbine_id", "priority_rank", "priority_score").join(latest, "turbine_id", "left")
    return attach_labels(out, labels)


def validate_weight_sets(weight_sets: DataFrame) -> DataFrame:
    """Status per set: 'rejected' for a negative weight, 'warn' when weights miss 1, else 'ok'."""
    total = F.col("w_aero") + F.col("w_mech") + F.col("w_anomaly")
    neg = (F.col("w_aero") < 0) | (F.col("w_mech") < 0) | (F.col("w_anomaly") < 0)
    return weight_sets.select(
        "set_name",
        total.alias("weight_sum"),
        F.when(neg, "rejected").when(F.abs(total - 1.0) > 1e-6, "warn").otherwise("ok").alias("status"),
    )


def weight_sensitivity(by_turbine: DataFrame, weight_sets: DataFrame, top: int = 5) -> DataFrame:
    """Re-rank turbines under every accepted weight set applied to their mean subscores.

    Weight sets are a short, fixed configuration list: the accepted sets are
    read once and each turbine row is expanded into one row per set with
    ``explode``. Sets with a negative weight are rejected and give no rows.
    """
    accepted = (
        validate_weight_sets(weight_sets).filter(F.col("status") != "rejected").select("set_name")
        .join(weight_sets, "set_name").orderBy("set_name").collect()
    )
    if not accepted:
        schema = "set_name string, turbine_id string, risk double, rank bigint, in_top5 boolean"
        return by_turbine.sparkSession.createDataFrame([], schema)
    sets = F.array(
        *[
            F.struct(F.lit(r["set_name"]).alias("set_name"), F.lit(float(r["w_aero"])).alias("w_aero"),
                     F.lit(float(r["w_mech"])).alias("w_mech"), F.lit(float(r["w_anomaly"])).alias("w_anomaly"))
            for r in accepted
        ]
    )
    applied = by_turbine.select("turbine_id", "aero_mean", "mech_mean", "anomaly_mean", F.explode(sets).alias("_w"))
    risk = clip01(
        F.col("_w.w_aero") * F.col("aero_mean") + F.col("_w.w_mech") * F.col("mech_mean")
        + F.col("_w.w_anomaly") * F.col("anomaly_mean")
    )
    applied = applied.select(F.col("_w.set_name").alias("set_name"), "turbine_id", risk.alias("risk"))
    w = Window.partitionBy("set_name").orderBy(F.col("risk").desc_nulls_last(), F.col("turbine_id"))
    applied = applied.withColumn("rank", F.row_number().over(w).cast("long"))
    return applied.select("set_name", "turbine_id", "risk", "rank", (F.col("rank") <= top).alias("in_top5"))


def loss_ranking(loss: DataFrame) -> DataFrame:
    """Turbines by MWh lost, largest first, with their share of the fleet loss."""
    w = Window.orderBy(F.col("loss_mwh_total").desc_nulls_last(), F.col("turbine_id"))
    out = loss.select("turbine_id", "loss_mwh_total", "loss_eur_total").withColumn(
        "position", F.row_number().over(w).cast("long")
    )
    out = attach_aggregates(out, [], [F.sum("loss_mwh_total").alias("_fleet")])
    return out.select(
        "position",
        "turbine_id",
        "loss_mwh_total",
        "loss_eur_total",
        F.when(F.col("_fleet") != 0, F.col("loss_mwh_total") / F.col("_fleet")).alias("fleet_share"),
    )


def flagged_hours(scored: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` flagged rows by (turbine_id, timestamp): a top-k review list.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of at
    most ``n`` rows per partition; only those are numbered.
    """
    cols = ["turbine_id", "timestamp", "anomaly_score", "anomaly_flag", "gear_oil_temp_c", "power_gap_pct"]
    first = scored.filter(F.col("anomaly_flag") == 1).select(*cols).orderBy("turbine_id", "timestamp").limit(n)
    w = Window.orderBy("turbine_id", "timestamp")
    return first.select(F.row_number().over(w).cast("long").alias("position"), *cols)


def turbine_series(scored: DataFrame, turbine_id: str) -> DataFrame:
    """One turbine's hourly actual and expected power, oil, rpm and score, with underperformance."""
    one = scored.filter(F.col("turbine_id") == turbine_id)
    under = F.when(
        F.col("expected_power_kw").isNull() | F.col("power_kw").isNull(), F.lit(None).cast("boolean")
    ).otherwise(F.col("expected_power_kw") > F.col("power_kw"))
    return one.select(
        "turbine_id", "timestamp", "power_kw", "expected_power_kw", "gear_oil_temp_c", "rotor_rpm", "anomaly_score",
        under.alias("underperforming"),
    )


def representative_series(hourly: DataFrame, labels: DataFrame, rows: int = 168) -> DataFrame:
    """First ``rows`` hours of the lowest turbine id per fault type (and of the first healthy one)."""
    chosen = labels.groupBy("fault_type").agg(F.min("turbine_id").alias("turbine_id"))
    picked = hourly.join(chosen, "turbine_id", "left_semi")
    w = Window.partitionBy("turbine_id").orderBy("timestamp")
    picked = picked.withColumn("row_number", F.row_number().over(w).cast("long")).filter(F.col("row_number") <= rows)
    out = picked.select("turbine_id", "row_number", "timestamp", "wind_speed", "power_kw", "gear_oil_temp_c",
                        "power_gap_pct")
    out = out.join(chosen, "turbine_id", "inner")
    return out.select("turbine_id", "row_number", "timestamp", "fault_type", "wind_speed", "power_kw",
                      "gear_oil_temp_c", "power_gap_pct")


# ---------------------------------------------------------------- the same results in DuckDB SQL

_TITLE_SQL = "array_to_string(list_transform(string_split(replace({c}, '_', ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"

LABELS_ONLY_CTE = f"""
labels AS (
  SELECT turbine_id, fault_type, {_TITLE_SQL.format(c="fault_type")} AS fault_label, fault_type <> 'none' AS is_faulty
  FROM (
    SELECT turbine_id,
           coalesce(arg_min(given_label, timestamp) FILTER (WHERE given_label IS NOT NULL), 'none') AS fault_type
    FROM latest GROUP BY turbine_id
  )
)"""

LABELS_CTE = LATEST_READINGS_CTE + "," + LABELS_ONLY_CTE

FAULT_LABELS_SQL = "WITH " + LABELS_CTE + "\nSELECT turbine_id, fault_type, fault_label, is_faulty FROM labels"

COHORTS_CTE = LATEST_READINGS_CTE + """,
cohorts AS (
  SELECT cohort, turbine_id, row_number() OVER (PARTITION BY cohort ORDER BY turbine_id) AS position
  FROM (
    SELECT DISTINCT 'all' AS cohort, turbine_id FROM latest
    UNION ALL SELECT DISTINCT 'faulty', turbine_id FROM latest WHERE fault_type <> 'none'
    UNION ALL SELECT DISTINCT 'healthy', turbine_id FROM latest WHERE fault_type = 'none'
  )
)"""

DISTINCT_TURBINES_SQL = "WITH " + COHORTS_CTE + "\nSELECT cohort, turbine_id, position FROM cohorts"

COHORT_ROWS_SQL = "WITH " + HOURLY_EXPECTED_CTE + """,
members AS (
  SELECT DISTINCT 'faulty' AS cohort, turbine_id FROM latest WHERE fault_type <> 'none'
  UNION ALL SELECT DISTINCT 'healthy', turbine_id FROM latest WHERE fault_type = 'none'
)
SELECT m.cohort, e.turbine_id, e.timestamp, e.wind_speed, e.power_kw, e.expected_power_kw
FROM members m JOIN expected e USING (turbine_id)"""

PRODUCTION_SUMMARY_SQL = "WITH " + HOURLY_EXPECTED_CTE + """,
s AS (
  SELECT count(*) AS rows, count(DISTINCT turbine_id) AS turbines, count(DISTINCT timestamp) AS hours,
         min(timestamp) AS first_hour, max(timestamp) AS last_hour, avg(availability) AS availability_mean,
         coalesce(sum(power_kw), 0e0) / 1000e0 AS actual_mwh,
         coalesce(sum(expected_power_kw), 0e0) / 1000e0 AS expected_mwh,
         coalesce(sum(power_gap_kw), 0e0) / 1000e0 AS lost_mwh
  FROM expected
)
SELECT *, CASE WHEN expected_mwh <> 0 THEN lost_mwh / expected_mwh END AS loss_ratio,
       CASE WHEN hours * turbines <> 0 THEN actual_mwh / (3e0 * hours * turbines) END AS capacity_factor
FROM s"""

AVAILABILITY_BY_TURBINE_SQL = "WITH " + HOURLY_EXPECTED_CTE + """,
per AS (SELECT turbine_id, avg(availability) AS availability_mean FROM expected GROUP BY turbine_id)
SELECT turbine_id, availability_mean,
       row_number() OVER (ORDER BY availability_mean ASC NULLS LAST, turbine_id) AS position,
       avg(availability_mean) OVER () AS fleet_availability_mean
FROM per"""

DAILY_AVAILABILITY_SQL = "WITH " + HOURLY_EXPECTED_CTE + """,
daily AS (SELECT turbine_id, CAST(timestamp AS DATE) AS date, avg(availability) AS availability_mean
          FROM expected GROUP BY turbine_id, CAST(timestamp AS DATE)),
ord AS (SELECT turbine_id, row_number() OVER (ORDER BY avg(availability_mean) ASC NULLS LAST, turbine_id) AS turbine_order
        FROM daily GROUP BY turbine_id)
SELECT d.turbine_id, d.date, d.availability_mean, o.turbine_order FROM daily d JOIN ord o USING (turbine_id)"""

GAP_BY_TURBINE_SQL = "WITH " + HOURLY_EXPECTED_CTE + "," + LABELS_ONLY_CTE + """,
per AS (SELECT turbine_id, avg(power_gap_pct) AS gap_pct_mean FROM expected GROUP BY turbine_id)
SELECT p.turbine_id, p.gap_pct_mean,
       row_number() OVER (ORDER BY p.gap_pct_mean DESC NULLS LAST, p.turbine_id) AS position,
       coalesce(l.fault_type, 'none') AS fault_type, coalesce(l.fault_label, 'None') AS fault_label
FROM per p LEFT JOIN labels l USING (turbine_id)"""

_CORR_VARS = ("wind_speed", "power_kw", "rotor_rpm", "nacelle_temp_c", "gear_oil_temp_c", "availability", "power_gap_pct")

CORRELATION_MATRIX_SQL = "WITH " + HOURLY_EXPECTED_CTE + """,
complete AS (SELECT row_number() OVER () AS rid, * FROM expected WHERE """ + " AND ".join(
    f"{v} IS NOT NULL" for v in _CORR_VARS
) + """),
long AS (""" + "\n  UNION ALL ".join(f"SELECT rid, '{v}' AS var, {v} AS v FROM complete" for v in _CORR_VARS) + """),
pairs AS (
  SELECT a.var AS var_a, b.var AS var_b, covar_samp(a.v, b.v) AS c, stddev_samp(a.v) AS sa, stddev_samp(b.v) AS sb
  FROM long a JOIN long b USING (rid) GROUP BY a.var, b.var
)
SELECT var_a, var_b,
       CASE WHEN sa IS NULL OR sb IS NULL OR sa = 0 OR sb = 0 THEN NULL
            WHEN var_a = var_b THEN 1e0 ELSE c / (sa * sb) END AS corr
FROM pairs"""

SIGNAL_HISTOGRAM_SQL = "WITH " + HOURLY_EXPECTED_CTE + "," + LABELS_ONLY_CTE + """,
vals AS (
  SELECT s.signal, g.grp, s.v FROM (
    SELECT e.turbine_id, coalesce(l.fault_type, 'none') AS fault_type,
           unnest([{'signal': 'wind_speed', 'v': e.wind_speed}, {'signal': 'nacelle_temp_c', 'v': e.nacelle_temp_c},
                   {'signal': 'gear_oil_temp_c', 'v': e.gear_oil_temp_c}, {'signal': 'rotor_rpm', 'v': e.rotor_rpm}],
                  recursive := true)
    FROM expected e LEFT JOIN labels l USING (turbine_id)
  ) s, LATERAL (SELECT 'all' AS grp UNION ALL SELECT s.fault_type) g
  WHERE s.v IS NOT NULL
),
bounds AS (
  SELECT signal, grp,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
  FROM vals GROUP BY signal, grp
),
counts AS (
  SELECT v.signal, v.grp, least(CAST(floor(round((v.v - b.lo) / ((b.hi - b.lo) / 40e0), 9)) AS BIGINT) + 1, 40) AS bin,
         count(*) AS n
  FROM vals v JOIN bounds b USING (signal, grp) GROUP BY ALL
)
SELECT b.signal, b.grp, k.bin,
       b.lo + (k.bin - 1) * ((b.hi - b.lo) / 40e0) AS bin_low,
       CASE WHEN k.bin = 40 THEN b.hi ELSE b.lo + k.bin * ((b.hi - b.lo) / 40e0) END AS bin_high,
       coalesce(c.n, 0) AS count
FROM bounds b CROSS JOIN (SELECT unnest(range(1, 41)) AS bin) k
LEFT JOIN counts c ON c.signal = b.signal AND c.grp = b.grp AND c.bin = k.bin"""

WEIGHT_SET_STATUS_SQL = """
SELECT set_name, w_aero + w_mech + w_anomaly AS weight_sum,
       CASE WHEN w_aero < 0 OR w_mech < 0 OR w_anomaly < 0 THEN 'rejected'
            WHEN abs(w_aero + w_mech + w_anomaly - 1e0) > 1e-6 THEN 'warn' ELSE 'ok' END AS status
FROM weight_sets"""


# ---------------------------------------------------------------- asset-register reports


def normalized_model(c: F.Column) -> F.Column:
    """Turbine model text with case and surrounding spaces removed: ' hx30-122 ' -> 'HX30-122'."""
    return F.upper(F.trim(c))


def risk_by_site(priority: DataFrame, labels: DataFrame, assets: DataFrame) -> DataFrame:
    """Per site (from the register, else the id prefix) and for the fleet: turbines, faulty
    turbines, mean turbine risk, MWh lost and the best (lowest) priority rank."""
    reg = assets.select("turbine_id", F.col("site_id").alias("_site"))
    df = priority.join(reg, "turbine_id", "left").join(
        labels.select("turbine_id", "is_faulty"), "turbine_id", "left"
    )
    df = df.withColumn("site_id", F.coalesce(F.col("_site"), F.substring_index(F.col("turbine_id"), "-", 1)))
    out = df.rollup("site_id").agg(
        F.count(F.lit(1)).alias("turbines"),
        F.count_if(F.coalesce(F.col("is_faulty"), F.lit(False))).alias("faulty_turbines"),
        F.avg("risk_score_mean").alias("risk_mean"),
        F.sum("loss_mwh_total").alias("loss_mwh_total"),
        F.min("priority_rank").alias("best_rank"),
        F.grouping("site_id").alias("_g"),
    )
    return out.select((F.col("_g") == 1).alias("is_total"), "site_id", "turbines", "faulty_turbines", "risk_mean",
                      "loss_mwh_total", "best_rank")


def loss_by_model(loss: DataFrame, assets: DataFrame) -> DataFrame:
    """Energy lost per turbine model, free-text variants merged; unregistered turbines as 'UNREGISTERED'."""
    reg = assets.select("turbine_id", normalized_model(F.col("model")).alias("model"))
    df = loss.join(reg, "turbine_id", "left").withColumn("model", F.coalesce(F.col("model"), F.lit("UNREGISTERED")))
    return df.groupBy("model").agg(
        F.count(F.lit(1)).alias("turbines"),
        F.sum("loss_mwh_total").alias("loss_mwh_total"),
        F.sum("loss_eur_total").alias("loss_eur_total"),
        F.avg("loss_mwh_total").alias("loss_mwh_per_turbine"),
    )


LOSS_BY_MODEL_SQL = "WITH " + HOURLY_EXPECTED_CTE + """,
losses AS (
  SELECT *, CASE WHEN power_gap_kw IS NULL OR availability IS NULL THEN NULL
                 ELSE greatest(power_gap_kw * availability, 0e0) END AS loss_kwh
  FROM expected
),
per AS (
  SELECT turbine_id, coalesce(sum(loss_kwh), 0e0) / 1000e0 AS loss_mwh_total,
         coalesce(sum(loss_kwh), 0e0) / 1000e0 * 50e0 AS loss_eur_total
  FROM losses GROUP BY turbine_id
)
SELECT coalesce(upper(trim(a.model)), 'UNREGISTERED') AS model, count(*) AS turbines,
       sum(p.loss_mwh_total) AS loss_mwh_total, sum(p.loss_eur_total) AS loss_eur_total,
       avg(p.loss_mwh_total) AS loss_mwh_per_turbine
FROM per p LEFT JOIN turbine_assets a USING (turbine_id)
GROUP BY coalesce(upper(trim(a.model)), 'UNREGISTERED')"""
