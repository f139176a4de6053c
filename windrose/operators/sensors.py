"""Sensors and clocks that can't be trusted: shifted hours, impossible values and frozen ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrose.functions.columns import nan_to_null
from windrose.params import SIGNAL_COLUMNS

#: Hours by which a turbine's clock may be off in either direction.
MAX_LAG = 12
#: Pairs of hours that a correlation needs.
LEAST_PAIRS = 24
#: What each signal must hold to be possible, besides being finite.
POSSIBLE = {
    "wind_speed": "wind_speed between 0 and 60",
    "rotor_rpm": "rotor_rpm >= 0",
    "availability": "availability between 0 and 1",
}
#: Signals that never stand still on a working sensor, and how long they must do so to count as frozen.
MOVING = ("wind_speed", "nacelle_temp_c", "gear_oil_temp_c")
FROZEN_READINGS, FROZEN_SPAN = 6, "INTERVAL 50 MINUTES"


def _with_missing_hours(winds: DataFrame, reach: int) -> DataFrame:
    """``winds`` (turbine_id, hour, wind) with an empty row for each missing hour up to ``reach`` hours from one that is there."""
    series = Window.partitionBy("turbine_id").orderBy("hour")
    beside = winds.select("*", F.lag("hour").over(series).alias("last"), F.lead("hour").over(series).alias("next"))
    # Hours after a row come first; those before it begin where the reach of the last one ends.
    hours = F.expr(
        f"filter(sequence(hour - {reach}, hour + {reach}),"
        f" h -> h = hour or (h > hour and h < coalesce(next, h + 1)) or (h < hour and h > coalesce(last + {reach}, h - 1)))"
    )
    stepped = beside.select("turbine_id", F.col("hour").alias("at"), "wind", F.explode(hours).alias("hour"))
    return stepped.select("turbine_id", "hour", F.when(F.col("at") == F.col("hour"), F.col("wind")).alias("wind"))


def _site_winds(rows: DataFrame) -> DataFrame:
    """Beside each row (turbine_id, hour, wind), the median wind of the site's other turbines in that hour.

    One site in one hour is a group. Its winds are sorted once, and each turbine's median is read off with itself left out.
    """
    member = F.struct(F.col("wind").isNull().alias("missing"), "wind", "turbine_id")
    groups = rows.groupBy(F.substring_index("turbine_id", "-", 1).alias("site"), "hour").agg(
        F.sort_array(F.collect_list(member)).alias("all"), F.count("wind").cast("int").alias("n")
    )

    def with_median(one: Column, place: Column) -> Column:
        others = F.col("n") - (place < F.col("n")).cast("int")

        def wind(rank: Column) -> Column:
            return F.get("all", rank + (rank >= place).cast("int")).wind

        middle = (wind(F.floor((others - 1) / 2).cast("int")) + wind(F.floor(others / 2).cast("int"))) / 2
        return F.struct(one.turbine_id.alias("turbine_id"), one.wind.alias("wind"), F.when(others > 0, middle).alias("site_wind"))

    return groups.select("hour", F.inline(F.transform("all", with_median)))


def neighbour_lag(hourly: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """The number of hours by which each turbine's wind follows that of its site best: 2 if its clock is two hours fast.

    The site is the turbine id up to the first '-'. Shifts with fewer than LEAST_PAIRS pairs or a constant side don't
    count; without any that does, as for a turbine alone at its site, the results are NULL.
    """
    number = F.unix_date(F.to_date("timestamp")).cast("long") * 24 + F.hour("timestamp")  # whatever the session's time zone
    winds = hourly.where("wind_speed is not null").select("turbine_id", number.alias("hour"), F.col("wind_speed").alias("wind"))
    rows = _site_winds(_with_missing_hours(winds, max_lag))
    near = Window.partitionBy("turbine_id").orderBy("hour").rangeBetween(-max_lag, max_lag)
    own = F.collect_list(F.when(F.col("wind").isNotNull(), F.struct(F.col("hour").alias("at"), F.col("wind").alias("own")))).over(near)
    pairs = rows.select("turbine_id", "hour", "site_wind", own.alias("near")).where("site_wind is not null")
    pairs = pairs.select("turbine_id", "hour", "site_wind", F.inline("near"))
    fits = pairs.groupBy("turbine_id", (F.col("at") - F.col("hour")).alias("lag")).agg(
        # Infinite winds have no correlation.
        nan_to_null(F.try_divide(F.covar_pop("own", "site_wind"), F.stddev_pop("own") * F.stddev_pop("site_wind"))).alias("r"),
        F.expr(f"count(*) >= {LEAST_PAIRS} and min(own) < max(own) and min(site_wind) < max(site_wind)").alias("counts"),
    )
    # Correlations that differ in their last bits only are ties.
    order = F.struct(F.round("r", 9), -F.abs("lag"), -F.col("lag"))
    best = fits.where("counts and r is not null").groupBy("turbine_id").agg(
        F.max_by(F.struct("lag", "r"), order).alias("best"), F.max(F.when(F.col("lag") == 0, F.col("r"))).alias("unshifted")
    )
    return hourly.select("turbine_id").distinct().join(best, "turbine_id", "left").select(
        "turbine_id",
        F.col("best.lag").alias("lag_hours"),
        F.col("best.r").alias("correlation"),
        F.col("unshifted").alias("correlation_unshifted"),
    )


def with_suspects(readings: DataFrame) -> DataFrame:
    """Clean readings with their ``day`` and ``suspects``: the few values that can turn out to be impossible or frozen.

    A suspect has its signal, value and, unless it is impossible, the number of its run of equal values within the day.
    ``last`` marks the day's last reading. Only values that equal a neighbour can be frozen. The first and last value of a day
    are kept as well, since their runs can go on in another day. So no task has to sort all readings of a turbine.
    """
    if "day" not in readings.columns:
        readings = readings.withColumn("day", F.to_date("timestamp"))
    columns = readings.columns
    series = Window.partitionBy("day", "turbine_id").orderBy("timestamp")
    rows = readings.withColumns({"_first": F.lag("timestamp").over(series).isNull(), "_last": F.lead("timestamp").over(series).isNull()})
    rows = rows.withColumns({f"_same_{s}": F.lag(s).over(series).eqNullSafe(F.col(s)) & ~F.col("_first") for s in MOVING})
    rows = rows.withColumns(
        {f"_run_{s}": F.count_if(~F.col(f"_same_{s}")).over(series) for s in MOVING}
        | {f"_repeats_{s}": F.col(f"_same_{s}") | F.coalesce(F.lead(f"_same_{s}").over(series), F.lit(False)) for s in MOVING}
    )

    def suspect(s: str, run: Column, last: Column) -> Column:
        return F.struct(F.lit(s).alias("signal"), F.col(s).alias("value"), run.cast("long").alias("run"), last.alias("last"))

    def is_impossible(s: str) -> Column:
        return F.expr(f"abs({s}) = double('infinity') or not ({POSSIBLE.get(s, 'true')})")

    impossible = [F.when(is_impossible(s), suspect(s, F.lit(None), F.lit(False))) for s in SIGNAL_COLUMNS]
    moving = [
        F.when(F.col("_first") | F.col("_last") | (F.col(f"_repeats_{s}") & (F.col(s) != 0)), suspect(s, F.col(f"_run_{s}"), F.col("_last")))
        for s in MOVING
    ]
    return rows.select(*columns, F.array_compact(F.array(*impossible, *moving)).alias("suspects"))


def _frozen_values(suspects: DataFrame) -> DataFrame:
    """Suspects that belong to a run of equal values long enough to be a frozen sensor: turbine_id, timestamp, signal, value.

    Only the first and last run of each day can go on in another one; these few are joined up.
    """
    rows = suspects.where("run is not null")
    day = ["turbine_id", "day", "signal"]
    runs = rows.groupBy(*day, "run").agg(
        F.first("value").alias("value"), F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("low"), F.max("timestamp").alias("high"),
        F.max("last").alias("last"),
    )
    border = runs.where("run = 1 or last")
    order = Window.partitionBy("turbine_id", "signal").orderBy("day", "run")
    goes_on = (F.col("run") == 1) & F.lag("value").over(order).eqNullSafe(F.col("value"))
    border = border.withColumn("goes_on", goes_on).withColumn("chain", F.count_if(~F.col("goes_on")).over(order))
    chain = Window.partitionBy("turbine_id", "signal", "chain")
    border = border.select(
        *day, "run", "value", F.sum("n").over(chain).alias("n"), F.min("low").over(chain).alias("low"), F.max("high").over(chain).alias("high")
    )
    inner = runs.where("run > 1 and not last").select(border.columns)
    long = f"value <> 0 and n >= {FROZEN_READINGS} and high - low >= {FROZEN_SPAN}"
    frozen = inner.where(long).union(border.where(long)).select(*day, "run")
    return rows.join(frozen, [*day, "run"], "left_semi").select("turbine_id", "timestamp", "signal", "value")


def quarantined_values(readings: DataFrame) -> DataFrame:
    """Impossible and frozen values of clean readings: turbine_id, timestamp, signal, value, reason.

    'out_of_range' comes before 'frozen' if both hold. Slightly negative power is a turbine's own consumption and stays.
    A stored result of ``with_suspects`` spares finding the suspects again.
    """
    if "suspects" not in readings.columns:
        readings = with_suspects(readings)
    suspects = readings.select("turbine_id", "day", "timestamp", F.inline("suspects"))
    impossible = suspects.where("run is null").select("turbine_id", "timestamp", "signal", "value")
    # One row for each value: that of the first reason.
    found = impossible.withColumn("place", F.lit(0)).union(_frozen_values(suspects).withColumn("place", F.lit(1)))
    found = found.groupBy("turbine_id", "timestamp", "signal").agg(F.first("value").alias("value"), F.min("place").alias("place"))
    reason = F.when(F.col("place") == 0, "out_of_range").otherwise("frozen")
    return found.select("turbine_id", "timestamp", "signal", "value", reason.alias("reason"))


def without_quarantined(readings: DataFrame, quarantined: DataFrame) -> DataFrame:
    """All readings with all columns, the quarantined values set to NULL.

    Of a result of ``with_suspects``, only readings with suspects are looked up; its two extra columns are left out.
    """
    taken = quarantined.groupBy("turbine_id", "timestamp").agg(F.collect_set("signal").alias("_taken"))
    kept = {s: F.when(~F.coalesce(F.array_contains("_taken", s), F.lit(False)), F.col(s)) for s in SIGNAL_COLUMNS}

    def cleared(rows: DataFrame) -> DataFrame:
        return rows.join(taken, ["turbine_id", "timestamp"], "left").withColumns(kept)

    if "suspects" not in readings.columns:
        return cleared(readings).select(readings.columns)
    columns = [c for c in readings.columns if c not in ("day", "suspects")]
    return readings.where("size(suspects) = 0").select(columns).union(cleared(readings.where("size(suspects) > 0")).select(columns))
