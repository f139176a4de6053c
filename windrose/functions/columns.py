"""Native column expressions shared by the operators.

All of these stay inside Spark's expression engine (no Python UDFs), so they
fuse into whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrose.params import TurbineSpec


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip01(c: Column | str) -> Column:
    """Limit to [0, 1]; NULL stays NULL (``greatest`` alone would turn NULL into 0)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))
    )


def ramp(c: Column | str, low: float, high: float) -> Column:
    """Threshold score ``clip((x - low) / (high - low))``; 0 when high <= low."""
    c = col(c)
    if high <= low:
        return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return clip01((c - F.lit(float(low))) / F.lit(float(high - low)))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round as ``floor(x * 10^d + 0.5001) / 10^d``, identical in Spark and DuckDB."""
    scale = float(10**digits)
    return F.floor(col(c) * F.lit(scale) + F.lit(0.5001)) / F.lit(scale)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; NULL and numbers pass through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def hash_unit(*parts: Column | str) -> Column:
    """Uniform value in [0, 1): the first 8 hex digits of MD5 of the parts joined by '|', over 2^32."""
    joined = F.concat_ws("|", *[col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(joined), 1, 8), 16, 10).cast("double") / F.lit(2.0**32)


def hour_start(ts: Column | str) -> Column:
    """Start of the hour of a TIMESTAMP_NTZ, kept as TIMESTAMP_NTZ."""
    ts = col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def delivery_deadline(ts: Column | str, lateness_hours: float) -> Column:
    """When deliveries of a reading stop counting: the end of its hour plus the allowed lateness."""
    return hour_start(ts) + F.make_dt_interval(mins=F.lit(int(round(60 * (1.0 + lateness_hours)))))


def expected_power(wind: Column | str, spec: TurbineSpec = TurbineSpec()) -> Column:
    """Power curve: 0 below cut-in and from cut-out, rated above rated wind, cubic between."""
    w = col(wind)
    span = spec.rated_wind - spec.cut_in
    return (
        F.when(w.isNull(), F.lit(None).cast("double"))
        .when((w < spec.cut_in) | (w >= spec.cut_out), F.lit(0.0))
        .when(w >= spec.rated_wind, F.lit(float(spec.rated_kw)))
        .otherwise(F.lit(float(spec.rated_kw)) * F.pow((w - F.lit(spec.cut_in)) / F.lit(span), 3))
    )


def display_label(c: Column | str) -> Column:
    """'gearbox_degradation' -> 'Gearbox Degradation'."""
    return F.initcap(F.regexp_replace(col(c), "_", " "))
