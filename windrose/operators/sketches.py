"""Quantiles of any period from small stored sketches, without reading the readings again.

One KLL sketch per turbine, day and signal keeps a sample from which ranks can be told. Sketches of days merge
into those of weeks, months or sites, with the same error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.functions.columns import nan_to_null
from windrose.params import SIGNAL_COLUMNS

#: Size of a sketch. The share of values below a quantile is off by less than 0.014 in 99 of 100 cases; days of up to
#: this many readings are kept whole.
K = 200


def daily_sketches(readings: DataFrame, signals: Sequence[str] = SIGNAL_COLUMNS, k: int = K) -> DataFrame:
    """One sketch of each signal's values per turbine and day: turbine_id, day, signal, n, sketch.

    ``readings`` holds each reading once, with its ``day`` or without. Missing values don't count; a day without a value has
    no sketch. All signals of a day are sketched together, so readings that lie together by turbine and day are not moved.
    """
    if "day" not in readings.columns:
        readings = readings.withColumn("day", F.to_date("timestamp"))
    found = {s: nan_to_null(s) for s in signals}
    daily = readings.groupBy("turbine_id", "day").agg(
        *(F.struct(F.lit(s).alias("signal"), F.count(v).alias("n"), F.kll_sketch_agg_double(v, k).alias("sketch")).alias(s) for s, v in found.items())
    )
    return daily.select("turbine_id", "day", F.inline(F.array(*signals))).where("n > 0")


def sketched_quantiles(sketches: DataFrame, by: Sequence[str], shares: dict[str, float], k: int = K) -> DataFrame:
    """For each group of stored sketches, the number of values and one column per quantile, named by ``shares``."""
    merged = sketches.groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", k).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(float(share))).alias(name) for name, share in shares.items()]
    return merged.select(*by, "n", *quantiles)
