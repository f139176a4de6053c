"""Table-wide statistics attached back to rows, per optional group.

A table-wide min/max (or any aggregate) is computed once, with partial
aggregation on every partition. Without groups it is one struct-valued scalar
subquery: Spark runs it once and uses its fields as values, so no join is
planned. With groups it is an equi-join on the group keys that Spark sizes
itself. An unpartitioned window is never used, because it would move every
row into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_aggregates(df: DataFrame, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Add aggregate columns computed over ``df`` (per ``by`` group) to every row."""
    if not by:
        # The subquery is placed once, in one column, and its fields are read
        # from that column: each further reference would copy its whole plan.
        names = df.select(*aggs).columns
        out = df.withColumn("_stats", df.select(F.struct(*aggs).alias("_stats")).scalar())
        return out.withColumns({n: F.col("_stats").getField(n) for n in names}).drop("_stats")
    return df.join(df.groupBy(*by).agg(*aggs), list(by), "left")


def minmax_scale(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); NULL stays NULL; 0 when the range is 0."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi <= lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def normalize_columns(df: DataFrame, by: Sequence[str], columns: dict[str, str], fill_null: bool = False) -> DataFrame:
    """Min-max scale each ``source -> target`` column over the table (per group).

    With ``fill_null`` missing values are first set to 0 (and count in the
    bounds); otherwise they are skipped and stay missing.
    """
    prepared = df
    src = {}
    for source, target in columns.items():
        name = f"_x_{target}"
        prepared = prepared.withColumn(name, F.coalesce(F.col(source), F.lit(0.0)) if fill_null else F.col(source))
        src[target] = name
    aggs = []
    for target, name in src.items():
        aggs += [F.min(name).alias(f"_lo_{target}"), F.max(name).alias(f"_hi_{target}")]
    out = attach_aggregates(prepared, by, aggs)
    out = out.withColumns(
        {t: minmax_scale(F.col(n), F.col(f"_lo_{t}"), F.col(f"_hi_{t}")) for t, n in src.items()}
    )
    drop = [*src.values()] + [f"_lo_{t}" for t in src] + [f"_hi_{t}" for t in src]
    return out.drop(*drop)
