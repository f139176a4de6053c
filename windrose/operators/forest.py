"""Distributed isolation forest over the 11 feature columns.

MLlib has no isolation forest, so it is built from DataFrame operations:

1. **Sample.** Each complete row gets a hash ``h`` of (seed, turbine, time). Tree ``t`` takes the ``psi = min(256, n)`` rows with the smallest
   ``(h * a_t + b_t) mod p`` (p = 2^31 - 1), a hash-defined random
   permutation, so the sample does not depend on partitioning or row order.
   Rows far above the expected cut are dropped before the shuffle, so the
   shuffle carries about ``4 * psi`` rows per tree whatever the input size;
   a tree left short of ``psi`` candidates is redrawn with a wider cut, so
   the sample is always exact.
2. **Grow.** ``groupBy(tree).applyInPandas`` grows each tree from its
   ``psi`` rows (bounded per task) into a node table of at most 511 rows.
3. **Score.** The node table, bounded by ``trees * 2^(depth + 1)`` entries per
   group and independent of data size, is broadcast; a scalar pandas UDF
   scores Arrow batches of only the 11 feature columns.
4. **Flag.** The cut is the 95th percentile (1 - contamination) of training
   scores, by ``percentile_approx`` at every size.

All of it takes optional ``by`` columns, so one job fits one forest per fleet.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrose.operators import forest_kernel
from windrose.operators.features import complete_rows, rolling_frame
from windrose.params import FEATURE_COLUMNS, WINDOW_ROWS, ForestParams, model_features
from windrose.schema import require_columns

cloudpickle.register_pickle_by_value(forest_kernel)

PRIME = 2**31 - 1
NODE_FIELDS = [
    T.StructField("tree_id", T.LongType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("depth", T.LongType()),
    T.StructField("feature", T.LongType()),
    T.StructField("split", T.DoubleType()),
    T.StructField("n_samples", T.LongType()),
]


@dataclass
class ForestModel:
    """A fitted forest: node table, per-group sample size and flag threshold."""

    nodes: pd.DataFrame
    groups: pd.DataFrame  # by columns, n_train, psi, threshold
    by: tuple[str, ...]
    params: ForestParams
    features: tuple[str, ...] = FEATURE_COLUMNS

    def dense(self) -> dict[tuple, dict]:
        """Per group, the plain arrays of a ``DenseForest`` (safe to broadcast)."""
        out = {}
        for _, g in self.groups.iterrows():
            key = tuple(g[c] for c in self.by)
            if self.by:
                mask = (self.nodes[list(self.by)] == pd.Series(key, index=list(self.by))).all(axis=1)
                nodes = self.nodes[mask]
            else:
                nodes = self.nodes
            out[key] = forest_kernel.DenseForest(nodes, int(g["psi"])).state()
        return out

    def thresholds(self) -> list[dict]:
        return [{**{c: g[c] for c in self.by}, "threshold": g["threshold"]} for _, g in self.groups.iterrows()]

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the node table, groups and settings under ``path`` (which must not exist yet)."""
        spark.createDataFrame(self.nodes).write.mode("errorifexists").parquet(os.path.join(path, "nodes"))
        spark.createDataFrame(self.groups).write.mode("errorifexists").parquet(os.path.join(path, "groups"))
        meta = {"by": list(self.by), "params": asdict(self.params), "features": list(self.features)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("errorifexists").json(
            os.path.join(path, "meta")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        nodes = spark.read.parquet(os.path.join(path, "nodes")).toPandas()
        groups = spark.read.parquet(os.path.join(path, "groups")).toPandas()
        meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
        nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        return cls(nodes, groups, tuple(meta["by"]), ForestParams(**meta["params"]), tuple(meta["features"]))


def _row_hash(seed: int) -> Column:
    """Hash of (seed, turbine, time). Group keys are left out on purpose, so a
    fleet fitted inside a multi-group job draws the same sample as alone."""
    parts = [F.lit(str(seed)), F.col("turbine_id"), F.col("timestamp").cast("string")]
    digits = F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8)
    return F.pmod(F.conv(digits, 16, 10).cast("long"), F.lit(PRIME))


def _tree_coefficients(params: ForestParams) -> list[tuple[int, int, int]]:
    h = forest_kernel.hash32
    return [
        (t, 1 + h(params.seed, "a", t) % (PRIME - 1), h(params.seed, "b", t) % PRIME)
        for t in range(params.n_trees)
    ]


def _with_group_values(df: DataFrame, by: Sequence[str], rows: list[dict], cols: Sequence[str]) -> DataFrame:
    """Attach per-group constants. Without groups they become literals; with
    groups the table has exactly one collected row per group, so its size is
    known and it is broadcast."""
    if not by:
        if not rows:
            return df.withColumns({c: F.lit(None).cast("double") for c in cols})
        return df.withColumns({c: F.lit(rows[0][c]) for c in cols})
    spark = df.sparkSession
    schema_types = {f.name: f.dataType for f in df.schema.fields}
    fields = [T.StructField(c, schema_types[c]) for c in by] + [
        T.StructField(c, T.DoubleType()) for c in cols
    ]
    small = spark.createDataFrame(
        [tuple([r[c] for c in by] + [None if r[c] is None else float(r[c]) for c in cols]) for r in rows],
        T.StructType(fields),
    )
    return df.join(F.broadcast(small), list(by), "left")


def _training_rows(features: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    require_columns(features, [*columns, "turbine_id", "timestamp"], "feature table")
    return features.filter(complete_rows(features, columns)).select(*by, "turbine_id", "timestamp", *columns)


def _grow(
    train: DataFrame, by: Sequence[str], params: ForestParams, columns: Sequence[str]
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Sample and grow all trees; returns (nodes, groups with n_train and psi)."""
    counts = train.groupBy(*by).agg(F.count(F.lit(1)).alias("n_train")).collect()
    counts = [r.asDict() for r in counts if r["n_train"] > 0]
    if not counts:
        raise ValueError("no complete feature rows to fit the isolation forest")
    for r in counts:
        r["psi"] = min(params.max_samples, r["n_train"])
    coeffs = _tree_coefficients(params)
    trees = F.array(*[F.struct(F.lit(t).alias("tree_id"), F.lit(a).alias("a"), F.lit(b).alias("b")) for t, a, b in coeffs])
    keyed = F.transform(
        trees,
        lambda t: F.struct(t["tree_id"].alias("tree_id"), F.pmod(F.col("_h") * t["a"] + t["b"], F.lit(PRIME)).alias("_key")),
    )
    # Only the few trees that draw a row make copies of it.
    drawn = F.filter(keyed, lambda t: t["_key"] < F.col("_cut"))
    hashed = train.withColumn("_h", _row_hash(params.seed)).withColumn("_ts_text", F.col("timestamp").cast("string"))
    lowest_key = F.pandas_udf(forest_kernel.make_key_finder([(a, b) for _, a, b in coeffs], PRIME), T.LongType())
    key_fields = [f for f in train.schema.fields if f.name in by]
    out_schema = T.StructType(key_fields + NODE_FIELDS)
    seed, feats, keys = params.seed, list(columns), list(by)
    grow_group = forest_kernel.grow_group

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        return grow_group(pdf, feats, keys, seed)

    factor = 4.0
    while True:
        for r in counts:
            r["_cut"] = float(min(PRIME, math.ceil(factor * r["psi"] * PRIME / r["n_train"]) + 1))
        staged = _with_group_values(hashed, by, counts, ["_cut", "psi"])
        # Most rows are drawn by no tree. They are left out by whole batches, before the others are looked at tree by tree.
        cand = (
            staged.filter(lowest_key("_h") < F.col("_cut"))
            .select("*", F.inline(drawn))
            .select(*by, "tree_id", "_key", F.col("psi").cast("long").alias("_psi"), "turbine_id", "_ts_text",
                    *columns)
        )
        nodes = cand.groupBy(*by, "tree_id").applyInPandas(grow, out_schema).toPandas()
        # A tree whose cut left fewer than psi candidates reports node -1; such
        # trees (or missing ones) are redrawn with a wider cut, so every tree
        # is grown from exactly its psi smallest keys.
        grown = nodes.groupby([*by, "tree_id"]).ngroups if len(nodes) else 0
        short = (nodes["node_id"] < 0).any() or grown < len(counts) * params.n_trees
        if not short or factor * min(r["psi"] for r in counts) >= max(r["n_train"] for r in counts):
            break
        factor *= 4.0
    nodes = nodes[nodes["node_id"] > 0]
    nodes = nodes.sort_values([*by, "tree_id", "node_id"]).reset_index(drop=True)
    groups = pd.DataFrame([{**{c: r[c] for c in by}, "n_train": r["n_train"], "psi": r["psi"]} for r in counts])
    return nodes, groups


def raw_scores(df: DataFrame, model: ForestModel, out: str = "_iso_score") -> DataFrame:
    """Add the isolation score (higher = more anomalous); NULL for incomplete rows."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(model.dense())
    scorer = forest_kernel.make_scorer(bc, len(model.by), list(model.features))
    udf = F.pandas_udf(scorer, T.DoubleType())
    arg = F.struct(*[F.col(c) for c in model.by], *[F.col(c) for c in model.features])
    return df.withColumn(out, F.when(complete_rows(df, model.features), udf(arg)))


def _score_stats(scored: DataFrame, model: ForestModel, col: str, with_threshold: bool) -> list[dict]:
    """One aggregate per group: min and max score and, if asked, the flag threshold."""
    s = F.col(col)
    aggs = [F.min(s).alias("_lo"), F.max(s).alias("_hi")]
    if with_threshold:
        q = 1.0 - model.params.contamination
        aggs.append(F.percentile_approx(s, q, model.params.approx_accuracy).alias("threshold"))
    return [r.asDict() for r in scored.filter(s.isNotNull()).groupBy(*model.by).agg(*aggs).collect()]


def _set_thresholds(model: ForestModel, stats: list[dict]) -> None:
    th = pd.DataFrame([{**{c: r[c] for c in model.by}, "threshold": r["threshold"]} for r in stats])
    groups = model.groups.drop(columns=["threshold"], errors="ignore")
    if model.by:
        model.groups = groups.merge(th, on=list(model.by), how="left")
    else:
        model.groups = groups.assign(threshold=th["threshold"].iloc[0] if len(th) else None)


def fit_forest(
    features: DataFrame,
    by: Sequence[str] = (),
    params: ForestParams = ForestParams(),
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> ForestModel:
    """Fit one forest per group on all complete feature rows, with its flag threshold.

    Raises ValueError if a feature column is absent or no row is complete.
    """
    by = tuple(by)
    train = _training_rows(features, by, columns)
    nodes, groups = _grow(train, by, params, columns)
    model = ForestModel(nodes, groups, by, params, tuple(columns))
    _set_thresholds(model, _score_stats(raw_scores(train, model), model, "_iso_score", True))
    return model


def _finish(scored: DataFrame, model: ForestModel, bounds: list[dict], window: int, with_persistence: bool) -> DataFrame:
    by = model.by
    s = F.col("_iso_score")
    scored = _with_group_values(scored, by, bounds, ["_lo", "_hi"])
    scored = _with_group_values(scored, by, model.thresholds(), ["threshold"]).withColumnRenamed("threshold", "_cut")
    lo, hi = F.col("_lo"), F.col("_hi")
    out = scored.withColumns(
        {
            "anomaly_score": F.when(s.isNull() | (hi <= lo), F.lit(0.0)).otherwise((s - lo) / (hi - lo)),
            "anomaly_flag": F.when(s > F.col("_cut"), F.lit(1)).otherwise(F.lit(0)).cast("long"),
        }
    ).drop("_iso_score", "_lo", "_hi", "_cut")
    if with_persistence:
        out = out.withColumn(
            f"anomaly_persistence_{window}h",
            F.sum("anomaly_flag").over(rolling_frame(by, window)).cast("double") / F.lit(float(window)),
        )
    return out


def score_rows(
    features: DataFrame,
    model: ForestModel,
    window: int = WINDOW_ROWS,
    with_persistence: bool = True,
) -> DataFrame:
    """Score rows with a fitted model, without refitting.

    ``anomaly_score`` is min-max scaled over the rows being scored (1 = most
    anomalous, 0 for incomplete rows or a zero range); ``anomaly_flag`` is 1
    above the threshold fixed at fit time.
    """
    scored = raw_scores(features, model).persist()
    bounds = _score_stats(scored, model, "_iso_score", False)
    return _finish(scored, model, bounds, window, with_persistence)


def score_between(features: DataFrame, model: ForestModel, low: float, high: float, window: int = WINDOW_ROWS) -> DataFrame:
    """Score rows with a fitted model, scaled so that the raw scores ``low`` and ``high`` give 0 and 1.

    For a model without groups. Scores beyond these bounds lie outside [0, 1].
    """
    return _finish(raw_scores(features, model), model, [{"_lo": low, "_hi": high}], window, True)


def detect_anomalies(
    features: DataFrame,
    by: Sequence[str] = (),
    params: ForestParams = ForestParams(),
    window: int = WINDOW_ROWS,
    persist: Callable[[DataFrame], DataFrame] = DataFrame.persist,
) -> tuple[DataFrame, ForestModel]:
    """Fit the fleet forest on all complete rows and score every feature row.

    Rows are scored once: the scored complete rows are the training rows, so
    one aggregate gives both the flag threshold and the scaling bounds. They
    are kept by ``persist``, so that the caller can release them.
    """
    by = tuple(by)
    columns = model_features(window)
    nodes, groups = _grow(_training_rows(features, by, columns), by, params, columns)
    model = ForestModel(nodes, groups, by, params, columns)
    scored = persist(raw_scores(features, model))
    stats = _score_stats(scored, model, "_iso_score", True)
    _set_thresholds(model, stats)
    return _finish(scored, model, stats, window, True), model
