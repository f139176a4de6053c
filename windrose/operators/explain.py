"""Why the anomaly model isolated an hour: credit per feature along its paths through the forest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.operators.forest import ForestModel


def explain_flags(scored: DataFrame, model: ForestModel) -> DataFrame:
    """For each flagged hour, all features of the (ungrouped) model with their part in isolating it.

    A split that passes n of its node's m sampled rows on to the hour's side adds log2(m / n) to the weight of its feature.
    ``credit`` is a feature's share of all weights, over all trees; ``position`` orders an hour's features by it, ties by name.
    """
    names = list(model.features)
    nodes = model.nodes
    tree = pd.factorize(nodes["tree_id"])[0]
    shape = tree.max() + 1, 2 * (int(nodes["node_id"].max()) + 1)
    feature, split, samples = np.full(shape, -1), np.zeros(shape), np.ones(shape)
    at = tree, nodes["node_id"].to_numpy(np.int64)
    feature[at], split[at], samples[at] = nodes["feature"], nodes["split"].fillna(0.0), nodes["n_samples"]
    forest = scored.sparkSession.sparkContext.broadcast((feature, split, samples))

    def credits(rows: pd.DataFrame) -> pd.Series:
        x = rows.to_numpy(np.float64)
        weights, each = np.zeros(x.shape), np.arange(len(x))
        for of_node, border, size in zip(*forest.value):
            node = np.ones(len(x), np.int64)
            while (inner := of_node[node] >= 0).any():
                i, k, parent = each[inner], of_node[node[inner]], node[inner]
                node[inner] = 2 * parent + (x[i, k] > border[parent])
                weights[i, k] += np.log2(size[parent] / size[node[inner]])
        return pd.Series(list(weights / weights.sum(axis=1, keepdims=True)))

    flagged = scored.filter("anomaly_flag = 1").select("turbine_id", "timestamp", *names)
    flagged = flagged.withColumn("credits", F.pandas_udf(credits, "array<double>")(F.struct(*names)))
    parts = [
        F.struct((-F.col("credits")[i]).alias("less"), F.lit(name).alias("feature"), F.col(name).alias("value")) for i, name in enumerate(names)
    ]
    ranked = flagged.select("turbine_id", "timestamp", F.posexplode(F.sort_array(F.array(*parts))).alias("place", "part"))
    return ranked.select(
        "turbine_id",
        "timestamp",
        "part.feature",
        "part.value",
        F.abs("part.less").alias("credit"),
        (F.col("place") + 1).cast("long").alias("position"),
    )
