"""Isolation forest: flag share, separation of faulty turbines, partition independence, storage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from windrose import jobs
from windrose.operators import forest, forest_kernel
from windrose.operators.features import complete_rows
from windrose.params import ForestParams
from windrose.session import new_work_dir


@pytest.fixture(scope="module")
def feats(spark):
    p = jobs.stages(spark, data_dir("sf0.01"))
    return p.features


def test_about_five_percent_flagged_and_faults_stand_out(spark, feats):
    scored, model = forest.detect_anomalies(feats)
    complete = scored.filter(complete_rows(scored))
    n, flagged = complete.count(), complete.agg(F.sum("anomaly_flag")).first()[0]
    assert 0.04 <= flagged / n <= 0.06
    assert scored.filter(~complete_rows(scored)).agg(F.max("anomaly_flag")).first()[0] in (0, None)
    stats = scored.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    assert stats[0] >= 0.0 and stats[1] <= 1.0
    by_label = {r["fault_type"]: r["m"] for r in scored.groupBy("fault_type").agg(F.avg("anomaly_score").alias("m")).collect()}
    assert by_label["gearbox_degradation"] > by_label["none"]
    assert len(model.nodes) <= model.params.n_trees * 511


def test_fit_does_not_depend_on_partitioning(spark, feats):
    a = forest.fit_forest(feats.repartition(3))
    b = forest.fit_forest(feats.repartition(11, "timestamp"))
    assert a.nodes.drop(columns=[]).equals(b.nodes)
    assert float(a.groups["threshold"].iloc[0]) == float(b.groups["threshold"].iloc[0])


def test_stored_model_scores_identically(spark, feats):
    model = forest.fit_forest(feats)
    path = new_work_dir(spark, "forest-test")
    model.save(spark, path)
    loaded = forest.ForestModel.load(spark, path)
    cols = ["turbine_id", "timestamp", "anomaly_score", "anomaly_flag"]
    one = forest.score_rows(feats, model, with_persistence=False).select(*cols).orderBy("turbine_id", "timestamp")
    two = forest.score_rows(feats.repartition(5), loaded, with_persistence=False).select(*cols).orderBy(
        "turbine_id", "timestamp"
    )
    assert one.collect() == two.collect()


def test_fit_needs_columns_and_complete_rows(spark, feats):
    with pytest.raises(ValueError):
        forest.fit_forest(feats.drop("vib_trend_24h"))
    with pytest.raises(ValueError):
        forest.fit_forest(feats.withColumn("vib_trend_24h", F.lit(None).cast("double")))


def test_one_forest_per_group(spark, feats):
    """Two copies of the fleet keyed by a group column fit two identical, independent forests."""
    two = feats.withColumn("fleet", F.explode(F.array(F.lit("a"), F.lit("b"))))
    model = forest.fit_forest(two, by=["fleet"])
    assert sorted(model.groups["fleet"]) == ["a", "b"]
    assert model.groups["n_train"].nunique() == 1


def test_scores_equal_a_walk_through_each_tree():
    random = np.random.default_rng(5)
    sample, rows = random.normal(size=(40, 3)), random.normal(size=(50, 3))
    grown = [(t, *node) for t in range(4) for node in forest_kernel.grow_tree(sample, 1, t, 6)]
    nodes = pd.DataFrame(grown, columns=["tree_id", "node_id", "depth", "feature", "split", "n_samples"])
    at = {(n.tree_id, n.node_id): n for n in nodes.itertuples()}

    def path(row, tree):
        node = at[tree, 1]
        while node.feature >= 0:
            node = at[tree, 2 * node.node_id + int(row[node.feature] > node.split)]
        return node.depth + forest_kernel.avg_path_length([node.n_samples])[0]

    usual = forest_kernel.avg_path_length([40])[0]
    want = [2 ** (-np.mean([path(row, t) for t in range(4)]) / usual) for row in rows]
    assert np.allclose(forest_kernel.DenseForest(nodes, 40).score(rows), want)


def test_lowest_key_over_all_trees():
    trees = [(a, b) for _, a, b in forest._tree_coefficients(ForestParams())]
    hashes = [0, 1, 12345, forest.PRIME - 1]
    found = forest_kernel.make_key_finder(trees, forest.PRIME)(pd.Series(hashes))
    assert found.tolist() == [min((h * a + b) % forest.PRIME for a, b in trees) for h in hashes]
