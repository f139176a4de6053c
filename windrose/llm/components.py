"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrose.session import new_work_dir, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a long, b long): node, component (its smallest node).

    Each pass joins every node to the neighbour that comes first in some order, and on to that one's own first
    neighbour, and goes on with the edges between what is left. The first pass takes the nodes as they are numbered,
    which uses up most stars around a smallest node. The others order them at random, so that a pass removes a fixed
    share of the nodes on average, whatever the graph's shape. A node's neighbours are read only through minima, so
    hubs need no large groups. Nodes without an edge to another node are not returned.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    rest = stage(edges.select("a", "b").where("a <> b"), f"{work}/edges-0")
    steps: list[DataFrame] = []
    while not rest.isEmpty():
        turn = len(steps)

        def place(node: str) -> Column:
            return F.xxhash64(node, F.lit(turn)) if turn else F.col(node)

        ends = rest.union(rest.select("b", "a"))
        nearest = ends.groupBy(F.col("a").alias("node")).agg(F.min_by("b", place("b")).alias("near"))
        nearest = nearest.select("node", F.when(place("near") < place("node"), F.col("near")).otherwise(F.col("node")).alias("near"))
        step = nearest.join(nearest.toDF("near", "root"), "near").select("node", "root")
        step = stage(step, f"{work}/step-{turn}")
        rest = (
            rest.join(step.toDF("a", "root_a"), "a").join(step.toDF("b", "root_b"), "b")
            .where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .distinct()
        )
        steps.append(step)
        rest = stage(rest, f"{work}/edges-{len(steps)}")
    if not steps:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        found = found.join(step.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    found = stage(found, f"{work}/roots")
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component")
