"""Near-duplicate vectors by dual traversal of cover trees.

Vectors with equal labels are dealt into blocks, and each pair of blocks is one
task. A task arranges both blocks in nested balls with halving radii. Two balls
are skipped if even their nearest points are too far apart, linked as a whole
if even their farthest points are near, and opened otherwise, down to exact
cosines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.llm.components import connected_components
from windrose.session import new_work_dir, stage

#: Vectors in a block; a label of n vectors makes about (n / BLOCK)**2 / 2 tasks.
BLOCK = 2048
#: Balls of up to this many vectors aren't divided further.
LEAF = 24
#: Distances within this of a bound are settled by the exact cosine.
SLACK = 1e-7


@dataclass
class Ball:
    """Vectors within ``radius`` of their centre; ``inner`` are balls of at most half the nominal radius."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    inner: list[Ball]


def grow(x: np.ndarray, members: np.ndarray, centre: int, radius: float, reach: float) -> Ball:
    """The cover tree of unit vectors ``x[members]`` around ``x[centre]``; ``reach`` is the nominal radius."""
    ball = Ball(x[centre], radius, members, [])
    if len(members) > LEAF and radius > 0:
        reach /= 2
        left = members
        while len(left):
            first = left[0]
            distance = np.sqrt(np.maximum(0, 2 - 2 * (x[left] @ x[first])))
            distance[0] = 0
            near = distance <= reach
            ball.inner.append(grow(x, left[near], first, float(distance[near].max()), reach))
            left = left[~near]
    return ball


def linked(x: np.ndarray, a: Ball, b: Ball, cosine: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """All links between two trees as (rows, columns, matrix); without a matrix, all of them are linked."""
    limit = np.sqrt(2 - 2 * cosine)
    found = []
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        ours, theirs = a.inner or [a], b.inner or [b]
        if not a.inner and not b.inner:
            match = x[a.members] @ x[b.members].T >= cosine
            if match.any():
                found.append((a.members, b.members, match))
            continue
        distance = np.sqrt(np.maximum(0, 2 - 2 * (np.stack([p.centre for p in ours]) @ np.stack([q.centre for q in theirs]).T)))
        radii = np.add.outer([p.radius for p in ours], [q.radius for q in theirs])
        whole = distance + radii <= limit - SLACK
        near = (distance - radii <= limit + SLACK) & ~whole
        # Balls that link as a whole, gathered by row so that many small ones make few entries.
        for i in np.flatnonzero(whole.any(axis=1)):
            found.append((ours[i].members, np.concatenate([theirs[j].members for j in np.flatnonzero(whole[i])]), None))
        todo += [(ours[i], theirs[j]) for i, j in np.argwhere(near)]
    return found


def compare(x: np.ndarray, first: np.ndarray, second: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector between two blocks of ``x`` (or within one, if they are the same), and its group.

    Vectors of a group are joined by links; a group is named by the smallest position in it.
    """
    trees = [grow(x, block, block[0], 2.0, 2.0) for block in (first, second)]
    found = linked(x, *trees, cosine)
    same = first is second
    links = np.zeros(len(x), np.int64)
    for rows, columns, match in found:
        links[rows] += len(columns) if match is None else match.sum(axis=1)
        if not same:
            links[columns] += len(rows) if match is None else match.sum(axis=0)
    if same:
        links[first] -= 1  # itself
    group, before = np.arange(len(x)), None
    while before is None or (group != before).any():
        before = group.copy()
        for rows, columns, match in found:
            if match is None:
                group[rows] = group[columns] = min(group[rows].min(), group[columns].min())
            else:
                low = np.where(match, group[columns], len(x)).min(axis=1)
                group[rows] = np.minimum(group[rows], low)
                low = np.where(match, group[rows][:, None], len(x)).min(axis=0)
                group[columns] = np.minimum(group[columns], low)
        group = group[group]
    return links, group


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between vectors of equal label whose cosine reaches ``cosine``, computed in double precision.

    ``vectors`` has vec_id (long), embedding (array of numbers) and label. Nothing links a vector whose label is null, or
    which is null, empty or zero or has a null or non-finite component, nor vectors of different lengths. Rows that
    share a vec_id are separate vectors. Returns vec_id, n_links (vectors linked directly), component_id (the smallest
    vec_id that links reach) and kept (true for one row of each group, which component_id names).
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "near-vectors")
    rows = stage(
        vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", F.col("embedding").cast("array<double>").alias("x")),
        f"{work}/rows",
    )
    fine = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(fine, F.lit(False))).withColumn("size", F.size("x"))
    blocks = usable.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = usable.join(blocks, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "label", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "row", "x"
    )

    def links_of(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("row", ignore_index=True)
        x = np.stack(pair["x"].to_list())
        x /= np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        low = np.flatnonzero(pair["block"] == pair["low"])
        high = np.flatnonzero(pair["block"] == pair["high"])
        if not len(low) or not len(high):
            return pd.DataFrame({"row": [], "links": [], "root": []})
        links, group = compare(x, low, low if pair["low"][0] == pair["high"][0] else high, cosine)
        ids = pair["row"].to_numpy()
        out = pd.DataFrame({"row": ids, "links": links, "root": ids[group]})
        return out[out["links"] > 0]

    found = stage(dealt.groupBy("label", "size", "low", "high").applyInPandas(links_of, "row long, links long, root long"), f"{work}/links")
    joined = connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    named = (
        rows.select("row", "vec_id")
        .join(counts, "row", "left")
        .join(joined.toDF("row", "part"), "row", "left")
        .select("row", "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("part", "row").alias("part"))
    )
    named = stage(named, f"{work}/named")
    first = named.groupBy("part").agg(
        F.min("vec_id").alias("component_id"), F.min_by("row", F.struct(F.col("vec_id").isNull(), "vec_id", "row")).alias("stays")
    )
    return named.join(first, "part").select("vec_id", "n_links", "component_id", (F.col("row") == F.col("stays")).alias("kept"))
