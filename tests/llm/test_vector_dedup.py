"""Vector links against all cosines."""

from __future__ import annotations

import math

import numpy as np

from tests.llm.test_dedup import groups_of
from windrose.llm import vector_dedup


def vectors():
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1, None):
        for _ in range(6):
            centre = rng.standard_normal(8)
            for spread in (0, 0, 0.05, 0.2, 0.3, 0.4, 0.5) * 6:
                rows.append((len(rows), (centre + spread * rng.standard_normal(8)).tolist(), label))
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [math.inf, *[1.0] * 7], [None, *[1.0] * 7], [1.0, 2.0], [2.0, 4.0], [1e-30] * 8, [1e30] * 8]
    rows += [(1000 + i, x, 1) for i, x in enumerate(odd)]
    return [*rows, rows[0], (None, rows[0][1], 0)]


def test_links_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 60)
    rows = vectors()

    def unit(x):
        if not x or any(v is None or not math.isfinite(v) for v in x) or not any(x):
            return None
        x = np.array(x) / max(map(abs, x))
        return x / np.linalg.norm(x)

    units = [unit(x) for _, x, _ in rows]
    links = [
        (i, j)
        for i, a in enumerate(units)
        for j, b in enumerate(units[:i])
        if rows[i][2] is not None and rows[i][2] == rows[j][2] and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.93
    ]
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    root = groups_of(len(rows), links)
    lowest = {}
    for i, r in enumerate(root):
        if rows[i][0] is not None:
            lowest[r] = min(lowest.get(r, rows[i][0]), rows[i][0])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as row", "2 as size")
    got = vector_dedup.near_vectors(table).collect()
    want = [(vec_id, int(degree[i]), lowest[root[i]]) for i, (vec_id, *_) in enumerate(rows)]
    assert sorted(map(str, ((r.vec_id, r.n_links, r.component_id) for r in got))) == sorted(map(str, want))
    assert sum(r.kept for r in got) == len(set(root))


def test_no_vectors(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
