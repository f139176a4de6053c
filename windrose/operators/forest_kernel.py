"""NumPy side of the isolation forest: grow one tree, score a batch of rows.

This module imports only NumPy, pandas and the standard library, and it is
pickled by value into Python workers, so workers need not have the package
on their path.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd

EULER_GAMMA = 0.5772156649
# Features whose range in a node is at most this are treated as constant.
MIN_RANGE = 1e-7


def hash32(*parts) -> int:
    """First 8 hex digits of MD5 of the parts joined by '|', as an integer."""
    text = "|".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def avg_path_length(m):
    """Expected path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype="float64")
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def max_depth_for(psi: int) -> int:
    return max(1, int(math.ceil(math.log2(max(psi, 2)))))


def grow_tree(x: np.ndarray, seed: int, tree_id: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on sample ``x`` (rows x features).

    Node 1 is the root and node k has children 2k and 2k+1. Among features
    that vary in the node, the one with the smallest hash is split, at
    ``lo + (hi - lo) * u`` with u from a hash of (tree, node); values <= split
    go left. Returns (node_id, depth, feature, split, n_samples) tuples;
    feature is -1 at a leaf.
    """
    nodes = []
    stack = [(1, np.arange(x.shape[0]), 0)]
    while stack:
        node, idx, depth = stack.pop()
        n = idx.shape[0]
        if depth >= max_depth or n <= 1:
            nodes.append((node, depth, -1, float("nan"), n))
            continue
        sub = x[idx]
        lo = sub.min(axis=0)
        hi = sub.max(axis=0)
        varying = np.nonzero(hi - lo > MIN_RANGE)[0]
        if varying.size == 0:
            nodes.append((node, depth, -1, float("nan"), n))
            continue
        keys = [hash32(seed, "f", tree_id, node, int(f)) for f in varying]
        f = int(varying[int(np.argmin(keys))])
        u = hash32(seed, "t", tree_id, node) / 2.0**32
        split = float(lo[f] + (hi[f] - lo[f]) * u)
        go_left = sub[:, f] <= split
        nodes.append((node, depth, f, split, n))
        stack.append((2 * node, idx[go_left], depth + 1))
        stack.append((2 * node + 1, idx[~go_left], depth + 1))
    return nodes


def grow_group(pdf: pd.DataFrame, feature_cols: list[str], key_cols: list[str], seed: int) -> pd.DataFrame:
    """applyInPandas body: one tree from the candidate rows of one (group, tree).

    The candidates carry a ``_key`` (the tree's hash order) and ``_psi``; the
    ``_psi`` rows with the smallest key, ties by row key, form the sample.
    """
    psi = int(pdf["_psi"].iloc[0])
    tree_id = int(pdf["tree_id"].iloc[0])
    if len(pdf) < psi:
        # Too few candidates under the cut: report it so the caller redraws.
        short = pd.DataFrame([(-1, 0, -1, float("nan"), len(pdf))],
                             columns=["node_id", "depth", "feature", "split", "n_samples"])
        for c in key_cols:
            short[c] = pdf[c].iloc[0]
        short["tree_id"] = tree_id
        return short[[*key_cols, "tree_id", "node_id", "depth", "feature", "split", "n_samples"]]
    pdf = pdf.sort_values(["_key", "turbine_id", "_ts_text"], kind="mergesort").head(psi)
    x = pdf[feature_cols].to_numpy(dtype="float64")
    rows = grow_tree(x, seed, tree_id, max_depth_for(psi))
    out = pd.DataFrame(rows, columns=["node_id", "depth", "feature", "split", "n_samples"])
    for c in key_cols:
        out[c] = pdf[c].iloc[0]
    out["tree_id"] = tree_id
    return out[[*key_cols, "tree_id", "node_id", "depth", "feature", "split", "n_samples"]]


class DenseForest:
    """Array form of a forest for vectorised scoring.

    Every tree is made complete: a leaf above the last level sends all rows on to its left child, which has its value. So all
    rows take the same number of steps, and no step has to ask which of them have arrived.
    """

    def __init__(self, nodes: pd.DataFrame, psi: int):
        self.psi = psi
        self.max_depth = int(nodes["depth"].max()) if len(nodes) else 0
        trees = sorted(nodes["tree_id"].unique())
        index = {t: i for i, t in enumerate(trees)}
        width = 2 ** (self.max_depth + 1)
        self.n_trees = len(trees)
        self.feature = np.full((self.n_trees, width), -1, dtype="int64")
        self.split = np.full((self.n_trees, width), np.inf)
        self.leaf_value = np.zeros((self.n_trees, width), dtype="float64")
        inner = nodes["feature"].to_numpy(dtype="int64") >= 0
        ti = nodes["tree_id"].map(index).to_numpy()
        ni = nodes["node_id"].to_numpy(dtype="int64")
        self.feature[ti, ni] = nodes["feature"].to_numpy(dtype="int64")
        self.split[ti[inner], ni[inner]] = nodes["split"].to_numpy(dtype="float64")[inner]
        self.leaf_value[ti, ni] = nodes["depth"].to_numpy(dtype="float64") + avg_path_length(
            nodes["n_samples"].to_numpy(dtype="float64")
        )
        for level in range(self.max_depth):
            at = np.arange(2**level, 2 ** (level + 1))
            leaf = self.feature[:, at] < 0
            self.leaf_value[:, 2 * at] = np.where(leaf, self.leaf_value[:, at], self.leaf_value[:, 2 * at])
        self.feature = np.maximum(self.feature, 0)
        c = float(avg_path_length(np.array([psi]))[0])
        self.norm = c if c > 0 else 1.0

    def state(self) -> dict:
        return {k: getattr(self, k) for k in ("psi", "max_depth", "n_trees", "feature", "split", "leaf_value", "norm")}

    @classmethod
    def from_state(cls, state: dict) -> "DenseForest":
        obj = cls.__new__(cls)
        obj.__dict__.update(state)
        return obj

    def score(self, x: np.ndarray) -> np.ndarray:
        """Isolation score 2^(-mean path / c(psi)); higher is more anomalous."""
        m = x.shape[0]
        if m == 0 or self.n_trees == 0:
            return np.zeros(m)
        rows = np.arange(m)
        values = np.ascontiguousarray(x.T).ravel()  # value of feature f in row r at f * m + r
        total = np.zeros(m)
        for t in range(self.n_trees):
            start, split = self.feature[t] * m, self.split[t]
            node = np.ones(m, dtype="int64")
            for _ in range(self.max_depth):
                right = values.take(start.take(node) + rows) > split.take(node)
                node += node
                node += right
            total += self.leaf_value[t].take(node)
        return np.power(2.0, -(total / self.n_trees) / self.norm)


def make_key_finder(coefficients: list[tuple[int, int]], prime: int):
    """Scalar pandas UDF body: hash of a row to the smallest key ``(h * a + b) mod prime`` that any tree gives it."""

    def lowest_key(hashes: pd.Series) -> pd.Series:
        h = hashes.to_numpy(dtype="uint64")
        low = np.full(len(h), prime, dtype="uint64")
        for a, b in coefficients:
            np.minimum(low, (h * np.uint64(a) + np.uint64(b)) % np.uint64(prime), out=low)
        return pd.Series(low.astype("int64"))

    return lowest_key


def make_scorer(forests_bc, n_keys: int, feature_cols: list[str]):
    """Scalar pandas UDF body: struct of (group keys..., features...) to the raw score.

    Rows with a missing feature get NaN; the caller masks them.
    """

    cache = {}

    def score(batch: pd.DataFrame) -> pd.Series:
        if not cache:
            cache.update({k: DenseForest.from_state(v) for k, v in forests_bc.value.items()})
        forests = cache
        x = batch[feature_cols].to_numpy(dtype="float64", na_value=np.nan)
        out = np.full(len(batch), np.nan)
        ok = ~np.isnan(x).any(axis=1)
        if n_keys == 0:
            groups = {(): np.nonzero(ok)[0]}
        else:
            pos = np.nonzero(ok)[0]
            keys = batch.iloc[pos, :n_keys].reset_index(drop=True)
            groups = {}
            for k, idx in keys.groupby(list(keys.columns), sort=False, dropna=False).indices.items():
                groups[k if isinstance(k, tuple) else (k,)] = pos[idx]
        for k, idx in groups.items():
            idx = np.asarray(idx, dtype="int64")
            forest = forests.get(k)
            if forest is None or idx.size == 0:
                continue
            out[idx] = forest.score(x[idx])
        return pd.Series(out)

    return score
