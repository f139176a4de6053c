"""Text quality by votes of the nearest labelled documents.

Documents are counts of neighbouring character classes, which tell prose from
shouting, markup and noise in any language, and of hashed letters outside ASCII,
which tell words apart in other scripts. A latent-semantic projection
learned from a bounded sample of labelled documents shortens them. Every
document is compared with all sampled ones, and the labels of its nearest
neighbours vote with their similarity as weight.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bound of the training sample, in labelled documents.
SAMPLE = 4096
#: Latent dimensions, and neighbours that vote.
DIMENSIONS, NEIGHBOURS = 48, 25
#: Documents compared with the sample at a time.
BLOCK = 512


def _classes() -> np.ndarray:
    """A class for each byte: lower-case letters and punctuation marks alone, all capitals, digits and others together."""
    table = np.zeros(256, np.int64)
    for i, c in enumerate(string.ascii_lowercase + string.punctuation):
        table[ord(c)] = i + 6
    table[[ord(c) for c in string.ascii_uppercase]] = 1
    table[[ord(c) for c in string.digits]] = 2
    table[ord(" ")], table[ord("\n")], table[128:] = 3, 4, 5
    return table


CLASSES = _classes()
WIDTH = int(CLASSES.max()) + 1
#: Places for letters outside ASCII, each taken with what follows it, as a power of two.
LETTER_BITS = 10


def _letters(data: np.ndarray) -> np.ndarray:
    """How often each place is hit by a letter outside ASCII and what follows, four bytes in all; the last three begin nothing."""
    starts = np.flatnonzero(data[:-3] >= 0xC0)
    if not len(starts):
        return np.zeros(1 << LETTER_BITS)
    four = sum(data[starts + i].astype(np.uint32) << np.uint32(8 * i) for i in range(4))
    return np.bincount((four * np.uint32(0x9E3779B1)) >> np.uint32(32 - LETTER_BITS), minlength=1 << LETTER_BITS)


def profile(text: str | None) -> np.ndarray:
    """Square roots of the shares of all pairs of neighbouring classes, and of all letters outside ASCII, in the whole text."""
    counts = np.zeros(WIDTH * WIDTH + (1 << LETTER_BITS))
    data = np.frombuffer(("\n" + (text or "")).encode("utf-8", "replace"), np.uint8)
    for i in range(0, len(data) - 1, 1 << 20):
        classes = CLASSES[data[i : i + (1 << 20) + 1]]
        counts[: WIDTH * WIDTH] += np.bincount(classes[:-1] * WIDTH + classes[1:], minlength=WIDTH * WIDTH)
        counts[WIDTH * WIDTH :] += _letters(data[i : i + (1 << 20) + 3])
    return np.sqrt(counts / max(1, len(data) - 1)).astype(np.float32)


@dataclass
class QualityModel:
    """A projection and the labelled documents in it."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, profiles: np.ndarray) -> np.ndarray:
        latent = (profiles - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, texts: pd.Series) -> pd.Series:
        """The similarity-weighted share of label 1 among each text's neighbours; 0.5 if nothing was learned."""
        if not len(self.labels):
            return pd.Series(0.5, index=range(len(texts)))
        scores = []
        near = min(NEIGHBOURS, len(self.labels))
        for i in range(0, len(texts), BLOCK):
            latent = self.project(np.stack([profile(t) for t in texts.iloc[i : i + BLOCK]]))
            cosines = latent @ self.vectors.T
            best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            weights = np.maximum(np.take_along_axis(cosines, best, axis=1), 1e-6).astype(float)
            scores.append((weights * self.labels[best]).sum(axis=1) / weights.sum(axis=1))
        return pd.Series(np.clip(np.concatenate(scores), 0, 1) if scores else [], dtype=float)


def fit(profiles: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn the projection by subspace iteration; profiles are rows."""
    mean = profiles.mean(axis=0)
    centred = profiles - mean
    axes = np.random.default_rng(0).standard_normal((profiles.shape[1], DIMENSIONS)).astype(np.float32)
    for _ in range(6):
        axes = np.linalg.qr(centred.T @ (centred @ axes))[0]
    model = QualityModel(mean, axes, np.empty((0, DIMENSIONS)), labels.astype(float))
    model.vectors = model.project(profiles)
    return model


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from documents (doc_id, text) that ``labels`` (doc_id, quality) marks 1 for good or 0.

    Of the labels that are 0 or 1, the SAMPLE with the first hashes of their doc_id are used.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE).collect()
    chosen = spark.createDataFrame(chosen, "doc_id long, quality int")

    def profiles(texts: pd.Series) -> pd.Series:
        return pd.Series([profile(t).tobytes() for t in texts], dtype=object)

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("doc_id", "quality", F.pandas_udf(profiles, "binary")("text").alias("profile")).collect()
    if not rows:
        return QualityModel(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["profile"]))
    return fit(np.stack([np.frombuffer(r["profile"], np.float32) for r in rows]), np.array([r["quality"] for r in rows]))


def rate(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better) from the whole column text; null texts count as empty.

    A column that is named score already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return shared.value.score(texts)

    return docs.withColumn("score", F.pandas_udf(score, "double")("text"))
