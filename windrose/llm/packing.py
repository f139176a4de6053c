"""Packing documents into sequences of fixed length by patterns.

The lengths of all pieces form a histogram of at most one bin per length. A
non-negative least-squares fit finds how often each pattern of a few lengths
should repeat to use the histogram up. What rounding leaves over is packed by
best fit, again on counts. Pieces then take their places by their rank among
pieces of the same length, so no task and not the driver sees them all.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.llm.byte_bpe import byte_letters
from windrose.llm.chunks import ChunkEncoder
from windrose.session import new_work_dir, stage

#: Patterns that the fit may choose from, besides one for each pair of lengths that fills a sequence.
PATTERNS = 30_000
#: Steps of each fit, and how many fits follow each other, each on what the ones before left over.
STEPS, FITS = 300, 4
#: Pieces of equal length are ranked in groups of about this size.
RANKED = 100_000

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Run = tuple[int, int, int, int, int, int]


class FastBytes(ChunkEncoder):
    """Byte-level BPE ids of a ``tokenizers`` file, by the ranks that its vocabulary implies."""

    #: New chunks cost little here, so only the most recent ones are kept.
    CACHE = 1 << 21

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        plain = self.bpe.encode_ordinary
        return [
            np.array(self.bpe.encode(c, allowed_special="all") if "<|" in c else plain(c), "<u4").tobytes() for c in chunks
        ]


@lru_cache(maxsize=2)
def load(path: str) -> FastBytes:
    """The encoder of a tokenizer file, once per Python worker."""
    return FastBytes(path)


def pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, cut into pieces of ``size`` if there are more.

    Only the first piece of a cut document may be shorter. Returns row (of the document), doc_id, piece, start, length
    and ids_crc32.
    """
    end = np.uint32(end_id).tobytes()

    def checksums(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for ids in load(tokenizer).encode(texts.tolist()):
            ids += end
            first = (len(ids) // 4 - 1) % size + 1
            cuts = [0, *range(4 * first, len(ids) + 1, 4 * size)]
            rows.append((len(ids) // 4, [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]))
        return pd.DataFrame(rows, columns=["n", "crcs"])

    measured = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.pandas_udf(checksums, "n long, crcs array<long>")("text").alias("t"),
    )
    measured = stage(measured, new_work_dir(docs.sparkSession, "piece-lengths"))
    first = (F.col("t.n") - 1) % size + 1
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * size)
    return (
        measured.select("*", F.posexplode("t.crcs").alias("piece", "ids_crc32"))
        .withColumn("start", start.cast("long"))
        .select("row", "doc_id", "piece", "start", F.when(F.col("piece") == 0, first).otherwise(size).alias("length"), "ids_crc32")
    )


def _patterns(counts: np.ndarray, size: int) -> np.ndarray:
    """Rows of up to four lengths (0: none) that occur and fill a sequence but for a few tokens."""
    there = np.flatnonzero(counts)
    below = np.zeros(size + 1, np.int64)  # the largest length that occurs, up to each one
    below[there] = there
    below = np.maximum.accumulate(below)
    rng = np.random.default_rng(1)
    drawn = rng.choice(there, (PATTERNS, 3), p=counts[there] / counts.sum())
    drawn[: PATTERNS // 3, 1:] = 0
    drawn[PATTERNS // 3 : 2 * PATTERNS // 3, 2] = 0
    pairs = np.zeros((len(there), 3), np.int64)
    pairs[:, 0] = there
    drawn = np.vstack([pairs, drawn])
    drawn = drawn[drawn.sum(axis=1) <= size]
    drawn = np.hstack([drawn, below[size - drawn.sum(axis=1)][:, None]])
    full = drawn.sum(axis=1) >= size - size // 512
    return np.unique(np.sort(drawn[full], axis=1)[:, ::-1], axis=0)


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats of the patterns that come closest to the counts, by accelerated projected gradients."""
    here = patterns > 0
    lengths = patterns[here]
    owner = np.nonzero(here)[0]
    goal = counts.astype(float)
    goal[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, x[owner], len(counts))

    def pull(r: np.ndarray) -> np.ndarray:
        return np.bincount(owner, r[lengths], len(patterns))

    v = np.ones(len(patterns))
    for _ in range(20):  # the largest curvature, for the step's size
        v = pull(used(v))
        v /= (norm := np.linalg.norm(v))
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(STEPS):
        new = np.maximum(0, y - pull(used(y) - goal) / (1.05 * norm))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def plan(counts: np.ndarray, size: int) -> list[Run]:
    """Where pieces go, from the number of pieces of each length (index 0 to ``size``).

    Each entry (length, first, last, sequence, each, offset) places the pieces of one length with ranks from first up to
    last: ``each`` side by side in one sequence from ``offset`` on, beginning with ``sequence``.
    """
    left = counts.astype(np.int64).copy()
    runs: list[Run] = []
    sequences = 0

    def place(pattern: dict[int, int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length, each in pattern.items():
            rank = int(counts[length] - left[length])
            runs.append((length, rank, rank + times * each, sequences, each, offset))
            left[length] -= times * each
            offset += length * each
        sequences += times

    for _ in range(FITS):
        if not left.any() or not len(patterns := _patterns(left, size)):
            break
        repeats = np.rint(_fit(patterns, left))
        for i in np.argsort(-repeats, kind="stable"):
            lengths, each = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            times = min(int(repeats[i]), int((left[lengths] // each).min()))
            if times > 0:
                place(dict(zip(lengths.tolist(), each.tolist())), times)
    while left.any():  # best fit on what remains: the longest piece, then always the longest that still fits
        pattern: dict[int, int] = {}
        room = size
        while len(fitting := np.flatnonzero(left[: room + 1])):
            length = int(fitting[-1])
            each = min(room // length, int(left[length]))
            pattern[length] = each
            room -= length * each
            left[length] -= each  # so that the next search sees only what is free
        for length, each in pattern.items():
            left[length] += each
        place(pattern, min(int(left[length]) // each for length, each in pattern.items()))
    return runs


def pack(parts: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to pieces (row, piece, length and more) with lengths from 1 to ``size``."""
    spark = parts.sparkSession
    bins = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}
    counts = np.zeros(size + 1, np.int64)
    counts[list(bins)] = list(bins.values())
    runs = pa.table(list(np.array(plan(counts, size), np.int64).reshape(-1, 6).T), names=["length", "first", "last", "sequence", "each", "at"])
    runs = spark.createDataFrame(runs, "length int, first long, last long, sequence long, each int, at int")

    # Ranks among pieces of equal length: within groups dealt by hash, after the sizes of the groups before.
    groups = 64 + int(counts.max()) // RANKED
    parts = parts.withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    sizes = parts.groupBy("length", "group").count()
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "group").orderBy("row", "piece")
    ranked = parts.withColumn("rank", F.row_number().over(inside) - 1).join(sizes, ["length", "group"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))

    # The plan has a few entries for each length, whatever the number of documents.
    placed = ranked.join(F.broadcast(runs), "length").where("rank >= first and rank < last")
    nth = F.col("rank") - F.col("first")
    return placed.withColumns(
        {
            "sequence_id": F.col("sequence") + F.floor(nth / F.col("each")),
            "offset": F.col("at") + nth % F.col("each") * F.col("length"),
        }
    ).drop("group", "rank", "before", "first", "last", "sequence", "each", "at")


def packed_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents (doc_id long, text string) into few sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. A null or empty text
    has only its end id. Rows that share a doc_id are packed as separate documents.
    """
    packed = pack(pieces(docs, tokenizer, size, end_id), size)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")
