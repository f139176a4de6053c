"""Token files in Simple-8b, a word-aligned integer code.

Every 64-bit word holds a selector in its lowest four bits and, above them, as
many ids as fit at one width. One selector is the escape for an id that is
wider than all others. Words restart every BLOCK ids and each segment lists
where its blocks begin, so blocks are packed and unpacked side by side.

A segment is a row of a Parquet file: the documents it holds, their lengths,
the block offsets and the words. Segments stand in ascending order of doc_id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from windrose.llm.byte_bpe import byte_letters
from windrose.llm.chunks import ChunkEncoder

#: Ids per word for each selector; an id then has 60 // count bits. The last is the escape.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BLOCK = 512
#: A segment ends with the document that brings it to so many ids.
SEGMENT = 1 << 18

SEGMENTS = "part int, before long, doc_ids array<long>, lengths array<long>, offsets array<int>, words binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words for ids below 2**60, and where each block of BLOCK ids begins in them."""
    n = len(ids)
    ids = ids.astype(np.uint64)
    # The longest run from each id on that fits one word, never past its block.
    left = BLOCK - np.arange(n) % BLOCK
    left = np.minimum(left, n - np.arange(n))
    selector = np.full(n, len(COUNTS) - 1, np.uint8)
    top = ids.copy()  # the largest of the next `width` ids
    width = 1
    for s in range(len(COUNTS) - 2, -1, -1):
        while width < COUNTS[s]:
            step = min(width, COUNTS[s] - width)
            top[: n - step] = np.maximum(top[: n - step], top[step:])
            width += step
        selector[(left >= width) & (top < np.uint64(1 << 60 // width))] = s
    counts = np.array(COUNTS)
    taken = np.zeros(n, bool)
    at = np.arange(0, n, BLOCK)
    stop = np.minimum(at + BLOCK, n)
    while len(at):
        taken[at] = True
        at = at + counts[selector[at]]
        at, stop = at[at < stop], stop[at < stop]
    starts = np.flatnonzero(taken)
    selector = selector[starts]
    words = selector.astype(np.uint64)
    for s, count in enumerate(COUNTS):
        mine = np.flatnonzero(selector == s)
        for i in range(count):
            words[mine] |= ids[starts[mine] + i] << np.uint64(4 + i * (60 // count))
    return words, np.searchsorted(starts, np.arange(0, n, BLOCK)).astype(np.int32)


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` put into these words (all of a segment's, or those of whole blocks)."""
    selector = (words & np.uint64(15)).astype(np.int64)
    counts = np.array(COUNTS)[selector]
    starts = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.uint64)
    for s, count in enumerate(COUNTS):
        mine = np.flatnonzero(selector == s)
        bits = 60 // count
        for i in range(count):
            ids[starts[mine] + i] = (words[mine] >> np.uint64(4 + i * bits)) & np.uint64((1 << bits) - 1)
    return ids


class WordBpe(ChunkEncoder):
    """The ids of a tokenizer file that lower-cases and drops white space, by the ``tokenizers`` library.

    Plain words go straight to the library's BPE model; all else takes its whole path.
    """

    #: Characters outside Latin-1, whose lower case or normal form may depend on more than themselves, and separators
    #: that Python takes for white space but the tokenizer doesn't.
    RARE = regex.compile(r"[^\x00-\x1b\x20-\x84\x86-\x9f\xa1-\xff]")
    WORDS = regex.compile(r"\P{White_Space}+")
    PIECES = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def split(self, text: str) -> list[str]:
        if not self.RARE.search(text):
            return text.lower().split()
        return [word if self.RARE.search(word) else word.lower() for word in self.WORDS.findall(text)]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        out = []
        for chunk in chunks:
            if "'" in chunk or "<|" in chunk or self.RARE.search(chunk):
                ids = self.whole.encode(chunk, add_special_tokens=False).ids
            else:
                pieces = [chunk] if chunk.isalpha() else self.PIECES.findall(chunk)
                if not (chunk.isascii() and chunk.isprintable()):  # bytes that the vocabulary writes as other letters
                    pieces = [p.encode().decode("latin-1").translate(self.letters) for p in pieces]
                ids = [token.id for p in pieces for token in self.model.tokenize(p)]
            out.append(np.array(ids, "<u4").tobytes())
        return out


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The encoder of a tokenizer file, once per Python worker."""
    return WordBpe(path)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Write the ids of all texts, each followed by ``end_id``, to new token files in ``folder``.

    ``docs`` has doc_id (long) and text (string). A null or empty text leaves only its end id. Documents stand in
    ascending order of doc_id, null first; rows that share one stand side by side.
    """
    end = np.uint32(end_id).tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []

        def close() -> pd.DataFrame:
            nonlocal before
            lengths = [len(x) // 4 for x in ids]
            words, offsets = pack(np.frombuffer(b"".join(ids), "<u4"))
            row = (part, before, list(doc_ids), lengths, offsets, words.astype("<u8").tobytes())
            before += sum(lengths)
            doc_ids.clear(), ids.clear()
            return pd.DataFrame([row], columns=["part", "before", "doc_ids", "lengths", "offsets", "words"])

        held = 0
        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"].astype(object), load(tokenizer).encode(batch["text"].tolist())):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(tokens + end)
                held += len(ids[-1]) // 4
                if held >= SEGMENT:
                    held = 0
                    yield close()
        if ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Ids are packed already; compressing them again gains nothing.
    ordered.mapInPandas(segments, SEGMENTS).write.option("compression", "none").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it) and token_ids (array)."""
    return _documents(spark, folder, "token_ids array<long>", lambda ids: ids.astype(np.int64))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of token files: doc_id, start, n_tokens, and the CRC-32 of its ids as 32-bit integers."""
    return _documents(spark, folder, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _documents(spark: SparkSession, folder: str, column: str, value) -> DataFrame:
    stored = spark.read.parquet(folder)
    # One row for each part of the files, so one task can sum them.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack(np.frombuffer(row.words, "<u8"))
                ends = np.cumsum(np.asarray(row.lengths, np.int64))
                starts = ends - row.lengths
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(row.doc_ids, "Int64") if None in row.doc_ids else row.doc_ids,
                        "start": starts + row.before,
                        "n_tokens": row.lengths,
                        column.split()[0]: [value(ids[a:b]) for a, b in zip(starts, ends)],
                        "part": row.part,
                    }
                )

    found = stored.mapInPandas(documents, f"doc_id long, start long, n_tokens long, {column}, part int")
    return found.join(F.broadcast(bases), "part").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", column.split()[0])
