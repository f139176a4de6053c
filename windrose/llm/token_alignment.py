"""Aligning the tokens of two tokenizers by the bytes that they stand for.

Tokens of both that end at the same byte are linked. Of two linked tokens, one
is the end of the other, so the two vocabularies alone say which pairs can occur.
A minimal perfect hash numbers these pairs, which makes the corpus-wide counts a
dense vector of fixed size: every task fills one, and they are summed in a tree.
A second pass aligns the documents again and looks their links up.

Texts are worked on by their distinct chunks, at whose borders tokens of both
tokenizers always end.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from windrose.llm.byte_bpe import ByteBpe
from windrose.llm.chunks import RARE_SPACE, batches
from windrose.session import new_work_dir, stage

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the word behind it. A chunk goes on over white space that may join the word before it.
CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:(?![ \t\n])[{_SPACE}]+[^{_SPACE}]*)*|[{_SPACE}]+")
#: What a text of single blanks and line breaks between words doesn't have; such a text is split faster.
UNEVEN = ("  ", " \n", "\n ", "\n\n", "\t", "\x0b", "\x0c", "\r")
#: Characters of text worked on at a time, and those of known chunks after which all are forgotten.
BATCH, KNOWN = 1 << 20, 1 << 24
#: Counts that travel together, and branches of the tree in which vectors are summed.
SEGMENT, BRANCHES = 1 << 14, 64
#: What is kept of a chunk: tokens of both tokenizers, links, links that are their second token's most frequent, counts.
SUMS = ("n_a", "n_b", "n_links", "n_best", "count_sum")


class PerfectHash:
    """Numbers distinct keys from 0 on without gaps. On each level, keys that share a place go on to the next."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels, left, done = np.empty(len(keys), np.uint64), [], keys.astype(np.uint64), 0
        while len(left):
            places = np.full(2 * len(left), -1, np.int32)
            at = self._place(left, len(self.levels), len(places))
            alone = np.bincount(at, minlength=len(places))[at] == 1
            places[at[alone]] = done + np.arange(alone.sum())
            self.keys[done : done + alone.sum()] = left[alone]
            self.levels.append(places)
            left, done = left[~alone], done + alone.sum()

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (keys + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return ((x ^ x >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. Raises KeyError if one of them isn't known."""
        keys = keys.astype(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        for level, places in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            found[left] = places[self._place(keys[left], level, len(places))]
        if (found < 0).any() or (self.keys[found] != keys).any():
            raise KeyError("a pair of tokens that the vocabularies rule out")
        return found


class Aligner:
    """Two tokenizers: byte-level BPE, and pieces with a byte fallback that put a blank before each text."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.a = ByteBpe(byte_bpe)
        self.a.special, self.a.split_special = {}, None  # their strings are plain text here
        self.b = SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(c in name[1:].lstrip("▁") for name in names for c in "▁\t\n"):
            raise ValueError("the pieces of this model go over the borders of words")
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.a_size, self.b_size = (np.array([len(x) for x in side]) for side in (self.a.bytes, self.b_bytes))
        # Each id as it is written within a group, and at its end: "1,", "1|", ..., then "1,", "1;", ...
        self.b_names = 2 * len(self.a.bytes)
        self.names = [f"{i}{end}" for ends, side in ((",|", self.a.bytes), (",;", self.b_bytes)) for i in range(len(side)) for end in ends]
        self.pairs = PerfectHash(self._possible())
        self.known: dict[str, int] = {}
        self.turn = 0
        self.forget()

    def _possible(self) -> np.ndarray:
        """All pairs of tokens of which one ends with the other."""
        by_bytes: tuple[dict[bytes, list[int]], ...] = ({}, {})
        for ids, side in zip(by_bytes, (self.a.bytes, self.b_bytes)):
            for i, token in enumerate(side):
                ids.setdefault(token, []).append(i)
        found = [
            (a << 20 | b) for token, own in by_bytes[0].items() for k in range(len(token)) for b in by_bytes[1].get(token[k:], ()) for a in own
        ]
        found += [
            (a << 20 | b) for token, own in by_bytes[1].items() for k in range(1, len(token)) for a in by_bytes[0].get(token[k:], ()) for b in own
        ]
        return np.unique(np.array(found, np.int64))

    def forget(self) -> None:
        self.known.clear()
        self.groups: list[str] = []
        self.odd: set[int] = set()
        self.sizes = np.empty((0, 3), np.int64)  # per known chunk: tokens of both tokenizers, links
        self.slots = np.empty(0, np.int64)  # the numbers of the pairs that these links join
        self.held = 0
        self.turn += 1

    @staticmethod
    def split(text: str) -> list[str]:
        """The chunks of a text with a blank before it; chunks of a blank and a word are named by the word alone."""
        even = text[0] not in " \n" and text[-1] not in " \n" and not any(blanks in text for blanks in UNEVEN)
        if even and (text.isascii() or not RARE_SPACE.search(text)):
            return text.replace("\n", " \n").split(" ")
        return [c[1:] if c[0] == " " and len(c) > 1 and c[1] not in " \t\n" else c for c in CHUNKS.findall(" " + text)]

    def _learn(self, names: list[str], grouped: bool) -> None:
        """Align new chunks. One whose bytes the pieces don't give back is odd and has no links."""
        chunks = [name if name[0] in " \t\n" else f" {name}" for name in names]
        a = self.a.encode_chunks(chunks)
        # The blank that the model puts first is the chunk's own, or else a token without a partner.
        b = self.b.encode([chunk.removeprefix(" ") for chunk in chunks], num_threads=1)
        for i, chunk in enumerate(chunks):
            if chunk[0] != " ":
                b[i] = b[i][1:]
            elif len(chunk) == 1:  # an empty text would have no blank
                b[i] = self.b.encode("a ")[1:]
            if b"".join(map(self.b_bytes.__getitem__, b[i])) != chunk.encode("utf-8", "replace"):
                self.odd.add(len(self.known) + i)
                a[i], b[i] = b"", []
        a_ids = np.frombuffer(b"".join(a), "<u4").astype(np.int64)
        b_ids = np.fromiter(chain.from_iterable(b), np.int64)
        a_stops, b_stops = np.cumsum([len(ids) // 4 for ids in a]), np.cumsum([len(ids) for ids in b])
        a_ends, b_ends = np.cumsum(self.a_size[a_ids]), np.cumsum(self.b_size[b_ids])
        ends = np.zeros((2, (a_ends[-1] if len(a_ends) else 0) + 1), bool)
        ends[0, a_ends], ends[1, b_ends] = True, True
        a_last, b_last = ends[1, a_ends], ends[0, b_ends]  # whether a token is the last of its group
        stops = np.concatenate([[0], np.cumsum(a_last)])[a_stops]
        self.slots = np.concatenate([self.slots, self.pairs.get(a_ids[a_last] << 20 | b_ids[b_last])])
        self.sizes = np.concatenate([self.sizes, np.diff(np.column_stack([a_stops, b_stops, stops]), axis=0, prepend=0)])
        self.known.update(zip(names, range(len(self.known), len(self.known) + len(names))))
        self.held += sum(map(len, names)) + 20 * len(names)
        if grouped:
            # Groups alternate between the tokenizers: each token moves back by those of the other one before it.
            a_before, b_before = np.flatnonzero(a_last) + 1, np.concatenate([[0], np.flatnonzero(b_last) + 1])
            order = np.empty(len(a_ids) + len(b_ids), np.int64)
            order[np.arange(len(a_ids)) + b_before[np.cumsum(a_last) - a_last]] = 2 * a_ids + a_last
            order[np.arange(len(b_ids)) + a_before[np.cumsum(b_last) - b_last]] = self.b_names + 2 * b_ids + b_last
            tokens, start = list(map(self.names.__getitem__, order.tolist())), 0
            for stop in (a_stops + b_stops).tolist():
                self.groups.append("".join(tokens[start:stop]))
                start = stop

    def chunks(self, texts: list[str | None], grouped: bool) -> Iterator[list[list[int]]]:
        """For batches of texts, the places of their chunks in ``sizes`` and ``groups``.

        A text that is missing, empty or not given back by the pieces has none.
        """
        for start, stop in batches(texts, BATCH):
            if self.held > KNOWN:
                self.forget()
            split = [self.split(text) if text else [] for text in texts[start:stop]]
            if new := list(set(chain.from_iterable(split)).difference(self.known)):
                self._learn(new, grouped)
            places = [list(map(self.known.__getitem__, own)) for own in split]
            yield [[] if self.odd and not self.odd.isdisjoint(own) else own for own in places]


@lru_cache(maxsize=1)
def load(byte_bpe: str, pieces: str) -> Aligner:
    """The two tokenizers, once per Python worker."""
    return Aligner(byte_bpe, pieces)


def _segments(vector: np.ndarray, branch: int) -> pd.DataFrame:
    """A vector in rows, without those that hold only zeros."""
    rows = [(i // SEGMENT, branch, vector[i : i + SEGMENT]) for i in range(0, len(vector), SEGMENT)]
    return pd.DataFrame([(i, b, part.tobytes()) for i, b, part in rows if part.any()], columns=["segment", "branch", "counts"])


SEGMENTS = "segment int, branch int, counts binary"


def _add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the vectors of each segment."""
    sums: dict[int, np.ndarray] = {}
    for frame in frames:
        for segment, counts in zip(frame["segment"], frame["counts"]):
            own = np.frombuffer(counts, np.int64)
            sums[segment] = sums[segment] + own if segment in sums else own
    yield pd.DataFrame([(i, 0, v.tobytes()) for i, v in sums.items()], columns=["segment", "branch", "counts"])


def link_counts(docs: DataFrame, byte_bpe: str, pieces: str) -> np.ndarray:
    """How often each possible pair of tokens is linked in all texts, by the pair's number in ``Aligner.pairs``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = load(byte_bpe, pieces)
        aligner.forget()
        total = np.zeros(len(aligner.pairs.keys), np.int64)
        for frame in frames:
            for places in aligner.chunks(frame["text"].tolist(), grouped=False):
                times = np.bincount(np.fromiter(chain.from_iterable(places), np.int64), minlength=len(aligner.sizes))
                total += np.bincount(aligner.slots, np.repeat(times, aligner.sizes[:, 2]), len(total)).astype(np.int64)
        yield _segments(total, TaskContext.get().partitionId() % BRANCHES)

    sums = docs.select("text").mapInPandas(count, SEGMENTS)
    sums = sums.repartition("segment", "branch").mapInPandas(_add, SEGMENTS).repartition("segment").mapInPandas(_add, SEGMENTS)
    sums = stage(sums, new_work_dir(docs.sparkSession, "link-counts"))
    # As many as the vocabularies make possible, whatever the corpus.
    found = {row["segment"]: np.frombuffer(row["counts"], np.int64) for row in sums.toLocalIterator()}
    none = np.zeros(SEGMENT, np.int64)
    return np.concatenate([found.get(i, none) for i in range(max(found, default=0) + 1)])


def align_documents(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Align the tokens of each text (doc_id, text) in two tokenizers: files of a byte-level BPE and a piece model.

    Both read the text with a blank before it; special tokens count as plain text. Their tokens are cut into groups where
    both end at the same byte, and the last two tokens of a group are linked. A pair's count is its number of links in
    all texts. Texts that are null, empty or not given back byte by byte by both tokenizers have no tokens and don't count.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of their second
    token), count_sum (over the links), groups ("a1,a2|b1;a3|b2,b3": the ids group by group, empty without tokens) and
    groups_sha256 (of groups, empty without tokens). Rows that share a doc_id stay separate rows.
    """
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(link_counts(docs, byte_bpe, pieces))
    report = F.pandas_udf(
        _reporter(byte_bpe, pieces, lambda: counts.value), f"{', '.join(f'{c} long' for c in SUMS)}, groups string, groups_sha256 string"
    )
    found = docs.select("doc_id", report("text").alias("found"))
    return found.select("doc_id", "found.n_a", "found.n_b", F.col("found.n_links").alias("n_groups"), *(f"found.{c}" for c in (*SUMS[2:], "groups", "groups_sha256")))


def _reporter(byte_bpe: str, pieces: str, counts: Callable[[], np.ndarray]) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner, count = load(byte_bpe, pieces), counts()
        aligner.forget()
        second = (aligner.pairs.keys & np.uint64(0xFFFFF)).astype(np.int64)
        count = np.pad(count, (0, max(0, len(second) - len(count))))[: len(second)]
        highest = np.zeros(len(aligner.b_bytes), np.int64)
        np.maximum.at(highest, second, count)
        best = count == highest[second]
        turn, sums = -1, np.empty((0, len(SUMS)), np.int64)  # SUMS of each known chunk
        for texts in batches:
            rows: list[tuple] = []
            for places in aligner.chunks(texts.tolist(), grouped=True):
                if turn != aligner.turn:
                    turn, sums = aligner.turn, sums[:0]
                if len(sums) < len(aligner.sizes):
                    sizes = aligner.sizes[len(sums) :]
                    slots, ends = aligner.slots[sums[:, 2].sum() :], np.cumsum(sizes[:, 2])
                    totals = [np.concatenate([[0], np.cumsum(values[slots])]) for values in (best, count)]
                    sums = np.concatenate([sums, np.column_stack([sizes, *(total[ends] - total[ends - sizes[:, 2]] for total in totals)])])
                for own in places:
                    groups = "".join(map(aligner.groups.__getitem__, own))[:-1]
                    rows.append((*sums[own].sum(axis=0).tolist(), groups, sha256(groups.encode()).hexdigest() if own else ""))
            yield pd.DataFrame(rows, columns=[*SUMS, "groups", "groups_sha256"])

    return report
