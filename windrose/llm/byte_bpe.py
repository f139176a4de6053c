"""Byte-level BPE by speculation and verification.

A greedy longest-match pass proposes tokens for every word. A proposal equals
the exact BPE result if each token is what BPE makes of its own bytes and no
merge would ever cross the border of two neighbouring tokens; both are checked
for whole batches of words at once. Only words that fail the check are merged
pair by pair.

The result equals that of the ``tokenizers`` library for the same file
(byte-level BPE, no normaliser, no prefix space).
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.llm.chunks import ChunkEncoder

#: Splits a text into words before merging; ``White_Space`` is what the tokenizer file means by ``\s``.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NEVER = np.int32(2**31 - 1)


class IntMap:
    """A read-only hash map from non-negative int64 keys to int32 values, looked up by whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        bits = max(4, int(len(keys) * 4).bit_length())
        self.shift, self.mask, self.missing = np.uint64(64 - bits), (1 << bits) - 1, missing
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, missing, np.int32)
        slot = self._slot(keys)
        left = np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] < 0]
            _, first = np.unique(slot[free], return_index=True)
            won = free[first]
            self.keys[slot[won]], self.values[slot[won]] = keys[won], values[won]
            left = np.setdiff1d(left, won, assume_unique=True)
            slot[left] = (slot[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], np.int32(self.missing))
        left = np.flatnonzero((found != keys) & (found >= 0))
        while len(left):
            slot[left] = (slot[left] + 1) & self.mask
            found = self.keys[slot[left]]
            hit = found == keys[left]
            out[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (found >= 0)]
        return out


def byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: printable Latin-1 as itself, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe(ChunkEncoder):
    """Encoder and decoder of one tokenizer file."""

    #: Failing words of up to this many bytes are merged together, longer ones one by one.
    WIDE = 64

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for text, i in vocab.items():
            if text not in self.special:
                self.bytes[i] = bytes(letters[c] for c in text)
        for text, i in self.special.items():
            self.bytes[i] = text.encode()
        self.byte_id = np.zeros(256, np.int32)
        for i in vocab.values():
            if len(self.bytes[i]) == 1:
                self.byte_id[self.bytes[i][0]] = i

        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.rank_of_pair = IntMap(left << 20 | right, np.arange(len(pairs), dtype=np.int32), NEVER)
        # How each token came about: its two halves and the rank of the merge that made it.
        self.left, self.right = np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.made = np.full(size, -1, np.int32)
        self.left[self.merged], self.right[self.merged], self.made[self.merged] = left, right, np.arange(len(pairs))

        self._grow_trie([i for t, i in vocab.items() if t not in self.special])
        # A token is sound if BPE makes it of its own bytes: sound halves, which nothing merges across any earlier.
        self.sound = np.ones(size, bool)
        self.sound[self.merged] = self.apart(left, right, np.arange(len(pairs), dtype=np.int32))
        for t, a, b in zip(self.merged.tolist(), left.tolist(), right.tolist()):
            self.sound[t] &= self.sound[a] & self.sound[b]

    def _grow_trie(self, tokens: list[int]) -> None:
        child: dict[int, int] = {}
        token_at = [-1]
        for i in tokens:
            node = 0
            for b in self.bytes[i]:
                node = child.setdefault(node << 8 | b, len(token_at))
                if node == len(token_at):
                    token_at.append(-1)
            token_at[node] = i
        self.token_at = np.array(token_at, np.int32)
        self.child = IntMap(np.fromiter(child, np.int64), np.fromiter(child.values(), np.int32), -1)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For tokens ``a[i]`` followed by ``b[i]``: whether no merge crosses their border (before rank ``until[i]``).

        While BPE builds the two tokens, the border lies between a right edge of ``a``'s parts and a left edge of
        ``b``'s. Such a pair merges if its rank comes before the merges that use up its left part, and not after those
        that use up its right part (of equal pairs, the leftmost merges first).
        """
        good = np.ones(len(a), bool)
        rows, x = np.arange(len(a)), a.astype(np.int64)
        x_ends = np.full(len(a), NEVER) if until is None else until
        first_y_ends = x_ends
        while len(rows):
            at, y, y_ends = np.arange(len(rows)), b[rows].astype(np.int64), first_y_ends[rows]
            while len(at):
                rank = self.rank_of_pair.get(x[at] << 20 | y)
                good[rows[at[(rank < x_ends[at]) & (rank <= y_ends) & (rank != NEVER)]]] = False
                y_ends, y = self.made[y], self.left[y].astype(np.int64)
                at, y, y_ends = at[y >= 0], y[y >= 0], y_ends[y >= 0]
            x_ends, x = self.made[x], self.right[x].astype(np.int64)
            more = (x >= 0) & good[rows]
            rows, x, x_ends = rows[more], x[more], x_ends[more]
        return good

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each non-empty word, as little-endian 32-bit integers."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        end_of = np.repeat(ends, lengths)

        # Speculate: the longest token from every position on, then those that a word's start leads to.
        at = np.arange(len(data))
        best, length, node = self.byte_id[data], np.ones(len(data), np.int64), self.child.get(data)
        depth = 1
        while len(at):
            inside = at + depth < end_of[at]
            at, node = at[inside], node[inside]
            node = self.child.get(node.astype(np.int64) << 8 | data[at + depth])
            at, node = at[node >= 0], node[node >= 0]
            depth += 1
            token = self.token_at[node]
            whole = token >= 0
            best[at[whole]], length[at[whole]] = token[whole], depth
        taken = np.zeros(len(data), bool)
        at = ends - lengths
        while len(at):
            taken[at] = True
            step = at + length[at]
            at = step[step < end_of[at]]
        tokens = best[taken]
        word_of = np.repeat(np.arange(len(words)), lengths)[taken]

        # Verify every token and every pair of neighbours.
        fails = np.zeros(len(words), bool)
        fails[word_of[~self.sound[tokens]]] = True
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, which = np.unique(tokens[inner].astype(np.int64) << 20 | tokens[inner + 1], return_inverse=True)
        fails[word_of[inner[~self.apart(pairs >> 20, pairs & 0xFFFFF)[which]]]] = True

        ids = tokens.astype("<u4").tobytes()
        stops = np.cumsum(np.bincount(word_of, minlength=len(words))) * 4
        out = [ids[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]
        self._merge(words, np.flatnonzero(fails), lengths, out)
        return out

    def _merge(self, words: list[bytes], which: np.ndarray, lengths: np.ndarray, out: list[bytes]) -> None:
        """Exact merging of the words ``which``, in groups of like length."""
        low = 0
        for high in (8, 12, 16, 24, 32, self.WIDE):
            group = which[(lengths[which] > low) & (lengths[which] <= high)]
            low = high
            if len(group):
                grid = np.frombuffer(b"".join(words[i].ljust(high, b"\0") for i in group), np.uint8).reshape(-1, high)
                ids = np.where(np.arange(high) < lengths[group, None], self.byte_id[grid], -1)
                for i, row, n in zip(group.tolist(), *self._merge_rows(ids)):
                    out[i] = row[: 4 * n]
        for i in which[lengths[which] > self.WIDE].tolist():
            out[i] = self._merge_long(words[i])

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = np.where((a < 0) | (b < 0), 0, a.astype(np.int64) << 20 | b)
        return np.where((a < 0) | (b < 0), NEVER, self.rank_of_pair.get(pair.ravel()).reshape(pair.shape))

    def _merge_rows(self, ids: np.ndarray) -> tuple[list[bytes], list[int]]:
        """Merge the best pair of every row at once until no row has one; rows are padded with -1."""
        done = ids.copy()
        rows = np.arange(len(ids))
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        columns = np.arange(ids.shape[1])
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            live = best != NEVER
            done[rows[~live]] = ids[~live]
            rows, ids, ranks, at, best = rows[live], ids[live], ranks[live], at[live], best[live]
            if not len(rows):
                break
            k = np.arange(len(rows))
            ids[k, at] = self.merged[best]
            shift = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            ids = np.take_along_axis(ids, shift, axis=1)
            ids[:, -1] = -1
            ranks = np.take_along_axis(ranks, np.minimum(shift[:, :-1], len(columns) - 2), axis=1)
            ranks[:, -1] = NEVER
            ranks[k, at] = self._ranks(ids[k, at], ids[k, np.minimum(at + 1, len(columns) - 1)])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self._ranks(ids[before, at[before] - 1], ids[before, at[before]])
        sizes = (done >= 0).sum(axis=1).tolist()
        return [row.tobytes() for row in done.astype("<u4")], sizes

    def _merge_long(self, word: bytes) -> bytes:
        """Exact merging of one long word with a heap of its pairs."""
        ids = self.byte_id[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self._ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r != NEVER]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids):
                    pair = (ids[k], ids[after[k]])
                    if pair not in known:
                        known[pair] = int(self.rank_of_pair.get(np.array([pair[0] << 20 | pair[1]]))[0])
                    if known[pair] != NEVER:
                        heapq.heappush(heap, (known[pair], k, *pair))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words: list[bytes] = []
        parts: list[int | list[int]] = []  # per chunk: positions in words, or special ids as negative numbers
        for chunk in chunks:
            if chunk.isalpha() or chunk[0] == " " and chunk[1:].isalpha():  # a single word, as most are
                parts.append(len(words))
                words.append(chunk.encode())
                continue
            own = []
            for piece in self.split_special.split(chunk) if self.split_special else [chunk]:
                if piece in self.special:
                    own.append(-1 - self.special[piece])
                else:
                    for word in WORDS.findall(piece):
                        own.append(len(words))
                        words.append(word.encode())
            parts.append(own)
        ids = self.encode_words(words)
        return [
            ids[own] if isinstance(own, int) else b"".join([ids[p] if p >= 0 else np.uint32(-1 - p).tobytes() for p in own])
            for own in parts
        ]

    def decode(self, ids: bytes) -> str:
        """The text of ids that ``encode`` has made."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder of a tokenizer file, once per Python worker."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids``: the token ids of each text as little-endian unsigned 32-bit integers in one binary.

    A null or empty text has no ids. All other columns stay; an older column named ``ids`` is replaced.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(load(tokenizer).encode(texts.tolist())), dtype=object)

    return docs.withColumn(ids, encode(F.col(text)))


def decode_documents(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: what the ids in the binary column ``ids`` stand for; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([load(tokenizer).decode(r or b"") for r in rows], dtype=object)

    return docs.withColumn(text, decode(F.col(ids)))


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 of its ids and of the text decoded from them.

    Null texts count as empty. Rows that share a doc_id stay separate rows.
    """
    docs = decode_documents(encode_documents(docs.select("doc_id", "text"), tokenizer), tokenizer)
    return docs.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
