"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds labelled text. A document is cut
into phrases, each the longest stretch that occurs somewhere in that text. The
language that needs the fewest phrases, normalised to bits per letter, wins.
"""

from __future__ import annotations

import sys
from functools import cache
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.llm.chunks import batches

#: The bound of the training sample: texts per language, and letters taken from each of them.
TEXTS, LETTERS = 128, 200
#: Letters with a symbol of their own, the most frequent ones of the sample; the rest share so many symbols. Neighbours
#: in Unicode get different ones, so small alphabets stay whole and words of large scripts can be told apart.
ALPHABET, SHARED = 60, 64
#: Texts are parsed in stretches of this many symbols side by side; a phrase never crosses their borders.
STRETCH = 512

UNKNOWN = "und"


def _automaton(symbols: list[int], width: int) -> np.ndarray:
    """The suffix automaton of a text as a table: states by symbols, -1 where no such stretch occurs."""
    move, link, length = [{}], [-1], [0]
    last = 0
    for s in symbols:
        new, p = len(move), last
        move.append({}), link.append(0), length.append(length[last] + 1)
        while p >= 0 and s not in move[p]:
            move[p][s] = new
            p = link[p]
        if p >= 0:
            q = move[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                split = len(move)
                move.append(dict(move[q])), link.append(link[q]), length.append(length[p] + 1)
                while p >= 0 and move[p].get(s) == q:
                    move[p][s] = split
                    p = link[p]
                link[q] = link[new] = split
        last = new
    table = np.full((len(move), width), -1, np.int64)
    for state, moves in enumerate(move):
        table[state, list(moves)] = list(moves.values())
    return table


class LanguageModel:
    """The parse tables of all languages in one array, learned from a few texts of each."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        joined = {lang: " ".join(texts[lang]).lower() for lang in self.languages}
        points = np.concatenate([_points(t) for t in joined.values()]) if joined else np.empty(0, np.uint32)
        points = points[_letters()[points]]
        seen, counts = np.unique(points, return_counts=True)
        top = seen[np.argsort(-counts, kind="stable")[:ALPHABET]]
        # Symbols: 0 for padding, 1 for all that is no letter, 2 for letters unlike any in the sample, then the frequent
        # letters, then the shared symbols that the sample needs.
        self.frequent = {int(p): 3 + i for i, p in enumerate(top)}
        shared = np.unique(np.setdiff1d(seen, top) % SHARED)
        self.shared = np.full(SHARED, 2, np.uint8)
        self.shared[shared] = 3 + len(top) + np.arange(len(shared))
        self.width = 3 + len(top) + len(shared)
        starts, tables, self.bits = [], [], []
        size = 0
        for lang in self.languages:
            symbols = self.symbols(joined[lang])
            table = _automaton(symbols.tolist(), self.width)
            # One more state, for a symbol that occurs nowhere: it is a phrase of its own.
            table = np.vstack([table, np.full(self.width, -1)])
            first = np.where(table[0] >= 0, table[0], len(table) - 1)
            ends = table < 0  # the phrase ends, and the next one begins with this symbol
            table = np.where(ends, first, table)
            ends[0] = False
            table[:, 0], ends[:, 0] = np.arange(len(table)), False
            tables.append(((table + size) * self.width * 2 + ends).ravel())
            starts.append(size * self.width)
            size += len(table)
            self.bits.append(np.log2(len(symbols) + 1))
        self.starts = np.array(starts, np.int64)
        self.table = np.concatenate(tables).astype(np.int32) if tables else np.empty(0, np.int32)

    def symbols(self, text: str) -> np.ndarray:
        """A lower-cased text as symbols: all between two words is one blank, and blanks stand at both ends."""
        symbols = _lookup(self)[_points(f" {text} ")]
        blank = symbols == 1
        blank[1:] &= blank[:-1]
        blank[0] = False
        return symbols[~blank]

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Bits per symbol of every text in every language; infinite for texts without a letter."""
        out = np.full((len(texts), len(self.languages)), np.inf)
        for start, stop in batches(texts, 1 << 20):
            parts = [self.symbols((t or "").lower()) for t in texts[start:stop]]
            out[start:stop] = self._parse(parts)
        return out

    def _parse(self, parts: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(p) if len(p) > 1 else 0 for p in parts])  # a lone blank is no text
        lanes = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(parts)), lanes)
        grid = np.zeros((lanes.sum(), STRETCH), np.uint8)
        at = 0
        for part, n in zip(parts, lanes.tolist()):
            if n:
                grid[at : at + n].ravel()[: len(part)] = part
                at += n
        used = np.count_nonzero(grid, axis=1)
        order = np.argsort(-used, kind="stable")
        steps = np.ascontiguousarray(grid[order].T).astype(np.int64)
        active = np.searchsorted(-used[order], -np.arange(STRETCH), side="left")
        state = np.repeat(self.starts[:, None], len(owner), axis=1)
        phrases = np.ones(state.shape, np.int32)
        for step, n in zip(steps, active.tolist()):
            if not n:
                break
            to = self.table[state[:, :n] + step[:n]]
            phrases[:, :n] += to & 1
            state[:, :n] = to >> 1
        totals = np.zeros((len(self.languages), len(parts)))
        for i, row in enumerate(phrases):
            totals[i] = np.bincount(owner[order], row, len(parts))
        with np.errstate(divide="ignore", invalid="ignore"):
            bits = totals.T * np.array(self.bits) / sizes[:, None]
        bits[sizes == 0] = np.inf
        return bits

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """The best language of each text and how clearly it leads: 0.5 for a tie, towards 1 with distance."""
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        bits = self.entropies(texts.tolist())
        best = bits.argmin(axis=1)
        low = np.sort(bits, axis=1)[:, :2]
        known = np.isfinite(low[:, 0])
        if low.shape[1] == 1:
            score = known.astype(float)
        else:
            score = np.where(known, low[:, 1] / np.where(known, low.sum(axis=1), 1), 0)
        names = np.array([*self.languages, UNKNOWN], dtype=object)
        return pd.DataFrame({"lang_pred": names[np.where(known, best, -1)], "score": np.nan_to_num(score)})


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(p).isalpha() for p in range(sys.maxunicode + 1)), bool)


def _lookup(model: LanguageModel) -> np.ndarray:
    """Symbols of all code points, built once per process."""
    if model not in _lookups:
        points = np.arange(sys.maxunicode + 1)
        table = np.where(_letters(), model.shared[points % SHARED], 1).astype(np.uint8)
        table[list(model.frequent)] = list(model.frequent.values())
        _lookups[model] = table
    return _lookups[model]


#: Held weakly, as Python workers outlive the job and would keep its whole model.
_lookups: WeakKeyDictionary[LanguageModel, np.ndarray] = WeakKeyDictionary()


def learn(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (text string, lang string): up to TEXTS texts per language, chosen by hash.

    Of each text one stretch is read. Its place follows from the hash too, as many texts may open with the same header.
    Rows without a language, or without a letter in their text, teach nothing.
    """
    spark = labelled.sparkSession
    rows = labelled.where(r"lang is not null and text rlike '\\p{L}'").select("lang", "text", F.xxhash64("text").alias("hash"))
    # One text for each language and slot: small partial results however many rows a language has.
    chosen = rows.groupBy("lang", F.pmod("hash", F.lit(TEXTS)).alias("slot")).agg(F.min("hash").alias("hash"))
    chosen = spark.createDataFrame(chosen.select("lang", "hash").toArrow())
    places = F.greatest(F.length("text") - LETTERS + 1, F.lit(1))
    stretch = F.substring("text", F.pmod(F.xxhash64("hash"), places).cast("int") + 1, F.lit(LETTERS))
    # A stretch without a letter would teach nothing: then the text is read from its first letter on.
    first = F.substring(F.regexp_replace("text", r"^\P{L}+", ""), 1, LETTERS)
    stretch = F.when(stretch.rlike(r"\p{L}"), stretch).otherwise(first)
    sample = rows.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", stretch.alias("text"))
    texts: dict[str, dict[int, str]] = {}
    for r in sample.distinct().collect():
        texts.setdefault(r["lang"], {})[r["hash"]] = r["text"]
    return LanguageModel({lang: [own[k] for k in sorted(own)] for lang, own in texts.items()})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, a struct of lang_pred and score, to ``docs``; only the whole column text is looked at.

    A null text or one without letters gets ``und`` and the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    # Called nondeterministic so that a filter on the result doesn't make Spark parse every text twice.
    found = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    return docs.withColumn("language", found("text"))
