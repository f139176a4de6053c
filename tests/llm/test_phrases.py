"""Phrase collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from windrose.llm import phrases


def expected(rows, least, top, explained=100):
    """The same by counting each phrase on its own."""
    counts, words = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            own.update(tuple(found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[i : i + k]
            for p, a in candidates.items()
            for k in range(2, len(p))
            for i in range(len(p) - k + 1)
            if 100 * a >= explained * f[p[i : i + k]]
        }
        best = []
        for p, a in candidates.items():
            if p not in covered:
                cuts = [(1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_texts():
    rng = random.Random(3)
    common = "the of and river Stone über lamp x_y \x01 \x1f".split(" ")
    fixed = ["New York City hall", "of  the\tother", "one two three four five six seven", "New York"]
    rows = []
    for i in range(300):
        parts = []
        for _ in range(rng.randrange(40)):
            parts.append(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(common))
            parts.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!?", "\xa0"]))
        rows.append(("".join(parts), rng.choice(["en", "en", "fr", None])))
    return rows + [(None, "en"), ("", None), ("...", "de"), (" ", "es"), ("a " * 30_000, "en"), rows[0], rows[0]]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "'w' as w1", "'p' as phrase").repartition(4)
    assert sorted(map(tuple, phrases.collocations(docs, 10, 40).collect())) == expected(rows, 10, 40)
    assert sorted(map(tuple, phrases.collocations(docs, 3, 5, 60).collect())) == expected(rows, 3, 5, 60)


def test_small_batches_and_a_full_filter_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_BITS", 64)
    rows = [r for r in made_up_texts() if len(r[0] or "") < 10_000]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, phrases.collocations(docs, 5, 100).collect())) == expected(rows, 5, 100)


def test_parts_end_where_pieces_do(monkeypatch):
    monkeypatch.setattr(phrases, "BATCH", 10)
    text = "one two three four. five six seven, eight nine ten eleven twelve thirteen"
    parts = list(phrases._parts(text))
    assert "".join(parts) == text and len(parts) == 3 and all(p[-1] in ".," for p in parts[:-1])


def test_scores_are_exact_beyond_64_bits(spark):
    value = spark.sql(
        "select (1000 * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
        " from values (9999999999999L, 99999999999999L, 99999999999L, 9999999999989L) as t(a, n, l, r)"
    ).first()[0]
    assert value == 1000 * 9999999999999 * 99999999999999 // (99999999999 * 9999999999989)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_windows_are_handed_over_in_small_frames():
    text = " ".join(f"word{i}" for i in range(2 * phrases.ROWS + 5))
    everything = np.full(1, 2**64 - 1, np.uint64)
    frames = list(phrases._window_counter(lambda: everything)(iter([pd.DataFrame({"lang": ["en"], "text": [text]})])))
    assert max(map(len, frames)) <= phrases.ROWS
    assert sum(frame["n"].sum() for frame in frames) == 2 * phrases.ROWS + 5
