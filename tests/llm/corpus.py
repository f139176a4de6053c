"""Small made-up documents for the tests of this folder."""

from __future__ import annotations

import random

WORDS = "river stone lamp cloud garden seven winter paper Orange bridge metal quiet señal über 42 x_y".split()


def documents() -> list[tuple[int | None, str | None]]:
    """(doc_id, text): copies, near copies of all degrees, repeated ids, odd and very long texts."""
    rng = random.Random(7)
    rows: list[tuple[int | None, str | None]] = []
    for family in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.choice([6, 40, 200]))]
        for _ in range(rng.choice([1, 4, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 5, len(base) // 20, len(base) // 4])):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append((len(rows) * 3 % 101 + 1000 * family, " ".join(words)))
    odd = [None, "", " \n\t ", "one", "one", "ONE", "one two three", "one two  three", "one two three", "x" * 5000, "a b " * 20_000]
    rows += [(5000 + i, text) for i, text in enumerate(odd)]
    return rows + [rows[3], rows[3], (rows[4][0], "another text under a used id"), (None, "no id at all"), (None, "no id at all")]


def frame(spark, rows=None, extra: bool = True):
    """Documents as a DataFrame, with extra columns whose names operators might use themselves."""
    rows = documents() if rows is None else rows
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return df.selectExpr("*", "'x' as row", "1 as kept", "cast(null as string) as lang") if extra else df
