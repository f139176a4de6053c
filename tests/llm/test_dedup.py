"""Duplicate detection against plain Python over all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import documents, frame
from windrose.llm import near_dedup
from windrose.llm.components import connected_components
from windrose.llm.exact_dedup import exact_copies
from windrose.llm.near_dedup import near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_of(n, linked):
    """The smallest member of each one's component."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def chained_documents():
    """Texts that change word by word, so that many share bands without a link, and some link whole groups."""
    rng = random.Random(11)
    rows = []
    for family in range(6):
        words = [f"{family}-{i}" for i in range(120)]
        for _ in range(40):
            rows.append((len(rows), " ".join(words)))
            for _ in range(rng.choice([0, 1, 1, 4, 6])):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
    return rows


@pytest.mark.parametrize("rows, blocks", [(documents(), None), (chained_documents(), None), (chained_documents(), (3, 7))])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, rows, blocks):
    if blocks:  # so small that a band takes several
        monkeypatch.setattr(near_dedup, "ASKING", blocks[0])
        monkeypatch.setattr(near_dedup, "ANSWERING", blocks[1])
    sets = [shingle_set(text) for _, text in rows]
    linked = [
        (i, j)
        for i in range(len(rows))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    root = groups_of(len(rows), linked)
    members = defaultdict(list)
    for i, r in enumerate(root):
        members[r].append(i)
    ids = {r: min((rows[i][0] for i in m if rows[i][0] is not None), default=None) for r, m in members.items()}
    want = Counter((rows[i][0], len(sets[i]), ids[root[i]]) for i in range(len(rows)))
    got = near_duplicates(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(members)
    assert all(r.doc_id == r.component_id for r in kept)


def test_exact_copies_match_plain_grouping(spark):
    rows = documents() + [(9000 + i, "often  seen" if i % 2 else "often seen") for i in range(300)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    want = Counter()
    for key, members in groups.items():
        best = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))
        digest = hashlib.sha256(key.encode()).hexdigest()
        want.update((doc_id, best[0], len(members), digest) for doc_id, _ in members)
    got = exact_copies(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({r.text_sha256: 1 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


@pytest.mark.parametrize("find", [near_duplicates, exact_copies])
def test_empty_table(spark, find):
    assert find(frame(spark, [])).collect() == []


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 240)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (3, 4), (4, 3)], "a long, b long")
    want = {n: 100 for n in range(100, 161)} | {n: 7 for n in [7, *range(200, 240)]} | {3: 3, 4: 3}
    assert {r.node: r.component for r in connected_components(edges).collect()} == want
