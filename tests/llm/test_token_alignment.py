"""Token alignment against the two tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import documents, frame
from windrose.llm import token_alignment
from windrose.llm.byte_bpe import byte_letters

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(rows):
    """The same by aligning each whole text on its own."""
    first, second, letters = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1]), byte_letters()
    first.encode_special_tokens = True
    aligned, counts = [], Counter()
    for _, text in rows:
        groups = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
            pieces = [second.id_to_piece(i) for i in b]
            b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
            if b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
                ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
                places = [{end: i for i, end in enumerate(side)} for side in ends]
                i = j = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append((a[i : places[0][end] + 1], b[j : places[1][end] + 1]))
                    i, j = places[0][end] + 1, places[1][end] + 1
        aligned.append(groups)
        counts.update((a[-1], b[-1]) for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    out = []
    for (doc_id, _), groups in zip(rows, aligned):
        own = [(counts[a[-1], b[-1]], highest[b[-1]]) for a, b in groups]
        named = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        sizes = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups)
        digest = sha256(named.encode()).hexdigest() if groups else ""
        out.append((doc_id, *sizes, len(groups), len(groups), sum(n == m for n, m in own), sum(n for n, _ in own), named, digest))
    return sorted(out, key=repr)


def odd_texts():
    rng = random.Random(5)
    parts = [
        " ", "  ", "\n", "\r", "\r\n", "\t", "\xa0", "\u3000", "\u2028", "\x85", "\x1c", "word", "Über", "don't", "x = {", ";\r", "}", "123456",
        "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "日本語", "😀", "e\u0301", "\x00", "\x7f", "ﬁ", "\ufeff", "    return", "....", "'s",
    ]  # fmt: off
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(3000)]
    return [*made, " ", "  ", "\n", "a▁b", "▁", " lost▁ text", "", None, "x" * 3000, "ab\n" * 5000]


def test_alignment_equals_that_of_whole_texts(spark):
    rows = documents() + [(10_000 + i, text) for i, text in enumerate(odd_texts())]
    got = token_alignment.align_documents(frame(spark, rows), *FILES)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_forgetting_chunks_changes_nothing(monkeypatch):
    texts = odd_texts()[:500]
    aligner = token_alignment.Aligner(*FILES)

    def groups():
        return ["".join(map(aligner.groups.__getitem__, own)) for part in aligner.chunks(texts, True) for own in part]

    once = groups()
    monkeypatch.setattr(token_alignment, "KNOWN", 0)
    monkeypatch.setattr(token_alignment, "BATCH", 10)
    aligner.forget()
    found = []
    for part in aligner.chunks(texts, True):
        found += ["".join(map(aligner.groups.__getitem__, own)) for own in part]
    assert found == once


def test_a_perfect_hash_has_no_gaps_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000)).astype(np.uint64)
    numbers = token_alignment.PerfectHash(keys)
    assert np.array_equal(np.sort(numbers.get(keys)), np.arange(len(keys)))
    for unknown in (keys[:1] + np.uint64(1 << 50), np.array([1 << 60])):
        try:
            numbers.get(unknown)
        except KeyError:
            continue
        raise AssertionError("an unknown key was found")


def test_no_documents(spark):
    assert token_alignment.align_documents(frame(spark, []), *FILES).collect() == []
