"""Token files and packing, checked against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, frame
from windrose.llm import packing, token_files
from windrose.llm.byte_bpe import ByteBpe

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS, BYTES = os.path.join(FOLDER, "word_bpe_49k.json"), os.path.join(FOLDER, "byte_bpe_50k.json")
needs_files = pytest.mark.skipif(not os.path.exists(WORDS), reason="needs the tokenizer files")

ODD = [
    (7001, "It's HERE, isn't it? I'LL see. x1y22 --- ... a.b"),
    (7002, "İstanbul ΑΣ Σ ſK é é \x1c\x1d a b c 漢字 😀!"),
    (7003, "a<|endoftext|>b <|startoftext|> '<|endoftext|>'"),
    (7004, "Çà ÉTÉ größer ÑANDÚ µ ß"),
]


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_words_unpack_to_the_same_ids():
    rng = np.random.default_rng(0)
    for n in (0, 1, 511, 512, 513, 20_000):
        for top in (1, 2, 300, 50_000, 2**32):
            ids = np.where(rng.random(n) < 0.9, rng.integers(0, top, n), 0).astype(np.uint64)
            words, offsets = token_files.pack(ids)
            assert (token_files.unpack(words) == ids).all()
            assert len(offsets) == -(-n // token_files.BLOCK)
            if n > 512:  # a block can be read alone
                stop = offsets[2] if len(offsets) > 2 else len(words)
                assert (token_files.unpack(words[offsets[1] : stop]) == ids[512:1024]).all()


@needs_files
def test_every_control_character_and_rare_words_equal_the_library():
    texts = [f"a{chr(i)}b {chr(i)} {chr(i)}" for i in range(256)]
    texts += [text for _, text in ODD] + ["ein\xa0Wort \u201eX\u201c\u3000ΟΔΟΣ\u2003\u0301x \x1b[31mrot\x1b[0m İ", "\u2028" * 3]
    encoder, library = token_files.WordBpe(WORDS), Tokenizer.from_file(WORDS)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want


@needs_files
def test_whole_texts_are_not_kept():
    for encoder in (token_files.WordBpe(WORDS), ByteBpe(BYTES)):
        list(encoder.encode([f"“quoted”\xa0text {i} " * 50 for i in range(20)]))
        assert max(map(len, encoder.cache)) < 12
        encoder.CACHE = 0
        list(encoder.encode(["once"]))
        assert len(encoder.cache) == 1


@needs_files
def test_packing_keeps_few_of_many_rare_words():
    encoder = packing.FastBytes(BYTES)
    texts = [" ".join(f"w{i}x{j}" for j in range(20_000)) for i in range(40)]
    ids = list(encoder.encode(texts))
    assert len(encoder.cache) < 300_000
    assert np.frombuffer(ids[-1], "<u4").tolist() == library_ids(BYTES, texts[-1])


@needs_files
def test_token_files_hold_every_document_in_order(spark, tmp_path):
    rows = documents() + ODD
    token_files.write_tokens(frame(spark, rows), WORDS, str(tmp_path / "t"), end_id=1)
    got = token_files.token_digests(spark, str(tmp_path / "t")).orderBy("start").collect()
    ids = [library_ids(WORDS, text) + [1] for _, text in rows]
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted(
        (str(doc_id), len(i), crc(i)) for (doc_id, _), i in zip(rows, ids)
    )
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    whole = {r.start: r.token_ids for r in token_files.read_tokens(spark, str(tmp_path / "t")).collect()}
    assert all(crc(whole[r.start]) == r.ids_crc32 for r in got)


@needs_files
def test_pieces_fill_sequences_without_gaps(spark):
    rows = documents() + ODD
    got = packing.packed_documents(frame(spark, rows), BYTES, size=256).collect()
    want = []
    for doc_id, text in rows:
        ids = library_ids(BYTES, text) + [0]
        first = (len(ids) - 1) % 256 + 1
        cuts = [0, *range(first, len(ids) + 1, 256)]
        want += [(str(doc_id), k, a, b - a, crc(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) + 1


@pytest.mark.parametrize("shape", ["even", "one length", "few long", "all short", "just over half"])
def test_plan_places_every_piece_once(shape):
    counts = np.zeros(2049, np.int64)
    rng = np.random.default_rng(2)
    if shape == "even":
        np.add.at(counts, rng.integers(1, 2049, 200_000), 1)
    elif shape == "just over half":
        counts[1025:1030] = 1000
    else:
        counts[{"one length": 700, "few long": 2048, "all short": 3}[shape]] = 1_000_003
    runs = packing.plan(counts, 2048)
    ranks = defaultdict(list)
    for length, first, last, *_ in runs:
        ranks[length].append((first, last))
    for length, spans in ranks.items():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] == counts[length]
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    used = max(run[3] + -(-(run[2] - run[1]) // run[4]) for run in runs)
    tokens = int((counts * np.arange(2049)).sum())
    best = {"even": tokens / 2048 * 1.01, "one length": 500_002, "just over half": 5000, "all short": 1467}
    assert used <= best.get(shape, tokens / 2048 + 1)


@needs_files
def test_no_documents(spark, tmp_path):
    empty = frame(spark, [])
    assert packing.packed_documents(empty, BYTES).collect() == []
    token_files.write_tokens(empty, WORDS, str(tmp_path / "t"), end_id=1)
    assert token_files.token_digests(spark, str(tmp_path / "t")).collect() == []
