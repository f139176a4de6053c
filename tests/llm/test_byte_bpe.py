"""The byte-level encoder against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, frame
from windrose.llm.byte_bpe import ByteBpe, decode_documents, encode_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer files")


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_ids_equal_the_library(spark):
    rng = random.Random(3)
    letters = "aabetinorsh  \n\t'é1!=.,ÄKſ\x1c\x85 　漢😀"
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(4000)]
    texts += ["".join(rng.choices("aetinh", k=rng.randrange(100))) for _ in range(4000)]
    texts += ["a" * 3000, "ab" * 5000, "=" * 777 + " x", "a<|endoftext|>b  <|endoftext|> c", "  ", " " * 300 + "a"]
    texts += [text or "" for _, text in documents()]
    library = Tokenizer.from_file(FILE)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    encoder = ByteBpe(FILE)
    got = list(encoder.encode(texts))
    assert [ids(g) for g in got] == want
    assert [encoder.decode(g) for g in got] == texts


def test_columns_and_missing_texts(spark):
    out = decode_documents(encode_documents(frame(spark), FILE), FILE).collect()
    assert len(out) == len(documents())
    assert all(r.decoded == (r.text or "") and r.row == "x" for r in out)
    assert all(r.token_ids == b"" for r in out if not r.text)
