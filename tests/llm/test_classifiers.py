"""Language and quality on held-out documents."""

from __future__ import annotations

import gc
import random
import weakref

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.llm.corpus import frame
from windrose.llm import language, queries, quality

ODD = [(1, None), (2, ""), (3, "12345 !!"), (4, "the and of this"), (5, "漢字"), (6, "and the " * 100_000), (None, "of the and")]


def test_language_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = queries.languages(spark, folder)
    labelled = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = found.where("held_out").join(labelled, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.99 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good = [r.score for r in rows if r.quality == 1]
    bad = [r.score for r in rows if r.quality == 0]
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins >= 0.95 * len(good) * len(bad)


def test_odd_texts_have_a_language(spark):
    lessons = spark.createDataFrame(
        [("the and of this that with", "en"), ("der die das und nicht mit", "de"), ("no language", None), (None, "fr"), ("...", "es")],
        "text string, lang string",
    )
    model = language.learn(lessons)
    assert model.languages == ["de", "en"]
    rows = {r.text: r.language for r in language.identify(frame(spark, ODD), model).collect()}
    assert [rows[t].lang_pred for t in (None, "", "12345 !!")] == ["und"] * 3
    assert [rows[ODD[i][1]].lang_pred for i in (3, 5, 6)] == ["en"] * 3
    assert language.identify(frame(spark, []), model).collect() == []
    untaught = language.learn(lessons.where("lang = 'xx'"))
    assert {r.language.lang_pred for r in language.identify(frame(spark, ODD), untaught).collect()} == {"und"}


def test_languages_without_blanks_are_told_apart():
    rng = random.Random(2)
    # Made-up words, in the scripts of Chinese (two languages with other words), Japanese and Korean.
    scripts = {"zh": (0x4E00, 0x9FA5), "yue": (0x4E00, 0x9FA5), "ja": (0x3041, 0x3096), "ko": (0xAC00, 0xD7A3)}
    words = {lang: ["".join(chr(rng.randint(*ends)) for _ in range(rng.choice([1, 2, 2, 3]))) for _ in range(800)] for lang, ends in scripts.items()}
    texts = {lang: ["".join(rng.choices(own, k=100)) for _ in range(60)] for lang, own in words.items()}
    model = language.LanguageModel({lang: own[:40] for lang, own in texts.items()})
    for lang, own in texts.items():
        assert set(model.predict(pd.Series(own[40:])).lang_pred) == {lang}


def test_a_shared_header_does_not_hide_the_language(spark):
    rng = random.Random(4)
    words = {"de": "der die das und nicht mit auf eine wird auch".split(), "es": "el los que una con por para como pero sus".split()}
    header = "this text may be copied and changed by all who keep this notice " * 4
    rows = [(header + " ".join(rng.choices(own, k=400)), lang) for lang, own in words.items() for _ in range(20)]
    rows += [("1 " * 5000 + "der", "de")]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    for lang, own in words.items():
        assert set(model.predict(pd.Series([" ".join(rng.choices(own, k=30)) for _ in range(20)])).lang_pred) == {lang}


def test_phrases_are_longest_matches():
    rng = random.Random(5)
    texts = {lang: ["".join(rng.choices(letters, k=300))] for lang, letters in (("x", "ab "), ("y", "abc "))}
    model = language.LanguageModel(texts)
    text = "".join(rng.choices("abc ", k=400))
    symbols = bytes(model.symbols(text))
    for i, lang in enumerate(model.languages):
        known = bytes(model.symbols(texts[lang][0]))
        phrases, at = 0, 0
        while at < len(symbols):
            end = at + 1
            while end < len(symbols) and symbols[at : end + 1] in known:
                end += 1
            phrases, at = phrases + 1, end
        assert model.entropies([text])[0, i] == pytest.approx(phrases * model.bits[i] / len(symbols))


def test_odd_texts_have_a_quality(spark):
    docs = frame(spark, [*ODD, *[(10 + i, f"Good plain prose number {i}.") for i in range(9)], *[(30 + i, "$$$ @@ ***" * i) for i in range(1, 9)]])
    labels = spark.createDataFrame(
        [*[(10 + i, 1) for i in range(9)], *[(30 + i, 0) for i in range(9)], (1, None), (None, 1), (99, 1)], "doc_id long, quality int"
    )
    rows = quality.rate(docs, quality.learn(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.5) == (10 <= r.doc_id < 20) for r in rows if r.doc_id and r.doc_id >= 10)
    assert {r.score for r in quality.rate(docs, quality.learn(docs, labels.limit(0))).collect()} == {0.5}


def test_votes_equal_a_plain_search_for_neighbours():
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab .!$0AÄж", k=rng.randint(1, 80))) for _ in range(90)]
    labels = np.array([rng.randint(0, 1) for _ in texts[:60]])
    model = quality.fit(np.stack([quality.profile(t) for t in texts[:60]]), labels)
    found = model.score(pd.Series(texts[60:]))
    for text, score in zip(texts[60:], found):
        own = model.project(quality.profile(text)[None])[0]
        votes = sorted(((float(own @ v), label) for v, label in zip(model.vectors, labels)), reverse=True)[: quality.NEIGHBOURS]
        weights = [max(cosine, 1e-6) for cosine, _ in votes]
        assert score == pytest.approx(sum(w * label for w, (_, label) in zip(weights, votes)) / sum(weights), abs=1e-4)


def test_good_and_bad_texts_differ_in_other_scripts():
    rng = random.Random(8)
    for low, high in ((0x430, 0x44F), (0x4E00, 0x9FA5)):  # made-up words in Cyrillic and Chinese letters, equal in all but the letters
        words = [["".join(chr(rng.randint(low, high)) for _ in range(5)) for _ in range(60)] for _ in range(2)]
        texts = [(" ".join(rng.choices(words[label], k=60)), label) for label in (0, 1) for _ in range(80)]
        rng.shuffle(texts)
        model = quality.fit(np.stack([quality.profile(t) for t, _ in texts[:100]]), np.array([label for _, label in texts[:100]]))
        scores = model.score(pd.Series([t for t, _ in texts[100:]]))
        assert np.mean([(s >= 0.5) == label for s, (_, label) in zip(scores, texts[100:])]) > 0.95


def test_letters_at_the_border_of_long_texts_count_once():
    text = "ж" * ((1 << 19) + 10)
    # The last letter has no four bytes left.
    assert quality._letters(np.frombuffer(text.encode(), np.uint8)).sum() == len(text) - 1
    assert (quality.profile(text)[quality.WIDTH**2 :] ** 2).sum() == pytest.approx((len(text) - 1) / (2 * len(text)), rel=1e-5)


def test_models_are_let_go_after_use():
    model = language.LanguageModel({"en": ["the and of this that with"], "de": ["der die das und nicht mit"]})
    assert model.predict(pd.Series(["the and of this"])).lang_pred.tolist() == ["en"]
    model = weakref.ref(model)
    gc.collect()
    assert model() is None
