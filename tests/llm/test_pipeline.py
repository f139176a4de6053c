"""The whole way from raw documents to sequences. The credential is made up for this test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.corpus import documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, tmp_path):
    base = [f"word{i}" for i in range(100)]
    rows = [
        (1, " ".join(base)),
        (2, "  ".join(base)),
        (3, " ".join([*base[:50], "changed", *base[51:]])),
        (4, "a clean text of the kind that stays"),
        (5, "the token = '0123456789abcdef0123456789'"),
        (6, "42 !!"),
        (7, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang", "'s' as source", "1L as n_chars", "'own' as language")
    stages = dict(corpus_pipeline.STAGES)
    columns = docs.columns
    for name, left in (("language", {1, 2, 3, 4, 5}), ("exact copies", {2, 3, 4, 5}), ("near copies", {2, 4, 5}), ("secrets", {2, 4, 5})):
        docs = stages[name](spark, docs, "")
        assert docs.columns == columns
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert {r.doc_id for r in docs.collect()} == left
    assert {r.language for r in docs.collect()} == {"own"}
    assert "0123456789abcdef" not in docs.where("doc_id = 5").first().text
    assert {r.doc_id for r in stages["packing"](spark, docs, "").collect()} == {2, 4, 5}


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "a clean text"), (2, "漢字"), (3, "42 !!"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "cast(null as string) as lang")
    left = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in left} == {(1, None), (2, None)}


def test_odd_documents_run_through(spark, tmp_path):
    docs = spark.createDataFrame(documents(), "doc_id long, text string")
    docs = docs.selectExpr("*", "if(doc_id % 2 = 0, 'en', null) as lang", "null as source", "null as n_chars", "1 as row", "2 as doc")
    docs = docs.withColumn("source", docs.lang).withColumn("n_chars", docs.doc_id)
    for folder, rows in (("some", docs), ("none", docs.limit(0))):
        rows.write.parquet(str(tmp_path / folder / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / folder))
        assert packed.isEmpty() == (folder == "none")
