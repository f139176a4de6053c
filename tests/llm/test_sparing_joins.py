"""Joins that leave most rows where they are, and rows that keep their numbers."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from windrose.llm import sparing_joins, warc
from windrose.llm.near_dedup import _settle
from windrose.llm.sparing_joins import numbered, split_by_keys, without_keys


def shuffled(spark, action):
    """Bytes that ``action`` shuffles."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {p: p.stat().st_size for d in folders for p in Path(d).rglob("shuffle_*.data")}
    before = files()
    action()
    return sum(size for p, size in files().items() if p not in before)


def texts(spark, name):
    """400 different texts of 20,000 letters that don't compress well."""
    letters = F.concat(*(F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(157)))
    return spark.range(400).select(F.col("id"), letters.alias(name))


@pytest.mark.parametrize("bits", [sparing_joins.BITS, 64])  # in a crowded filter most rows may match
def test_split_and_removal_by_keys(spark, monkeypatch, bits):
    monkeypatch.setattr(sparing_joins, "BITS", bits)
    rows = spark.range(-500, 500).select(F.col("id").alias("row"), F.col("id").cast("string").alias("text"))
    keys = spark.range(-500, 500, 7).toDF("row")
    gone = {r.row for r in keys.collect()}
    maybe, others = ([r.row for r in part.collect()] for part in split_by_keys(rows, keys, "row"))
    assert sorted(maybe + others) == list(range(-500, 500))
    assert gone <= set(maybe)
    assert len(maybe) < 160 or bits == 64
    assert sorted(r.row for r in without_keys(rows, keys, "row").collect()) == sorted(set(range(-500, 500)) - gone)


def test_numbers_stay_and_stored_tables_are_not_written_again(spark, tmp_path, monkeypatch):
    table = spark.range(1000).selectExpr("id % 10 as row", "'same' as doc").repartition(3)
    table.write.parquet(str(tmp_path / "table"))
    given = numbered(table)
    monkeypatch.setattr(sparing_joins, "stage", None)
    stored = numbered(spark.read.parquet(str(tmp_path / "table")))
    assert "ExistingRDD" not in stored._jdf.queryExecution().toString()  # its list of files needs no Python worker
    for rows in (given, stored):
        first, again = ({r.row: r.doc for r in x.collect()} for x in (rows, rows.repartition(5)))
        assert first == again
        assert len(first) == 1000
        assert rows.select("doc.*").columns == ["row", "doc"]


def test_single_payloads_are_not_shuffled(spark, tmp_path):
    pages = texts(spark, "html").selectExpr("id as page_id", "'http://a' as url", "html")
    pages.write.parquet(str(tmp_path / "pages"))
    pages = spark.read.parquet(str(tmp_path / "pages"))
    assert shuffled(spark, lambda: warc.write_pages(pages, str(tmp_path / "warc"))) < 500_000


def test_only_texts_of_pairs_are_shuffled(spark, tmp_path):
    texts(spark, "text").withColumnRenamed("id", "row").write.parquet(str(tmp_path / "texts"))
    pairs = spark.createDataFrame([(3, 5, 1, 1)], "a long, b long, n_a long, n_b long")
    assert shuffled(spark, lambda: _settle(spark.read.parquet(str(tmp_path / "texts")), pairs).collect()) < 500_000


def test_documents_stay_in_place_when_copies_are_dropped(spark, tmp_path):
    texts(spark, "text").withColumnRenamed("id", "doc_id").write.parquet(str(tmp_path / "texts"))
    docs = spark.read.parquet(str(tmp_path / "texts"))
    assert shuffled(spark, lambda: corpus_pipeline.drop_exact_copies(spark, docs, "").write.parquet(str(tmp_path / "left"))) < 500_000
    assert spark.read.parquet(str(tmp_path / "left")).count() == 400
