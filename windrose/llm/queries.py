"""The operators bound to a folder of tables, with their production settings.

Each function takes the session and the folder that holds ``<table>.parquet``
and returns one row per document, piece, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.llm import (
    byte_bpe,
    exact_dedup,
    language,
    link_trust,
    near_dedup,
    packing,
    phrases,
    quality,
    secret_scan,
    token_alignment,
    token_files,
    vector_dedup,
    warc,
)
from windrose.llm.sparing_joins import numbered
from windrose.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(n: int) -> Column:
    """The CRC-32 of the doc_id as text, modulo n: splits documents into training and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(_remainder(4) != 2))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "language.*"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near-duplicates: three quarters or more of all five-word shingles in common."""
    rows = numbered(_table(spark, folder, "documents"))
    return near_dedup.near_duplicates(rows.select("row", "doc.doc_id", "doc.text"), row="row")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE round trip: token count and digests of the ids and of the decoded text."""
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the document that stays of those with the same text but for white space."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the places of credentials and other secrets."""
    return secret_scan.scan(_table(spark, folder, "documents"))


def packed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces with their places in training sequences of 2048 tokens."""
    return packing.packed_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones outside a held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.learn(docs.where(_remainder(3) != 1), _table(spark, folder, "labels").where(_remainder(3) != 1))
    return quality.rate(docs, model).select(
        "doc_id",
        F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its near-duplicates among vectors of the same label."""
    return vector_dedup.near_vectors(_table(spark, folder, "embeddings"))


def tokens_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and report each one as read back from them."""
    target = new_work_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), target, end_id=1)
    return token_files.token_digests(spark, target)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, repeated payloads once, and report each record as read back."""
    target = new_work_dir(spark, "warc")
    warc.write_pages(_table(spark, folder, "pages"), target)
    return warc.page_records(spark, target)


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the 2000 phrases of two to five words that attract each other most, of those that occur 100 times."""
    return phrases.collocations(_table(spark, folder, "documents"))


#: Sites that are known: verdict, host with its subdomains, and start of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL_RULES, or else by the links of its host."""
    return link_trust.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of a byte-level BPE line up with those of a piece model."""
    found = token_alignment.align_documents(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    )
    return found.drop("groups")
