"""From raw documents to packed training sequences.

The stages are, in order: find the language and drop what has none, drop exact
copies, keep one document of each group of near-duplicates, blank out secrets,
and pack what is left. Each stage reads what the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.llm import exact_dedup, language, near_dedup, packing, secret_scan
from windrose.llm.sparing_joins import numbered, without_keys
from windrose.session import new_work_dir, stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in the language where it is missing and others teach it."""
    rows = docs.where(r"text rlike '\\p{L}'").select(F.struct("*").alias("doc"), "text")  # no column can clash with the result's
    learned = F.nullif("language.lang_pred", F.lit(language.UNKNOWN))
    known = {"lang": F.coalesce("doc.lang", learned).alias("lang")}
    return language.identify(rows, language.learn(docs)).select(*(known.get(c, F.col(f"doc.`{c}`")) for c in docs.columns))


def _without_copies(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The documents of numbered ``rows`` that ``found`` keeps."""
    dropped = stage(found.where("not kept").select("row"), new_work_dir(rows.sparkSession, "dropped-documents"))
    return without_keys(rows, dropped, "row").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest of all documents that differ in white space only."""
    rows = numbered(docs)
    return _without_copies(rows, exact_dedup.exact_copies(rows.select("row", "doc.doc_id", "doc.text"), row="row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = numbered(docs)
    return _without_copies(rows, near_dedup.near_duplicates(rows.select("row", "doc.doc_id", "doc.text"), row="row"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all pieces of the documents in sequences of 2048 tokens."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = new_work_dir(spark, "corpus-pipeline")
    for i, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, sf_dir), f"{work}/{i}")
    return docs
