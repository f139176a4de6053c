"""Exact deduplication with a split between frequent and other digests.

A Misra-Gries pass names every digest that may belong to more than a given
share of all rows. Their winners are found with map-side aggregation and
broadcast, so large groups of copies never meet in one task; all other digests
are shuffled and form small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.session import new_work_dir, stage

#: White space that doesn't count when texts are compared.
BLANKS = r"[\x20\x09-\x0D]"
#: Digests with more than this share of all rows are handled as frequent; at most 1 / SUPPORT of them can be.
SUPPORT = 0.001


def exact_copies(docs: DataFrame, row: str | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id long, text string), the row that stays of those with an equal text.

    Texts are equal if they are after removing white space. The longest original text stays, then the smallest
    doc_id, then the earliest row. Null texts count as empty, so all empty texts are copies of each other. A null
    doc_id is an id after all others. Rows that share a doc_id are judged as separate rows: exactly one row of a
    group has ``kept``.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and row: the column that ``row`` names, which must number the
    rows of ``docs``, or else a number given here.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    digests = stage(
        docs.select(
            "doc_id",
            (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
            F.length(text).alias("size"),
            F.sha2(F.encode(F.regexp_replace(text, BLANKS, ""), "UTF-8"), 256).alias("text_sha256"),
        ),
        new_work_dir(spark, "text-digests"),
    )
    # At most 1 / SUPPORT digests: a small list however large the input.
    frequent = digests.stat.freqItems(["text_sha256"], SUPPORT).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = spark.createDataFrame(frequent.toArrow())

    best = F.max(F.struct("size", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row")))
    winners = (
        digests.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    )
    winners = stage(winners, new_work_dir(spark, "frequent-winners"))
    of_frequent = digests.join(F.broadcast(winners), "text_sha256")

    group = Window.partitionBy("text_sha256")
    others = (
        digests.join(F.broadcast(frequent), "text_sha256", "left_anti")
        .withColumn("best", best.over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    return _decisions(of_frequent).union(_decisions(others))


def _decisions(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc_id",
        (-F.col("best.id")).alias("keep_id"),
        "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"),
        "text_sha256",
        "row",
    )
