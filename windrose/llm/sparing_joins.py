"""Rows that can be named again and picked out without shuffling a whole table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrose.session import new_work_dir, stage

#: Bits of a filter. However many keys there are, it stays small enough to broadcast; more keys let more other rows pass.
BITS = 1 << 25


def _word_and_bit(key: str) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    return F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be in ``keys``, and those whose key is not.

    All rows with a key in ``keys`` are in the first part, beside few others. ``keys`` is read for each part, so it should be
    a stored table. ``rows`` is not shuffled.
    """
    word, bit = _word_and_bit(key)
    masks = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_mask"))
    masks = F.broadcast(masks.groupBy("_word").agg(F.bit_or("_mask").alias("_mask")))
    same = (F.col("_word") == word) & (F.getbit("_mask", bit) == 1)
    return rows.join(masks, same, "left_semi"), rows.join(masks, same, "left_anti")


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Those ``rows`` whose ``key`` is not in ``keys``, a stored table of that column; only rows that may be are shuffled."""
    maybe, others = split_by_keys(rows, keys, key)
    return others.union(maybe.join(keys, key, "left_anti").select(rows.columns))


def numbered(table: DataFrame) -> DataFrame:
    """The rows of ``table`` in one column, doc, beside a number for each, row, that stays whenever they are read again.

    In a table as read from Parquet files, a row's file and place in it make the number; no join or explode may have repeated
    its rows. Any other table is written first.
    """
    spark = table.sparkSession
    try:
        placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        rows = table.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
        return stage(rows, new_work_dir(spark, "numbered-rows"))
    names = sorted(r[0] for r in placed.select("_file").distinct().collect())
    files = spark.createDataFrame(pa.table({"_number": pa.array(range(len(names)), "int64"), "_file": pa.array(names, "string")}))
    row = F.shiftleft("_number", 40) + F.col("_place")
    return placed.join(F.broadcast(files), "_file").select(row.alias("row"), F.struct(*(F.col(f"`{c}`") for c in table.columns)).alias("doc"))
