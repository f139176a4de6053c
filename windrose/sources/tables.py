"""Readers for the input tables, always with a declared schema.

Telemetry may arrive as Parquet, CSV or JSON, in one file or a folder of many;
the schema is declared, never inferred, so every delivery format yields the
same column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from windrose.schema import (
    ASSETS_SCHEMA,
    FAULT_PLANS_SCHEMA,
    PLAN_RECORDS_SCHEMA,
    READINGS_SCHEMA,
    TRACE_SCHEMA,
    WEIGHT_SETS_SCHEMA,
)


def _format_of(path: str) -> str:
    base = path.rstrip("/").lower()
    for ext in ("parquet", "csv", "json", "jsonl"):
        if base.endswith("." + ext):
            return "json" if ext == "jsonl" else ext
    return "parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read a table in the given (or path-implied) format with a declared schema."""
    fmt = fmt or _format_of(path)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
        return reader.csv(path)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder holding one ``name.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_readings(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, READINGS_SCHEMA, fmt)


def read_assets(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, ASSETS_SCHEMA, fmt)


def read_fault_plans(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, FAULT_PLANS_SCHEMA, fmt)


def read_weight_sets(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, WEIGHT_SETS_SCHEMA, fmt)


def read_plan_records(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, PLAN_RECORDS_SCHEMA, fmt)


def read_trace(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, TRACE_SCHEMA, fmt)


class Tables:
    """The input tables of one data folder (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def readings(self) -> DataFrame:
        return read_readings(self.spark, self.path("scada_readings"))

    def assets(self) -> DataFrame:
        return read_assets(self.spark, self.path("turbine_assets"))

    def fault_plans(self) -> DataFrame:
        return read_fault_plans(self.spark, self.path("fault_plans"))

    def weight_sets(self) -> DataFrame:
        return read_weight_sets(self.spark, self.path("weight_sets"))

    def plan_records(self) -> DataFrame:
        return read_plan_records(self.spark, self.path("plan_records"))

    def trace(self) -> DataFrame:
        return read_trace(self.spark, self.path("agent_trace"))
