"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("scada_readings", "turbine_assets", "fault_plans", "weight_sets", "plan_records", "agent_trace")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row: tuple) -> tuple:
    key = []
    for x in row:
        if isinstance(x, float):
            key.append((x is None, "" if abs(x) < 1e-6 else f"{x:.5g}"))
        else:
            key.append((x is None, str(x)))
    return tuple(key)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _same(x, y, rel: float) -> bool:
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9)
    return x == y


def exchanges(df) -> int:
    """How many times the plan of ``df`` deals rows out anew."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def assert_same_rows(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
