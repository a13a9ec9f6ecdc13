"""Shared test utilities: comparing DataFrames with DuckDB results as row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "receipt_lines", "receipts", "app_users", "user_profiles", "product_pages", "map_elements",
    "store_chains", "category_tree", "holidays", "brand_master", "brand_vectors",
    "product_categories",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        r = round(float(v), places)
        return 0.0 if r == 0 else r
    if isinstance(v, np.bool_ | bool):
        return bool(v)
    if isinstance(v, np.integer | int):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.ndarray | list | tuple):
        return tuple(_norm(x, places) for x in v)
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def rows_of(pdf: pd.DataFrame, places: int = 6) -> Counter:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return Counter(tuple(_norm(v, places) for v in row) for row in pdf.itertuples(index=False))


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, places: int = 6) -> None:
    """Both results hold the same columns and the same multiset of rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    a, b = rows_of(got, places), rows_of(duck_pdf, places)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in DuckDB\n"
            f"spark: {only_spark}\nduckdb: {only_duck}"
        )
