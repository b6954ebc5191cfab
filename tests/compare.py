"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "raster_catalog", "raster_tiles", "treatment_polygons", "vegetation_lookup",
    "regime_treatments", "fire_cells", "fire_pixels",
]


def data_dir(sf: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(x, float) and pd.isna(x)) or x is pd.NA or x is None else x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, digits: int = 6) -> tuple[bool, str]:
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(duck_pdf.columns):
        return False, f"columns differ: {cols} vs {list(duck_pdf.columns)}"
    a = rows(spark_pdf, cols, digits)
    b = rows(duck_pdf, cols, digits)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[0]}"
    return True, ""
