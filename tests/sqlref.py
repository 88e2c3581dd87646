"""Run reference SQL in DuckDB over a data folder and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "storm_cases", "track_fixes", "mesh_cells", "mesh_edges", "grid_values", "product_files",
    "surface_pixels", "wind_frames", "variable_attrs", "landuse_classes", "output_streams",
]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Same rows (matched on ``key``) with floats equal to a tolerance."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    g = rows(got, cols)
    e = rows(expected, cols)
    assert len(g) == len(e), (len(g), len(e))
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return _key(tuple(r[i] for i in idx)) + (_key(r),)

    g.sort(key=sort_key)
    e.sort(key=sort_key)
    for a, b in zip(g, e):
        for name, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (name, a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_) or (math.isinf(x) and x == y), (name, a, b)
            else:
                assert x == y, (name, a, b)
