"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["listing_register", "listing_updates", "listing_history", "auction_register",
          "auction_history", "listing_pages", "auction_detail_pages", "gazetteer",
          "points_of_interest", "neighborhood_lexicon", "price_index_wide"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.6g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(df, sql: str, base: str, ordered: bool = False):
    con = duck(base)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
