"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import Row


class DuckOracle:
    def __init__(self, root: str):
        self.root = root
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for path in glob.glob(os.path.join(root, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql: str) -> pd.DataFrame:
        return self.con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except Exception:
            return str(v)
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(x, tuple) for x in v):
            return tuple(sorted((str(a), _norm(b)) for a, b in v))
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if False else v
    return v


def canonical(rows) -> list[tuple]:
    out = []
    for r in rows:
        t = []
        for x in r:
            n = _norm(x)
            if isinstance(n, int) and not isinstance(n, bool):
                n = float(n)
            t.append(n)
        out.append(tuple(t))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return cols, rows


def assert_same(df, oracle: DuckOracle, sql: str, check_columns: bool = True) -> int:
    cols, srows = spark_rows(df)
    ddf = oracle.rows(sql)
    if check_columns:
        assert list(ddf.columns) == cols, f"columns differ: {cols} vs {list(ddf.columns)}"
    drows = [tuple(r) for r in ddf.itertuples(index=False, name=None)]
    a, b = canonical(srows), canonical(drows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"first differing row:\n spark  {x}\n duckdb {y}"
    return len(a)


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    return x == y
