"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["report_demo", "report_drug", "report_reac", "report_outc", "vocab_conso",
          "pair_effects", "drug_catalog"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.date()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.9g}") for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the reference rows (empty when equal)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref_rel = con.sql(sql)
    ref_cols = ref_rel.columns
    missing = [c for c in cols if c not in ref_cols]
    if missing:
        return [f"reference lacks columns {missing}"]
    idx = [ref_cols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in ref_rel.fetchall()]
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    got.sort(key=_key)
    want.sort(key=_key)
    diffs = []
    for g, w in zip(got, want):
        if not all(_close(x, y, rel) for x, y in zip(g, w)):
            diffs.append(f"spark {g}\n  ref {w}")
            if len(diffs) >= 5:
                break
    return diffs
