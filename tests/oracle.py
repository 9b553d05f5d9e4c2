"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import math

import duckdb

TABLES = ["listing_snapshots", "listing_csv_files", "fetch_lists", "species_responses", "quality_rules"]


def run_duckdb(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> dict:
    out: dict = {}
    for r in rows:
        k = tuple(_norm(x) for x in r)
        out[k] = out.get(k, 0) + 1
    return out


def assert_same(frame, data_dir: str, sql: str) -> None:
    cols, want = run_duckdb(data_dir, sql)
    got = [tuple(r) for r in frame.collect()]
    assert frame.columns == cols
    g, w = multiset(got), multiset(want)
    extra = [k for k in g if g[k] != w.get(k)][:3]
    lack = [k for k in w if w[k] != g.get(k)][:3]
    assert not extra and not lack, f"spark-only {extra}; duckdb-only {lack}"
