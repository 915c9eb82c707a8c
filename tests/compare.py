"""Row-set comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math

import duckdb

SHOP_TABLES = ["shop_orders", "prior_lines", "train_lines", "products", "aisles", "departments"]


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(df, source_dir: str, sql: str, digits: int = 6):
    cols, expected = duck_rows(source_dir, sql)
    assert list(df.columns) == list(cols), f"columns {df.columns} != {cols}"
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(expected, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} differing rows, first: {mismatches[:3]}"
