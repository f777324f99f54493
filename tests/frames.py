"""Comparing query results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def register_tables(con: duckdb.DuckDBPyConnection, data_dir: str) -> None:
    for name in ("release_lines", "release_archives", "sale_extract", "zone_codes", "districts"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    register_tables(con, data_dir)
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, [tuple(r) for r in result.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]],
                     rel: float = 1e-9) -> None:
    lcols, lrows = left
    rcols, rrows = right
    assert list(lcols) == list(rcols), f"columns differ: {lcols} vs {rcols}"
    assert len(lrows) == len(rrows), f"row counts differ: {len(lrows)} vs {len(rrows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in lrows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in rrows), key=_key)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert va == vb, (ra, rb)


def to_pandas(rows: tuple[list[str], list[tuple]]) -> pd.DataFrame:
    cols, data = rows
    return pd.DataFrame(data, columns=cols)
