"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["txn_lines", "sku_master", "channel_partners", "rebate_programs", "partner_contracts", "rival_prices",
          "price_factors", "commitment_units"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, duck_result) -> None:
    """Same column names and the same multiset of rows (floats to 1e-9)."""
    cols = spark_df.columns
    duck_cols = [d[0] for d in duck_result.description]
    assert cols == duck_cols
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_result.fetchall()), key=_key)
    assert len(left) == len(right)
    bad = [(a, b) for a, b in zip(left, right) if not all(_same(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:3]
