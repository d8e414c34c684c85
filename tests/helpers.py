"""Helpers shared by the tests: DuckDB views over a data folder and order-free row comparison."""

from __future__ import annotations

import os

import duckdb


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(rows):
    """Rows as a sorted list of tuples with floats rounded, for order-free comparison."""
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)
