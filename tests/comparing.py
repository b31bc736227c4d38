"""Helpers that compare query results with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("book_files", "book_lines", "book_arrivals", "similarity_requests",
          "line_sources")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def duck(tables_path: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``tables_path`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected_rows, float_tol: float = 1e-6):
    got = normalize([tuple(r) for r in spark_df.collect()])
    exp = normalize(expected_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is b, (g, e)
                else:
                    assert abs(float(a) - float(b)) <= float_tol * max(1.0, abs(float(b))), (g, e)
            else:
                assert a == b, (g, e)
