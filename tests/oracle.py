"""Compare a Spark query with reference SQL run by DuckDB over the same
stored tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["crawl_pages", "catalog_rows", "kb_statements", "kb_new_items", "name_searches", "entity_docs", "link_cache",
          "holdback_titles", "edit_batches", "vocab", "isbn_ranges"]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, folder: str) -> tuple[Counter, Counter]:
    """(rows only Spark returns, rows only the SQL returns), by column name."""
    cols, expected = duck_rows(sql, folder)
    got = df.select(*cols).collect()
    g, e = bag(got), bag(expected)
    return g - e, e - g
