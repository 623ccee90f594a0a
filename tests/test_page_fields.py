"""Fields read from small pages written for these tests."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from quire.functions import text
from quire.sources.tables import SCHEMAS

A_BOOK = "https://shop-a.example/books/sea"
B_BOOK = "https://shop-b.example/book/the-SEA-road/42"
LISTING = "https://shop-b.example/saved-search.do?collection=new"
KADAL = "കടൽ"


@pytest.fixture
def page(spark, scratch):
    """Store one usable page; returns the first row that a query gives for it, and all rows."""
    def stored(query, url: str, body: str):
        folder = f"{scratch}/{abs(hash((query.__name__, url, body)))}"
        schema = SCHEMAS["crawl_pages"]
        row = {"fetch_id": 1, "url": url, "seq": 1, "fetched_at": None, "status": 200, "body": body}
        spark.createDataFrame([tuple(row[f.name] for f in schema)], schema).write.parquet(f"{folder}/crawl_pages.parquet")
        return query(spark, folder).collect()
    return stored


def test_decoding_holds_few_pages_as_strings():
    pages = pa.array([f"{n} &amp; " + "x" * 10_000 for n in range(2_000)] + [None])
    tracemalloc.start()
    try:
        decoded = text._unescape_series(pages)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert decoded[7].as_py().startswith("7 & x") and decoded[2_000].as_py() is None and len(decoded) == len(pages)
    assert peak < pages.nbytes / 4
