"""End-to-end jobs against plain-Python statements of their rules."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from quire.plans import catalog_jobs

FOLDERS = ["sf0.001", "odd"]


def table(folder, name):
    return pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pylist()


def test_edition_log_resumes(spark, scratch):
    from pyspark.sql import functions as F
    from quire.plans.shop_b_jobs import edition_build
    from quire.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.01"))
    crawl = t.crawl_pages.select("fetch_id", "url", "seq", "status", "body")
    log = f"{scratch}/log"
    first = edition_build(spark, crawl, t.vocab, t.isbn_ranges, log, start=0, count=5)
    n1 = first.count()
    assert 0 < n1 <= 5
    logged = {r["url"] for r in first.collect()}
    whole = edition_build(spark, crawl, t.vocab, t.isbn_ranges, log)
    rows = whole.collect()
    assert sorted(r["ord"] for r in rows) == list(range(1, len(rows) + 1))
    later = [r for r in rows if r["ord"] > n1]
    assert all(r["url"] not in logged for r in later)
    fresh = edition_build(spark, crawl, t.vocab, t.isbn_ranges, f"{scratch}/log2")
    assert fresh.select("url").distinct().count() == whole.select("url").distinct().count()
    assert whole.where(F.col("ord") <= n1).count() == n1


def test_edition_job_runs_twice_on_one_log(spark, scratch):
    from quire.plans.shop_b_jobs import shop_b_edition_build
    first = shop_b_edition_build(spark, data_dir("sf0.001"), log_path=f"{scratch}/log").collect()
    again = shop_b_edition_build(spark, data_dir("sf0.001"), log_path=f"{scratch}/log").collect()
    assert first and Counter(first) == Counter(again)
    assert sorted(r["ord"] for r in again) == list(range(1, len(again) + 1))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_title_review_candidates(spark, folder):
    def norm(s):
        return re.sub(r"\s+", " ", s).strip().lower()

    def loose(s):
        return re.sub(r"[^\w]|_", "", s).lower()

    cat = table(folder, "catalog_rows")
    kb = table(folder, "kb_statements")
    by_isbn = {(s["property"], s["value"].replace("-", "")) for s in kb if s["property"] in ("P212", "P957")}
    existing = {r["row_id"] for r in cat
                if (r["isbn13"] and ("P212", r["isbn13"].replace("-", "")) in by_isbn)
                or (r["isbn10"] and ("P957", r["isbn10"].replace("-", "")) in by_isbn)}
    labels = [(s["item"], s["value"]) for s in kb if s["property"] == "Len"]
    expected = {}
    for r in cat:
        lang = (r["language"] or "").strip().lower()
        if lang not in ("q1860", "english") or r["row_id"] in existing or not loose(r["label_en"]):
            continue
        for item, value in labels:
            if loose(value) == loose(r["label_en"]):
                key = (r["row_id"], item)
                exact = norm(value) == norm(r["label_en"])
                expected[key] = expected.get(key, False) or exact
    got = {(row["row_id"], row["item"]): row["match"] == "exact"
           for row in catalog_jobs.title_review_candidates(spark, data_dir(folder)).collect()}
    assert got == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    # Made-up graph: 300 nodes chained pairwise through shared keys, and a
    # hub key shared by 200 other nodes, plus one lone node.
    chain = [(f"row:c{i:04d}", f"k{i}") for i in range(300)] + [(f"row:c{i:04d}", f"k{i - 1}") for i in range(1, 300)]
    hub = [(f"item:h{i:04d}", "hub") for i in range(200)]
    lone = [("row:zz", "solo")]
    edges = spark.createDataFrame(chain + hub + lone, "node string, key string")
    got = {r["node"]: r["cluster"] for r in catalog_jobs.connected_components(edges).collect()}
    assert len(got) == 501
    assert all(got[f"row:c{i:04d}"] == "row:c0000" for i in range(300))
    assert all(got[f"item:h{i:04d}"] == "item:h0000" for i in range(200))
    assert got["row:zz"] == "row:zz"


def _vocab(folder, kind, source):
    rows = sorted(table(folder, "vocab"), key=lambda v: v["vocab_id"])
    return {v["token"]: v["qid"] for v in rows if v["kind"] == kind and v["source"] == source}
