"""Page extraction queries against plain-Python statements of the same rules,
over the stored test pages (the small scale and the dirty copy)."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from quire.operators import pages

FOLDERS = ["sf0.001", "odd"]


def fetches(folder: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir(folder)}/crawl_pages.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["fetch_id"] not in seen:
            seen.add(r["fetch_id"])
            out.append(r)
    return out


def rows_of(df, cols) -> Counter:
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def shop_b_records_isbn(spark, folder):
    from quire.operators.records import isbn_recover
    cols = ["fetch_id", "microdata_isbn", "microdata_fallback", "microdata_recovered"]
    return rows_of(isbn_recover(spark, data_dir(folder)), cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_scan_keeps_each_fetch_once(spark, folder):
    expected = Counter((r["fetch_id"], r["body"]) for r in fetches(folder))
    assert rows_of(pages.page_scan(spark, data_dir(folder)), ["fetch_id", "body"]) == expected


def _genre_vocab(folder):
    vocab = pq.read_table(f"{data_dir(folder)}/vocab.parquet").to_pylist()
    rows = sorted((v for v in vocab if v["kind"] == "genre" and v["source"] == "a"), key=lambda v: v["vocab_id"])
    return {v["token"]: v for v in rows}


def _genres(category, vocab):
    out = []
    for tok in re.split(r"[,;/]", category):
        tok = tok.strip()
        v = vocab.get(tok.lower())
        if not tok or (v is not None and (v["skip_genre"] or not v["qid"])):
            continue
        out.append(v["qid"] if v is not None else tok)
    return out


def _description(lang, category, publisher, vocab):
    parts = [f"{lang}-language"] if lang else []
    if category:
        toks = [t.strip().lower() for t in category.split(",")]
        toks = [t for t in toks if not (vocab.get(t) and vocab[t]["skip_description"])]
        parts.append(toks[0] if toks else "book")
    else:
        parts.append("book")
    if publisher:
        parts.append(f"published by {publisher}")
    return " ".join(parts)
