"""File formats read back unchanged, edit scripts that invert their
rendering, and migrations that clear the health check. Names and values in
the built rows are made up for the tests."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from quire.operators import kb, statements
from quire.plans import kb_jobs
from quire.sources import files
from quire.sources.tables import SCHEMAS, Tables


def bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def concat_parts(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return "".join(open(p, encoding="utf-8", newline="").read() for p in parts)


def test_json_object_is_one_object(spark, scratch):
    rows = [("plain", "Q1"), ("with \"quote\" and \\ slash", ""), ("മലയാളം പേര്", "Q2"), ("", "Q3"),
            ("line\nbreak", "")]
    df = spark.createDataFrame(rows, "name string, qid string").repartition(3)
    files.write_json_object(df, "name", "qid", f"{scratch}/cache")
    assert json.loads(concat_parts(f"{scratch}/cache").replace("\n", "")) == dict(rows)
    back = files.read_json_object(spark, f"{scratch}/cache", "name", "qid")
    assert bag(back) == Counter(rows)


def test_empty_json_object(spark, scratch):
    files.write_json_object(spark.createDataFrame([], "name string, qid string"), "name", "qid", f"{scratch}/c")
    assert files.read_json_object(spark, f"{scratch}/c").count() == 0


def test_progress_snapshot_round_trip(spark, scratch):
    recs = spark.createDataFrame([(1, "a, \"b\""), (2, "ക")], "fetch_id bigint, title string")
    urls = spark.createDataFrame([("https://x/1",), ("https://x/2",)], "url string")
    files.write_progress(recs, "fetch_id", urls, f"{scratch}/p")
    doc = json.loads(concat_parts(f"{scratch}/p").replace("\n", ""))
    assert doc == {"books": [{"fetch_id": 1, "title": "a, \"b\""}, {"fetch_id": 2, "title": "ക"}],
                   "scraped_urls": ["https://x/1", "https://x/2"]}
    r, u = files.read_progress(spark, f"{scratch}/p", recs.schema)
    assert bag(r) == bag(recs) and bag(u) == bag(urls)


def test_csv_with_commas_quotes_newlines_and_crlf(spark, scratch):
    rows = [("a, b", "say \"hi\"", "two\nlines", " padded "), ("", "x", "y", "z")]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "pqrs"])
    files.write_headed_csv(spark.createDataFrame(rows, schema), f"{scratch}/c", crlf=True)
    raw = concat_parts(f"{scratch}/c")
    assert raw.startswith("p,q,r,s\r\n") and '"say ""hi"""' in raw
    assert bag(files.read_headed_csv(spark, f"{scratch}/c", schema)) == Counter(rows)


def test_edit_scripts_read_back_what_was_written(spark):
    root = data_dir("sf0.01")
    edits = statements.work_statements(spark, root)
    lines, rejected = statements.render_parts(edits, "\t", 7)
    assert rejected.count() == 0 or rejected.select("item_seq").distinct().count() > 0
    bodies = lines.groupBy("part").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                 lambda s: s["line"]), "\r\n").alias("body"))
    batches = bodies.select(F.col("part").cast("long").alias("batch_id"),
                            F.concat(F.lit("part-"), F.col("part").cast("string")).alias("file_name"), "body")
    parsed = statements.parse_scripts(batches)
    assert parsed.where(F.col("action") == "reject").count() == 0
    kept = edits.join(lines.select("item_seq").distinct(), "item_seq", "left_semi")
    assert parsed.where(F.col("action") == "create").count() == kept.where(F.col("action") == "create").count()
    adds = kept.where(F.col("action") == "add")
    want = Counter((r["property"], r["value"], r["reference_url"]) for r in adds.collect())
    got = Counter((r["property"], r["value"], r["reference_url"])
                  for r in parsed.where(F.col("action") == "add").collect())
    assert got == want


def test_last_binds_to_preceding_create(spark):
    # A made-up two-item script with CRLF, a blank line and a removal.
    body = ("CREATE\r\nLAST|Len|\"One\"\r\n\r\nCREATE\nLAST\tP31\tQ5\tS854\t\"https://x\"\n"
            "-Q9|P136|Q1\nLAST|P1|\nbad line")
    df = spark.createDataFrame([(7, "f.txt", body)], SCHEMAS["edit_batches"])
    rows = {r["line_no"]: r for r in statements.parse_scripts(df).collect()}
    assert rows[2]["new_item"] == 1 and rows[2]["value"] == "One" and rows[2]["value_type"] == "string"
    assert rows[5]["new_item"] == 2 and rows[5]["reference_url"] == "https://x" and rows[5]["value_type"] == "item"
    assert rows[6]["action"] == "remove" and rows[6]["item"] == "Q9" and rows[6]["new_item"] is None
    assert rows[8]["action"] == "reject"
    assert 3 not in rows


def test_migration_clears_the_health_check(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    edits = kb_jobs.migration_plan(t.kb_statements, t.isbn_ranges)
    before = kb.health(t.kb_statements).first()
    after = kb.health(statements.apply_edits(t.kb_statements, edits)).first()
    assert before["still_literary_work"] > 0
    assert after["total"] == before["total"]
    assert [after[c] for c in after.asDict() if c.startswith("still_")] == [0, 0, 0, 0]


def test_items_with_unsafe_values_are_rejected_whole(spark):
    # Made-up edits of three items; item 2 has a tab in a value, item 3 a quote.
    rows = [(1, 0, "create", None, None, None, None), (1, 1, "add", "Len", "Fine", "monolingualtext", None),
            (2, 0, "create", None, None, None, None), (2, 1, "add", "Len", "Tab\there", "monolingualtext", None),
            (3, 0, "create", None, None, None, None), (3, 1, "add", "P2093", 'Say "x"', "string", None),
            (4, 0, "create", None, None, None, None),
            (4, 1, "add", "P31", "Q7725634", "item", "https://shop-a.example/books/z")]
    edits = spark.createDataFrame(rows, "item_seq bigint, step int, action string, property string, value string, "
                                        "value_type string, reference_url string")
    lines, rejected = statements.render_parts(edits, "\t", 1)
    got = [(r["part"], r["line_no"], r["item_seq"], r["line"]) for r in lines.orderBy("part", "line_no").collect()]
    assert got == [(1, 1, 1, "CREATE"), (1, 2, 1, 'LAST\tLen\t"Fine"'), (2, 1, 4, "CREATE"),
                   (2, 2, 4, 'LAST\tP31\tQ7725634\tS854\t"https://shop-a.example/books/z"')]
    assert sorted({r["item_seq"] for r in rejected.collect()}) == [2, 3]
