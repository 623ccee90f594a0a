"""Linking, uploading and verifying shop B's books, releasing held classics and
watching the crawl. All rows that the tests build are made up."""

from __future__ import annotations

import glob
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from quire.operators import statements, verification
from quire.plans import classics, shop_b_upload
from quire.sources.files import read_headed_csv
from quire.sources.tables import SCHEMAS, Tables
from quire.streaming import monitor
from test_jobs import table

KB = "item string, property string, value string, value_type string, reference_url string"
ISBN = ["9788171301232", "9788126403462", "9788171300013", "9780306406157"]


def kb(spark, rows):
    return spark.createDataFrame([(i, p, v, "string", ref) for i, p, v, *rest in rows for ref in [rest[0] if rest else None]], KB)


# ---------------------------------------------------------------- crawl monitor

def fetch(i: int, minute: int, status: int | None = 200, url: str = "https://shop-a.example/books/x", body: str | None = "<p>"):
    at = datetime(2024, 3, 1, 10, tzinfo=timezone.utc) + timedelta(minutes=minute)
    return (i, url, i, at, status, body)


def test_monitor_counts_late_and_repeated_deliveries_once(spark, scratch):
    challenge = "x sucuri_cloudproxy x"
    parts = [[fetch(1, 5), fetch(2, 50, 429), fetch(3, 70, None, body=None), fetch(1, 5)],
             [fetch(2, 50, 429), fetch(4, 65, body=challenge), fetch(5, 61, url="http://shop-b.example/book/x/1")],
             [fetch(6, 1), fetch(3, 70, None, body=None), fetch(7, -600, 503, url="https://elsewhere.example")]]
    source, sink, state = f"{scratch}/pages", f"{scratch}/sink", f"{scratch}/state"
    for part in parts:  # each run starts anew on the state of the last one
        spark.createDataFrame(part, SCHEMAS["crawl_pages"]).coalesce(1).write.mode("append").parquet(source)
        monitor.run_monitor(spark, source, sink, state)
        monitor.run_monitor(spark, source, sink, state)
    ten = datetime(2024, 3, 1, 10, tzinfo=timezone.utc).timestamp()
    got = {(r["shop"], (r["hour"] - ten) / 3600): tuple(r)[2:] for r in monitor.read_monitor(spark, sink)
           .withColumn("hour", F.unix_timestamp("hour")).collect()}
    #                     fetches, usable, failed, bad_status, challenged, throttled
    assert got == {("a", 0): (3, 2, 0, 1, 0, 1), ("a", 1): (2, 0, 1, 0, 1, 0), ("b", 1): (1, 1, 0, 0, 0, 0),
                   ("other", -10): (1, 0, 0, 1, 0, 0)}
    assert spark.conf.get(monitor.STATE_STORE, None) != monitor.ON_DISK


# ---------------------------------------------------------------- upload verification

def test_each_status_of_an_uploaded_line(spark, scratch):
    body = "\n".join([
        "CREATE", 'LAST|P31|Q1|S854|"https://x/1"', "LAST|P407|Q2", "LAST|P212|9788171301232", "LAST|P577|+2001",
        "CREATE", 'LAST|P31|Q1|S854|"https://x/none"', "LAST|P407|Q2",
        "Q7|P407|Q2", "-Q7|P407|Q2", "-Q7|P136|Q9", "Q99|P407|Q2", "too|short", "-Q7|P212|9788171301232"])
    batches = spark.createDataFrame([(3, "f", body), (4, "g", "LAST|P1|Q1\nQ7|P50|Q8\nQ7|P50|Q8")], SCHEMAS["edit_batches"])
    known = kb(spark, [("Q8", "P31", "Q1", "https://x/1"), ("Q7", "P31", "Q1", "https://x/1"), ("Q7", "P407", "Q2"),
                       ("Q7", "P212", "978-81-7130-123-2"), ("Q7", "P212", "978-81-7130-123-2")])
    judged = verification.verify_edits(statements.parse_scripts(batches), known)
    got = {(r.batch_id, r.line_no): (r.item, r.status) for r in judged.collect()}
    assert got == {
        (3, 1): ("Q7", "done"), (3, 2): ("Q7", "done"), (3, 3): ("Q7", "done"), (3, 4): ("Q7", "done"),
        (3, 5): ("Q7", "open"), (3, 6): (None, "missing"), (3, 7): (None, "missing"), (3, 8): (None, "missing"),
        (3, 9): ("Q7", "done"), (3, 10): ("Q7", "open"), (3, 11): ("Q7", "done"), (3, 12): ("Q99", "missing"),
        (3, 13): (None, "rejected"), (3, 14): ("Q7", "done"),
        (4, 1): (None, "missing"), (4, 2): ("Q7", "open"), (4, 3): ("Q7", "open")}
    lines = statements.write_script(verification.open_edits(judged), scratch, key="item", subject=F.col("item"))
    assert [r.line for r in lines.orderBy("part", "line_no").collect()] == [
        "Q7\tP577\t+2001", "-Q7\tP407\tQ2", "Q7\tP50\tQ8"]


# ---------------------------------------------------------------- authors through shared books

def test_people_are_linked_by_votes_of_books(spark):
    sold = [("ഒന്ന്", ISBN[0]), (" ഒന്ന് ", ISBN[1]), ("ഒന്ന്", ISBN[1]), ("tied", ISBN[0]), ("tied", ISBN[2]),
            ("alone", ISBN[3]), ("alone", None), ("", ISBN[0]), (None, ISBN[0]), ("bad", "978817130123")]
    known = [(ISBN[0], "Q1"), ("8171301231", "Q1"), (ISBN[1], "Q1"), (ISBN[1], "Q2"), (ISBN[2], "Q3"), (ISBN[2], "Q3"),
             ("", "Q4"), (None, "Q4"), ("978817130123", "Q5")]
    got = shop_b_upload.link_by_books(spark.createDataFrame(sold, "author string, isbn string"),
                                      spark.createDataFrame(known, "isbn string, qid string"))
    assert {tuple(r) for r in got.collect()} == {("ഒന്ന്", "Q1", 2, 2), ("tied", None, 1, 2), ("alone", None, 0, 0),
                                                 ("bad", None, 0, 0)}


# ---------------------------------------------------------------- held classics

def test_classics_are_linked_when_one_work_agrees(spark):
    books = spark.createDataFrame(
        [(1, "War  and Peace", " Leo Tolstoy", "held_back"), (2, "Two Works", "Someone", "held_back"),
         (3, "Two Works", "Other", "held_back"), (4, "No Work", "Someone", "held_back"), (5, "Two Works", " ", "held_back"),
         (6, "Local Title", "Someone", "held_back"), (7, "War and Peace", "Leo Tolstoy", "upload")],
        "row_id long, label_en string, author string, route string")
    holdback = spark.createDataFrame(
        [("war  and peace ", "translated classic"), ("Two works", "translated classic"), ("two works", "translated classic"),
         ("No Work", "translated classic"), ("Local Title", "other")], "title string, reason string")
    work = classics.LITERARY_WORK
    known = kb(spark, [("W1", "P31", work), ("W1", "Len", "War and Peace"), ("W1", "P50", "A1"), ("A1", "Len", "Leo  tolstoy"),
                       ("W2", "P31", work), ("W2", "Len", "Two Works"), ("W2", "P50", "A2"), ("A2", "Len", "Someone"),
                       ("W3", "P31", work), ("W3", "Len", "two works"), ("W3", "P50", "A2"), ("W3", "P50", "A3"),
                       ("A3", "Len", "Other"), ("A3", "Len", "Other"), ("X", "Len", "No Work")])
    held = classics.held_classics(books, holdback)
    assert {r.row_id for r in held.collect()} == {1, 2, 3, 4, 5}
    got = classics.release(held, classics.candidate_works(held, known)).collect()
    assert {tuple(r) for r in got} == {(1, "W1", "linked"), (2, None, "review"), (3, "W3", "linked"), (4, None, "no work"),
                                       (5, None, "review")}


def test_edits_of_a_linked_classic_name_its_work(spark):
    t = Tables(spark, data_dir("sf0.001"))
    row = {"row_id": 5, "label_en": "Title", "label_ml": "", "author": "Someone", "isbn13": ISBN[3], "isbn10": "", "work": "W1",
           "language": "Q36236", "pub_date": "", "pages": "120", "format": "unheard of", "reference_url": "https://x"}
    books = spark.createDataFrame([row], ", ".join(f"{k} {'long' if k == 'row_id' else 'string'}" for k in row))
    edits = statements.edition_edits(classics.as_editions(books, t.vocab, t.isbn_ranges)).orderBy("step").collect()
    assert [(r.property, r.value) for r in edits if r.property != "P212"] == [
        (None, None), ("Len", "Title"), ("P31", "Q57933693"), ("P2093", "Someone"), ("P407", "Q36236"), ("P1104", "120"),
        ("P629", "W1")]
