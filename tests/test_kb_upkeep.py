"""Merging editions, creating missing works, native labels and the log of page
changes. All rows that the tests build are made up."""

from __future__ import annotations

import glob

import pytest

from conftest import data_dir
from quire.plans import edition_care
from quire.sources.files import read_headed_csv
from test_jobs import table
from test_upload_jobs import ISBN, kb

EDITION, WORK = edition_care.BOOK_EDITION, edition_care.LITERARY_WORK


def script(folder):
    parts = sorted(glob.glob(f"{folder}/script/parts/**/part-*", recursive=True))
    return "".join(open(p, encoding="utf-8").read() for p in parts).splitlines()


# ---------------------------------------------------------------- editions

def test_editions_are_merged_into_the_oldest_item(spark):
    rows = [("Q100", "Len", "A  Title"), ("Q9", "Len", "a title "), ("Q9", "Len", "Other"), ("Q20", "Len", "OTHER"),
            ("Q30", "Len", "Unlike"), ("Q40", "Len", " ")]
    held = spark.createDataFrame([(ISBN[0], i, 5) for i in ("Q100", "Q9", "Q20", "Q30", "Q40")] + [(ISBN[1], "Q30", 2)],
                                 "isbn13 string, item string, items long")
    plan = edition_care.merge_plan(held, kb(spark, rows * 2)).cache()
    assert {tuple(r) for r in plan.collect()} == {
        ("Q9", "Q9", "keep", 3), ("Q20", "Q9", "merge", 3), ("Q100", "Q9", "merge", 3),
        ("Q30", None, "review", 1), ("Q40", None, "review", 1)}
    assert edition_care.merge_plan(held.limit(0), kb(spark, rows)).count() == 0


def test_merge_script_and_review_report_hold_the_whole_plan(spark, scratch):
    plan = edition_care.edition_merge(spark, data_dir("sf0.01"), scratch).collect()
    assert sorted(script(scratch)) == sorted(f"MERGE\t{r.item}\t{r.target}" for r in plan if r.status == "merge")
    report = read_headed_csv(spark, f"{scratch}/review").collect()
    assert {r.item for r in report} == {r.item for r in plan if r.status == "review"}


def test_one_work_is_created_for_each_book(spark, scratch):
    rows = [(e, "P31", EDITION) for e in ("E1", "E2", "E3", "E4", "E5", "E6", "E7", "E8")] + [
        ("E1", "Len", "Same Book"), ("E1", "P2093", "Some One"), ("E2", "Len", "same  book"), ("E2", "P50", "A1"),
        ("A1", "Len", "some one"), ("A1", "Len", "S. One"), ("E3", "Len", "Same book"), ("E3", "P2093", "s. one"),
        ("E4", "Len", "Same Book"), ("E4", "P2093", "Else"), ("E5", "Len", "No Author"), ("E6", "P629", "W1"),
        ("W1", "P31", WORK), ("W1", "Len", "Known"), ("W1", "P747", "E7"), ("E8", "Len", "known")]
    known = kb(spark, rows + rows)
    placed = edition_care.new_works(edition_care.without_work(known), known).cache()
    assert {tuple(r) for r in placed.collect()} == {
        ("E1", "E1", 3), ("E2", "E1", 3), ("E3", "E1", 3), ("E4", "E4", 1), ("E5", None, None)}
    edits = edition_care.new_work_edits(placed.where("book IS NOT NULL"), known)
    edition_care.write_script(edits, f"{scratch}/script", key="book")
    assert script(scratch) == [
        "CREATE", 'LAST\tLen\t"Same Book"', f"LAST\tP31\t{WORK}", "LAST\tP50\tA1", "LAST\tP747\tE1", "LAST\tP747\tE2",
        "LAST\tP747\tE3",
        "CREATE", 'LAST\tLen\t"Same Book"', f"LAST\tP31\t{WORK}", 'LAST\tP2093\t"Else"', "LAST\tP747\tE4"]


def test_unplaced_editions_are_reported(spark, scratch):
    books = edition_care.missing_works(spark, data_dir("odd"), scratch).collect()
    report = read_headed_csv(spark, f"{scratch}/unplaced").collect()
    assert {r.item for r in report} == {r.edition for r in books if r.book is None}
    assert all(not r.title or not r.author for r in report)


# ---------------------------------------------------------------- page changes


# ---------------------------------------------------------------- native labels
