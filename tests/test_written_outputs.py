"""What the queries write beside the rows they return, read back."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import data_dir
from quire.operators import catalog, kb, linking, statements
from quire.sources import files
from quire.sources.tables import Tables

ROOT = "sf0.01"
QUALITY_COLUMNS = {"P212 ISBN-13": "isbn13", "P957 ISBN-10": "isbn10", "P577 date": "pub_date", "P1104 pages": "pages"}


@pytest.fixture
def tables(spark):
    return Tables(spark, data_dir(ROOT))


def texts(df) -> Counter:
    """Rows as strings, null as '' (what CSV holds)."""
    return Counter(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def script(spark, folder) -> list[str]:
    return sorted(r.value for r in spark.read.text(f"{folder}/parts").collect())


def test_quality_rules(spark, tables, scratch):
    log = catalog.quality_rules(spark, data_dir(ROOT), folder=scratch)
    assert texts(files.read_headed_csv(spark, f"{scratch}/changelog")) == texts(log)
    expected = {r.row_id: r.asDict() for r in tables.catalog_rows.collect()}
    for r in log.collect():
        assert expected[r.row_id][QUALITY_COLUMNS[r.field]] == r.removed_value
        expected[r.row_id][QUALITY_COLUMNS[r.field]] = ""
    assert {r.row_id: r.asDict() for r in spark.read.parquet(f"{scratch}/catalog").collect()} == expected


def test_duplicate_isbn_audit(spark, scratch):
    catalog.quality_rules(spark, data_dir(ROOT), folder=f"{scratch}/quality")
    log = catalog.duplicate_isbn_audit(spark, data_dir(ROOT), folder=scratch)
    assert texts(files.read_headed_csv(spark, f"{scratch}/audit_log")) == texts(log)
    expected = {r.row_id: r.asDict() for r in spark.read.parquet(f"{scratch}/quality/catalog").collect()}
    for r in log.collect():
        if r.action == catalog.DROP_ACTION:
            del expected[r.row_id]
        else:
            expected[r.row_id]["isbn13" if r.action == catalog.REMOVE13_ACTION else "isbn10"] = ""
    assert {r.row_id: r.asDict() for r in spark.read.parquet(f"{scratch}/catalog").collect()} == expected


def test_existing_and_new_books(spark, tables, scratch):
    matches = kb.existing_by_isbn(spark, data_dir(ROOT), folder=scratch)
    assert texts(files.read_headed_csv(spark, f"{scratch}/existing_books")) == texts(matches)
    found = {r.row_id for r in matches.collect()}
    new = spark.read.parquet(f"{scratch}/new_books")
    assert rows(new) == Counter(tuple(r) for r in tables.catalog_rows.collect() if r.row_id not in found)


def test_routes_have_folders_of_their_own(spark, scratch):
    routed = rows(kb.route_batches(spark, data_dir(ROOT), folder=scratch))
    written = Counter()
    for route in {route for _, route in routed}:
        written.update((r.row_id, route) for r in spark.read.parquet(f"{scratch}/routes/route={route}").collect())
    assert written == routed


def test_missing_statements_script(spark, scratch):
    additions = statements.missing_statements(spark, data_dir(ROOT), folder=scratch).collect()
    unfit = {r.item for r in additions if set('\t\n"') & set(r.value)}
    quoted = {r: f'"{r.value}"' if r.value_type in statements.STRING_TYPES else r.value for r in additions}
    expected = sorted(f"{r.item}\t{r.property}\t{quoted[r]}" for r in additions if r.item not in unfit)
    assert script(spark, f"{scratch}/script") == expected
    assert {r.item for r in spark.read.parquet(f"{scratch}/script/rejected").collect()} == unfit


def test_edit_script_parts(spark, scratch):
    lines = statements.edit_script_write(spark, data_dir(ROOT), per_part=7, folder=scratch).collect()
    for part in {r.part for r in lines}:
        stored = [r.value for r in spark.read.text(f"{scratch}/parts/part={part}").collect()]
        assert stored == [r.line for r in sorted(lines, key=lambda r: r.line_no) if r.part == part]
    kept = {r.item_seq for r in lines}
    rejected = {r.item_seq for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    every = {r.item_seq for r in statements.work_statements(spark, data_dir(ROOT)).collect()}
    assert kept | rejected == every and not kept & rejected


def test_edition_review_report(spark, scratch):
    pairs = kb.edition_work_match(spark, data_dir(ROOT), folder=scratch)
    report = texts(files.read_headed_csv(spark, f"{scratch}/review"))
    assert report == texts(pairs.where("status = 'review'"))


def test_link_cache_and_linked_catalogue(spark, tables, scratch):
    linking.link_cache_update(spark, data_dir(ROOT), folder=scratch)
    cache = {r.name: r.qid for r in spark.read.parquet(f"{scratch}/link_cache").collect()}
    assert {r.name for r in tables.link_cache.collect()} <= set(cache)
    linking.author_attach(spark, data_dir(ROOT), folder=scratch)
    written = spark.read.parquet(f"{scratch}/catalog")
    assert rows(written) == Counter((*r, cache.get((r.author or "").strip()) or None)
                                    for r in tables.catalog_rows.collect())


def test_statements_csv(spark, tables, scratch):
    statements.statements_csv(spark, data_dir(ROOT), folder=scratch)
    expected = statements.upload_statement_rows(tables.catalog_rows, tables.kb_statements, tables.holdback_titles)
    assert texts(files.read_headed_csv(spark, f"{scratch}/statements")) == texts(expected)


def test_publisher_report_counts_every_other_book(spark, tables, scratch):
    edits = statements.publisher_statements(spark, data_dir(ROOT), folder=scratch)
    report = files.read_headed_csv(spark, f"{scratch}/unmapped").collect()
    named = {r.row_id for r in tables.catalog_rows.collect() if (r.publisher or "").strip()}
    new = {r.item_seq for r in statements.work_statements(spark, data_dir(ROOT)).collect()}
    assert edits.count() + sum(int(r.books) for r in report) == len(named & new)
    assert len({r.publisher for r in report}) == len(report)
