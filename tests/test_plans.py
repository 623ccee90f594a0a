"""Plan shapes: no Cartesian products or nested-loop joins, Python only for
entity decoding and the cover-image parser, and scans that read only the
columns a query needs."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from quire.operators import catalog, kb, linking, merge, pages, records, statements
from quire.sources.tables import Tables

QUERIES = [pages.usable_pages, pages.page_text,
           
           
           catalog.quality_rules, catalog.isbn_hyphenate, catalog.genre_correct,
           kb.existing_by_title, kb.edition_dedup, kb.health_check, kb.claims_flatten, linking.author_match,
           merge.isbn_merge, records.complete_records, statements.migrate_to_edition,
           statements.isbn_rewrite, statements.correction_patch, statements.edit_script_read]
# The frames of queries that write their result and return what they wrote.
WRITTEN = {
    "audit": lambda t: catalog.audit_duplicates(t.catalog_rows)[1],
    "isbn_matches": lambda t: kb.isbn_matches(t.catalog_rows, t.kb_statements),
    "routes": lambda t: kb.routes(t.catalog_rows, t.kb_statements, t.holdback_titles),
    "missing": lambda t: kb.missing(t.catalog_rows, t.kb_statements, t.isbn_ranges),
    "edition_work_pairs": lambda t: kb.edition_work_pairs(t.kb_statements),
    "attached": lambda t: linking.LinkRun(t.catalog_rows, t.link_cache, t.name_searches, t.entity_docs,
                                          t.vocab).attached,
}
ALLOWED_PYTHON = {"_unescape_series", "_cover_series"}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_shape(spark, query):
    check_plan(executed_plan(query(spark, data_dir("sf0.001"))))


@pytest.mark.parametrize("name", WRITTEN)
def test_plan_shape_before_writing(spark, name):
    check_plan(executed_plan(WRITTEN[name](Tables(spark, data_dir("sf0.001")))))


def check_plan(plan: str):
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for line in plan.split("\n"):
        if "ArrowEvalPython" in line or "BatchEvalPython" in line:
            names = set(re.findall(r"\[(\w+)\(", line))
            assert names <= ALLOWED_PYTHON, names


def test_catalogue_scans_are_pruned(spark):
    plan = executed_plan(catalog.script_filter(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "label_ml" in scan and "description_ml" in scan and "isbn13" not in scan and "body" not in scan
