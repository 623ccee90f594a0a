"""Exact rules and quirks on small rows built by the tests. All names,
titles and ISBN-like values here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quire.functions.dates import normalize_date
from quire.functions.isbn import is_valid, isbn_digits, to_isbn13, with_hyphenation
from quire.functions.ordering import with_ordinal
from quire.functions.text import clean, title_case, ustrip
from quire.operators import catalog, linking, merge
from quire.sources.tables import SCHEMAS, Tables


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("05-03-99", "+1999-03-05T00:00:00Z/11"),
    ("12-25-2019", "+2019-12-25T00:00:00Z/11"),
    ("31-02-2019", "+2019-00-00T00:00:00Z/9"),
    ("14-09-5", "14-09-5"),
    ("5-3-2019", "+2019-03-05T00:00:00Z/11"),
    ("2019-3-5", "+2019-03-05T00:00:00Z/11"),
    (" 16/12/2011 ", "+2011-12-16T00:00:00Z/11"),
    ("01-02-68", "+2068-02-01T00:00:00Z/11"),
    ("circa 1987?", "+1987-00-00T00:00:00Z/9"),
])
def test_date_layouts(spark, raw, expected):
    assert one(spark, normalize_date, raw) == expected


def test_isbn_conversions(spark):
    assert one(spark, lambda c: to_isbn13(isbn_digits(c)), "8126439068") == "9788126439065"
    assert one(spark, lambda c: is_valid(isbn_digits(c)), "9198126439063") is False
    ranges = Tables(spark, data_dir("sf0.001")).isbn_ranges
    df = spark.createDataFrame([("9789352827565",)], "i string")
    row = with_hyphenation(df, "i", ranges).first()
    assert row["isbn13_hyphenated"] == "978-93-5282-756-5"
    assert row["isbn13_hyphenated"].replace("-", "") == "9789352827565"


def test_every_converted_isbn_is_valid(spark):
    isbns = catalog.isbn_to13(spark, data_dir("sf0.01")).where(F.col("isbn13") != "")
    assert isbns.where(~is_valid(F.col("isbn13"))).count() == 0


def test_hyphenation_removes_to_the_digits(spark):
    h = catalog.isbn_hyphenate(spark, data_dir("sf0.01")).where(F.col("isbn13_hyphenated").isNotNull())
    facts = catalog.isbn_to13(spark, data_dir("sf0.01"))
    bad = h.join(facts, "isbn").where(F.regexp_replace("isbn13_hyphenated", "-", "") != F.col("isbn13"))
    assert h.count() > 0 and bad.count() == 0


def test_title_case_and_clean(spark):
    assert one(spark, title_case, "9mm story o'neil") == "9Mm Story O'Neil"
    assert one(spark, clean, "  a \t&amp;&nbsp;b\n") == "a & b"
    assert one(spark, ustrip, "　x ") == "x"


def _page(spark, url, body, fetch_id=1, seq=1):
    return spark.createDataFrame([(fetch_id, url, seq, None, 200, body)], SCHEMAS["crawl_pages"])


def test_author_rules_keyword_beats_later_label(spark):
    # Made-up search results and entity documents.
    searches = spark.createDataFrame(
        [(1, "Ravi K ", None, True, [("Q1", "Ravi K", "Indian film"), ("Q2", "ravi k", "writer from nowhere")]),
         (2, "Mira", None, True, [("Q3", "Mira", "")]),
         (3, "Failed Name", None, False, None)],
        SCHEMAS["name_searches"]).withColumn("searched_at", F.current_timestamp())
    docs = spark.createDataFrame([(1, "Q3", None, '{"claims":{"P31":[{"mainsnak":{"datavalue":{"value":{"id":"Q5"}}}}]}}')],
                                 SCHEMAS["entity_docs"]).withColumn("fetched_at", F.current_timestamp())
    names = spark.createDataFrame([("Ravi K",), ("Mira",), ("Failed Name",)], "name string")
    got = {r["name"]: (r["searched"], r["qid"], r["rule"])
           for r in linking.match_authors(names, searches, docs, ["indian", "writer"]).collect()}
    assert got["Ravi K"] == (True, "Q1", "keyword")
    assert got["Mira"] == (True, "", None)        # an empty description fails the label rule
    assert got["Failed Name"] == (False, None, None)


def test_merge_keeps_equal_length_description(spark):
    old = "ക" * 30
    cat = spark.createDataFrame([(1, "978", "", "", old)],
                                "row_id bigint, isbn13 string, isbn10 string, label_ml string, description_ml string")
    latest = spark.createDataFrame([("978", "x", "ഖ" * 30)], "isbn string, title_ml string, description_ml string")
    r = merge.merge_by_isbn(cat, latest).first()
    assert r["matched_by"] == "isbn13" and r["description_ml"] == old and r["label_ml"] == ""


def test_ordinal_is_dense_over_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("k"))
    got = [r["ord"] for r in with_ordinal(df, ["k"]).orderBy("k").collect()]
    assert got == list(range(1, 1001))


def test_row_counts_are_kept(spark):
    root = data_dir("sf0.01")
    n = Tables(spark, root).catalog_rows.count()
    assert merge.isbn_merge(spark, root).count() == n
    assert linking.author_attach(spark, root).count() == n


def test_repartitioning_changes_nothing(spark):
    t = Tables(spark, data_dir("sf0.01"))
    base = sorted(tuple(r) for r in catalog.apply_quality(t.catalog_rows)[1].collect())
    again = sorted(tuple(r) for r in catalog.apply_quality(t.catalog_rows.repartition(13))[1].collect())
    assert base == again


def test_a_final_newline_is_malformed(spark):
    # Made-up cells that are right but for the newline at their end.
    row = ("9788171301232\n", "8171301231\n", "+2001-01-01T00:00:00Z/9\n", "120\n", "Q5\n")
    df = spark.createDataFrame([(1, "x", *row)], "row_id long, label_en string, isbn13 string, isbn10 string, "
                                                 "pub_date string, pages string, language string")
    log = catalog.apply_quality(df)[1].collect()
    assert sorted((r.field, r.reason) for r in log) == sorted((f, "malformed") for f in catalog.FIELD_LABELS.values())
    assert not df.select(catalog.is_qid(F.col("language"))).first()[0]
