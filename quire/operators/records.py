"""Which extracted records are kept, and the language vocabularies of both
shops over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.shop_a import language_qid_a, records
from quire.functions.text import clean, null_to_blank, page_title
from quire.operators.pages import usable_fetches, with_text
from quire.operators.shop_b import (TEXT_ISBN, TITLE_SENTENCE, body_isbn, first_group, is_shop_b_book_page,
                                    item_value, lacks_isbn, language_qid_b, microdata_items, microdata_records,
                                    title_kept, title_records)
from quire.sources.tables import Tables


def _crawl(spark, root):
    return Tables(spark, root).crawl_pages.select("fetch_id", "url", "seq", "status", "body")


def complete_records(spark: SparkSession, root: str) -> DataFrame:
    """Shop A records need a title; shop B title records a title or an ISBN."""
    crawl = _crawl(spark, root)
    a = records(crawl).select("fetch_id", "url", F.lit("a").alias("source"),
                              F.col("title").isNotNull().alias("kept"))
    b_recs = title_records(crawl)
    b = b_recs.select("fetch_id", "url", F.lit("b").alias("source"), title_kept(b_recs).alias("kept"))
    return a.unionByName(b)


def language_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (source, language) values mapped by each shop's vocabulary."""
    t = Tables(spark, root)
    crawl = _crawl(spark, root)
    a = records(crawl).select(F.lit("a").alias("source"), "language").distinct()
    a = a.select("source", "language", language_qid_a(F.col("language"), t.vocab).alias("qid"))
    b = microdata_records(crawl).select(F.lit("b").alias("source"), "language").distinct()
    b = b.select("source", "language", language_qid_b(F.col("language"), t.vocab).alias("qid"))
    return a.unionByName(b)


def isbn_recover(spark: SparkSession, root: str) -> DataFrame:
    """Where an ISBN falls back to the page body. Shop B microdata: the
    isbn property unless it lacks ten consecutive digits, then the first
    whole-word 978/979 number. Shop B title sentence: the title's ISBN, else
    10 to 13 digits after 'ISBN' in the page text. recovered is true when
    the fallback supplied the value."""
    crawl = _crawl(spark, root)
    pages = with_text(usable_fetches(crawl, is_shop_b_book_page(F.col("url"))))
    prop = null_to_blank(clean(item_value(microdata_items(F.col("body")), "isbn")))
    fallback = body_isbn(F.col("body"))
    title = first_group(page_title(F.col("body")), TITLE_SENTENCE["isbn"])
    text_isbn = first_group(F.col("text"), TEXT_ISBN)
    micro_recovered = lacks_isbn(prop)
    out = pages.select(
        "fetch_id", "url",
        F.when(prop != "", prop).alias("microdata_isbn"),
        F.when(micro_recovered, fallback).alias("microdata_fallback"),
        (micro_recovered & fallback.isNotNull()).alias("microdata_recovered"),
        title.alias("title_isbn"),
        F.when(title.isNull(), text_isbn).alias("title_fallback"),
        (title.isNull() & text_isbn.isNotNull()).alias("title_recovered"))
    return out.dropDuplicates(["fetch_id"])
