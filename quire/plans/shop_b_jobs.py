"""The shop B jobs: listing discovery with title-sentence records, the merge
into the catalogue, and the whole-store edition build over a JSON-lines log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.ordering import with_ordinal
from quire.functions.text import has_script
from quire.operators.catalog import nonempty
from quire.operators.discovery import shop_frontier, slice_rows
from quire.operators.merge import merge_by_isbn, merge_counters
from quire.operators.pages import PAGES_SENT, latest_per_url
from quire.operators.shop_b import (EDITION_COLUMNS, MICRODATA_FIELDS, discovered_links, edition_frame,
                                    latest_records_per_isbn, microdata_records, title_kept, title_records,
                                    url_id)
from quire.session import arrow_rows, work_dir
from quire.sources import files
from quire.sources.tables import Tables


def _crawl(spark, root):
    return Tables(spark, root).crawl_pages.select("fetch_id", "url", "seq", "status", "body")


TITLE_SCRAPE_COLUMNS = ["ord", "url", "title_ml", "author_ml", "category_ml", "isbn", "publisher",
                        "store_id", "description_ml"]


def title_scrape(crawl: DataFrame) -> DataFrame:
    links = with_ordinal(discovered_links(crawl), ["listing", "page_no", "pos", "link"])
    latest = latest_per_url(crawl.select("fetch_id", "url", "seq"))
    recs = title_records(crawl)
    recs = recs.where(title_kept(recs)).drop("url", "seq")
    return (links.select(F.col("link").alias("url"), "ord").join(latest, "url").join(recs, "fetch_id")
            .select("ord", "url", "title_ml", "author_ml", "category_ml", "isbn", "publisher",
                    url_id(F.col("url")).alias("store_id"), "description_ml"))


def shop_b_title_scrape(spark: SparkSession, root: str) -> DataFrame:
    """Book links discovered through the listings, with their title records;
    saved as one JSON array snapshot with field counts."""
    rows = title_scrape(_crawl(spark, root))
    folder = work_dir(spark, "shop-b-titles")
    files.write_json_array(rows, "ord", f"{folder}/books")
    schema = T.StructType([T.StructField("ord", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in TITLE_SCRAPE_COLUMNS[1:]])
    back = files.read_json_array(spark, f"{folder}/books", schema)
    back.agg(F.count_if(nonempty(F.col("isbn"))).alias("with_isbn"),
             F.count_if(has_script(F.col("title_ml"))).alias("with_malayalam_title"),
             F.count_if(nonempty(F.col("description_ml"))).alias("with_description"),
             F.count(F.lit(1)).alias("total")).write.parquet(f"{folder}/reports/field_counts")
    return back.select(*TITLE_SCRAPE_COLUMNS)


def shop_b_merge(spark: SparkSession, root: str) -> DataFrame:
    """The newest shop B record per ISBN merged into the catalogue, written to
    a new path, with merge counters."""
    t = Tables(spark, root)
    latest = latest_records_per_isbn(_crawl(spark, root))
    folder = work_dir(spark, "shop-b-merge")
    with arrow_rows(spark, PAGES_SENT):
        latest.write.parquet(f"{folder}/latest_per_isbn")
    latest = spark.read.parquet(f"{folder}/latest_per_isbn")
    merged = merge_by_isbn(t.catalog_rows, latest)
    merged.write.parquet(f"{folder}/merged_full")
    merged = spark.read.parquet(f"{folder}/merged_full")
    merged.select(*t.catalog_rows.columns).write.parquet(f"{folder}/catalog")
    merge_counters(merged, latest).write.parquet(f"{folder}/reports/merge_stats")
    back = spark.read.parquet(f"{folder}/catalog")
    return back.select("row_id", "label_en", "isbn13", "isbn10", "label_ml", "description_ml")


LOG_SCHEMA = T.StructType([T.StructField("log_pos", T.LongType()), T.StructField("fetch_id", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in MICRODATA_FIELDS])


def edition_build(spark: SparkSession, crawl: DataFrame, vocab: DataFrame, ranges: DataFrame,
                  log_path: str, start: int = 0, count: int | None = None) -> DataFrame:
    """Append the slice's new microdata records to the log at ``log_path``,
    skipping URLs that earlier runs logged there, and return the edition
    rows of the whole log, ``ord`` the log position."""
    frontier = shop_frontier(crawl, "b")
    if count is None:
        frontier = with_ordinal(frontier, ["fetch_id", "pos"]).where(F.col("ord") > start)
    else:
        frontier = slice_rows(frontier, ["fetch_id", "pos"], start, count)
    log_size = 0
    if files.exists(spark, log_path):
        log = files.read_jsonl(spark, log_path, LOG_SCHEMA)
        log_size = log.count()
        frontier = frontier.join(log.select("url").distinct(), "url", "left_anti")
    latest = latest_per_url(crawl.select("fetch_id", "url", "seq"))
    recs = microdata_records(crawl).drop("url")
    # A latest fetch that is not usable has no record, so it is retried later.
    todo = frontier.select("url", "ord").join(latest, "url").join(recs, "fetch_id")
    todo = with_ordinal(todo, ["ord"], "_n")
    appended = todo.select((F.col("_n") + F.lit(log_size)).alias("log_pos"), "fetch_id", *MICRODATA_FIELDS)
    files.append_jsonl(appended, log_path)
    whole = files.read_jsonl(spark, log_path, LOG_SCHEMA)
    ed = edition_frame(whole, vocab, ranges)
    return ed.select(F.col("log_pos").alias("ord"), *EDITION_COLUMNS)


def shop_b_edition_build(spark: SparkSession, root: str, start: int = 0, count: int | None = None,
                         log_path: str | None = None) -> DataFrame:
    """The whole-store job: the sitemap slice's records appended to a log and
    the edition table rebuilt from the whole log. ``log_path`` names the log
    of earlier runs to continue; URLs that it holds are skipped."""
    t = Tables(spark, root)
    folder = work_dir(spark, "shop-b-editions")
    rows = edition_build(spark, _crawl(spark, root), t.vocab, t.isbn_ranges, log_path or f"{folder}/log", start, count)
    rows.write.parquet(f"{folder}/editions")
    return spark.read.parquet(f"{folder}/editions")
