"""Stored fetches: which are usable, and their visible text.

A fetch may be stored more than once (identical rows sharing ``fetch_id``).
Every operator here works row by row and removes those copies only after it
has projected the few columns it returns, so page bodies are never shuffled:
the de-duplicating aggregate combines copies map-side and only narrow rows
cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import page_title, visible_text
from quire.sources.tables import Tables

SHOP_A = "https://shop-a.example"
SHOP_B = "https://shop-b.example"
SHOP_A_BOOKS = SHOP_A + "/books/"
SHOP_B_BOOKS = SHOP_B + "/book/"

# Markers of the shops' challenge pages served with status 200.
SHOP_A_CHALLENGE = "sucuri_cloudproxy"
SHOP_A_CHALLENGE_MAX_CHARS = 3000
SHOP_B_CHALLENGE = "captcha"
SHOP_B_CHALLENGE_BUTTON = "Solve"


# Page texts that go to a Python worker at once, by jobs that write what they extract. JVM and worker hold several copies.
PAGES_SENT = 200


def _host_is(url: Column, origin: str) -> Column:
    host = origin.split("://", 1)[1].replace(".", r"\.")
    return url.rlike(f"^https?://{host}(?:[/?#:]|$)")


def shop_of(url) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    return (F.when(_host_is(url, SHOP_A), F.lit("a"))
            .when(_host_is(url, SHOP_B), F.lit("b")))


def classify(crawl: DataFrame) -> DataFrame:
    """Add ``shop``, ``reason`` and ``usable`` to every stored fetch row."""
    body, status = F.col("body"), F.col("status")
    lower = F.lower(body)
    challenge_a = lower.contains(SHOP_A_CHALLENGE) & (F.char_length(body) < SHOP_A_CHALLENGE_MAX_CHARS)
    challenge_b = lower.contains(SHOP_B_CHALLENGE) & body.contains(SHOP_B_CHALLENGE_BUTTON)
    shop = shop_of("url")
    reason = (F.when(status.isNull(), "failed")
              .when(status != 200, "status")
              .when(body.isNull(), "failed")
              .when((shop == "a") & challenge_a, "challenge")
              .when((shop == "b") & challenge_b, "challenge"))
    return (crawl.withColumn("shop", shop)
            .withColumn("reason", reason)
            .withColumn("usable", reason.isNull()))


def one_per_fetch(df: DataFrame) -> DataFrame:
    """Drop stored copies of a fetch (rows with equal fetch_id are identical)."""
    return df.dropDuplicates(["fetch_id"])


def usable_fetches(crawl: DataFrame, url_filter: Column | None = None) -> DataFrame:
    """Usable fetch rows, optionally narrowed by a URL predicate (copies kept)."""
    df = classify(crawl).where(F.col("usable"))
    return df.where(url_filter) if url_filter is not None else df


def latest_per_url(fetches: DataFrame) -> DataFrame:
    """(url, fetch_id) of each URL's latest fetch by seq (ties: larger
    fetch_id). An aggregate, so a URL fetched very often is reduced map-side
    instead of landing whole in one task."""
    return (fetches.groupBy("url")
            .agg(F.max_by(F.col("fetch_id"), F.struct("seq", "fetch_id")).alias("fetch_id")))


def with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", visible_text("body"))


def with_title(df: DataFrame) -> DataFrame:
    return df.withColumn("title", page_title("body"))


def is_shop_a_book(url="url") -> Column:
    return F.col(url).startswith(SHOP_A_BOOKS)


def is_listing(url="url") -> Column:
    return F.col(url).contains("/saved-search.do")


# ---------------------------------------------------------------- queries

def page_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored fetch once, its body as valid UTF-8 with undecodable
    bytes dropped. They become U+FFFD when made valid, which is removed;
    characters U+FFFD that were stored as such are set aside meanwhile."""
    crawl = Tables(spark, root).crawl_pages.select("fetch_id", "url", "seq", "status", "body")
    stored, aside = F.lit("\uFFFD"), F.lit("\uFDD0\uFDD1")
    valid = F.make_valid_utf8(F.replace(F.col("body"), stored, aside))
    body = F.replace(F.replace(valid, stored, F.lit("")), aside, stored)
    return one_per_fetch(crawl.select("fetch_id", "url", "seq", "status", body.alias("body")))


def usable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every stored fetch, classified as usable or set aside with its reason."""
    crawl = Tables(spark, root).crawl_pages.select("fetch_id", "url", "status", "body")
    out = classify(crawl).select("fetch_id", "url", "usable", "reason")
    return one_per_fetch(out)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text and title of every usable fetch."""
    crawl = Tables(spark, root).crawl_pages.select("fetch_id", "url", "status", "body")
    df = with_title(with_text(usable_fetches(crawl)))
    return one_per_fetch(df.select("fetch_id", "url", "text", "title"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the stored tables stating what usable_pages returns.

# The usable-fetch condition over crawl_pages columns.
USABLE_COND_SQL = """status = 200 AND body IS NOT NULL
  AND NOT (regexp_matches(url, '^https?://shop-a\\.example([/?#:]|$)')
           AND contains(lower(body), 'sucuri_cloudproxy') AND length(body) < 3000)
  AND NOT (regexp_matches(url, '^https?://shop-b\\.example([/?#:]|$)')
           AND contains(lower(body), 'captcha') AND contains(body, 'Solve'))"""

USABLE_PAGES_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url, status, body FROM crawl_pages),
c AS (
  SELECT fetch_id, url,
    CASE WHEN status IS NULL THEN 'failed'
         WHEN status <> 200 THEN 'status'
         WHEN body IS NULL THEN 'failed'
         WHEN regexp_matches(url, '^https?://shop-a\\.example([/?#:]|$)')
              AND contains(lower(body), 'sucuri_cloudproxy') AND length(body) < 3000 THEN 'challenge'
         WHEN regexp_matches(url, '^https?://shop-b\\.example([/?#:]|$)')
              AND contains(lower(body), 'captcha') AND contains(body, 'Solve') THEN 'challenge'
    END AS reason
  FROM f)
SELECT fetch_id, url, reason IS NULL AS usable, reason FROM c
"""
