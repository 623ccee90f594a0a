"""Catalogue jobs: cleaning, reconciliation and routing, upload preparation,
title review, identity clusters and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.isbn import isbn_digits, to_isbn13
from quire.functions.text import normalise_title, ustrip
from quire.operators.catalog import apply_quality, audit_duplicates, isbn_facts_sql, nonempty
from quire.operators.kb import isbn_matches, routes, title_matches
from quire.operators.statements import render_parts, upload_statement_rows, work_edits
from quire.session import ensure_checkpoint_dir, work_dir
from quire.sources import files
from quire.sources.tables import Tables

CLEANUP_COLUMNS = ["row_id", "label_en", "author", "isbn13", "isbn10", "pub_date", "pages"]


def run_cleanup(spark: SparkSession, cat: DataFrame, folder: str) -> DataFrame:
    """Quality rules then the duplicate audit; writes the cleaned catalogue,
    both changelogs and the quality report, returns the cleaned catalogue
    read back."""
    cleaned, quality_log = apply_quality(cat)
    audited, audit_log = audit_duplicates(cleaned)
    audited.write.parquet(f"{folder}/catalog")
    files.write_headed_csv(quality_log.select("row_id", "title", "field", "removed_value", "reason"),
                           f"{folder}/quality_changelog", crlf=True)
    files.write_headed_csv(audit_log, f"{folder}/audit_changelog", crlf=True)
    q = files.read_headed_csv(spark, f"{folder}/quality_changelog").groupBy(
        F.lit("quality").alias("step"), "field", "reason").agg(F.count(F.lit(1)).alias("n"))
    a = files.read_headed_csv(spark, f"{folder}/audit_changelog").groupBy(
        F.lit("audit").alias("step"), F.col("action").alias("field"),
        F.lit(None).cast("string").alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    q.unionByName(a).write.parquet(f"{folder}/reports/quality_report")
    return spark.read.parquet(f"{folder}/catalog")


def catalog_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned catalogue: quality rules, then the duplicate-ISBN audit."""
    out = run_cleanup(spark, Tables(spark, root).catalog_rows, work_dir(spark, "catalog-cleanup"))
    return out.select(*CLEANUP_COLUMNS)


def reconcile(cleaned: DataFrame, kb: DataFrame, holdback: DataFrame) -> DataFrame:
    """(catalogue columns..., route, existing_qid, title_match)."""
    r = routes(cleaned, kb, holdback)
    titles = title_matches(cleaned, kb).select("row_id").distinct().withColumn("title_match", F.lit(True))
    return r.join(titles, "row_id", "left").withColumn(
        "title_match", F.coalesce(F.col("title_match"), F.lit(False)))


def reconcile_and_route(spark: SparkSession, root: str) -> DataFrame:
    """Existing books found, listed titles held back, the rest split by language."""
    t = Tables(spark, root)
    folder = work_dir(spark, "reconcile")
    cleaned = run_cleanup(spark, t.catalog_rows, f"{folder}/cleanup")
    out = reconcile(cleaned, t.kb_statements, t.holdback_titles)
    out.write.partitionBy("route").parquet(f"{folder}/routes")
    back = spark.read.parquet(f"{folder}/routes")
    files.write_headed_csv(isbn_matches(cleaned, t.kb_statements), f"{folder}/existing_matches")
    return back.select("row_id", "route", "existing_qid", "title_match")


PILOT_ITEMS = 10


def new_item_batches(spark: SparkSession, root: str, sep: str = "\t", per_part: int = 100) -> DataFrame:
    """Edit-script parts for the new books of the upload route, with the
    statements CSV, a ten-item pilot script and the rejected items."""
    t = Tables(spark, root)
    folder = work_dir(spark, "new-items")
    cleaned = run_cleanup(spark, t.catalog_rows, f"{folder}/cleanup")
    upload = reconcile(cleaned, t.kb_statements, t.holdback_titles).where(F.col("route") == "upload")
    edits = work_edits(upload, t.vocab)
    lines, rejected = render_parts(edits, sep, per_part)
    lines.write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    files.write_script_parts(lines, f"{folder}/parts")
    rejected.write.parquet(f"{folder}/rejected")
    # The pilot is the first items of part 1, whose lines are already
    # numbered from 1 in item order (a part holds at least PILOT_ITEMS items).
    first = lines.where(F.col("part") == 1)
    if per_part >= PILOT_ITEMS:
        pilot_items = first.select("item_seq").distinct().orderBy("item_seq").limit(PILOT_ITEMS)
        pilot = first.join(pilot_items, "item_seq", "left_semi")
    else:
        pilot_items = lines.select("item_seq").distinct().orderBy("item_seq").limit(PILOT_ITEMS)
        pilot, _ = render_parts(edits.join(pilot_items, "item_seq", "left_semi"), sep, PILOT_ITEMS)
    files.write_script_parts(pilot, f"{folder}/pilot")
    files.write_headed_csv(upload_statement_rows(t.catalog_rows, t.kb_statements, t.holdback_titles),
                           f"{folder}/statements_csv")
    return lines.select("part", "line_no", "item_seq", "line")


def loose_title(c) -> "F.Column":
    """Title key ignoring case, spacing and punctuation: letters and digits only."""
    return F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}]+", ""))


def title_review_candidates(spark: SparkSession, root: str) -> DataFrame:
    """English-language books, not found by ISBN, whose title equals an
    English label already in the knowledge base, exactly (case and spacing
    aside) or loosely (punctuation aside too): queued for manual title
    review with the item and label they may duplicate."""
    t = Tables(spark, root)
    cat, kb = t.catalog_rows, t.kb_statements
    lang = F.lower(ustrip(F.coalesce(F.col("language"), F.lit(""))))
    english = cat.where(lang.isin("q1860", "english"))
    new = english.join(isbn_matches(cat, kb).select("row_id"), "row_id", "left_anti")
    books = new.select("row_id", "label_en", "author", loose_title(F.col("label_en")).alias("_k"),
                       normalise_title(F.col("label_en")).alias("_t"))
    labels = (kb.where(F.col("property") == "Len")
              .select("item", F.col("value").alias("kb_label"), loose_title(F.col("value")).alias("_k"),
                      normalise_title(F.col("value")).alias("_kt")))
    pairs = books.where(F.col("_k") != "").join(labels, "_k")
    best = pairs.groupBy("row_id", "item").agg(
        F.first("label_en").alias("label_en"), F.first("author").alias("author"),
        F.min("kb_label").alias("kb_label"), F.bool_or(F.col("_t") == F.col("_kt")).alias("_exact"))
    return best.select("row_id", "item", "label_en", "author", "kb_label",
                       F.when(F.col("_exact"), "exact").otherwise("loose").alias("match"))


def approx_distinct_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct crawl URLs, catalogue ISBNs and
    author names, within ``rsd`` relative standard deviation."""
    t = Tables(spark, root)
    urls = t.crawl_pages.agg(F.approx_count_distinct("url", rsd)).first()[0]
    cat = t.catalog_rows
    isbns = cat.select(F.explode(F.array("isbn13", "isbn10")).alias("v")).where(nonempty(F.col("v")))
    isbns = isbns.select(to_isbn13(isbn_digits(F.col("v"))).alias("k")).where(F.col("k") != "")
    n_isbns = isbns.agg(F.approx_count_distinct("k", rsd)).first()[0]
    names = cat.select(ustrip(F.col("author")).alias("n")).where(nonempty(F.col("n")))
    n_names = names.agg(F.approx_count_distinct("n", rsd)).first()[0]
    return spark.createDataFrame([(float(urls), float(n_isbns), float(n_names))],
                                 "urls double, isbns double, authors double")


def identity_edges(cat: DataFrame, kb: DataFrame) -> DataFrame:
    """(node, key): catalogue rows and KB items with their ISBN-13 keys."""
    rows = cat.select(F.concat(F.lit("row:"), F.col("row_id").cast("string")).alias("node"),
                      F.explode(F.array("isbn13", "isbn10")).alias("v"))
    items = kb.where(F.col("property").isin("P212", "P957")).select(
        F.concat(F.lit("item:"), F.col("item")).alias("node"), F.regexp_replace("value", "-", "").alias("v"))
    both = rows.unionByName(items).where(F.col("v").isNotNull())
    keyed = both.select("node", to_isbn13(isbn_digits(F.col("v"))).alias("key"))
    return keyed.where(F.col("key") != "").distinct()


# Key vertices sort after every node id ('item:', 'row:'), so the smallest
# vertex of a component is always a node.
KEY_PREFIX = "~"


def _undirected(x: str, y: str) -> list:
    return [F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, cluster): the smallest node of each component of the node-key
    graph, by alternating large-star and small-star rounds until the edge
    set stops changing (O(log^2 n) rounds). Each step is a map-side-combined
    min per vertex and a join back; a round ends in a reliable checkpoint
    that cuts the lineage. A key shared by a third of the nodes is a vertex
    with many edges, handled by the aggregate and adaptive skew splitting."""
    ensure_checkpoint_dir(edges.sparkSession)
    e = (edges.select(F.col("node").alias("a"), F.concat(F.lit(KEY_PREFIX), F.col("key")).alias("b"))
         .select(*_undirected("a", "b")).distinct().checkpoint())
    while True:
        both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        # Large star: every larger neighbour of u links to u's smallest neighbour.
        m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(m, "u")
                 .select(*_undirected("v", "m")).where(F.col("hi") != F.col("lo")).distinct())
        # Small star: u and its smaller neighbours link to the smallest of them.
        m2 = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(m2, "hi").select(F.col("lo").alias("x"), F.col("m").alias("y"))
                 .unionByName(m2.select(F.col("hi").alias("x"), F.col("m").alias("y"))))
        nxt = small.select(*_undirected("x", "y")).where(F.col("hi") != F.col("lo")).distinct().checkpoint()
        gone = e.join(nxt, ["hi", "lo"], "left_anti").limit(1).count()
        new = nxt.join(e, ["hi", "lo"], "left_anti").limit(1).count()
        e = nxt
        if gone == 0 and new == 0:
            break
    # Converged: stars around each component's smallest vertex.
    members = e.select(F.col("hi").alias("node"), F.col("lo").alias("cluster"))
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("cluster")).distinct()
    labels = members.unionByName(roots).distinct()
    return labels.where(~F.col("node").startswith(KEY_PREFIX))


def book_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows and KB items linked transitively through shared ISBNs."""
    t = Tables(spark, root)
    comps = connected_components(identity_edges(t.catalog_rows, t.kb_statements))
    sizes = comps.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "cluster").select("node", "cluster", F.col("size").cast("long"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the stored tables stating what book_identity_clusters
# returns, as a transitive closure (quadratic, fine for test data).

_IDENTITY_VALUES = """
SELECT isbn13 AS isbn FROM catalog_rows UNION ALL SELECT isbn10 FROM catalog_rows
UNION ALL SELECT replace(value, '-', '') FROM kb_statements WHERE property IN ('P212', 'P957')"""

BOOK_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE facts AS ({isbn_facts_sql(_IDENTITY_VALUES)} SELECT isbn, isbn13 FROM t),
edges AS (
  SELECT 'row:' || c.row_id AS node, f.isbn13 AS key FROM catalog_rows c JOIN facts f ON f.isbn = c.isbn13
  WHERE f.isbn13 <> ''
  UNION
  SELECT 'row:' || c.row_id, f.isbn13 FROM catalog_rows c JOIN facts f ON f.isbn = c.isbn10 WHERE f.isbn13 <> ''
  UNION
  SELECT 'item:' || s.item, f.isbn13 FROM kb_statements s JOIN facts f ON f.isbn = replace(s.value, '-', '')
  WHERE s.property IN ('P212', 'P957') AND f.isbn13 <> ''),
nn AS (SELECT DISTINCT a.node AS x, b.node AS y FROM edges a JOIN edges b ON a.key = b.key),
reach(x, y) AS (SELECT x, y FROM nn UNION SELECT r.x, n.y FROM reach r JOIN nn n ON n.x = r.y)
SELECT x AS node, min(y) AS cluster, count(DISTINCT y) AS size FROM reach GROUP BY x
"""
