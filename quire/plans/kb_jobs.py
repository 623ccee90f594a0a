"""Knowledge-base jobs: author linking end to end, and the migration of
uploaded items to the book-edition model with health checks around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import sql_strip
from quire.operators.kb import (EXISTING_BY_ISBN_SQL, ISBN_REWRITE_SQL, MIGRATE_TO_EDITION_SQL, REMOVE_PROPERTY_SQL,
                                SCOPE_CTE, health, isbn_matches)
from quire.operators.linking import AUTHOR_ATTACH_SQL, LinkRun, author_attach, author_edits
from quire.operators.statements import (WORK_STATEMENTS_SQL, apply_edits, isbn_rewrites, leftover_removals,
                                        migration_edits, property_removals, render_parts, upload_books)
from quire.plans.exports import read_upload_sheet, write_upload_sheet
from quire.session import work_dir
from quire.sources import files
from quire.sources.tables import Tables


def author_link_run(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names resolved cache-first, the cache and the catalogue with
    author QIDs written to new paths, and the linking report."""
    t = Tables(spark, root)
    folder = work_dir(spark, "author-link")
    write_upload_sheet(t.catalog_rows, f"{folder}/input")
    cat = read_upload_sheet(spark, f"{folder}/input")
    run = LinkRun(cat, t.link_cache, t.name_searches, t.entity_docs, t.vocab)
    run.updated.write.parquet(f"{folder}/link_cache")
    cache = spark.read.parquet(f"{folder}/link_cache")
    run.use_cache(cache)
    cat.join(run.attached.select("row_id", "author_qid"), "row_id", "left").write.parquet(f"{folder}/catalog")
    run.stats().write.parquet(f"{folder}/reports/link_stats")
    run.matched().write.parquet(f"{folder}/reports/matched_authors")
    # The sheet holds '' where the table holds null; the returned rows keep
    # the table's author cells.
    qids = spark.read.parquet(f"{folder}/catalog").select("row_id", "author_qid")
    return t.catalog_rows.select("row_id", "author").join(qids, "row_id", "left")


def author_statements(spark: SparkSession, root: str) -> DataFrame:
    """Author edits for new books and for books the knowledge base has: P50
    where the author's QID is known, the name string P2093 where it is not."""
    t = Tables(spark, root)
    folder = work_dir(spark, "author-statements")
    attached = author_attach(spark, root, folder)
    existing = isbn_matches(t.catalog_rows, t.kb_statements).select("row_id", "item")
    return author_edits(upload_books(t), existing, attached, t.kb_statements)


STAGE_PROPERTIES_WITH_STRINGS = ("P212", "P957")


def migration_plan(kb: DataFrame, ranges: DataFrame) -> DataFrame:
    """All migration edits: stage 1 class change and removal of genres and
    countries, 2 property removal, 3 ISBN hyphenation, each with its own step
    numbering."""
    s1 = migration_edits(kb).unionByName(leftover_removals(kb)).select(F.lit(1).alias("stage"), "item", "step", "action", "property", "value",
                                    "reference_url")
    s2 = property_removals(kb).select(F.lit(2).alias("stage"), "item", F.lit(1).alias("step"), "action",
                                      "property", "value", F.lit(None).cast("string").alias("reference_url"))
    s3 = isbn_rewrites(kb, ranges).select(F.lit(3).alias("stage"), "item", "step", "action", "property",
                                          "value", F.lit(None).cast("string").alias("reference_url"))
    return s1.unionByName(s2).unionByName(s3).withColumn("step", F.col("step").cast("int"))


def edition_migration(spark: SparkSession, root: str) -> DataFrame:
    """Migration edits for uploaded items, with the health check before and
    after and pipe-separated scripts per stage."""
    t = Tables(spark, root)
    kb = t.kb_statements
    folder = work_dir(spark, "edition-migration")
    health(kb).write.parquet(f"{folder}/reports/health_before")
    edits = migration_plan(kb, t.isbn_ranges)
    edits.write.parquet(f"{folder}/edits")
    edits = spark.read.parquet(f"{folder}/edits")
    typed = edits.withColumn("value_type", F.when(F.col("property").isin(*STAGE_PROPERTIES_WITH_STRINGS),
                                                  "string").otherwise("item"))
    lines, _ = render_parts(typed, "|", 100, key="item", subject=F.col("item"), group="stage")
    files.write_script_parts(lines, f"{folder}/scripts", groups=("stage",))
    health(apply_edits(kb, edits)).write.parquet(f"{folder}/reports/health_after")
    return edits


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the stored tables stating what author_statements returns.

AUTHOR_STATEMENTS_SQL = f"""
WITH a AS ({AUTHOR_ATTACH_SQL}),
known AS (
  SELECT x.item, arg_min(a.author_qid, a.row_id) AS qid, arg_min(a.author, a.row_id) AS author
  FROM ({EXISTING_BY_ISBN_SQL}) x JOIN a USING (row_id)
  WHERE a.author_qid IS NOT NULL AND x.item NOT IN (SELECT item FROM kb_statements WHERE property = 'P50')
  GROUP BY x.item)
SELECT 'new:' || a.row_id AS subject, 'add' AS action,
       CASE WHEN a.author_qid IS NULL THEN 'P2093' ELSE 'P50' END AS property,
       coalesce(a.author_qid, {sql_strip('a.author')}) AS value,
       CASE WHEN a.author_qid IS NULL THEN 'string' ELSE 'item' END AS value_type
FROM ({WORK_STATEMENTS_SQL}) w JOIN a ON a.row_id = w.item_seq
WHERE w.step = 0 AND {sql_strip('a.author')} <> ''
UNION ALL SELECT item, 'add', 'P50', qid, 'item' FROM known
UNION ALL
SELECT DISTINCT k.item, 'remove', 'P2093', s.value, 'string'
FROM known k JOIN kb_statements s ON s.item = k.item AND s.property = 'P2093'
 AND lower({sql_strip('s.value')}) = lower({sql_strip('k.author')})
"""

EDITION_MIGRATION_SQL = f"""
WITH {SCOPE_CTE},
rest AS (SELECT DISTINCT item, property, value FROM kb_statements
         WHERE property IN ('P136', 'P495') AND item IN (SELECT item FROM scope)
           AND item NOT IN (SELECT item FROM kb_statements WHERE property = 'P31' AND value = 'Q7725634'))
SELECT 1 AS stage, item, step, action, property, value, reference_url FROM ({MIGRATE_TO_EDITION_SQL})
UNION ALL
SELECT 1, item, row_number() OVER (PARTITION BY item ORDER BY property, value), 'remove', property, value, NULL FROM rest
UNION ALL SELECT 2, item, 1, action, property, value, NULL FROM ({REMOVE_PROPERTY_SQL})
UNION ALL SELECT 3, item, step, action, property, value, NULL FROM ({ISBN_REWRITE_SQL})
"""
