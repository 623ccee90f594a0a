"""Tidying book editions in the knowledge base: merging those entered twice and
creating the literary works they belong to.

Editions that are one book are linked through keys (an ISBN or an author, each
with a title) instead of in pairs, so a bestseller entered very many times adds
one link per entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import collapse_strip, normalise_title
from quire.operators.catalog import nonempty
from quire.operators.kb import BOOK_EDITION, EDITION_DEDUP_SQL, LITERARY_WORK, edition_duplicates, sql_title
from quire.operators.statements import write_script
from quire.plans.catalog_jobs import connected_components
from quire.session import work_dir
from quire.sources.files import write_headed_csv
from quire.sources.tables import Tables


def names(kb: DataFrame, name: str = "title") -> DataFrame:
    """(item, ``name``): the distinct English labels in their form for comparison."""
    labels = kb.where(F.col("property") == "Len").select("item", normalise_title("value").alias(name))
    return labels.where(nonempty(F.col(name))).distinct()


def grouped(held: DataFrame, *keys: str) -> DataFrame:
    """(item, first, items) for the items of ``held``: those with equal values in
    all ``keys`` are in one group, also indirectly. ``first`` is the group's
    first item in code-point order."""
    # Titles and names hold no tabs: their white space is collapsed.
    linked = connected_components(held.select(F.col("item").alias("node"), F.concat_ws("\t", *keys).alias("key")))
    sizes = linked.groupBy("cluster").agg(F.count(F.lit(1)).alias("items"))
    return linked.join(sizes, "cluster").select(F.col("node").alias("item"), F.col("cluster").alias("first"), "items")


# ---------------------------------------------------------------- merging

def merge_plan(duplicates: DataFrame, kb: DataFrame) -> DataFrame:
    """(item, target, status, items) for the items of ``duplicates`` (isbn13, item).

    Items that share an ISBN and a title are one edition. The oldest of them, the
    one with the lowest number, is kept. An item that shares only its ISBN is for
    review."""
    groups = grouped(duplicates.select("item", "isbn13").join(names(kb), "item"), "isbn13", "title")
    oldest = groups.where("items > 1").groupBy("first").agg(
        F.min_by("item", F.struct(F.char_length("item"), "item")).alias("target"))
    status = (F.when(F.col("target").isNull(), "review").when(F.col("target") == F.col("item"), "keep")
              .otherwise("merge"))
    return (duplicates.select("item").distinct().join(groups, "item", "left").join(oldest, "first", "left")
            .select("item", "target", status.alias("status"), F.coalesce("items", F.lit(1).cast("long")).alias("items")))


def merge_edits(plan: DataFrame) -> DataFrame:
    """One edit for each item that is merged into another."""
    none = F.lit(None).cast("string")
    return plan.where(F.col("status") == "merge").select(
        "item", F.lit(0).alias("step"), F.lit("merge").alias("action"), none.alias("property"),
        F.col("target").alias("value"), F.lit("item").alias("value_type"), none.alias("reference_url"))


def edition_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """What becomes of each edition item that shares its ISBN with another: kept,
    merged or reviewed. Writes the merges as an edit script, and the items for
    review with the ISBNs they share as a report."""
    t = Tables(spark, root)
    folder = folder or work_dir(spark, "edition-merge")
    kb = t.kb_statements.unionByName(t.kb_new_items)
    edition_duplicates(kb).write.parquet(f"{folder}/duplicates")
    duplicates = spark.read.parquet(f"{folder}/duplicates")
    merge_plan(duplicates, kb).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    write_script(merge_edits(plan), f"{folder}/script", key="item", subject=F.col("item"))
    doubtful = plan.where(F.col("status") == "review").select("item")
    write_headed_csv(duplicates.join(doubtful, "item", "left_semi").select(
        "item", "isbn13", F.col("items").alias("items_with_isbn")), f"{folder}/review")
    return plan


# ---------------------------------------------------------------- missing works

def without_work(kb: DataFrame) -> DataFrame:
    """(item) of each edition that neither names its work, nor is named by one,
    nor has a title that a work has."""
    classes = kb.where(F.col("property") == "P31")
    editions = classes.where(F.col("value") == BOOK_EDITION).select("item").distinct()
    works = classes.where(F.col("value") == LITERARY_WORK).select("item").join(editions, "item", "left_anti").distinct()
    linked = kb.where(F.col("property") == "P629").select("item").unionByName(
        kb.where(F.col("property") == "P747").select(F.col("value").alias("item")))
    titles = names(kb)
    taken = titles.join(works, "item", "left_semi").select("title").distinct()
    titled = titles.join(editions, "item", "left_semi").join(taken, "title", "left_semi").select("item")
    return editions.join(linked.unionByName(titled).distinct(), "item", "left_anti")


def writers(kb: DataFrame) -> DataFrame:
    """(item, author): author names in their form for comparison, written out or
    taken from the labels of the author items."""
    written = kb.where(F.col("property") == "P2093").select("item", normalise_title("value").alias("author"))
    people = kb.where(F.col("property") == "P50").select("item", F.col("value").alias("person")).distinct()
    labelled = people.join(names(kb, "author").withColumnRenamed("item", "person"), "person").select("item", "author")
    return written.where(nonempty(F.col("author"))).unionByName(labelled).distinct()


def new_works(editions: DataFrame, kb: DataFrame) -> DataFrame:
    """(edition, book, editions) for the given edition items: those that share a
    title and an author are one book, named by its first edition. Editions
    without a title or an author have no book."""
    known = editions.join(names(kb), "item").join(writers(kb), "item")
    return editions.join(grouped(known, "title", "author"), "item", "left").select(
        F.col("item").alias("edition"), F.col("first").alias("book"), F.col("items").alias("editions"))


def new_work_edits(placed: DataFrame, kb: DataFrame) -> DataFrame:
    """Edits that create one work per book, with the label of its first edition, its
    author and its editions. The author is each person that an edition names as
    an item; a book without such takes the names its first edition has."""
    books = placed.select(F.col("book").alias("item")).distinct()
    labels = (kb.where((F.col("property") == "Len") & nonempty(normalise_title("value"))).join(books, "item", "left_semi")
              .groupBy(F.col("item").alias("book")).agg(F.min(collapse_strip("value")).alias("value")))
    people = (kb.where(F.col("property") == "P50").join(placed.select(F.col("edition").alias("item"), "book"), "item")
              .select("book", "value").distinct())
    written = (kb.where((F.col("property") == "P2093") & nonempty(normalise_title("value"))).join(books, "item", "left_semi")
               .select(F.col("item").alias("book"), collapse_strip("value").alias("value")).distinct()
               .join(people, "book", "left_anti"))
    none = F.lit(None).cast("string")
    created = books.select(F.col("item").alias("book"), none.alias("value"))
    steps = [(created, "create", None, None), (labels, "add", "Len", "monolingualtext"),
             (created.withColumn("value", F.lit(LITERARY_WORK)), "add", "P31", "item"),
             (people, "add", "P50", "item"), (written, "add", "P2093", "string"),
             (placed.select("book", F.col("edition").alias("value")), "add", "P747", "item")]
    edits = None
    for step, (rows, action, prop, kind) in enumerate(steps):
        part = rows.select("book", F.lit(step).alias("step"), F.lit(action).alias("action"),
                           F.lit(prop).cast("string").alias("property"), "value",
                           F.lit(kind).cast("string").alias("value_type"), none.alias("reference_url"))
        edits = edits.unionByName(part) if edits is not None else part
    return edits


def missing_works(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The editions that no literary work has, grouped into books. Writes an edit
    script that creates one work per book, and the editions that lack a title or
    an author as a report."""
    t = Tables(spark, root)
    folder = folder or work_dir(spark, "missing-works")
    kb = t.kb_statements.unionByName(t.kb_new_items)
    without_work(kb).write.parquet(f"{folder}/editions")
    new_works(spark.read.parquet(f"{folder}/editions"), kb).write.parquet(f"{folder}/books")
    books = spark.read.parquet(f"{folder}/books")
    write_script(new_work_edits(books.where("book IS NOT NULL"), kb), f"{folder}/script", key="book")
    unplaced = books.where("book IS NULL").select(F.col("edition").alias("item"))
    titles, authors = (known.groupBy("item").agg(F.min(name).alias(name))
                       for known, name in ((names(kb), "title"), (writers(kb), "author")))
    write_headed_csv(unplaced.join(titles, "item", "left").join(authors, "item", "left"), f"{folder}/unplaced")
    return books


# ---------------------------------------------------------------- reference SQL

_KB_CTE = """kb AS (SELECT item, property, value FROM kb_statements UNION SELECT item, property, value FROM kb_new_items)"""
_NAMES_CTE = f"""names AS (SELECT DISTINCT item, {sql_title('value')} AS name FROM kb
          WHERE property = 'Len' AND {sql_title('value')} <> '')"""
# Transitive closure over (item, key) rows of ``held``; quadratic, fine for test data.
_REACH_CTE = """pairs AS (SELECT DISTINCT a.item AS x, b.item AS y FROM held a JOIN held b ON a.key = b.key),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON p.x = r.y)"""

EDITION_MERGE_SQL = f"""
WITH RECURSIVE {_KB_CTE},
{_NAMES_CTE},
dup AS (SELECT * FROM ({EDITION_DEDUP_SQL})),
held AS (SELECT dup.item, dup.isbn13 || chr(9) || names.name AS key FROM dup JOIN names USING (item)),
{_REACH_CTE},
g AS (SELECT x AS item, count(*) AS items, arg_min(y, (length(y), y)) AS target FROM reach GROUP BY x)
SELECT d.item, CASE WHEN g.items > 1 THEN g.target END AS target,
       CASE WHEN g.items > 1 THEN CASE WHEN g.target = d.item THEN 'keep' ELSE 'merge' END ELSE 'review' END AS status,
       coalesce(g.items, 1) AS items
FROM (SELECT DISTINCT item FROM dup) d LEFT JOIN g USING (item)
"""

MISSING_WORKS_SQL = f"""
WITH RECURSIVE {_KB_CTE},
{_NAMES_CTE},
editions AS (SELECT item FROM kb WHERE property = 'P31' AND value = '{BOOK_EDITION}'),
works AS (SELECT item FROM kb WHERE property = 'P31' AND value = '{LITERARY_WORK}' AND item NOT IN (SELECT item FROM editions)),
lacking AS (
  SELECT item FROM editions
  WHERE item NOT IN (SELECT item FROM kb WHERE property = 'P629') AND item NOT IN (SELECT value FROM kb WHERE property = 'P747')
    AND item NOT IN (SELECT item FROM names WHERE name IN (SELECT name FROM names WHERE item IN (SELECT item FROM works)))),
authors AS (
  SELECT item, {sql_title('value')} AS author FROM kb WHERE property = 'P2093' AND {sql_title('value')} <> ''
  UNION SELECT kb.item, names.name FROM kb JOIN names ON names.item = kb.value WHERE kb.property = 'P50'),
held AS (SELECT item, name || chr(9) || author AS key FROM lacking JOIN names USING (item) JOIN authors USING (item)),
{_REACH_CTE},
g AS (SELECT x AS item, min(y) AS book, count(*) AS editions FROM reach GROUP BY x)
SELECT item AS edition, book, editions FROM lacking LEFT JOIN g USING (item)
"""
