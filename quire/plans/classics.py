"""Releasing translated classics that were held back from upload: each is linked
to the literary work it translates, once exactly one work fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.isbn import is_valid, isbn_digits, to_isbn13, with_hyphenation
from quire.functions.text import normalise_title, sql_strip, ustrip
from quire.operators.catalog import cleaned_catalog, nonempty
from quire.operators.kb import LITERARY_WORK, routes, sql_title
from quire.operators.shop_b import format_qid
from quire.operators.statements import RECONCILE_AND_ROUTE_SQL, edition_edits, write_script
from quire.session import work_dir
from quire.sources.files import write_headed_csv
from quire.sources.tables import Tables

CLASSIC = "translated classic"


def held_classics(books: DataFrame, holdback: DataFrame) -> DataFrame:
    """Routed books that are held back under a title listed as a translated classic."""
    key = F.lower(ustrip("title"))
    titles = holdback.where(F.col("reason") == CLASSIC).select(key.alias("_t")).distinct()
    held = books.where(F.col("route") == "held_back").withColumn("_t", F.lower(ustrip("label_en")))
    return held.join(titles, "_t", "left_semi").drop("_t")


def candidate_works(books: DataFrame, kb: DataFrame) -> DataFrame:
    """(row_id, label_en, author, work, agrees) for each literary work with a
    book's title; it agrees when the book's author is an English label of one of
    the work's author items."""
    labels = kb.where(F.col("property") == "Len").select("item", normalise_title("value").alias("name")).distinct()
    works = kb.where((F.col("property") == "P31") & (F.col("value") == LITERARY_WORK)).select("item").distinct()
    titled = labels.join(works, "item", "left_semi").select(F.col("item").alias("work"), F.col("name").alias("_t"))
    pairs = books.select("row_id", "label_en", "author", normalise_title("label_en").alias("_t")).join(titled, "_t").drop("_t")
    people = kb.where(F.col("property") == "P50").select(F.col("item").alias("work"), F.col("value").alias("item")).distinct()
    writers = (people.join(titled.select("work").distinct(), "work", "left_semi").join(labels, "item")
               .select("work", F.col("name").alias("_a")).distinct().withColumn("agrees", F.lit(True)))
    return (pairs.withColumn("_a", F.nullif(F.lower(ustrip("author")), F.lit(""))).join(writers, ["work", "_a"], "left")
            .select("row_id", "label_en", "author", "work", F.coalesce("agrees", F.lit(False)).alias("agrees")))


def release(books: DataFrame, candidates: DataFrame) -> DataFrame:
    """(row_id, work, status) for every held book: 'linked' when exactly one
    candidate agrees, else 'review', or 'no work' without candidates."""
    found = candidates.groupBy("row_id").agg(F.count_if("agrees").alias("_n"),
                                             F.min(F.when(F.col("agrees"), F.col("work"))).alias("work"))
    one = F.col("_n") == 1
    status = F.when(F.col("_n").isNull(), "no work").when(one, "linked").otherwise("review")
    return books.select("row_id").join(found, "row_id", "left").select(
        "row_id", F.when(one, F.col("work")).alias("work"), status.alias("status"))


def as_editions(books: DataFrame, vocab: DataFrame, ranges: DataFrame) -> DataFrame:
    """Catalogue rows in the columns that edition edits are made from."""
    isbn = F.when(nonempty(F.col("isbn13")), F.col("isbn13")).otherwise(F.coalesce("isbn10", F.lit("")))
    df = books.withColumn("isbn_valid", is_valid(isbn_digits(isbn))).withColumn(
        "_isbn13", F.when(F.col("isbn_valid"), to_isbn13(isbn_digits(isbn))))
    return with_hyphenation(df, "_isbn13", ranges).select(
        F.col("row_id").alias("fetch_id"), F.col("label_en").alias("title_en"), F.col("label_ml").alias("title_ml"),
        "author", "isbn_valid", "isbn13_hyphenated", F.col("language").alias("language_qid"), "pub_date", "pages",
        format_qid(F.col("format"), vocab).alias("format_qid"), F.col("reference_url").alias("source_url"), "work")


def held_classics_release(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Which held-back classics can be uploaded, with the work each belongs to.
    Writes the linked ones as an edit script and the others' candidates as a report."""
    t = Tables(spark, root)
    folder = folder or work_dir(spark, "held-classics")
    cleaned_catalog(t.catalog_rows).write.parquet(f"{folder}/catalog")
    routed = routes(spark.read.parquet(f"{folder}/catalog"), t.kb_statements, t.holdback_titles)
    held_classics(routed, t.holdback_titles).write.parquet(f"{folder}/held")
    held = spark.read.parquet(f"{folder}/held")
    candidate_works(held, t.kb_statements.unionByName(t.kb_new_items)).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    release(held, candidates).write.parquet(f"{folder}/released")
    released = spark.read.parquet(f"{folder}/released")
    linked = held.join(released.where("status = 'linked'").select("row_id", "work"), "row_id")
    write_script(edition_edits(as_editions(linked, t.vocab, t.isbn_ranges)), f"{folder}/script")
    write_headed_csv(candidates.join(released.where("status = 'review'"), "row_id", "left_semi"), f"{folder}/review")
    return released


# ---------------------------------------------------------------- reference SQL

HELD_CLASSICS_SQL = f"""
WITH kb AS (SELECT item, property, value FROM kb_statements UNION ALL SELECT item, property, value FROM kb_new_items),
r AS ({RECONCILE_AND_ROUTE_SQL}),
b AS (SELECT c.row_id, {sql_title('c.label_en')} AS title, nullif(lower({sql_strip('c.author')}), '') AS author
      FROM r JOIN catalog_rows c USING (row_id)
      WHERE r.route = 'held_back' AND lower({sql_strip('c.label_en')}) IN
            (SELECT lower({sql_strip('title')}) FROM holdback_titles WHERE reason = '{CLASSIC}')),
names AS (SELECT DISTINCT item, {sql_title('value')} AS name FROM kb WHERE property = 'Len'),
w AS (SELECT item, name FROM names WHERE item IN (SELECT item FROM kb WHERE property = 'P31' AND value = '{LITERARY_WORK}')),
c AS (SELECT b.row_id, w.item AS work, b.author IN (SELECT n.name FROM kb k JOIN names n ON n.item = k.value
                                                    WHERE k.property = 'P50' AND k.item = w.item) AS agrees
      FROM b JOIN w ON w.name = b.title),
n AS (SELECT row_id, count(*) FILTER (agrees) AS n, min(work) FILTER (agrees) AS work FROM c GROUP BY row_id)
SELECT row_id, CASE WHEN n = 1 THEN work END AS work,
       CASE WHEN n IS NULL THEN 'no work' WHEN n = 1 THEN 'linked' ELSE 'review' END AS status
FROM b LEFT JOIN n USING (row_id)
"""
