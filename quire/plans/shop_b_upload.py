"""Uploading shop B's books: authors linked through the books that both shops
sell, books that the knowledge base has set aside, edits for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.isbn import isbn_digits, to_isbn13
from quire.functions.text import ustrip
from quire.operators.catalog import audit_duplicates, nonempty, publisher_qid
from quire.operators.linking import LinkRun
from quire.operators.shop_b import edition_frame, microdata_records
from quire.operators.statements import edition_edits, write_script
from quire.session import work_dir
from quire.sources.files import write_headed_csv
from quire.sources.tables import Tables


def isbn13_of(value: str) -> F.Column:
    """The 13-digit form of an ISBN cell; null when it has none."""
    return F.nullif(to_isbn13(isbn_digits(F.coalesce(value, F.lit("")))), F.lit(""))


def link_by_books(sold: DataFrame, known: DataFrame) -> DataFrame:
    """(author, author_qid, books, candidates): the person that most books of an
    author name, from ``sold`` (author, isbn) and ``known`` (isbn, qid).

    Each ISBN gives a person one vote, however often it is listed. An author
    gets no person when several share the most votes."""
    authors = sold.select(ustrip("author").alias("author"), isbn13_of("isbn").alias("isbn")).where(
        nonempty(F.col("author"))).distinct()
    votes = (authors.where("isbn IS NOT NULL")
             .join(known.select(isbn13_of("isbn").alias("isbn"), "qid").where("isbn IS NOT NULL").distinct(), "isbn")
             .groupBy("author", "qid").agg(F.count(F.lit(1)).alias("n")))
    most = votes.groupBy("author").agg(
        F.max("n").alias("books"), F.count(F.lit(1)).alias("candidates"),
        F.max_by("qid", F.struct("n", "qid")).alias("_last"), F.min_by("qid", F.struct(-F.col("n"), "qid")).alias("_first"))
    return authors.select("author").distinct().join(most, "author", "left").select(
        "author", F.when(F.col("_first") == F.col("_last"), F.col("_first")).alias("author_qid"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("books", "candidates")])


def author_links(t: Tables, records: DataFrame) -> DataFrame:
    """``link_by_books`` for shop B records and the catalogue with its linked authors."""
    run = LinkRun(t.catalog_rows, t.link_cache, t.name_searches, t.entity_docs, t.vocab)
    linked = run.attached.where("author_qid IS NOT NULL").select("row_id", F.col("author_qid").alias("qid"))
    isbns = t.catalog_rows.select("row_id", F.explode(F.array("isbn13", "isbn10")).alias("isbn")).where(
        nonempty(F.col("isbn")))
    return link_by_books(records.select("author", "isbn"), isbns.join(linked, "row_id"))


def _records(t: Tables) -> DataFrame:
    return microdata_records(t.crawl_pages.select("fetch_id", "url", "seq", "status", "body"), ["seq"])


def shop_b_author_link(spark: SparkSession, root: str) -> DataFrame:
    """The knowledge-base person of each shop B author, found through shared books."""
    t = Tables(spark, root)
    return author_links(t, _records(t))


def newest_books(records: DataFrame) -> DataFrame:
    """The record of each URL's newest fetch that has one, with ``isbn13``."""
    best = records.groupBy("url").agg(F.max_by(F.struct(*[c for c in records.columns if c != "url"]),
                                               F.struct("seq", "fetch_id")).alias("r"))
    return best.select("url", "r.*").withColumn("isbn13", isbn13_of("isbn"))


def known_books(books: DataFrame, kb: DataFrame) -> DataFrame:
    """(fetch_id, url, title_ml, isbn13, item) for each item that has a book's ISBN."""
    held = (kb.where(F.col("property").isin("P212", "P957")).select("item", isbn13_of("value").alias("isbn13"))
            .where("isbn13 IS NOT NULL").distinct())
    return books.where("isbn13 IS NOT NULL").select("fetch_id", "url", "title_ml", "isbn13").join(held, "isbn13").select(
        "fetch_id", "url", "title_ml", "isbn13", "item")


def without_shared_isbns(books: DataFrame) -> DataFrame:
    """The books after the duplicate audit: one of each book that repeats, with
    ``isbn_valid`` false where differing titles share the ISBN."""
    rows = books.select(F.col("fetch_id").alias("row_id"), F.col("title_ml").alias("label_en"), "author",
                        F.coalesce("isbn13", F.lit("")).alias("isbn13"), F.lit("").alias("isbn10"))
    audited, _ = audit_duplicates(rows)
    kept = audited.select(F.col("row_id").alias("fetch_id"), nonempty(F.col("isbn13")).alias("_own"))
    return books.join(kept, "fetch_id").withColumn("isbn_valid", F.col("isbn_valid") & F.col("_own")).drop("_own")


def shop_b_upload(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Create-and-add edits of shop B's books that the knowledge base lacks, with
    authors and publishers as items where they are known. Writes the edits as a
    script, the known books with their items, and the publishers without a QID."""
    t = Tables(spark, root)
    folder = folder or work_dir(spark, "shop-b-upload")
    _records(t).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    books = newest_books(records)
    known_books(books, t.kb_statements.unionByName(t.kb_new_items)).write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    write_headed_csv(known, f"{folder}/known_books")

    new = books.join(known.select("fetch_id"), "fetch_id", "left_anti")
    new = without_shared_isbns(edition_frame(new, t.vocab, t.isbn_ranges))
    people = author_links(t, records).select(F.col("author").alias("_name"), "author_qid")
    new = (new.withColumn("_name", ustrip("author")).join(people, "_name", "left").drop("_name")
           .withColumn("publisher_qid", F.nullif(publisher_qid(F.col("publisher"), t.vocab), F.lit(""))))
    new.write.parquet(f"{folder}/new")
    new = spark.read.parquet(f"{folder}/new")
    unmapped = new.where(nonempty(ustrip("publisher")) & F.col("publisher_qid").isNull())
    write_headed_csv(unmapped.groupBy(ustrip("publisher").alias("publisher")).agg(F.count(F.lit(1)).alias("books")),
                     f"{folder}/unmapped_publishers")
    write_script(edition_edits(new), f"{folder}/script")
    return spark.read.parquet(f"{folder}/script/edits")
