"""Edits for the knowledge base: create-and-add statements for new books and
editions, the model migration (class change, property removal, ISBN
hyphenation), correction patches, reciprocal edition links, and the edit
script text format in both directions.

A book's statements are built in its own row as an ordered array of
(action, property, value) structs and exploded with their positions, so
statement generation needs no shuffle. Edits over existing items are
set differences on (item, property, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.isbn import isbn_digits, is_valid, to_isbn13, with_hyphenation
from quire.functions.ordering import with_ordinal
from quire.functions.text import ustrip
from quire.functions.vocab import vocab_map
from quire.functions.text import sql_strip
from quire.operators.catalog import (AUDITED_CTE, PUBLISHER_LOOKUP_SQL, QID, apply_quality, cleaned_catalog, genre_tokens,
                                    genre_tokens_sql, is_qid, nonempty, publisher_qid)
from quire.operators.kb import (BOOK_EDITION, EXISTING_BY_TITLE_SQL, LITERARY_WORK, SHOP_A_ORIGIN,
                                edition_work_pairs, existing_sql, missing, routes, scoped_items)
from quire.operators.shop_b import edition_frame, microdata_records
from quire.session import ensure_checkpoint_dir, work_dir
from quire.sources.files import read_headed_csv, write_headed_csv, write_script_parts
from quire.sources.tables import Tables

EDIT_COLUMNS = ["action", "property", "value", "value_type", "reference_url"]
STRING_TYPES = ("string", "monolingualtext")


def _edit(action: str, prop: str | None, value: Column | None, vtype: str | Column | None,
          ref: Column | None = None) -> Column:
    vt = vtype if isinstance(vtype, Column) else F.lit(vtype)
    return F.struct(F.lit(action).alias("action"), F.lit(prop).cast("string").alias("property"),
                    (value if value is not None else F.lit(None)).cast("string").alias("value"),
                    vt.cast("string").alias("value_type"),
                    (ref if ref is not None else F.lit(None)).cast("string").alias("reference_url"))


def _qid_type(c: Column) -> Column:
    return F.when(is_qid(c), "item").otherwise("string")


def explode_edits(df: DataFrame, key: str, adds: Column) -> DataFrame:
    """(key, step, edit columns): step 0 'create', then the non-empty adds
    numbered consecutively."""
    kept = F.filter(adds, lambda e: nonempty(e["value"]))
    edits = F.concat(F.array(_edit("create", None, None, None)), kept)
    out = df.select(F.col(key).alias("item_seq"), F.posexplode(edits).alias("step", "_e"))
    return out.select("item_seq", F.col("step").cast("int"), *[F.col("_e")[c].alias(c) for c in EDIT_COLUMNS])


def work_edits(books: DataFrame, vocab: DataFrame, klass: str = LITERARY_WORK) -> DataFrame:
    """Create-and-add edits of new books in the literary-work model."""
    c = F.col
    formats = vocab_map(vocab, "format", "b")
    isbn = F.when(nonempty(c("isbn13")), _edit("add", "P212", c("isbn13"), "string")).otherwise(
        _edit("add", "P957", c("isbn10"), "string"))
    genres = F.transform(F.filter(genre_tokens(c("genre")), lambda t: t.rlike(QID)),
                         lambda t: _edit("add", "P136", t, "item"))
    adds = F.concat(
        F.array(_edit("add", "Len", c("label_en"), "monolingualtext"),
                _edit("add", "Lml", c("label_ml"), "monolingualtext"),
                _edit("add", "Den", c("description_en"), "monolingualtext"),
                _edit("add", "Dml", c("description_ml"), "monolingualtext"),
                _edit("add", "P31", F.lit(klass), "item", c("reference_url")),
                _edit("add", "P2093", c("author"), "string"),
                isbn,
                _edit("add", "P407", c("language"), _qid_type(c("language"))),
                _edit("add", "P495", c("country"), _qid_type(c("country"))),
                _edit("add", "P577", c("pub_date"), "time"),
                _edit("add", "P1104", c("pages"), "quantity")),
        genres,
        F.array(_edit("add", "P393", c("edition"), "string"),
                _edit("add", "P437", F.try_element_at(formats, c("format")), "item")))
    return explode_edits(books, "row_id", adds)


def edition_edits(editions: DataFrame) -> DataFrame:
    """Create-and-add edits of edition records in the book-edition model.

    Optional columns: ``author_qid`` takes the place of the author's name where
    it is known; ``publisher_qid`` and ``work`` (the edition's literary work)
    add a statement of their own."""
    c = F.col
    names = editions.columns
    author = _edit("add", "P2093", c("author"), _qid_type(c("author")))
    if "author_qid" in names:
        author = F.when(nonempty(c("author_qid")), _edit("add", "P50", c("author_qid"), "item")).otherwise(author)
    further = [_edit("add", prop, c(column), "item")
               for prop, column in (("P629", "work"), ("P123", "publisher_qid")) if column in names]
    adds = F.array(
        _edit("add", "Len", c("title_en"), "monolingualtext"),
        _edit("add", "Lml", c("title_ml"), "monolingualtext"),
        _edit("add", "P31", F.lit(BOOK_EDITION), "item", c("source_url")),
        author,
        _edit("add", "P212", F.when(c("isbn_valid"), c("isbn13_hyphenated")), "string"),
        _edit("add", "P407", c("language_qid"), _qid_type(c("language_qid"))),
        _edit("add", "P577", c("pub_date"), "time"),
        _edit("add", "P1104", c("pages"), "quantity"),
        _edit("add", "P437", c("format_qid"), _qid_type(c("format_qid"))), *further)
    return explode_edits(editions, "fetch_id", adds)


# ---------------------------------------------------------------- migration

def migration_edits(kb: DataFrame) -> DataFrame:
    """(item, step, action, property, value, reference_url): for scoped items
    still in the literary-work model, add the edition class, remove the old
    class, then every distinct genre and country value."""
    scope = scoped_items(kb)
    st = kb.join(scope, "item", "left_semi")
    p31 = st.where(F.col("property") == "P31")
    has_work = p31.where(F.col("value") == LITERARY_WORK).select("item").distinct()
    ref = (p31.where(F.col("reference_url").startswith(SHOP_A_ORIGIN))
           .groupBy("item").agg(F.min("reference_url").alias("reference_url")))
    head = has_work.join(ref, "item", "left").select("item", F.inline(F.array(
        F.struct(F.lit(1).alias("step"), F.lit("add").alias("action"), F.lit("P31").alias("property"),
                 F.lit(BOOK_EDITION).alias("value"), F.col("reference_url").alias("reference_url")),
        F.struct(F.lit(2).alias("step"), F.lit("remove").alias("action"), F.lit("P31").alias("property"),
                 F.lit(LITERARY_WORK).alias("value"), F.lit(None).cast("string").alias("reference_url")))))
    return head.unionByName(genre_and_country_removals(st, has_work, 3))


def genre_and_country_removals(statements: DataFrame, items: DataFrame, first_step: int) -> DataFrame:
    """One removal of every distinct genre, then country value of ``items``."""
    rm = (statements.where(F.col("property").isin("P136", "P495")).join(items, "item", "left_semi")
          .select("item", "property", "value").distinct()
          .withColumn("_po", F.when(F.col("property") == "P136", 1).otherwise(2)))
    # Steps from a global ordinal minus each item's first one: a distributed
    # sort, so an item with very many values is still spread over tasks.
    ranked = with_ordinal(rm, ["item", "_po", "value"], "_o")
    first = ranked.groupBy("item").agg(F.min("_o").alias("_first"))
    return ranked.join(first, "item").select(
        "item", (F.col("_o") - F.col("_first") + first_step).cast("int").alias("step"), F.lit("remove").alias("action"),
        "property", "value", F.lit(None).cast("string").alias("reference_url"))


def leftover_removals(kb: DataFrame) -> DataFrame:
    """The same removals for scoped items that are no literary works (any more):
    editions have no genre or country of their own."""
    works = kb.where((F.col("property") == "P31") & (F.col("value") == LITERARY_WORK)).select("item")
    return genre_and_country_removals(kb, scoped_items(kb).join(works, "item", "left_anti"), 1)


def property_removals(kb: DataFrame, prop: str = "P7937") -> DataFrame:
    """(item, property, value, action): one removal per current value."""
    st = kb.join(scoped_items(kb), "item", "left_semi").where(F.col("property") == prop)
    return st.select("item", "property", "value").distinct().withColumn("action", F.lit("remove"))


def isbn_rewrites(kb: DataFrame, ranges: DataFrame) -> DataFrame:
    """(item, property, bare, step, action, value): add the hyphenated ISBN,
    then remove the bare one, for every unhyphenated ISBN of scoped items."""
    st = kb.join(scoped_items(kb), "item", "left_semi")
    bare = (st.where(F.col("property").isin("P212", "P957") & ~F.col("value").contains("-"))
            .select("item", "property", F.col("value").alias("bare")).distinct())
    d = isbn_digits(F.col("bare"))
    forms = bare.select("bare").distinct().withColumn("_v", is_valid(d)).where("_v").withColumn(
        "_i13", to_isbn13(isbn_digits(F.col("bare"))))
    forms = with_hyphenation(forms, "_i13", ranges).select("bare", "isbn13_hyphenated", "isbn10_hyphenated")
    df = bare.join(forms, "bare")
    new = F.when(F.col("property") == "P212", F.col("isbn13_hyphenated")).otherwise(F.col("isbn10_hyphenated"))
    df = df.withColumn("_new", new).where(F.col("_new").isNotNull())
    return df.select("item", "property", "bare", F.inline(F.array(
        F.struct(F.lit(1).alias("step"), F.lit("add").alias("action"), F.col("_new").alias("value")),
        F.struct(F.lit(2).alias("step"), F.lit("remove").alias("action"), F.col("bare").alias("value")))))


def apply_edits(kb: DataFrame, edits: DataFrame) -> DataFrame:
    """The statements after removing and adding (item, property, value)."""
    removed = edits.where(F.col("action") == "remove").select("item", "property", "value").distinct()
    added = edits.where(F.col("action") == "add").select(
        "item", "property", "value", F.lit(None).cast("string").alias("value_type"),
        F.col("reference_url").cast("string"))
    kept = kb.join(removed, ["item", "property", "value"], "left_anti")
    return kept.unionByName(added.select(*kb.columns))


# ---------------------------------------------------------------- corrections

CORRECTED = ["P212", "P957", "P577", "P1104", "P2093"]


def correction_edits(cat: DataFrame, kb: DataFrame) -> DataFrame:
    """(item, action, property, value) removing KB values the cleaned row does
    not want and adding wanted values the item lacks, for CORRECTED only."""
    cleaned, _ = apply_quality(cat)
    pairs = (kb.where((F.col("property") == "P31") & F.col("reference_url").isNotNull())
             .select("item", "reference_url").distinct()
             .join(cleaned.select("reference_url", "isbn13", "isbn10", "pub_date", "pages", "author"),
                   "reference_url"))
    wanted = pairs.select("item", F.inline(F.array(
        F.struct(F.lit("P212").alias("property"), F.col("isbn13").alias("value")),
        F.struct(F.lit("P957").alias("property"), F.col("isbn10").alias("value")),
        F.struct(F.lit("P577").alias("property"), F.col("pub_date").alias("value")),
        F.struct(F.lit("P1104").alias("property"), F.col("pages").alias("value")),
        F.struct(F.lit("P2093").alias("property"), ustrip(F.col("author")).alias("value")))))
    cmp = F.when(F.col("property").isin("P212", "P957"), F.regexp_replace("value", "-", "")).otherwise(F.col("value"))
    wanted = wanted.where(nonempty(F.col("value"))).withColumn("_cmp", cmp).distinct()
    have = (kb.join(pairs.select("item").distinct(), "item", "left_semi")
            .where(F.col("property").isin(*CORRECTED)).select("item", "property", "value")
            .distinct().withColumn("_cmp", cmp))
    keys = ["item", "property", "_cmp"]
    removes = have.join(wanted.select(*keys), keys, "left_anti").select(
        "item", F.lit("remove").alias("action"), "property", "value")
    adds = wanted.join(have.select(*keys), keys, "left_anti").select(
        "item", F.lit("add").alias("action"), "property", "value")
    return removes.unionByName(adds).distinct()


def reciprocal_edits(pairs: DataFrame) -> DataFrame:
    acc = pairs.where(F.col("status") == "accepted")
    return acc.select("edition", "work", F.inline(F.array(
        F.struct(F.lit(1).alias("step"), F.col("edition").alias("item"), F.lit("P629").alias("property"),
                 F.col("work").alias("value")),
        F.struct(F.lit(2).alias("step"), F.col("work").alias("item"), F.lit("P747").alias("property"),
                 F.col("edition").alias("value"))))).withColumn("action", F.lit("add"))


# ---------------------------------------------------------------- edit scripts

def script_lines(edits: DataFrame, sep: str = "\t", subject: Column | None = None) -> Column:
    c = F.col
    subj = subject if subject is not None else F.lit("LAST")
    quoted = c("value_type").isin(*STRING_TYPES)
    value = F.when(quoted, F.concat(F.lit('"'), c("value"), F.lit('"'))).otherwise(c("value"))
    subj = F.when(c("action") == "remove", F.concat(F.lit("-"), subj)).otherwise(subj)
    ref = F.when((c("property") == "P31") & c("reference_url").isNotNull(),
                 F.concat(F.lit(sep), F.lit("S854"), F.lit(sep), F.lit('"'), c("reference_url"), F.lit('"')))
    body = F.concat(subj, F.lit(sep), c("property"), F.lit(sep), value, F.coalesce(ref, F.lit("")))
    merge = F.concat_ws(sep, F.lit("MERGE"), subj, c("value"))
    return F.when(c("action") == "create", F.lit("CREATE")).when(c("action") == "merge", merge).otherwise(body)


def render_parts(edits: DataFrame, sep: str = "\t", per_part: int = 100, key: str = "item_seq",
                 subject: Column | None = None, group: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(lines, rejected): lines are ([group,] part, line_no, ``key``, line);
    items fill parts of ``per_part`` in ``key`` order (within each ``group``,
    when given) and never straddle parts, so numbering lines is a window
    over one bounded part. An item with a value holding the separator, a
    newline or '"' goes wholly to ``rejected``."""
    gcols = [group] if group else []

    def holds_bad(c: str) -> Column:
        v = F.coalesce(F.col(c), F.lit(""))
        return v.contains(sep) | v.contains("\n") | v.contains('"')

    bad = holds_bad("value") | holds_bad("reference_url")
    flagged = edits.groupBy(*gcols, key).agg(F.bool_or(bad).alias("_bad"))
    rejected = edits.join(flagged.where("_bad").select(*gcols, key), [*gcols, key], "left_semi")
    ranked = with_ordinal(flagged.where(~F.col("_bad")).select(*gcols, key), [*gcols, key], "_rank")
    if group:
        first = ranked.groupBy(group).agg(F.min("_rank").alias("_first"))
        ranked = ranked.join(first, group).withColumn("_rank", F.col("_rank") - F.col("_first") + 1)
    parts = ranked.select(*gcols, key, ((F.col("_rank") - 1) / per_part).cast("long").alias("_p"))
    lines = edits.join(parts, [*gcols, key]).withColumn("line", script_lines(edits, sep, subject))
    w = Window.partitionBy(*gcols, "_p").orderBy(key, "step", "property", "value")
    out = lines.select(*gcols, (F.col("_p") + 1).cast("int").alias("part"),
                       F.row_number().over(w).cast("int").alias("line_no"), key, "line")
    return out, rejected


def parse_scripts(batches: DataFrame) -> DataFrame:
    """Edit rows of stored scripts, LAST bound to the preceding CREATE."""
    lines = batches.select("batch_id", F.posexplode(F.split(F.col("body"), "\n")).alias("_i", "_l"))
    lines = lines.select("batch_id", (F.col("_i") + 1).cast("int").alias("line_no"),
                         F.regexp_replace("_l", "\r$", "").alias("line"))
    lines = lines.where(ustrip(F.col("line")) != "")
    is_create = ustrip(F.col("line")) == "CREATE"
    w = Window.partitionBy("batch_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("_creates", F.sum(is_create.cast("int")).over(w))
    fields = F.when(F.col("line").contains("\t"), F.split(F.col("line"), "\t")).otherwise(
        F.split(F.col("line"), r"\|"))
    df = lines.withColumn("_f", fields).withColumn("_n", F.size("_f"))

    def f(i: int) -> Column:
        return F.try_element_at(F.col("_f"), F.lit(i))

    well_formed = (F.col("_n") == 3) | ((F.col("_n") == 5) & (f(4) == "S854"))
    subject = f(1)
    removing = subject.startswith("-")
    subj = F.regexp_replace(subject, "^-", "")
    raw = f(3)
    is_quoted = raw.rlike('^".*"$') & (F.char_length(raw) >= 2)
    value = F.when(is_quoted, F.expr("substring(_f[2], 2, char_length(_f[2]) - 2)")).otherwise(raw)
    vtype = (F.when(is_quoted, "string").when(raw.rlike("^Q[0-9]+$"), "item")
             .when(raw.startswith("+"), "time").when(raw.rlike("^[0-9]+$"), "quantity").otherwise("string"))
    ref = F.when(F.col("_n") == 5, F.regexp_replace(f(5), '^"|"$', ""))
    last = subj == "LAST"
    action = (F.when(is_create, "create").when(~well_formed, "reject")
              .when(removing, "remove").otherwise("add"))
    ok = ~is_create & well_formed
    return df.select(
        "batch_id", "line_no",
        F.when(is_create | (ok & last), F.when(F.col("_creates") > 0, F.col("_creates"))).cast("int").alias("new_item"),
        F.when(ok & ~last, subj).alias("item"),
        action.alias("action"),
        F.when(ok, f(2)).alias("property"),
        F.when(ok, value).alias("value"),
        F.when(ok, vtype).alias("value_type"),
        F.when(ok, ref).alias("reference_url"))


# ---------------------------------------------------------------- queries

def upload_books(t: Tables) -> DataFrame:
    """Catalogue rows routed to upload after cleaning and the audit."""
    # Checkpointed: routing reads the cleaned catalogue twice.
    ensure_checkpoint_dir(t.spark)
    cleaned = cleaned_catalog(t.catalog_rows).checkpoint()
    r = routes(cleaned, t.kb_statements, t.holdback_titles)
    return r.where(F.col("route") == "upload")


def work_statements(spark: SparkSession, root: str, klass: str = LITERARY_WORK) -> DataFrame:
    """Create-and-add edits for every new book routed to upload."""
    t = Tables(spark, root)
    return work_edits(upload_books(t), t.vocab, klass)


def edition_statements(spark: SparkSession, root: str) -> DataFrame:
    """Create-and-add edits for every shop B edition record."""
    t = Tables(spark, root)
    crawl = t.crawl_pages.select("fetch_id", "url", "seq", "status", "body")
    editions = edition_frame(microdata_records(crawl), t.vocab, t.isbn_ranges)
    return edition_edits(editions)


def migrate_to_edition(spark: SparkSession, root: str) -> DataFrame:
    """Edits moving uploaded items to the book-edition model."""
    return migration_edits(Tables(spark, root).kb_statements)


def remove_property(spark: SparkSession, root: str, prop: str = "P7937") -> DataFrame:
    """One removal per current value of a property on the scoped items."""
    return property_removals(Tables(spark, root).kb_statements, prop)


def isbn_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Hyphenated replacements of every unhyphenated ISBN on the scoped items."""
    t = Tables(spark, root)
    return isbn_rewrites(t.kb_statements, t.isbn_ranges)


def correction_patch(spark: SparkSession, root: str) -> DataFrame:
    """Removals and additions bringing uploaded items in line with the cleaned catalogue."""
    t = Tables(spark, root)
    return correction_edits(t.catalog_rows, t.kb_statements)


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    """Edition-of and has-edition edits for accepted edition-to-work matches."""
    return reciprocal_edits(edition_work_pairs(Tables(spark, root).kb_statements))


def write_script(edits: DataFrame, folder: str, sep: str = "\t", per_part: int = 100, key: str = "item_seq",
                 subject: Column | None = None) -> DataFrame:
    """Write edits as one text file per part below ``folder``, and the items
    that the format cannot hold as a table; returns the written lines."""
    spark = edits.sparkSession
    edits.write.parquet(f"{folder}/edits")
    lines, rejected = render_parts(spark.read.parquet(f"{folder}/edits"), sep, per_part, key, subject)
    lines.write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    write_script_parts(lines, f"{folder}/parts")
    rejected.write.parquet(f"{folder}/rejected")
    return lines


def edit_script_write(spark: SparkSession, root: str, sep: str = "\t", per_part: int = 100,
                      folder: str | None = None) -> DataFrame:
    """work_statements rendered as numbered edit-script parts, which it writes."""
    return write_script(work_statements(spark, root), folder or work_dir(spark, "edit-script"), sep, per_part)


def missing_statements(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Statements that existing books lack, property by property. Writes the
    additions as an edit script."""
    t = Tables(spark, root)
    folder = folder or work_dir(spark, "missing-statements")
    missing(t.catalog_rows, t.kb_statements, t.isbn_ranges).write.parquet(f"{folder}/additions")
    additions = spark.read.parquet(f"{folder}/additions")
    edits = additions.select("item", F.col("property").alias("step"), F.lit("add").alias("action"), "property",
                             "value", "value_type", F.lit(None).cast("string").alias("reference_url"))
    write_script(edits, f"{folder}/script", key="item", subject=F.col("item"))
    return additions


def edit_script_read(spark: SparkSession, root: str) -> DataFrame:
    """Stored edit scripts loaded as edit rows."""
    return parse_scripts(Tables(spark, root).edit_batches)


def upload_statement_rows(cat: DataFrame, kb: DataFrame, holdback: DataFrame) -> DataFrame:
    """The wide statements row of every upload-route book after the quality rules."""
    cleaned, _ = apply_quality(cat)
    r = routes(cleaned, kb, holdback).where(F.col("route") == "upload")

    def b(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    genre = F.array_join(F.filter(genre_tokens(F.col("genre")), lambda t: t.rlike(QID)), " | ")
    cols = ["label_en", "label_ml", "description_en", "description_ml", "instance_of", "reference_url",
            "author", "isbn13", "isbn10", "language", "country", "pub_date", "pages"]
    return r.select("row_id", F.lit("").alias("qid"), *[b(c).alias(c) for c in cols],
                    genre.alias("genre"), b("edition").alias("edition"))


def statements_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One wide row per new upload-route book, written as headed CSV and read back."""
    t = Tables(spark, root)
    rows = upload_statement_rows(t.catalog_rows, t.kb_statements, t.holdback_titles)
    path = f"{folder or work_dir(spark, 'statements-csv')}/statements"
    write_headed_csv(rows, path)
    return read_headed_csv(spark, path).withColumn("row_id", F.col("row_id").cast("long"))


def publisher_statements(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publisher edits (P123) for the new books of the upload route. Writes the
    publishers without a QID, with their numbers of books, as a report."""
    t = Tables(spark, root)
    folder = folder or work_dir(spark, "publisher-statements")
    books = upload_books(t)
    named = books.select(F.col("row_id").alias("item_seq"), ustrip("publisher").alias("publisher"),
                         F.nullif(publisher_qid(F.col("publisher"), t.vocab), F.lit("")).alias("qid"))
    named.where(nonempty(F.col("publisher"))).write.parquet(f"{folder}/publishers")
    named = spark.read.parquet(f"{folder}/publishers")
    unmapped = named.where("qid IS NULL").groupBy("publisher").agg(F.count(F.lit(1)).alias("books"))
    write_headed_csv(unmapped, f"{folder}/unmapped")
    return named.where("qid IS NOT NULL").select(
        "item_seq", F.lit("add").alias("action"), F.lit("P123").alias("property"), F.col("qid").alias("value"),
        F.lit("item").alias("value_type"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the stored tables stating what the queries above return.

def _routed_sql(source: str) -> str:
    """CTEs ex, held, routed: ``source`` rows with their route."""
    return f"""ex AS ({existing_sql(source)}),
held AS (SELECT DISTINCT lower({sql_strip('title')}) AS k FROM holdback_titles),
routed AS (
  SELECT c.*, CASE WHEN c.row_id IN (SELECT row_id FROM ex) THEN 'existing'
                   WHEN lower({sql_strip('c.label_en')}) IN (SELECT k FROM held) THEN 'held_back'
                   WHEN c.language = 'Q36236' THEN 'upload' ELSE 'review' END AS route
  FROM {source} c)"""


RECONCILE_AND_ROUTE_SQL = "WITH " + AUDITED_CTE + ",\n" + _routed_sql("audited") + f""",
titles AS ({EXISTING_BY_TITLE_SQL.replace("FROM catalog_rows c", "FROM audited c")})
SELECT r.row_id, r.route, (SELECT min(item) FROM ex WHERE ex.row_id = r.row_id) AS existing_qid,
       r.row_id IN (SELECT row_id FROM titles) AS title_match
FROM routed r
"""

_QID_TYPE = "CASE WHEN regexp_matches({c}, '^Q[1-9][0-9]*$') THEN 'item' ELSE 'string' END"

_WORK_EDITS_CTE = "WITH " + AUDITED_CTE + ",\n" + _routed_sql("audited") + f""",
books AS (SELECT * FROM routed WHERE route = 'upload'),
fmt AS (SELECT token, arg_max(qid, vocab_id) AS qid FROM vocab WHERE kind = 'format' AND source = 'b' GROUP BY token),
genres AS (
  SELECT row_id, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS sub
  FROM (SELECT row_id, list_filter({genre_tokens_sql('genre')}, lambda x: regexp_matches(x, '{QID}')) AS toks
        FROM books)),
e0 AS (
  SELECT row_id, 0 AS o, 0 AS sub, 'create' AS action, NULL AS property, NULL AS value, NULL AS value_type,
         NULL AS reference_url FROM books
  UNION ALL SELECT row_id, 1, 0, 'add', 'Len', label_en, 'monolingualtext', NULL FROM books
  UNION ALL SELECT row_id, 2, 0, 'add', 'Lml', label_ml, 'monolingualtext', NULL FROM books
  UNION ALL SELECT row_id, 3, 0, 'add', 'Den', description_en, 'monolingualtext', NULL FROM books
  UNION ALL SELECT row_id, 4, 0, 'add', 'Dml', description_ml, 'monolingualtext', NULL FROM books
  UNION ALL SELECT row_id, 5, 0, 'add', 'P31', 'Q7725634', 'item', reference_url FROM books
  UNION ALL SELECT row_id, 6, 0, 'add', 'P2093', author, 'string', NULL FROM books
  UNION ALL SELECT row_id, 7, 0, 'add',
                   CASE WHEN isbn13 IS NOT NULL AND isbn13 <> '' THEN 'P212' ELSE 'P957' END,
                   CASE WHEN isbn13 IS NOT NULL AND isbn13 <> '' THEN isbn13 ELSE isbn10 END, 'string', NULL
            FROM books
  UNION ALL SELECT row_id, 8, 0, 'add', 'P407', language, {_QID_TYPE.format(c='language')}, NULL FROM books
  UNION ALL SELECT row_id, 9, 0, 'add', 'P495', country, {_QID_TYPE.format(c='country')}, NULL FROM books
  UNION ALL SELECT row_id, 10, 0, 'add', 'P577', pub_date, 'time', NULL FROM books
  UNION ALL SELECT row_id, 11, 0, 'add', 'P1104', pages, 'quantity', NULL FROM books
  UNION ALL SELECT row_id, 12, sub, 'add', 'P136', tok, 'item', NULL FROM genres
  UNION ALL SELECT row_id, 13, 0, 'add', 'P393', edition, 'string', NULL FROM books
  UNION ALL SELECT b.row_id, 14, 0, 'add', 'P437', f.qid, 'item', NULL FROM books b LEFT JOIN fmt f ON f.token = b.format),
edits AS (
  SELECT row_id AS item_seq,
         CAST(row_number() OVER (PARTITION BY row_id ORDER BY o, sub) - 1 AS INTEGER) AS step,
         action, property, value, value_type, reference_url
  FROM e0 WHERE action = 'create' OR (value IS NOT NULL AND value <> ''))"""

WORK_STATEMENTS_SQL = _WORK_EDITS_CTE + """
SELECT item_seq, step, action, property, value, value_type, reference_url FROM edits
"""

EDIT_SCRIPT_WRITE_SQL = _WORK_EDITS_CTE + """,
bad AS (SELECT DISTINCT item_seq FROM edits
        WHERE contains(coalesce(value, ''), chr(9)) OR contains(coalesce(value, ''), chr(10))
           OR contains(coalesce(value, ''), '"') OR contains(coalesce(reference_url, ''), chr(9))
           OR contains(coalesce(reference_url, ''), chr(10)) OR contains(coalesce(reference_url, ''), '"')),
good AS (SELECT * FROM edits WHERE item_seq NOT IN (SELECT item_seq FROM bad)),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY item_seq) AS rk FROM good),
lines AS (
  SELECT CAST((rk - 1) // 100 + 1 AS INTEGER) AS part, item_seq, step,
         CASE WHEN action = 'create' THEN 'CREATE'
              ELSE 'LAST' || chr(9) || property || chr(9)
                   || CASE WHEN value_type IN ('string', 'monolingualtext') THEN '"' || value || '"' ELSE value END
                   || CASE WHEN property = 'P31' AND reference_url IS NOT NULL
                           THEN chr(9) || 'S854' || chr(9) || '"' || reference_url || '"' ELSE '' END
         END AS line
  FROM ranked)
SELECT part, CAST(row_number() OVER (PARTITION BY part ORDER BY item_seq, step) AS INTEGER) AS line_no, item_seq, line
FROM lines
"""

EDIT_SCRIPT_READ_SQL = f"""
WITH l AS (
  SELECT batch_id, unnest(string_split(body, chr(10))) AS raw,
         unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_no
  FROM edit_batches),
x AS (SELECT batch_id, line_no, regexp_replace(raw, '\\r$', '') AS line FROM l),
y AS (SELECT *, {sql_strip('line')} = 'CREATE' AS is_create FROM x WHERE {sql_strip('line')} <> ''),
z AS (
  SELECT *, sum(CASE WHEN is_create THEN 1 ELSE 0 END)
              OVER (PARTITION BY batch_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS creates,
         CASE WHEN contains(line, chr(9)) THEN string_split(line, chr(9)) ELSE string_split(line, '|') END AS f
  FROM y),
w AS (
  SELECT *, len(f) = 3 OR (len(f) = 5 AND f[4] = 'S854') AS well_formed,
         regexp_replace(f[1], '^-', '') AS subj, starts_with(f[1], '-') AS removing, f[3] AS rawv,
         regexp_matches(f[3], '^".*"$') AND length(f[3]) >= 2 AS quoted
  FROM z),
v AS (SELECT *, NOT is_create AND well_formed AS ok, subj = 'LAST' AS is_last FROM w)
SELECT batch_id, CAST(line_no AS INTEGER) AS line_no,
       CAST(CASE WHEN (is_create OR (ok AND is_last)) AND creates > 0 THEN creates END AS INTEGER) AS new_item,
       CASE WHEN ok AND NOT is_last THEN subj END AS item,
       CASE WHEN is_create THEN 'create' WHEN NOT well_formed THEN 'reject'
            WHEN removing THEN 'remove' ELSE 'add' END AS action,
       CASE WHEN ok THEN f[2] END AS property,
       CASE WHEN ok THEN CASE WHEN quoted THEN substr(rawv, 2, length(rawv) - 2) ELSE rawv END END AS value,
       CASE WHEN ok THEN CASE WHEN quoted THEN 'string' WHEN regexp_matches(rawv, '^Q[0-9]+$') THEN 'item'
                              WHEN starts_with(rawv, '+') THEN 'time'
                              WHEN regexp_matches(rawv, '^[0-9]+$') THEN 'quantity' ELSE 'string' END END
         AS value_type,
       CASE WHEN ok AND len(f) = 5 THEN regexp_replace(f[5], '^"|"$', '', 'g') END AS reference_url
FROM v
"""

PUBLISHER_STATEMENTS_SQL = f"""
SELECT w.item_seq, 'add' AS action, 'P123' AS property, p.publisher_qid AS value, 'item' AS value_type
FROM ({WORK_STATEMENTS_SQL}) w JOIN ({PUBLISHER_LOOKUP_SQL}) p ON p.row_id = w.item_seq
WHERE w.step = 0 AND p.publisher_qid <> ''
"""
