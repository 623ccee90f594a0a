"""The knowledge-base snapshot: claim flattening, humans, matches between
the catalogue and existing items, routing, the statements existing items
lack, edition-to-work matching, and the post-upload health check.

The snapshot is an edge table (item, property, value). Item-level facts are
``groupBy(item)`` aggregates of boolean flags, one pass over the edges;
matches are equi-joins on normalised keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.dates import is_normalised_date
from quire.functions.isbn import is_valid13, isbn_digits, with_hyphenation
from quire.functions.joins import own_key, small_side
from quire.functions.text import SQL_WS, has_script, normalise_title, sql_strip, ustrip
from quire.operators.catalog import (CLEANED_CTE, ISBN_HYPHENATE_SQL, QID, distinct_isbns, genre_tokens_sql,
                                    hyphenate_sql, is_qid, isbn_facts, isbn_facts_sql, nonempty, pages_ok, pages_ok_sql)
from quire.session import work_dir
from quire.sources.files import write_headed_csv
from quire.sources.tables import Tables

LITERARY_WORK = "Q7725634"
BOOK_EDITION = "Q57933693"
HUMAN = "Q5"
MALAYALAM_QID = "Q36236"
SHOP_A_ORIGIN = "https://shop-a.example"

# A claim element down to its value, kept as raw JSON text so that only a
# string-typed id counts as a target.
_CLAIM = T.StructType([T.StructField("mainsnak", T.StructType([T.StructField(
    "datavalue", T.StructType([T.StructField("value", T.StringType())]))]))])
_VALUE = T.StructType([T.StructField("id", T.StringType())])
_STRING_ID = r'"id"\s*:\s*"'
_DOC = T.StructType([T.StructField("claims", T.MapType(T.StringType(), T.ArrayType(T.StringType())))])


# ---------------------------------------------------------------- entity documents

def latest_docs(docs: DataFrame) -> DataFrame:
    """(qid, doc_id) of each entity's latest document (ties: larger doc_id)."""
    return docs.groupBy("qid").agg(
        F.max_by(F.col("doc_id"), F.struct("fetched_at", "doc_id")).alias("doc_id"))


def flatten_claims(docs: DataFrame) -> DataFrame:
    """(item, property, ord, target) for every claim element of each entity's
    latest document whose mainsnak.datavalue.value.id is a string.

    Documents are parsed where they are stored; only the narrow claim rows
    are joined to the latest-document choice, so documents never shuffle."""
    parsed = docs.select("doc_id", F.col("qid").alias("item"),
                         F.from_json(F.concat(F.lit("["), "doc", F.lit("]")), T.ArrayType(_DOC)).alias("_all"))
    # Text after the closing brace makes the array invalid or longer.
    parsed = parsed.where(F.size("_all") == 1).withColumn("_d", F.col("_all")[0])
    per_prop = parsed.select("doc_id", "item", F.explode(F.col("_d.claims")).alias("property", "_elems"))
    elems = per_prop.select("doc_id", "item", "property", F.posexplode("_elems").alias("ord", "_e"))
    raw = F.from_json("_e", _CLAIM)["mainsnak"]["datavalue"]["value"]
    target = F.when(raw.rlike(_STRING_ID), F.from_json(raw, _VALUE)["id"])
    targets = elems.select("doc_id", "item", "property", F.col("ord").cast("int"), target.alias("target"))
    targets = targets.where(F.col("target").isNotNull())
    return targets.join(latest_docs(docs).select("doc_id"), "doc_id").drop("doc_id")


def humans(docs: DataFrame) -> DataFrame:
    """(qid, human) for every distinct qid of the documents."""
    claims = flatten_claims(docs)
    yes = (claims.where((F.col("property") == "P31") & (F.col("target") == HUMAN))
           .select(F.col("item").alias("qid")).distinct().withColumn("human", F.lit(True)))
    qids = docs.select("qid").distinct()
    return qids.join(yes, "qid", "left").select("qid", F.coalesce("human", F.lit(False)).alias("human"))


# ---------------------------------------------------------------- catalogue matches

def _bare(c: Column) -> Column:
    return F.regexp_replace(c, "-", "")


def isbn_matches(cat: DataFrame, kb: DataFrame) -> DataFrame:
    """(row_id, item, title, isbn13, isbn10, matched_by): catalogue rows whose
    ISBN-13 equals a P212 value or ISBN-10 a P957 value, hyphens ignored."""
    keys = cat.select("row_id", "label_en", "isbn13", "isbn10", F.inline(F.array(
        F.struct(F.lit(1).alias("_kind"), _bare(F.col("isbn13")).alias("_key")),
        F.struct(F.lit(2).alias("_kind"), _bare(F.col("isbn10")).alias("_key")))))
    keys = keys.where(nonempty(F.col("_key")))
    kb_keys = (kb.where(F.col("property").isin("P212", "P957"))
               .select("item", F.when(F.col("property") == "P212", 1).otherwise(2).alias("_kind"),
                       _bare(F.col("value")).alias("_key"))
               .where(nonempty(F.col("_key"))).distinct())
    joined = keys.join(kb_keys, ["_kind", "_key"])
    best = joined.groupBy("row_id", "item").agg(
        F.min("_kind").alias("_kind"), F.first("label_en").alias("title"),
        F.first("isbn13").alias("isbn13"), F.first("isbn10").alias("isbn10"))
    return best.select("row_id", "item", "title", "isbn13", "isbn10",
                       F.when(F.col("_kind") == 1, "isbn13").otherwise("isbn10").alias("matched_by"))


def title_matches(cat: DataFrame, kb: DataFrame) -> DataFrame:
    """(row_id, item) where the normalised title equals a normalised 'Len'."""
    rows = cat.select("row_id", normalise_title(F.col("label_en")).alias("_t"))
    labels = (kb.where(F.col("property") == "Len").select("item", normalise_title(F.col("value")).alias("_t"))
              .distinct())
    return rows.join(labels, "_t").select("row_id", "item").distinct()


def holdback_keys(holdback: DataFrame) -> DataFrame:
    return holdback.select(F.lower(ustrip(F.col("title"))).alias("_hk")).distinct()


def routes(cat: DataFrame, kb: DataFrame, holdback: DataFrame) -> DataFrame:
    """(row_id, route, existing_qid) for every catalogue row: 'existing',
    'held_back', 'upload' (Malayalam) or 'review'."""
    existing = isbn_matches(cat, kb).groupBy("row_id").agg(F.min("item").alias("existing_qid"))
    held = small_side(holdback_keys(holdback).withColumn("_held", F.lit(True)))
    df = (cat.join(existing, "row_id", "left")
          .withColumn("_hk", F.lower(ustrip(F.col("label_en"))))
          .join(held, "_hk", "left"))
    route = (F.when(F.col("existing_qid").isNotNull(), "existing")
             .when(F.coalesce(F.col("_held"), F.lit(False)), "held_back")
             .when(F.col("language") == MALAYALAM_QID, "upload")
             .otherwise("review"))
    return df.select("*", route.alias("route")).drop("_hk", "_held")


# ---------------------------------------------------------------- missing statements

def desired_statements(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """(row_id, property, value, value_type) a catalogue row asks for."""
    isbns = isbn_facts(distinct_isbns(rows)).where("valid")
    forms = with_hyphenation(isbns, "isbn13", ranges).select(
        "isbn", "isbn13_hyphenated", "isbn10_hyphenated")
    f13 = forms.select(F.col("isbn").alias("_isbn13"), F.col("isbn13_hyphenated").alias("_h13"))
    f10 = forms.select(F.col("isbn").alias("_isbn10"), F.col("isbn10_hyphenated").alias("_h10"))
    keyed = rows.withColumns({"_isbn13": own_key("isbn13"), "_isbn10": own_key("isbn10")})
    df = keyed.join(f13, "_isbn13", "left").join(f10, "_isbn10", "left")

    def st(prop, value, vtype):
        return F.struct(F.lit(prop).alias("property"), value.alias("value"), F.lit(vtype).alias("value_type"))

    c = F.col
    wanted = F.array(
        st("Len", ustrip(c("label_en")), "monolingualtext"),
        st("Lml", F.when(has_script(c("label_ml")), c("label_ml")), "monolingualtext"),
        st("P212", c("_h13"), "string"),
        st("P957", c("_h10"), "string"),
        st("P407", F.when(is_qid(c("language")), c("language")), "item"),
        st("P577", F.when(is_normalised_date(c("pub_date")), c("pub_date")), "time"),
        st("P1104", F.when(pages_ok(c("pages")), c("pages")), "quantity"),
        st("P2093", ustrip(c("author")), "string"),
    )
    out = df.select("row_id", F.inline(F.filter(wanted, lambda s: nonempty(s["value"]))))
    return out


def missing(cat: DataFrame, kb: DataFrame, ranges: DataFrame) -> DataFrame:
    pairs = isbn_matches(cat, kb).select("row_id", "item")
    rows = cat.join(pairs.select("row_id").distinct(), "row_id", "left_semi")
    wanted = desired_statements(rows, ranges).join(pairs, "row_id")
    per_prop = wanted.groupBy("item", "property").agg(
        F.min_by(F.struct("value", "value_type"), F.col("row_id")).alias("_v"))
    have = kb.select("item", "property").distinct()
    return per_prop.join(have, ["item", "property"], "left_anti").select(
        "item", "property", "_v.value", "_v.value_type")


# ---------------------------------------------------------------- editions and works

def edition_work_pairs(kb: DataFrame) -> DataFrame:
    """(edition, work, status) for editions and works with equal titles."""
    p31 = kb.where(F.col("property") == "P31")
    editions = p31.where(F.col("value") == BOOK_EDITION).select(F.col("item").alias("edition")).distinct()
    works = (p31.where(F.col("value") == LITERARY_WORK).select(F.col("item").alias("work")).distinct()
             .join(editions.select(F.col("edition").alias("work")), "work", "left_anti"))
    labels = kb.where(F.col("property") == "Len").select("item", normalise_title(F.col("value")).alias("t"))
    ed_titles = labels.join(editions.select(F.col("edition").alias("item")), "item", "left_semi")
    wk_titles = labels.join(works.select(F.col("work").alias("item")), "item", "left_semi")
    pairs = (ed_titles.select(F.col("item").alias("edition"), "t")
             .join(wk_titles.select(F.col("item").alias("work"), "t"), "t")
             .select("edition", "work").distinct())
    ed_authors = (kb.where(F.col("property") == "P2093")
                  .select(F.col("item").alias("edition"), F.lower(ustrip(F.col("value"))).alias("a")).distinct())
    wk_authors = (kb.where(F.col("property") == "P50")
                  .select(F.col("item").alias("work"), F.col("value").alias("person"))
                  .join(labels.select(F.col("item").alias("person"), F.col("t").alias("a")), "person")
                  .select("work", "a").distinct())
    agree = (pairs.join(ed_authors, "edition").join(wk_authors, ["work", "a"])
             .select("edition", "work").distinct().withColumn("_agree", F.lit(True)))
    n_works = pairs.groupBy("edition").agg(F.count(F.lit(1)).alias("_n"))
    out = pairs.join(agree, ["edition", "work"], "left").join(n_works, "edition")
    status = F.when(F.coalesce(F.col("_agree"), F.lit(False)) & (F.col("_n") == 1), "accepted").otherwise("review")
    return out.select("edition", "work", status.alias("status"))


# ---------------------------------------------------------------- scope and health

def scoped_items(kb: DataFrame) -> DataFrame:
    """Items in Malayalam (P407 Q36236) with a P31 statement sourced from shop A."""
    flags = kb.groupBy("item").agg(
        F.bool_or((F.col("property") == "P407") & (F.col("value") == MALAYALAM_QID)).alias("_ml"),
        F.bool_or((F.col("property") == "P31")
                  & F.coalesce(F.col("reference_url").startswith(SHOP_A_ORIGIN), F.lit(False))).alias("_a"))
    return flags.where("_ml AND _a").select("item")


def health(kb: DataFrame) -> DataFrame:
    """Seven distinct-item counts over the scoped items, in one pass."""
    c = F.col
    p, v = c("property"), c("value")
    flags = kb.groupBy("item").agg(
        F.bool_or((p == "P407") & (v == MALAYALAM_QID)).alias("_ml"),
        F.bool_or((p == "P31") & F.coalesce(c("reference_url").startswith(SHOP_A_ORIGIN), F.lit(False))).alias("_a"),
        F.bool_or((p == "P31") & (v == BOOK_EDITION)).alias("book_editions"),
        F.bool_or((p == "P31") & (v == LITERARY_WORK)).alias("still_literary_work"),
        F.bool_or(p == "P495").alias("still_country"),
        F.bool_or(p == "P136").alias("still_genre"),
        F.bool_or(p == "P7937").alias("still_form_of_work"),
        F.bool_or(p.isin("P212", "P957") & ~v.contains("-")).alias("bare_isbn"))
    names = ["book_editions", "still_literary_work", "still_country", "still_genre",
             "still_form_of_work", "bare_isbn"]
    scoped = flags.where("_ml AND _a")
    return scoped.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(n).alias(n) for n in names])


def edition_duplicates(kb: DataFrame) -> DataFrame:
    """(isbn13, item, items) for every valid ISBN-13 that two or more edition
    items hold, hyphens aside. The pairs are joined to a count per ISBN, so an
    ISBN on very many items is never gathered in one group."""
    editions = kb.where((F.col("property") == "P31") & (F.col("value") == BOOK_EDITION)).select("item").distinct()
    digits = isbn_digits(F.col("value"))
    held = (kb.where((F.col("property") == "P212") & is_valid13(digits))
            .select("item", digits.alias("isbn13")).distinct().join(editions, "item", "left_semi"))
    shared = held.groupBy("isbn13").agg(F.count(F.lit(1)).alias("items")).where("items > 1")
    return held.join(shared, "isbn13").select("isbn13", "item", "items")


# ---------------------------------------------------------------- queries

def edition_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Edition items that share an ISBN-13 with another one, as merge candidates."""
    t = Tables(spark, root)
    return edition_duplicates(t.kb_statements.unionByName(t.kb_new_items))


def claims_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per claim target of each entity's latest stored document."""
    return flatten_claims(Tables(spark, root).entity_docs)


def human_entities(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored entity is a human."""
    return humans(Tables(spark, root).entity_docs)


def existing_by_isbn(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Catalogue books already in the knowledge base, by ISBN. Writes them
    with their items, and the other books as the new-book set."""
    t = Tables(spark, root)
    folder = folder or work_dir(spark, "existing-by-isbn")
    isbn_matches(t.catalog_rows, t.kb_statements).write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")
    write_headed_csv(matches, f"{folder}/existing_books")
    t.catalog_rows.join(matches, "row_id", "left_anti").write.parquet(f"{folder}/new_books")
    return matches


def existing_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue books whose title equals an English label in the knowledge base."""
    t = Tables(spark, root)
    return title_matches(t.catalog_rows, t.kb_statements)


def route_batches(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every catalogue book routed to exactly one batch. Writes the books of
    each route to a folder of their own."""
    t = Tables(spark, root)
    folder = folder or work_dir(spark, "route-batches")
    routes(t.catalog_rows, t.kb_statements, t.holdback_titles).write.partitionBy("route").parquet(f"{folder}/routes")
    return spark.read.parquet(f"{folder}/routes").select("row_id", "route")


def edition_work_match(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Book editions matched to literary works by title, accepted or for
    review. Writes the cases for review as a report."""
    folder = folder or work_dir(spark, "edition-works")
    edition_work_pairs(Tables(spark, root).kb_statements).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    write_headed_csv(pairs.where(F.col("status") == "review"), f"{folder}/review")
    return pairs


def health_check(spark: SparkSession, root: str) -> DataFrame:
    """Seven distinct-item counts over uploaded Malayalam shop A items."""
    return health(Tables(spark, root).kb_statements)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the stored tables stating what the queries above return.

def sql_title(c: str) -> str:
    collapsed = f"regexp_replace({c}, '{SQL_WS}+', ' ', 'g')"
    return f"lower({sql_strip(collapsed)})"


EXISTING_BY_ISBN_SQL = """
WITH k AS (
  SELECT row_id, label_en, isbn13, isbn10, 1 AS kind, replace(isbn13, '-', '') AS key FROM catalog_rows
  UNION ALL
  SELECT row_id, label_en, isbn13, isbn10, 2 AS kind, replace(isbn10, '-', '') AS key FROM catalog_rows
), kbk AS (
  SELECT DISTINCT item, CASE WHEN property = 'P212' THEN 1 ELSE 2 END AS kind, replace(value, '-', '') AS key
  FROM kb_statements WHERE property IN ('P212', 'P957')
)
SELECT row_id, item, any_value(label_en) AS title, any_value(isbn13) AS isbn13, any_value(isbn10) AS isbn10,
       CASE WHEN min(k.kind) = 1 THEN 'isbn13' ELSE 'isbn10' END AS matched_by
FROM k JOIN kbk USING (kind, key)
WHERE key <> ''
GROUP BY row_id, item
"""

EXISTING_BY_TITLE_SQL = f"""
SELECT DISTINCT c.row_id, s.item
FROM catalog_rows c JOIN kb_statements s
  ON s.property = 'Len' AND {sql_title('s.value')} = {sql_title('c.label_en')}
"""

ROUTE_BATCHES_SQL = f"""
WITH ex AS ({EXISTING_BY_ISBN_SQL}),
held AS (SELECT DISTINCT lower({sql_strip('title')}) AS k FROM holdback_titles)
SELECT c.row_id,
       CASE WHEN EXISTS (SELECT 1 FROM ex WHERE ex.row_id = c.row_id) THEN 'existing'
            WHEN lower({sql_strip('c.label_en')}) IN (SELECT k FROM held) THEN 'held_back'
            WHEN c.language = 'Q36236' THEN 'upload'
            ELSE 'review' END AS route
FROM catalog_rows c
"""

SCOPE_CTE = """
scope AS (
  SELECT item FROM kb_statements GROUP BY item
  HAVING bool_or(property = 'P407' AND value = 'Q36236')
     AND bool_or(property = 'P31' AND coalesce(starts_with(reference_url, 'https://shop-a.example'), false))
)"""

HEALTH_CHECK_SQL = f"""
WITH {SCOPE_CTE},
f AS (
  SELECT s.item,
         bool_or(property = 'P31' AND value = 'Q57933693') AS e,
         bool_or(property = 'P31' AND value = 'Q7725634') AS w,
         bool_or(property = 'P495') AS c,
         bool_or(property = 'P136') AS g,
         bool_or(property = 'P7937') AS f,
         bool_or(property IN ('P212', 'P957') AND NOT contains(value, '-')) AS b
  FROM kb_statements s JOIN scope USING (item) GROUP BY s.item
)
SELECT count(*) AS total, count(*) FILTER (WHERE e) AS book_editions,
       count(*) FILTER (WHERE w) AS still_literary_work, count(*) FILTER (WHERE c) AS still_country,
       count(*) FILTER (WHERE g) AS still_genre, count(*) FILTER (WHERE f) AS still_form_of_work,
       count(*) FILTER (WHERE b) AS bare_isbn
FROM f
"""

REMOVE_PROPERTY_SQL = f"""
WITH {SCOPE_CTE}
SELECT DISTINCT s.item, s.property, s.value, 'remove' AS action
FROM kb_statements s JOIN scope USING (item) WHERE s.property = 'P7937'
"""

MIGRATE_TO_EDITION_SQL = f"""
WITH {SCOPE_CTE},
st AS (SELECT s.* FROM kb_statements s JOIN scope USING (item)),
w AS (SELECT DISTINCT item FROM st WHERE property = 'P31' AND value = 'Q7725634'),
ref AS (SELECT item, min(reference_url) AS reference_url FROM st
        WHERE property = 'P31' AND starts_with(reference_url, 'https://shop-a.example') GROUP BY item),
rm AS (SELECT DISTINCT st.item, property, value, CASE WHEN property = 'P136' THEN 1 ELSE 2 END AS po
       FROM st JOIN w USING (item) WHERE property IN ('P136', 'P495'))
SELECT w.item, 1 AS step, 'add' AS action, 'P31' AS property, 'Q57933693' AS value, ref.reference_url
FROM w LEFT JOIN ref USING (item)
UNION ALL
SELECT item, 2, 'remove', 'P31', 'Q7725634', NULL FROM w
UNION ALL
SELECT item, 2 + row_number() OVER (PARTITION BY item ORDER BY po, value), 'remove', property, value, NULL FROM rm
"""

CLAIMS_FLATTEN_SQL = """
WITH ranked AS (
  SELECT qid, doc, row_number() OVER (PARTITION BY qid ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM entity_docs
), latest AS (SELECT qid, doc FROM ranked WHERE rn = 1 AND json_valid(doc)),
props AS (
  SELECT qid, unnest(json_keys(doc, '$.claims')) AS property, doc FROM latest
  WHERE json_type(doc, '$.claims') = 'OBJECT'
), arrs AS (
  SELECT qid, property, json_extract(doc, '$.claims."' || property || '"') AS arr FROM props
), elems AS (
  SELECT qid, property, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS ord FROM arrs
  WHERE json_type(arr) = 'ARRAY'
)
SELECT qid AS item, property, CAST(ord AS INTEGER) AS ord,
       json_extract_string(arr, '$[' || ord || '].mainsnak.datavalue.value.id') AS target
FROM elems
WHERE json_type(arr, '$[' || ord || '].mainsnak.datavalue.value.id') = 'VARCHAR'
"""

HUMAN_ENTITIES_SQL = f"""
WITH c AS ({CLAIMS_FLATTEN_SQL})
SELECT q.qid, EXISTS (SELECT 1 FROM c WHERE c.item = q.qid AND c.property = 'P31' AND c.target = 'Q5') AS human
FROM (SELECT DISTINCT qid FROM entity_docs) q
"""

EDITION_WORK_MATCH_SQL = f"""
WITH p31 AS (SELECT DISTINCT item, value FROM kb_statements WHERE property = 'P31'),
ed AS (SELECT DISTINCT item AS edition FROM p31 WHERE value = 'Q57933693'),
wk AS (SELECT DISTINCT item AS work FROM p31 WHERE value = 'Q7725634' AND item NOT IN (SELECT edition FROM ed)),
lab AS (SELECT DISTINCT item, {sql_title('value')} AS t FROM kb_statements WHERE property = 'Len'),
pairs AS (
  SELECT DISTINCT e.edition, w.work
  FROM ed e JOIN lab le ON le.item = e.edition JOIN lab lw ON lw.t = le.t JOIN wk w ON w.work = lw.item),
ea AS (SELECT DISTINCT item AS edition, lower({sql_strip('value')}) AS a FROM kb_statements WHERE property = 'P2093'),
wa AS (SELECT DISTINCT s.item AS work, l.t AS a FROM kb_statements s JOIN lab l ON l.item = s.value
       WHERE s.property = 'P50'),
agree AS (SELECT DISTINCT p.edition, p.work FROM pairs p JOIN ea ON ea.edition = p.edition
          JOIN wa ON wa.work = p.work AND wa.a = ea.a),
n AS (SELECT edition, count(*) AS n FROM pairs GROUP BY edition)
SELECT p.edition, p.work,
       CASE WHEN a.edition IS NOT NULL AND n.n = 1 THEN 'accepted' ELSE 'review' END AS status
FROM pairs p JOIN n ON n.edition = p.edition
LEFT JOIN agree a ON a.edition = p.edition AND a.work = p.work
"""

RECIPROCAL_LINKS_SQL = f"""
WITH m AS ({EDITION_WORK_MATCH_SQL})
SELECT edition, work, 1 AS step, edition AS item, 'P629' AS property, work AS value, 'add' AS action
FROM m WHERE status = 'accepted'
UNION ALL
SELECT edition, work, 2, work, 'P747', edition, 'add' FROM m WHERE status = 'accepted'
"""

CORRECTION_PATCH_SQL = "WITH " + CLEANED_CTE + f""",
pairs AS (
  SELECT DISTINCT s.item, c.isbn13, c.isbn10, c.pub_date, c.pages, c.author
  FROM (SELECT DISTINCT item, reference_url FROM kb_statements
        WHERE property = 'P31' AND reference_url IS NOT NULL) s
  JOIN cleaned c ON c.reference_url = s.reference_url),
w0 AS (
  SELECT item, 'P212' AS property, isbn13 AS value FROM pairs
  UNION ALL SELECT item, 'P957', isbn10 FROM pairs
  UNION ALL SELECT item, 'P577', pub_date FROM pairs
  UNION ALL SELECT item, 'P1104', pages FROM pairs
  UNION ALL SELECT item, 'P2093', {sql_strip('author')} FROM pairs),
wanted AS (
  SELECT DISTINCT item, property, value,
         CASE WHEN property IN ('P212', 'P957') THEN replace(value, '-', '') ELSE value END AS cmp
  FROM w0 WHERE value IS NOT NULL AND value <> ''),
have AS (
  SELECT DISTINCT item, property, value,
         CASE WHEN property IN ('P212', 'P957') THEN replace(value, '-', '') ELSE value END AS cmp
  FROM kb_statements
  WHERE item IN (SELECT item FROM pairs) AND property IN ('P212', 'P957', 'P577', 'P1104', 'P2093'))
SELECT DISTINCT h.item, 'remove' AS action, h.property, h.value FROM have h
WHERE NOT EXISTS (SELECT 1 FROM wanted w WHERE w.item = h.item AND w.property = h.property AND w.cmp = h.cmp)
UNION
SELECT DISTINCT w.item, 'add', w.property, w.value FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.item = w.item AND h.property = w.property AND h.cmp = w.cmp)
"""

_SCOPED_BARE = f"""
SELECT DISTINCT s.item, s.property, s.value AS bare FROM kb_statements s
WHERE s.item IN (SELECT item FROM kb_statements GROUP BY item
                 HAVING bool_or(property = 'P407' AND value = 'Q36236')
                    AND bool_or(property = 'P31' AND coalesce(starts_with(reference_url, 'https://shop-a.example'), false)))
  AND s.property IN ('P212', 'P957') AND NOT contains(s.value, '-')"""

ISBN_REWRITE_SQL = f"""
WITH bare AS ({_SCOPED_BARE}),
h AS ({hyphenate_sql("SELECT bare AS isbn FROM (" + _SCOPED_BARE + ")")}),
new AS (SELECT b.item, b.property, b.bare,
               CASE WHEN b.property = 'P212' THEN h.isbn13_hyphenated ELSE h.isbn10_hyphenated END AS nv
        FROM bare b JOIN h ON h.isbn = b.bare)
SELECT item, property, bare, 1 AS step, 'add' AS action, nv AS value FROM new WHERE nv IS NOT NULL
UNION ALL
SELECT item, property, bare, 2, 'remove', bare FROM new WHERE nv IS NOT NULL
"""


_ML_SQL = r"[\x{0D00}-\x{0D7F}]"
_DATE_SQL = r"^\+[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00Z/(11|9)$"


def existing_sql(source: str) -> str:
    """EXISTING_BY_ISBN_SQL over another catalogue relation."""
    return EXISTING_BY_ISBN_SQL.replace("FROM catalog_rows", f"FROM {source}")


MISSING_STATEMENTS_SQL = f"""
WITH pairs AS (SELECT row_id, item FROM ({EXISTING_BY_ISBN_SQL}) x),
hy AS ({ISBN_HYPHENATE_SQL}),
d0 AS (
  SELECT row_id, 'Len' AS property, {sql_strip('label_en')} AS value, 'monolingualtext' AS value_type
  FROM catalog_rows
  UNION ALL SELECT row_id, 'Lml', CASE WHEN regexp_matches(label_ml, '{_ML_SQL}') THEN label_ml END,
                   'monolingualtext' FROM catalog_rows
  UNION ALL SELECT c.row_id, 'P212', h.isbn13_hyphenated, 'string' FROM catalog_rows c LEFT JOIN hy h ON h.isbn = c.isbn13
  UNION ALL SELECT c.row_id, 'P957', h.isbn10_hyphenated, 'string' FROM catalog_rows c LEFT JOIN hy h ON h.isbn = c.isbn10
  UNION ALL SELECT row_id, 'P407', CASE WHEN regexp_matches(language, '{QID}') THEN language END, 'item'
            FROM catalog_rows
  UNION ALL SELECT row_id, 'P577', CASE WHEN regexp_matches(pub_date, '{_DATE_SQL}') THEN pub_date END, 'time'
            FROM catalog_rows
  UNION ALL SELECT row_id, 'P1104', CASE WHEN {pages_ok_sql('pages')} THEN pages END, 'quantity' FROM catalog_rows
  UNION ALL SELECT row_id, 'P2093', {sql_strip('author')}, 'string' FROM catalog_rows),
d AS (SELECT p.item, d0.* FROM d0 JOIN pairs p ON p.row_id = d0.row_id WHERE value IS NOT NULL AND value <> ''),
best AS (SELECT item, property, arg_min(struct_pack(v := value, t := value_type), row_id) AS b
         FROM d GROUP BY item, property)
SELECT item, property, b.v AS value, b.t AS value_type FROM best
WHERE NOT EXISTS (SELECT 1 FROM kb_statements s WHERE s.item = best.item AND s.property = best.property)
"""

STATEMENTS_CSV_SQL = "WITH " + CLEANED_CTE + f""",
ex AS ({existing_sql('cleaned')}),
held AS (SELECT DISTINCT lower({sql_strip('title')}) AS k FROM holdback_titles),
routed AS (
  SELECT c.*, CASE WHEN c.row_id IN (SELECT row_id FROM ex) THEN 'existing'
                   WHEN lower({sql_strip('c.label_en')}) IN (SELECT k FROM held) THEN 'held_back'
                   WHEN c.language = 'Q36236' THEN 'upload' ELSE 'review' END AS route
  FROM cleaned c)
SELECT row_id, '' AS qid, coalesce(label_en, '') AS label_en, coalesce(label_ml, '') AS label_ml,
       coalesce(description_en, '') AS description_en, coalesce(description_ml, '') AS description_ml,
       coalesce(instance_of, '') AS instance_of, coalesce(reference_url, '') AS reference_url,
       coalesce(author, '') AS author, coalesce(isbn13, '') AS isbn13, coalesce(isbn10, '') AS isbn10,
       coalesce(language, '') AS language, coalesce(country, '') AS country, coalesce(pub_date, '') AS pub_date,
       coalesce(pages, '') AS pages,
       coalesce(array_to_string(list_filter({genre_tokens_sql('genre')}, lambda x: regexp_matches(x, '{QID}')),
                                ' | '), '') AS genre,
       coalesce(edition, '') AS edition
FROM routed WHERE route = 'upload'
"""

EDITION_DEDUP_SQL = f"""
WITH kb AS (SELECT * FROM kb_statements UNION ALL SELECT * FROM kb_new_items),
codes AS ({isbn_facts_sql("SELECT value AS isbn FROM kb_statements WHERE property = 'P212' "
                          "UNION ALL SELECT value FROM kb_new_items WHERE property = 'P212'")}
          SELECT isbn, digits FROM t WHERE valid AND length(digits) = 13),
held AS (
  SELECT DISTINCT kb.item, codes.digits AS isbn13 FROM kb JOIN codes ON kb.value = codes.isbn
  WHERE kb.property = 'P212' AND kb.item IN (SELECT item FROM kb WHERE property = 'P31' AND value = 'Q57933693'))
SELECT isbn13, item, items FROM (SELECT *, count(*) OVER (PARTITION BY isbn13) AS items FROM held) WHERE items > 1
"""
