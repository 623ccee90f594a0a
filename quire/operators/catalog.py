"""The upload catalogue: script checks, text cleaning, ISBN validation and
conversion, quality rules, the duplicate-ISBN audit, upload blockers, field
coverage and the vocabulary-driven cell rewrites.

Row-level rules are single projections. The audit needs per-ISBN facts
(same-book groups, distinct titles); those are aggregates that combine
map-side and are joined back, never windows, so an ISBN shared by a third
of the catalogue is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import is_normalised_date
from quire.functions.isbn import is_valid, is_valid10, is_valid13, isbn_digits, to_isbn13, with_hyphenation
from quire.functions.joins import own_key
from quire.functions.text import MALAYALAM, clean, has_script, sql_strip, ustrip
from quire.functions.vocab import split_tokens, vocab_map
from quire.session import work_dir
from quire.sources.files import write_headed_csv
from quire.sources.tables import CATALOG_COLUMNS, Tables

QID = r"^Q[1-9][0-9]*\z"
# Genre cells hold tokens separated by ',' or ' | '.
GENRE_SEP = r",| \| "
PAGES_MIN, PAGES_MAX = 1, 10_000


def is_qid(c: Column) -> Column:
    return F.coalesce(c.rlike(QID), F.lit(False))


def nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def genre_tokens(genre: Column) -> Column:
    """Genre cell tokens, stripped, empty ones dropped."""
    toks = F.transform(split_tokens(genre, GENRE_SEP), lambda t: ustrip(t))
    return F.filter(toks, lambda t: t != "")


def pages_ok(pages: Column, lo: int = PAGES_MIN, hi: int = PAGES_MAX) -> Column:
    digits = pages.rlike(r"^[0-9]+\z")
    n = pages.try_cast("long")
    return F.coalesce(digits & n.between(lo, hi), F.lit(False))


# ---------------------------------------------------------------- quality rules

FIELD_LABELS = {"isbn13": "P212 ISBN-13", "isbn10": "P957 ISBN-10",
                "pub_date": "P577 date", "pages": "P1104 pages"}


def quality_reasons(pages_lo: int = PAGES_MIN, pages_hi: int = PAGES_MAX) -> dict[str, Column]:
    """Per checked column, the reason its value is removed (null: kept)."""
    i13, i10, d, p = F.col("isbn13"), F.col("isbn10"), F.col("pub_date"), F.col("pages")
    r13 = (F.when(~nonempty(i13), None)
           .when(~i13.rlike(r"^[0-9]{13}\z"), "malformed")
           .when(~is_valid13(i13), "bad-checksum")
           .when(i13.contains("0000"), "placeholder"))
    r10 = (F.when(~nonempty(i10), None)
           .when(~i10.rlike(r"^[0-9]{9}[0-9X]\z"), "malformed")
           .when(~is_valid10(i10), "bad-checksum")
           .when(i10.contains("0000"), "placeholder"))
    rd = F.when(nonempty(d) & ~is_normalised_date(d), "malformed")
    n = p.try_cast("long")
    rp = (F.when(~nonempty(p), None)
          .when(~p.rlike(r"^[0-9]+\z"), "malformed")
          .when(~F.coalesce(n.between(pages_lo, pages_hi), F.lit(False)), "out-of-range"))
    return {"isbn13": r13, "isbn10": r10, "pub_date": rd, "pages": rp}


def apply_quality(cat: DataFrame, pages_lo: int = PAGES_MIN,
                  pages_hi: int = PAGES_MAX) -> tuple[DataFrame, DataFrame]:
    """(cleaned catalogue, changelog). Cleaned: same rows, every logged cell
    set to ''. Changelog: (row_id, title, field, removed_value, reason)."""
    reasons = quality_reasons(pages_lo, pages_hi)
    flagged = cat.select("*", *[r.alias(f"_r_{c}") for c, r in reasons.items()])
    log = flagged.select("row_id", F.col("label_en").alias("title"), F.inline(F.filter(F.array(*[
        F.struct(F.lit(FIELD_LABELS[c]).alias("field"), F.col(c).alias("removed_value"),
                 F.col(f"_r_{c}").alias("reason")) for c in reasons]), lambda s: s["reason"].isNotNull())))
    cleaned = flagged
    for c in reasons:
        cleaned = cleaned.withColumn(c, F.when(F.col(f"_r_{c}").isNotNull(), F.lit("")).otherwise(F.col(c)))
    return cleaned.drop(*[f"_r_{c}" for c in reasons]), log


# ---------------------------------------------------------------- duplicate audit

DROP_ACTION = "DROP record (same-book duplicate)"
REMOVE13_ACTION = "remove P212 (wrong/duplicate ISBN-13)"
REMOVE10_ACTION = "remove P957 (duplicate ISBN-10)"


def _book_key(c: str) -> Column:
    return F.lower(ustrip(F.coalesce(F.col(c), F.lit(""))))


def audit_duplicates(cat: DataFrame, deny: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(audited catalogue, audit log) over a quality-cleaned catalogue.

    Same-book repeats sharing an ISBN-13 keep their lowest row_id; then an
    ISBN-13 or ISBN-10 still on rows with two or more distinct titles, or on
    the deny list, is removed from all of them."""
    deny = list(deny or [])
    keyed = cat.withColumns({"_tk": _book_key("label_en"), "_ak": _book_key("author"),
                             "_isbn13": own_key("isbn13"), "_isbn10": own_key("isbn10")})
    has13 = nonempty(F.col("isbn13"))
    keepers = (keyed.where(has13).groupBy("_isbn13", "_tk", "_ak")
               .agg(F.min("row_id").alias("_keep")))
    marked = keyed.join(keepers, ["_isbn13", "_tk", "_ak"], "left").withColumn(
        "_drop", F.coalesce(F.col("_keep") != F.col("row_id"), F.lit(False)))
    drops = marked.where("_drop").select("row_id", F.col("label_en").alias("title"),
                                         F.lit(DROP_ACTION).alias("action"), F.col("isbn13").alias("value"))
    kept = marked.where(~F.col("_drop")).drop("_keep", "_drop")

    def shared(col: str) -> DataFrame:
        titles = (kept.where(nonempty(F.col(col))).groupBy(f"_{col}")
                  .agg(F.count_distinct("_tk").alias("_nt")))
        return titles.where(F.col("_nt") >= 2).select(f"_{col}", F.lit(True).alias(f"_shared_{col}"))

    audited = kept.join(shared("isbn13"), "_isbn13", "left").join(shared("isbn10"), "_isbn10", "left")
    deny_col = F.array(*[F.lit(v) for v in deny]) if deny else F.array().cast("array<string>")
    rm13 = nonempty(F.col("isbn13")) & (F.coalesce(F.col("_shared_isbn13"), F.lit(False))
                                        | F.array_contains(deny_col, F.col("isbn13")))
    rm10 = nonempty(F.col("isbn10")) & (F.coalesce(F.col("_shared_isbn10"), F.lit(False))
                                        | F.array_contains(deny_col, F.col("isbn10")))
    audited = audited.withColumn("_rm13", rm13).withColumn("_rm10", rm10)
    removals = audited.select("row_id", F.col("label_en").alias("title"), F.inline(F.filter(F.array(
        F.struct(F.lit(REMOVE13_ACTION).alias("action"), F.col("isbn13").alias("value"), F.col("_rm13").alias("_on")),
        F.struct(F.lit(REMOVE10_ACTION).alias("action"), F.col("isbn10").alias("value"), F.col("_rm10").alias("_on"))),
        lambda s: s["_on"]))).drop("_on")
    out = (audited.withColumn("isbn13", F.when(F.col("_rm13"), F.lit("")).otherwise(F.col("isbn13")))
           .withColumn("isbn10", F.when(F.col("_rm10"), F.lit("")).otherwise(F.col("isbn10")))
           .select(*cat.columns))
    return out, drops.unionByName(removals)


def cleaned_catalog(cat: DataFrame) -> DataFrame:
    """The catalogue after the quality rules and the duplicate audit."""
    return audit_duplicates(apply_quality(cat)[0])[0]


# ---------------------------------------------------------------- ISBN values

def distinct_isbns(cat: DataFrame) -> DataFrame:
    """Distinct non-empty ISBN cells (isbn13 or isbn10) as written."""
    vals = cat.select(F.explode(F.array("isbn13", "isbn10")).alias("isbn"))
    return vals.where(nonempty(F.col("isbn"))).distinct()


def isbn_facts(isbns: DataFrame) -> DataFrame:
    d = isbn_digits(F.col("isbn"))
    return isbns.select("isbn", d.alias("digits"), is_valid(d).alias("valid"),
                        to_isbn13(d).alias("isbn13"))


# ---------------------------------------------------------------- blockers and coverage

def blocker_counts(cat: DataFrame) -> DataFrame:
    """Per column, the non-empty cells that still block upload."""
    c = F.col
    conds = {
        "instance_of": ~is_qid(c("instance_of")),
        "language": ~is_qid(c("language")),
        "country": ~is_qid(c("country")),
        "publisher": ~is_qid(c("publisher")),
        "genre": F.exists(genre_tokens(c("genre")), lambda t: ~t.rlike(QID)),
        "isbn13": ~is_valid13(isbn_digits(c("isbn13"))),
        "isbn10": ~is_valid10(isbn_digits(c("isbn10"))),
        "pub_date": ~is_normalised_date(c("pub_date")),
        "pages": ~pages_ok(c("pages")),
    }
    agg = cat.agg(*[F.count_if(nonempty(c(col)) & cond).alias(col) for col, cond in conds.items()])
    return agg.unpivot([], list(conds), "column", "n")


def coverage(cat: DataFrame) -> DataFrame:
    c = F.col
    conds = {col: nonempty(c(col)) for col in CATALOG_COLUMNS}
    conds["isbn"] = nonempty(c("isbn13")) | nonempty(c("isbn10"))
    conds["malayalam_description"] = has_script(c("description_ml"))
    conds["malayalam_title"] = has_script(c("label_ml"))
    agg = cat.agg(F.count(F.lit(1)).alias("_total"),
                  *[F.count_if(cond).alias(name) for name, cond in conds.items()])
    long = agg.unpivot(["_total"], list(conds), "field", "n")
    return long.select("field", F.col("n").cast("long"), F.col("_total").cast("long").alias("total"),
                       (F.col("n") / F.col("_total")).alias("share"))


# ---------------------------------------------------------------- vocabulary rewrites

def corrected_genres(genre: Column, vocab: DataFrame) -> tuple[Column, Column]:
    """(corrected token list, changed) from the genre_fix slice: a listed token
    becomes its qid, or vanishes when that qid is null."""
    fixes = vocab_map(vocab, "genre_fix")
    toks = genre_tokens(genre)
    fixed = F.filter(F.transform(toks, lambda t: F.when(F.map_contains_key(fixes, t), F.try_element_at(fixes, t))
                                 .otherwise(t)), lambda t: t.isNotNull())
    changed = F.exists(toks, lambda t: F.map_contains_key(fixes, t))
    return fixed, changed


def publisher_qid(publisher: Column, vocab: DataFrame) -> Column:
    m = vocab_map(vocab, "publisher")
    return F.when(nonempty(publisher), F.try_element_at(m, ustrip(publisher)))


# Catalogue language QIDs and the lexicon tokens that name them.
LANGUAGE_LEXICON_TOKENS = {"Q36236": "malayalam", "Q1860": "english"}


def native_description(df: DataFrame, vocab: DataFrame) -> Column:
    """Publisher word, 'published', language word, genre word; null when no
    publisher, language or genre word exists."""
    pub = F.try_element_at(vocab_map(vocab, "publisher", value="native_text"), ustrip(F.col("publisher")))
    word = F.try_element_at(vocab_map(vocab, "lexicon_word", value="native_text"), F.lit("published"))
    lang_token = F.try_element_at(F.create_map(*[F.lit(x) for kv in LANGUAGE_LEXICON_TOKENS.items() for x in kv]),
                                  F.col("language"))
    lang = F.try_element_at(vocab_map(vocab, "lexicon_language", value="native_text"), lang_token)
    genre_words = vocab_map(vocab, "lexicon_genre", value="native_text")
    words = F.filter(F.transform(genre_tokens(F.col("genre")), lambda t: F.try_element_at(genre_words, t)),
                     lambda w: w.isNotNull())
    genre = F.try_element_at(words, F.lit(1))
    return F.when(pub.isNotNull() | lang.isNotNull() | genre.isNotNull(),
                  F.concat_ws(" ", pub, word, lang, genre))


# ---------------------------------------------------------------- queries

def _cat(spark, root):
    return Tables(spark, root).catalog_rows


def script_filter(spark: SparkSession, root: str, block: str = MALAYALAM) -> DataFrame:
    """Whether the Malayalam label and description hold Malayalam script."""
    cat = _cat(spark, root)
    return cat.select("row_id", has_script(F.col("label_ml"), block).alias("has_ml_label"),
                      has_script(F.col("description_ml"), block).alias("has_ml_description"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace-collapsed, entity-decoded, stripped label, author and publisher."""
    cat = _cat(spark, root)
    return cat.select("row_id", *[clean(F.col(c)).alias(c) for c in ("label_en", "author", "publisher")])


def isbn_validate(spark: SparkSession, root: str) -> DataFrame:
    """Checksum validity of every distinct catalogue ISBN value."""
    return isbn_facts(distinct_isbns(_cat(spark, root))).select("isbn", "digits", "valid")


def isbn_to13(spark: SparkSession, root: str) -> DataFrame:
    """The 13-digit form of every distinct catalogue ISBN ('' when invalid)."""
    return isbn_facts(distinct_isbns(_cat(spark, root))).select("isbn", "isbn13")


def isbn_hyphenate(spark: SparkSession, root: str) -> DataFrame:
    """Hyphenated ISBN-13 and ISBN-10 forms of every distinct valid ISBN."""
    t = Tables(spark, root)
    valid = isbn_facts(distinct_isbns(t.catalog_rows)).where("valid")
    return with_hyphenation(valid, "isbn13", t.isbn_ranges).select(
        "isbn", "isbn13_hyphenated", "isbn10_hyphenated")


def quality_rules(spark: SparkSession, root: str, pages_lo: int = PAGES_MIN,
                  pages_hi: int = PAGES_MAX, folder: str | None = None) -> DataFrame:
    """The changelog of every value the quality rules blank. Writes the
    cleaned catalogue and the changelog."""
    cleaned, log = apply_quality(_cat(spark, root), pages_lo, pages_hi)
    folder = folder or work_dir(spark, "quality-rules")
    cleaned.write.parquet(f"{folder}/catalog")
    write_headed_csv(log, f"{folder}/changelog", crlf=True)
    return log


def duplicate_isbn_audit(spark: SparkSession, root: str, deny: list[str] | None = None,
                         folder: str | None = None) -> DataFrame:
    """The duplicate-ISBN audit log over the quality-cleaned catalogue. Writes
    the audited catalogue and the log."""
    audited, log = audit_duplicates(apply_quality(_cat(spark, root))[0], deny)
    folder = folder or work_dir(spark, "isbn-audit")
    audited.write.parquet(f"{folder}/catalog")
    log.write.parquet(f"{folder}/log")
    log = spark.read.parquet(f"{folder}/log")
    write_headed_csv(log, f"{folder}/audit_log", crlf=True)
    return log


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How many values the cleaning removed: quality-rule removals per field
    and reason, then duplicate-audit actions, as (step, field, reason, n)."""
    cleaned, log = apply_quality(_cat(spark, root))
    audit = audit_duplicates(cleaned)[1]
    q = log.groupBy(F.lit("quality").alias("step"), "field", "reason").agg(F.count(F.lit(1)).alias("n"))
    a = audit.groupBy(F.lit("audit").alias("step"), F.col("action").alias("field"),
                      F.lit(None).cast("string").alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    return q.unionByName(a)


def upload_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Per column, how many cells still block upload."""
    return blocker_counts(_cat(spark, root))


def field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows carrying each field, as counts and shares."""
    return coverage(_cat(spark, root))


def genre_correct(spark: SparkSession, root: str) -> DataFrame:
    """Genre cells with corrections applied from the genre_fix vocabulary."""
    t = Tables(spark, root)
    cat = t.catalog_rows.where(F.col("genre").isNotNull())
    fixed, changed = corrected_genres(F.col("genre"), t.vocab)
    return cat.select("row_id", F.array_join(fixed, ", ").alias("genre"), changed.alias("changed"))


def publisher_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue publishers mapped to QIDs; unmapped ones flagged."""
    t = Tables(spark, root)
    q = publisher_qid(F.col("publisher"), t.vocab)
    return t.catalog_rows.select("row_id", "publisher", q.alias("publisher_qid"),
                                 q.isNotNull().alias("mapped"))


def description_native(spark: SparkSession, root: str) -> DataFrame:
    """A one-sentence Malayalam description per catalogue row."""
    t = Tables(spark, root)
    cat = t.catalog_rows
    return cat.select("row_id", native_description(cat, t.vocab).alias("description_ml"))


def distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """The distinct stripped, non-blank author names of the catalogue."""
    return author_names(_cat(spark, root))


def author_names(cat: DataFrame) -> DataFrame:
    name = ustrip(F.col("author"))
    return cat.select(name.alias("name")).where(nonempty(F.col("name"))).distinct()


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the stored tables (registered as views under their names)
# stating what the queries above return.

_ML = r"[\x{0D00}-\x{0D7F}]"

SCRIPT_FILTER_SQL = f"""
SELECT row_id,
       coalesce(regexp_matches(label_ml, '{_ML}'), false) AS has_ml_label,
       coalesce(regexp_matches(description_ml, '{_ML}'), false) AS has_ml_description
FROM catalog_rows
"""


def _sql_valid13(d: str) -> str:
    return (f"(regexp_matches({d}, '^97[89][0-9]{{10}}$') AND list_sum([TRY_CAST(substr({d}, i, 1) AS INTEGER)"
            f" * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END FOR i IN range(1, 14)]) % 10 = 0)")


def _sql_valid10(d: str) -> str:
    return (f"(regexp_matches({d}, '^[0-9]{{9}}[0-9Xx]$') AND list_sum([CASE WHEN upper(substr({d}, i, 1)) = 'X'"
            f" THEN 10 ELSE TRY_CAST(substr({d}, i, 1) AS INTEGER) END * (11 - i) FOR i IN range(1, 11)]) % 11 = 0)")


def _sql_digits(c: str) -> str:
    return f"regexp_replace({c}, '[^0-9Xx]', '', 'g')"


def isbn_facts_sql(values: str) -> str:
    """CTEs v, d, f, t: digits, validity and ISBN-13 form of the distinct
    non-empty values of ``values`` (a query with one column, isbn)."""
    return f"""
WITH v AS (SELECT DISTINCT isbn FROM ({values}) WHERE isbn IS NOT NULL AND isbn <> ''), d AS (SELECT isbn, {_sql_digits('isbn')} AS digits FROM v),
f AS (
  SELECT isbn, digits,
         coalesce(CASE WHEN length(digits) = 13 THEN {_sql_valid13('digits')}
                       ELSE {_sql_valid10('digits')} END, false) AS valid,
         '978' || substr(digits, 1, 9) AS body
  FROM d
), t AS (
  SELECT isbn, digits, valid,
         CASE WHEN valid AND length(digits) = 13 THEN digits
              WHEN valid AND length(digits) = 10 THEN body || CAST((10 - list_sum([TRY_CAST(substr(body, i, 1) AS INTEGER)
                   * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END FOR i IN range(1, 13)]) % 10) % 10 AS VARCHAR)
              ELSE '' END AS isbn13
  FROM f
)
"""


_CATALOG_ISBNS = "SELECT isbn13 AS isbn FROM catalog_rows UNION ALL SELECT isbn10 FROM catalog_rows"
_ISBN_FACTS = isbn_facts_sql(_CATALOG_ISBNS)

ISBN_VALIDATE_SQL = _ISBN_FACTS + "SELECT isbn, digits, valid FROM t"
ISBN_TO13_SQL = _ISBN_FACTS + "SELECT isbn, isbn13 FROM t"

def hyphenate_sql(values: str) -> str:
    """(isbn, isbn13_hyphenated, isbn10_hyphenated) of every distinct valid
    value of ``values`` (a query with one column, isbn)."""
    return isbn_facts_sql(values) + _HYPHENATE_TAIL


_HYPHENATE_TAIL = """
, c AS (
  SELECT t.isbn, t.isbn13 AS d, r.range_id, length(r.registration_group) AS glen, r.registrant_length AS rlen,
         r.registration_group AS grp
  FROM t JOIN isbn_ranges r
    ON r.prefix = substr(t.isbn13, 1, 3)
   AND r.registration_group = substr(t.isbn13, 4, length(r.registration_group))
  WHERE t.valid
    AND r.registrant_length <= 9 - length(r.registration_group)
    AND TRY_CAST(substr(t.isbn13, 4 + length(r.registration_group), 9 - length(r.registration_group)) AS BIGINT)
        BETWEEN r.range_lo AND r.range_hi
), best AS (
  SELECT isbn, arg_min(struct_pack(d := d, glen := glen, rlen := rlen, grp := grp), range_id) AS b FROM c GROUP BY isbn
), parts AS (
  SELECT isbn, b.d AS d, b.grp AS grp, substr(b.d, 4 + b.glen, b.rlen) AS reg,
         substr(b.d, 4 + b.glen + b.rlen, 9 - b.glen - b.rlen) AS pub, substr(b.d, 13, 1) AS chk,
         substr(b.d, 4, 9) AS nine
  FROM best
)
SELECT t.isbn,
       CASE WHEN p.isbn IS NOT NULL THEN concat_ws('-', substr(p.d, 1, 3), p.grp, p.reg, nullif(p.pub, ''), p.chk) END
         AS isbn13_hyphenated,
       CASE WHEN p.isbn IS NOT NULL AND substr(p.d, 1, 3) = '978' THEN concat_ws('-', p.grp, p.reg, nullif(p.pub, ''),
         CASE (11 - list_sum([CAST(substr(p.nine, i, 1) AS INTEGER) * (11 - i) FOR i IN range(1, 10)]) % 11) % 11
              WHEN 10 THEN 'X'
              ELSE CAST((11 - list_sum([CAST(substr(p.nine, i, 1) AS INTEGER) * (11 - i) FOR i IN range(1, 10)]) % 11) % 11 AS VARCHAR)
         END) END AS isbn10_hyphenated
FROM t LEFT JOIN parts p ON p.isbn = t.isbn
WHERE t.valid
"""

ISBN_HYPHENATE_SQL = hyphenate_sql(_CATALOG_ISBNS)

_QID_RE = "^Q[1-9][0-9]*$"
_DATE_RE = r"^\+[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00Z/(11|9)$"


def genre_tokens_sql(c: str) -> str:
    return (f"list_filter(list_transform(regexp_split_to_array({c}, ',| \\| '), lambda x: {sql_strip('x')}),"
            f" lambda x: x <> '')")


def pages_ok_sql(c: str) -> str:
    return (f"(regexp_matches({c}, '^[0-9]+$') "
            f" AND TRY_CAST({c} AS BIGINT) BETWEEN 1 AND 10000)")


def _blocker(col: str, cond: str) -> str:
    return (f"SELECT '{col}' AS \"column\", count(*) FILTER (WHERE {col} IS NOT NULL AND {col} <> '' AND ({cond}))"
            f" AS n FROM catalog_rows")


UPLOAD_BLOCKERS_SQL = "\nUNION ALL\n".join([
    _blocker("instance_of", f"NOT regexp_matches(instance_of, '{_QID_RE}')"),
    _blocker("language", f"NOT regexp_matches(language, '{_QID_RE}')"),
    _blocker("country", f"NOT regexp_matches(country, '{_QID_RE}')"),
    _blocker("publisher", f"NOT regexp_matches(publisher, '{_QID_RE}')"),
    _blocker("genre", f"len(list_filter({genre_tokens_sql('genre')}, lambda x: NOT regexp_matches(x, '{_QID_RE}'))) > 0"),
    _blocker("isbn13", f"NOT coalesce({_sql_valid13(_sql_digits('isbn13'))}, false)"),
    _blocker("isbn10", f"NOT coalesce({_sql_valid10(_sql_digits('isbn10'))}, false)"),
    _blocker("pub_date", f"NOT regexp_matches(pub_date, '{_DATE_RE}')"),
    _blocker("pages", f"NOT coalesce({pages_ok_sql('pages')}, false)"),
])


def _coverage(field: str, cond: str) -> str:
    return (f"SELECT '{field}' AS field, count(*) FILTER (WHERE {cond}) AS n, count(*) AS total,"
            f" count(*) FILTER (WHERE {cond}) / count(*) AS share FROM catalog_rows")


FIELD_COVERAGE_SQL = "\nUNION ALL\n".join(
    [_coverage(c, f"{c} IS NOT NULL AND {c} <> ''") for c in CATALOG_COLUMNS]
    + [_coverage("isbn", "(isbn13 IS NOT NULL AND isbn13 <> '') OR (isbn10 IS NOT NULL AND isbn10 <> '')"),
       _coverage("malayalam_description", f"coalesce(regexp_matches(description_ml, '{_ML}'), false)"),
       _coverage("malayalam_title", f"coalesce(regexp_matches(label_ml, '{_ML}'), false)")])

DISTINCT_AUTHORS_SQL = f"""
SELECT DISTINCT {sql_strip('author')} AS name FROM catalog_rows
WHERE author IS NOT NULL AND {sql_strip('author')} <> ''
"""

PUBLISHER_LOOKUP_SQL = f"""
WITH p AS (SELECT token, arg_max(qid, vocab_id) AS qid FROM vocab WHERE kind = 'publisher' GROUP BY token)
SELECT c.row_id, c.publisher,
       CASE WHEN c.publisher IS NOT NULL AND c.publisher <> '' THEN p.qid END AS publisher_qid,
       (c.publisher IS NOT NULL AND c.publisher <> '' AND p.qid IS NOT NULL) AS mapped
FROM catalog_rows c LEFT JOIN p ON p.token = {sql_strip('c.publisher')}
"""

GENRE_CORRECT_SQL = f"""
WITH fx AS (SELECT token, arg_max(qid, vocab_id) AS qid FROM vocab WHERE kind = 'genre_fix' GROUP BY token),
m AS (SELECT map(list(token), list(qid)) AS fixes FROM fx),
c AS (SELECT row_id, {genre_tokens_sql('genre')} AS toks FROM catalog_rows WHERE genre IS NOT NULL)
SELECT row_id,
       array_to_string(list_filter(list_transform(toks, lambda x: CASE WHEN list_contains(map_keys(fixes), x)
                       THEN fixes[x] ELSE x END), lambda x: x IS NOT NULL), ', ') AS genre,
       coalesce(len(list_filter(toks, lambda x: list_contains(map_keys(fixes), x))) > 0, false) AS changed
FROM c, m
"""

_QUALITY_CTE = f"""
r AS (
  SELECT *, label_en AS title,
    CASE WHEN isbn13 IS NULL OR isbn13 = '' THEN NULL
         WHEN NOT regexp_matches(isbn13, '^[0-9]{{13}}$') THEN 'malformed'
         WHEN NOT {_sql_valid13('isbn13')} THEN 'bad-checksum'
         WHEN contains(isbn13, '0000') THEN 'placeholder' END AS r13,
    CASE WHEN isbn10 IS NULL OR isbn10 = '' THEN NULL
         WHEN NOT regexp_matches(isbn10, '^[0-9]{{9}}[0-9X]$') THEN 'malformed'
         WHEN NOT {_sql_valid10('isbn10')} THEN 'bad-checksum'
         WHEN contains(isbn10, '0000') THEN 'placeholder' END AS r10,
    CASE WHEN pub_date IS NOT NULL AND pub_date <> '' AND NOT regexp_matches(pub_date, '{_DATE_RE}')
         THEN 'malformed' END AS rd,
    CASE WHEN pages IS NULL OR pages = '' THEN NULL
         WHEN NOT regexp_matches(pages, '^[0-9]+$') THEN 'malformed'
         WHEN NOT coalesce({pages_ok_sql('pages')}, false) THEN 'out-of-range' END AS rp
  FROM catalog_rows)"""

# The catalogue after the quality rules: same rows, logged cells set to ''.
CLEANED_CTE = _QUALITY_CTE + """,
cleaned AS (
  SELECT * REPLACE (CASE WHEN r13 IS NOT NULL THEN '' ELSE isbn13 END AS isbn13,
                    CASE WHEN r10 IS NOT NULL THEN '' ELSE isbn10 END AS isbn10,
                    CASE WHEN rd IS NOT NULL THEN '' ELSE pub_date END AS pub_date,
                    CASE WHEN rp IS NOT NULL THEN '' ELSE pages END AS pages)
  FROM r)"""

QUALITY_CTE = _QUALITY_CTE

QUALITY_RULES_SQL = "WITH " + _QUALITY_CTE + """
SELECT row_id, title, 'P212 ISBN-13' AS field, isbn13 AS removed_value, r13 AS reason FROM r WHERE r13 IS NOT NULL
UNION ALL SELECT row_id, title, 'P957 ISBN-10', isbn10, r10 FROM r WHERE r10 IS NOT NULL
UNION ALL SELECT row_id, title, 'P577 date', pub_date, rd FROM r WHERE rd IS NOT NULL
UNION ALL SELECT row_id, title, 'P1104 pages', pages, rp FROM r WHERE rp IS NOT NULL
"""

_AUDIT_CTE = CLEANED_CTE + f""",
k AS (SELECT *, lower({sql_strip("coalesce(label_en, '')")}) AS tk, lower({sql_strip("coalesce(author, '')")}) AS ak
      FROM cleaned),
keep AS (SELECT isbn13, tk, ak, min(row_id) AS keep_id FROM k WHERE isbn13 IS NOT NULL AND isbn13 <> ''
         GROUP BY isbn13, tk, ak),
marked AS (SELECT k.*, coalesce(keep.keep_id <> k.row_id, false) AS dropped
           FROM k LEFT JOIN keep ON keep.isbn13 = k.isbn13 AND keep.tk = k.tk AND keep.ak = k.ak),
kept AS (SELECT * FROM marked WHERE NOT dropped),
s13 AS (SELECT isbn13 FROM kept WHERE isbn13 IS NOT NULL AND isbn13 <> '' GROUP BY isbn13
        HAVING count(DISTINCT tk) >= 2),
s10 AS (SELECT isbn10 FROM kept WHERE isbn10 IS NOT NULL AND isbn10 <> '' GROUP BY isbn10
        HAVING count(DISTINCT tk) >= 2)"""

DUPLICATE_ISBN_AUDIT_SQL = "WITH " + _AUDIT_CTE + """
SELECT row_id, label_en AS title, 'DROP record (same-book duplicate)' AS action, isbn13 AS value
FROM marked WHERE dropped
UNION ALL
SELECT row_id, label_en, 'remove P212 (wrong/duplicate ISBN-13)', isbn13 FROM kept WHERE isbn13 IN (SELECT isbn13 FROM s13)
UNION ALL
SELECT row_id, label_en, 'remove P957 (duplicate ISBN-10)', isbn10 FROM kept WHERE isbn10 IN (SELECT isbn10 FROM s10)
"""

# The catalogue after the quality rules and the duplicate audit.
AUDITED_CTE = _AUDIT_CTE + """,
audited AS (
  SELECT * EXCLUDE (tk, ak, dropped, title, r13, r10, rd, rp)
         REPLACE (CASE WHEN isbn13 IN (SELECT isbn13 FROM s13) THEN '' ELSE isbn13 END AS isbn13,
                  CASE WHEN isbn10 IN (SELECT isbn10 FROM s10) THEN '' ELSE isbn10 END AS isbn10)
  FROM kept)"""

CATALOG_CLEANUP_SQL = "WITH " + AUDITED_CTE + """
SELECT row_id, label_en, author, isbn13, isbn10, pub_date, pages FROM audited
"""

DESCRIPTION_NATIVE_SQL = f"""
WITH v AS (SELECT kind, token, arg_max(native_text, vocab_id) AS nt FROM vocab GROUP BY kind, token),
gm AS (SELECT map(list(token), list(nt)) AS words FROM v WHERE kind = 'lexicon_genre'),
parts AS (
  SELECT c.row_id,
         (SELECT nt FROM v WHERE kind = 'publisher' AND token = {sql_strip('c.publisher')}) AS pub,
         (SELECT nt FROM v WHERE kind = 'lexicon_word' AND token = 'published') AS word,
         (SELECT nt FROM v WHERE kind = 'lexicon_language'
            AND token = CASE c.language WHEN 'Q36236' THEN 'malayalam' WHEN 'Q1860' THEN 'english' END) AS lang,
         list_filter(list_transform({genre_tokens_sql('c.genre')}, lambda x: gm.words[x]),
                     lambda y: y IS NOT NULL)[1] AS g
  FROM catalog_rows c, gm)
SELECT row_id, CASE WHEN pub IS NOT NULL OR lang IS NOT NULL OR g IS NOT NULL
                    THEN concat_ws(' ', pub, word, lang, g) END AS description_ml
FROM parts
"""

QUALITY_REPORT_SQL = f"""
WITH q AS ({QUALITY_RULES_SQL}), a AS ({DUPLICATE_ISBN_AUDIT_SQL})
SELECT 'quality' AS step, field, reason, count(*) AS n FROM q GROUP BY field, reason
UNION ALL
SELECT 'audit', action, NULL, count(*) FROM a GROUP BY action
"""
