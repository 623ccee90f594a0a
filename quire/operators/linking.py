"""Author linking: distinct names, ranked search candidates, the keyword and
exact-label rules, the link cache and its write-back to the catalogue.

Searches are stored rows, not live calls. A name's candidates (at most five)
are exploded, joined to the human flags, and reduced per name to the first
passing rank with ``min_by``; the cache is updated with an anti join, so
only names it lacks are resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.ordering import with_ordinal
from quire.functions.text import sql_strip, ustrip
from quire.functions.vocab import vocab_tokens
from quire.operators.catalog import DISTINCT_AUTHORS_SQL, author_names, nonempty
from quire.operators.kb import HUMAN_ENTITIES_SQL, humans
from quire.session import work_dir
from quire.sources.tables import Tables

TOP_CANDIDATES = 5


def latest_searches(searches: DataFrame) -> DataFrame:
    """(name, hits) of the latest succeeded search of each stripped name."""
    ok = searches.where(F.col("succeeded")).withColumn("name", ustrip(F.col("name")))
    return ok.groupBy("name").agg(F.max_by(F.col("hits"), F.struct("searched_at", "search_id")).alias("hits"))


def match_authors(names: DataFrame, searches: DataFrame, docs: DataFrame, keywords: list[str],
                  top: int = TOP_CANDIDATES) -> DataFrame:
    """(name, searched, qid, rule) for every name."""
    found = latest_searches(searches).join(names, "name", "left_semi")
    cands = found.select("name", F.posexplode(F.slice(F.coalesce("hits", F.array()), 1, top))
                         .alias("_rank", "_h"))
    cands = cands.select("name", (F.col("_rank") + 1).alias("rank"), F.col("_h.qid").alias("qid"),
                         F.col("_h.label").alias("label"), F.col("_h.description").alias("description"))
    cands = cands.join(humans(docs), "qid", "left")
    desc = F.lower(F.coalesce(F.col("description"), F.lit("")))
    kw = F.array(*[F.lit(k) for k in keywords]) if keywords else F.array().cast("array<string>")
    keyword = F.exists(kw, lambda k: desc.contains(k))
    label = ((F.lower(F.col("label")) == F.lower(F.col("name"))) & (desc != "")
             & ~desc.contains("disambiguation") & F.coalesce(F.col("human"), F.lit(False)))
    rule = F.when(keyword, "keyword").when(F.coalesce(label, F.lit(False)), "label")
    passing = cands.withColumn("rule", rule).where(F.col("rule").isNotNull())
    best = passing.groupBy("name").agg(F.min_by(F.struct("qid", "rule"), F.col("rank")).alias("_b"))
    searched = found.select("name", F.lit(True).alias("searched"))
    out = names.join(searched, "name", "left").join(best, "name", "left")
    is_searched = F.coalesce(F.col("searched"), F.lit(False))
    return out.select("name", is_searched.alias("searched"),
                      F.when(is_searched, F.coalesce(F.col("_b.qid"), F.lit(""))).alias("qid"),
                      F.col("_b.rule").alias("rule"))


def update_cache(cache: DataFrame, matches: DataFrame) -> DataFrame:
    """(name, qid, added): the cache unchanged plus new searched names."""
    new = (matches.where(F.col("searched")).join(cache.select("name"), "name", "left_anti")
           .select("name", "qid", F.lit(True).alias("added")))
    return cache.select("name", "qid", F.lit(False).alias("added")).unionByName(new)


def attach(cat: DataFrame, cache: DataFrame) -> DataFrame:
    """(row_id, author, author_qid) by stripped author name; '' is a miss."""
    hits = cache.where(nonempty(F.col("qid"))).select(F.col("name").alias("_k"), F.col("qid").alias("author_qid"))
    df = cat.withColumn("_k", ustrip(F.col("author")))
    return df.join(hits, "_k", "left").select("row_id", "author", "author_qid")


class LinkRun:
    """The frames of one linking run over a catalogue, cache and searches."""

    def __init__(self, cat: DataFrame, cache: DataFrame, searches: DataFrame, docs: DataFrame,
                 vocab: DataFrame):
        self.cat = cat
        self.cache = cache
        self.names = author_names(cat)
        uncached = self.names.join(cache.select("name"), "name", "left_anti")
        self.matches = match_authors(uncached, searches, docs, vocab_tokens(vocab, "person_keyword"))
        self.updated = update_cache(cache, self.matches)
        self.attached = attach(cat, self.updated)

    def use_cache(self, updated: DataFrame) -> None:
        """Take ``updated`` (for example the written cache read back) as the
        run's updated cache."""
        self.updated = updated
        self.attached = attach(self.cat, updated)

    def stats(self) -> DataFrame:
        cache_names = self.cache.select("name", F.lit(True).alias("_cached"))
        named = self.names.join(cache_names, "name", "left").join(
            self.updated.select("name", F.col("qid").alias("_q")), "name", "left")
        n = named.agg(F.count(F.lit(1)).alias("distinct_names"),
                      F.count_if(F.coalesce("_cached", F.lit(False))).alias("cache_hits"),
                      F.count_if(nonempty(F.col("_q"))).alias("matched_names"))
        rows = self.attached.agg(F.count_if(F.col("author_qid").isNotNull()).alias("rows_filled"),
                                 F.count(F.lit(1)).alias("total_rows"))
        size = self.cache.agg(F.count(F.lit(1)).alias("cache_size"))
        s, m, r = size.first(), n.first(), rows.first()
        spark = self.cat.sparkSession
        return spark.createDataFrame(
            [(s["cache_size"], m["distinct_names"], m["cache_hits"], m["distinct_names"] - m["cache_hits"],
              m["matched_names"], r["rows_filled"], r["total_rows"])],
            "cache_size bigint, distinct_names bigint, cache_hits bigint, uncached_names bigint, "
            "matched_names bigint, rows_filled bigint, total_rows bigint")

    def matched(self) -> DataFrame:
        hits = self.names.join(self.updated.where(nonempty(F.col("qid"))).select("name", "qid"), "name")
        return with_ordinal(hits, ["name"]).select(F.col("ord").cast("int"), "name", "qid")


def _run(spark, root) -> LinkRun:
    t = Tables(spark, root)
    return LinkRun(t.catalog_rows, t.link_cache, t.name_searches, t.entity_docs, t.vocab)


# ---------------------------------------------------------------- queries

def author_match(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct author name, the person its candidates identify and the rule."""
    t = Tables(spark, root)
    return match_authors(author_names(t.catalog_rows), t.name_searches, t.entity_docs,
                         vocab_tokens(t.vocab, "person_keyword"))


def link_cache_update(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The link cache after resolving only the names it lacks, written as a
    table of its own."""
    path = f"{folder or work_dir(spark, 'link-cache')}/link_cache"
    _run(spark, root).updated.write.parquet(path)
    return spark.read.parquet(path)


def author_attach(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every catalogue row with its author QID from the updated cache. Writes
    the catalogue with that column to a new path."""
    path = f"{folder or work_dir(spark, 'author-attach')}/catalog"
    run = _run(spark, root)
    run.cat.join(run.attached.select("row_id", "author_qid"), "row_id", "left").write.parquet(path)
    return spark.read.parquet(path).select("row_id", "author", "author_qid")


def author_edits(new: DataFrame, existing: DataFrame, attached: DataFrame, kb: DataFrame) -> DataFrame:
    """(subject, action, property, value, value_type): author edits of new
    books (``new``: row_id, author) and of items that the knowledge base has
    (``existing``: row_id, item).

    A new book gets the author's QID, or the name where none is known. An item
    without an author item gets the QID of its lowest matching row, and loses
    the name strings that say the same."""
    def edit(action: str, prop: str, value: Column, vtype: str) -> Column:
        return F.struct(F.lit(action).alias("action"), F.lit(prop).alias("property"), value.alias("value"),
                        F.lit(vtype).alias("value_type"))

    qids = attached.select("row_id", "author_qid")
    qid, name = F.col("author_qid"), ustrip("author")
    books = new.select("row_id", "author").join(qids, "row_id", "left").where(nonempty(name))
    created = books.select(F.concat(F.lit("new:"), "row_id").alias("subject"), F.when(
        qid.isNotNull(), edit("add", "P50", qid, "item")).otherwise(edit("add", "P2093", name, "string")).alias("e"))

    known = existing.join(attached.where(qid.isNotNull()), "row_id").groupBy("item").agg(
        F.min_by(F.struct("author", "author_qid"), "row_id").alias("a")).select("item", "a.*")
    open_items = known.join(kb.where(F.col("property") == "P50"), "item", "left_anti")
    added = open_items.select(F.col("item").alias("subject"), edit("add", "P50", qid, "item").alias("e"))
    names = kb.where(F.col("property") == "P2093").select("item", "value").distinct()
    same = F.lower(ustrip("value")) == F.lower(name)
    removed = open_items.join(names, "item").where(same).select(
        F.col("item").alias("subject"), edit("remove", "P2093", F.col("value"), "string").alias("e"))
    return created.unionByName(added).unionByName(removed).select("subject", "e.*")


def link_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row of author-linking counters."""
    return _run(spark, root).stats()


def matched_authors(spark: SparkSession, root: str) -> DataFrame:
    """Matched names and QIDs in code-point order."""
    return _run(spark, root).matched()


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the stored tables stating what the queries above return.

def _match_sql(names: str) -> str:
    """(name, searched, qid, rule) for the names of query ``names``."""
    return f"""
WITH names AS ({names}),
s AS (
  SELECT {sql_strip('name')} AS name, hits,
         row_number() OVER (PARTITION BY {sql_strip('name')} ORDER BY searched_at DESC, search_id DESC) AS rn
  FROM name_searches WHERE succeeded),
found AS (SELECT s.name, s.hits FROM s JOIN names n ON n.name = s.name WHERE rn = 1),
cands AS (
  SELECT name, unnest(coalesce(hits, [])[1:5]) AS h, unnest(range(1, len(coalesce(hits, [])[1:5]) + 1)) AS rank
  FROM found),
human AS ({HUMAN_ENTITIES_SQL}),
kw AS (SELECT coalesce(list(token), []) AS kws FROM vocab WHERE kind = 'person_keyword'),
ev AS (
  SELECT c.name, c.rank, c.h.qid AS qid,
         CASE WHEN len(list_filter(kw.kws, lambda k: contains(lower(coalesce(c.h.description, '')), k))) > 0
                THEN 'keyword'
              WHEN lower(c.h.label) = lower(c.name) AND coalesce(c.h.description, '') <> ''
                   AND NOT contains(lower(c.h.description), 'disambiguation') AND coalesce(hu.human, false)
                THEN 'label' END AS rule
  FROM cands c CROSS JOIN kw LEFT JOIN human hu ON hu.qid = c.h.qid),
best AS (SELECT name, arg_min(struct_pack(qid := qid, rule := rule), rank) AS b FROM ev
         WHERE rule IS NOT NULL GROUP BY name)
SELECT n.name, f.name IS NOT NULL AS searched,
       CASE WHEN f.name IS NOT NULL THEN coalesce(b.b.qid, '') END AS qid, b.b.rule AS rule
FROM names n LEFT JOIN found f ON f.name = n.name LEFT JOIN best b ON b.name = n.name
"""


AUTHOR_MATCH_SQL = _match_sql(DISTINCT_AUTHORS_SQL)

LINK_CACHE_UPDATE_SQL = f"""
WITH m AS ({_match_sql(DISTINCT_AUTHORS_SQL)})
SELECT name, qid, false AS added FROM link_cache
UNION ALL
SELECT name, qid, true FROM m WHERE searched AND name NOT IN (SELECT name FROM link_cache)
"""

AUTHOR_ATTACH_SQL = f"""
WITH u AS ({LINK_CACHE_UPDATE_SQL})
SELECT c.row_id, c.author, u.qid AS author_qid
FROM catalog_rows c LEFT JOIN (SELECT name, qid FROM u WHERE qid IS NOT NULL AND qid <> '') u
  ON u.name = {sql_strip('c.author')}
"""

MATCHED_AUTHORS_SQL = f"""
WITH u AS ({LINK_CACHE_UPDATE_SQL}), n AS ({DISTINCT_AUTHORS_SQL})
SELECT CAST(row_number() OVER (ORDER BY n.name) AS INTEGER) AS ord, n.name, u.qid
FROM n JOIN u ON u.name = n.name WHERE u.qid IS NOT NULL AND u.qid <> ''
"""

LINK_STATS_SQL = f"""
WITH u AS ({LINK_CACHE_UPDATE_SQL}), n AS ({DISTINCT_AUTHORS_SQL}), a AS ({AUTHOR_ATTACH_SQL})
SELECT (SELECT count(*) FROM link_cache) AS cache_size,
       (SELECT count(*) FROM n) AS distinct_names,
       (SELECT count(*) FROM n WHERE name IN (SELECT name FROM link_cache)) AS cache_hits,
       (SELECT count(*) FROM n WHERE name NOT IN (SELECT name FROM link_cache)) AS uncached_names,
       (SELECT count(*) FROM n JOIN u ON u.name = n.name WHERE u.qid IS NOT NULL AND u.qid <> '') AS matched_names,
       (SELECT count(*) FROM a WHERE author_qid IS NOT NULL) AS rows_filled,
       (SELECT count(*) FROM catalog_rows) AS total_rows
"""
