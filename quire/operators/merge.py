"""Merging shop B titles and descriptions into the catalogue by ISBN.

The newest kept record per ISBN is an aggregate (``max_by`` on seq), one row
per ISBN; the catalogue joins it twice, by ISBN-13 and then by ISBN-10, and
a hit on ISBN-13 hides any ISBN-10 hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.joins import own_key
from quire.functions.text import has_script, slen
from quire.operators.shop_b import latest_records_per_isbn
from quire.session import ensure_checkpoint_dir
from quire.sources.tables import Tables

DESCRIPTION_MIN = 20


def merge_by_isbn(cat: DataFrame, latest: DataFrame) -> DataFrame:
    """The catalogue with merged label_ml/description_ml, plus matched_by,
    title_written and description_written flags."""
    # One lookup plan joined twice under two aliases, so both joins share
    # one computed (and, when small, broadcast) copy of it.
    rec = latest.select(F.col("isbn").alias("k"), F.struct("title_ml", "description_ml").alias("r"))
    a, b = rec.alias("m13"), rec.alias("m10")
    df = (cat.withColumns({"_k13": own_key("isbn13"), "_k10": own_key("isbn10")})
          .join(a, F.col("_k13") == F.col("m13.k"), "left").join(b, F.col("_k10") == F.col("m10.k"), "left"))
    hit13 = F.col("m13.k").isNotNull()
    hit10 = ~hit13 & F.col("m10.k").isNotNull()
    r = F.when(hit13, F.col("m13.r")).when(hit10, F.col("m10.r"))
    matched_by = F.when(hit13, "isbn13").when(hit10, "isbn10")
    title_rule = F.coalesce(r.isNotNull() & has_script(r["title_ml"]), F.lit(False))
    new_desc, old_desc = r["description_ml"], cat["description_ml"]
    desc_rule = F.coalesce(r.isNotNull() & (slen(new_desc) > DESCRIPTION_MIN)
                           & (slen(new_desc) > F.coalesce(slen(old_desc), F.lit(0))), F.lit(False))
    keep = [cat[c] for c in cat.columns if c not in ("label_ml", "description_ml")]
    return df.select(*keep, F.when(title_rule, r["title_ml"]).otherwise(cat["label_ml"]).alias("label_ml"),
                     F.when(desc_rule, new_desc).otherwise(cat["description_ml"]).alias("description_ml"),
                     matched_by.alias("matched_by"), title_rule.alias("title_written"),
                     desc_rule.alias("description_written"))


def merge_counters(merged: DataFrame, latest: DataFrame) -> DataFrame:
    src = latest.agg(F.count(F.lit(1)).alias("source_isbns")).first()["source_isbns"]
    m = merged.agg(F.count_if(F.col("matched_by").isNotNull()).alias("rows_matched"),
                   F.count_if("title_written").alias("titles_written"),
                   F.count_if("description_written").alias("descriptions_written"),
                   F.count(F.lit(1)).alias("total_rows")).first()
    spark = merged.sparkSession
    return spark.createDataFrame(
        [(src, m["rows_matched"], m["titles_written"], m["descriptions_written"], m["total_rows"])],
        "source_isbns bigint, rows_matched bigint, titles_written bigint, "
        "descriptions_written bigint, total_rows bigint")


def _inputs(spark, root):
    """The catalogue and the newest shop B record per ISBN. The records are
    checkpointed once (a reliable lineage cut), so the two joins of the
    merge read the pages a single time."""
    t = Tables(spark, root)
    crawl = t.crawl_pages.select("fetch_id", "url", "seq", "status", "body")
    ensure_checkpoint_dir(spark)
    return t.catalog_rows, latest_records_per_isbn(crawl).checkpoint()


def isbn_merge(spark: SparkSession, root: str) -> DataFrame:
    """Shop B titles and descriptions merged into the catalogue by ISBN."""
    cat, latest = _inputs(spark, root)
    return merge_by_isbn(cat, latest).select("row_id", "matched_by", "label_ml", "description_ml")


def merge_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row of merge counters."""
    cat, latest = _inputs(spark, root)
    return merge_counters(merge_by_isbn(cat, latest), latest)
