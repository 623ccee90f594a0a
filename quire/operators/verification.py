"""Checking uploaded edit scripts against the knowledge base: which edits it
shows, which are still open, and which items were never created.

A new item of a script has no id of its own. It is found through the source URL
of its class statement, which the created item carries too. Every line is then
judged by an equi-join with the distinct statements, so an item with very many
statements is spread over tasks by property and value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.statements import EDIT_SCRIPT_READ_SQL, parse_scripts, write_script
from quire.session import work_dir
from quire.sources.tables import Tables

ISBN_PROPERTIES = ("P212", "P957")


def created_items(edits: DataFrame, kb: DataFrame) -> DataFrame:
    """(batch_id, new_item, item) for new items whose class statement shares its
    source URL with one in the knowledge base (the first item, if several)."""
    sourced = (F.col("property") == "P31") & F.col("reference_url").isNotNull()
    known = kb.where(sourced).groupBy("reference_url").agg(F.min("item").alias("item"))
    asked = edits.where(sourced & F.col("new_item").isNotNull()).select("batch_id", "new_item", "reference_url")
    return asked.join(known, "reference_url").groupBy("batch_id", "new_item").agg(F.min("item").alias("item"))


def shown_statements(kb: DataFrame) -> DataFrame:
    """(item, property, value, exact): the statements, and the ISBNs among them
    without hyphens too (``exact`` is false where only that form exists)."""
    facts = kb.select("item", "property", "value").distinct().withColumn("exact", F.lit(True))
    bare = facts.where(F.col("property").isin(*ISBN_PROPERTIES) & F.col("value").contains("-")).withColumns(
        {"value": F.replace("value", F.lit("-"), F.lit("")), "exact": F.lit(False)})
    return facts.unionByName(bare).groupBy("item", "property", "value").agg(F.bool_or("exact").alias("exact"))


def verify_edits(edits: DataFrame, kb: DataFrame) -> DataFrame:
    """The edits with the item each is about and its status: 'rejected' (not a
    valid line), 'missing' (no such item), 'done' or 'open'."""
    made = created_items(edits, kb).withColumnRenamed("item", "_made")
    lines = edits.join(made, ["batch_id", "new_item"], "left").withColumn("item", F.coalesce("item", "_made")).drop("_made")
    known = kb.select("item").distinct().withColumn("_known", F.lit(True))
    judged = lines.join(known, "item", "left").join(shown_statements(kb), ["item", "property", "value"], "left")
    action, exact = F.col("action"), F.coalesce("exact", F.lit(False))
    agrees = (action == "create") | ((action == "add") & F.col("exact").isNotNull()) | ((action == "remove") & ~exact)
    status = (F.when(action == "reject", "rejected").when(F.col("_known").isNull(), "missing")
              .when(agrees, "done").otherwise("open"))
    return judged.select(*edits.columns, status.alias("status"))


def open_edits(judged: DataFrame) -> DataFrame:
    """The open edits as rows of a new script, each once, in the order of the old scripts."""
    what = ["item", "action", "property", "value", "value_type", "reference_url"]
    return judged.where(F.col("status") == "open").groupBy(*what).agg(F.min(F.struct("batch_id", "line_no")).alias("step"))


def upload_verification(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Which edits of the stored scripts the knowledge base now shows. Writes
    the open ones as an edit script that can be sent again."""
    t = Tables(spark, root)
    folder = folder or work_dir(spark, "upload-verification")
    kb = t.kb_statements.unionByName(t.kb_new_items)
    verify_edits(parse_scripts(t.edit_batches), kb).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    write_script(open_edits(judged), f"{folder}/open", key="item", subject=F.col("item"))
    return judged.select("batch_id", "line_no", "item", "status")


# ---------------------------------------------------------------- reference SQL

UPLOAD_VERIFICATION_SQL = f"""
WITH kb AS (SELECT item, property, value, reference_url FROM kb_statements
            UNION ALL SELECT item, property, value, reference_url FROM kb_new_items),
e AS ({EDIT_SCRIPT_READ_SQL}),
made AS (SELECT e.batch_id, e.new_item, min(k.item) AS made FROM e JOIN kb k ON k.reference_url = e.reference_url
         WHERE e.property = 'P31' AND k.property = 'P31' AND e.new_item IS NOT NULL GROUP BY ALL),
l AS (SELECT e.* EXCLUDE (item), coalesce(e.item, m.made) AS item FROM e LEFT JOIN made m USING (batch_id, new_item))
SELECT batch_id, line_no, item,
  CASE WHEN action = 'reject' THEN 'rejected'
       WHEN item IS NULL OR NOT EXISTS (SELECT 1 FROM kb WHERE kb.item = l.item) THEN 'missing'
       WHEN action = 'create' THEN 'done'
       WHEN EXISTS (SELECT 1 FROM kb WHERE kb.item = l.item AND kb.property = l.property AND kb.value = l.value)
         THEN CASE WHEN action = 'add' THEN 'done' ELSE 'open' END
       WHEN action = 'remove' THEN 'done'
       WHEN l.property IN ('P212', 'P957') AND EXISTS (SELECT 1 FROM kb WHERE kb.item = l.item
            AND kb.property = l.property AND replace(kb.value, '-', '') = l.value) THEN 'done'
       ELSE 'open' END AS status
FROM l
"""
