"""Watching a crawl: hourly counts of fetches per shop, kept up to date by a
streaming aggregation.

The stream remembers the id of every fetch, so a delivery that is repeated
counts once, and it has no watermark, so a late fetch still counts in its own
hour. Both states live in the checkpoint, which a restarted run goes on from.
They are kept in RocksDB on the executors' disks, as the ids outgrow memory.
Each micro-batch writes the hours that it changed; the newest row of an hour
holds its counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.pages import SHOP_A, SHOP_B, USABLE_PAGES_SQL, classify
from quire.session import work_dir
from quire.sources.tables import SCHEMAS, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
THROTTLED = 429
REASONS = {"failed": "failed", "bad_status": "status", "challenged": "challenge"}
COUNTS = ["fetches", "usable", *REASONS, "throttled"]


def _origin(url: Column) -> Column:
    def of(shop: str) -> Column:
        return url.startswith(shop) | url.startswith(shop.replace("https://", "http://"))

    return F.when(of(SHOP_A), "a").when(of(SHOP_B), "b").otherwise("other")


def fetch_outcomes(crawl: DataFrame) -> DataFrame:
    """(fetch_id, shop, hour, usable, reason, status) of each stored row; hours are those of UTC."""
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp("fetched_at") / 3600) * 3600)
    return classify(crawl).select("fetch_id", _origin(F.col("url")).alias("shop"), hour.alias("hour"), "usable",
                                  "reason", "status")


def hourly_counts(outcomes: DataFrame) -> DataFrame:
    """Counts per shop and hour, over a table or a stream; each fetch_id counts once."""
    once = outcomes.dropDuplicates(["fetch_id"])
    return once.groupBy("shop", "hour").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("usable").alias("usable"),
        *[F.count_if(F.col("reason") == reason).alias(name) for name, reason in REASONS.items()],
        F.count_if(F.col("status") == THROTTLED).alias("throttled"))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def run_monitor(spark: SparkSession, source: str, sink: str, checkpoint: str,
                files_per_trigger: int | None = None) -> None:
    """Count the fetches of every source file not yet taken, then stop. ``sink``
    and ``checkpoint`` belong together: a later run continues both."""
    reader = spark.readStream.schema(SCHEMAS["crawl_pages"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    counts = hourly_counts(fetch_outcomes(reader.parquet(source)))

    def write_changed(changed: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a failure replaces its own folder.
        changed.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    with _state_on_disk(spark):
        query = (counts.writeStream.foreachBatch(write_changed).outputMode("update")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def read_monitor(spark: SparkSession, sink: str) -> DataFrame:
    """The counts as they are now: of each shop and hour, the row written last."""
    rows = spark.read.parquet(sink)
    newest = rows.groupBy("shop", "hour").agg(F.max_by(F.struct(*COUNTS), "batch_id").alias("n"))
    return newest.select("shop", "hour", "n.*")


def crawl_monitor(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the stored crawl into hourly counts per shop. ``folder`` names the
    folder of an earlier run to continue."""
    folder = folder or work_dir(spark, "crawl-monitor")
    run_monitor(spark, table_path(root, "crawl_pages") + "*", f"{folder}/counts", f"{folder}/checkpoint")
    return read_monitor(spark, f"{folder}/counts")


# ---------------------------------------------------------------- reference SQL

CRAWL_MONITOR_SQL = f"""
WITH f AS (SELECT DISTINCT fetch_id, fetched_at, status FROM crawl_pages)
SELECT CASE WHEN regexp_matches(u.url, '^https?://shop-a\\.example') THEN 'a'
            WHEN regexp_matches(u.url, '^https?://shop-b\\.example') THEN 'b' ELSE 'other' END AS shop,
       date_trunc('hour', f.fetched_at::TIMESTAMP) AS hour, count(*) AS fetches,
       count(*) FILTER (u.usable) AS usable,
       count(*) FILTER (u.reason = 'failed') AS failed, count(*) FILTER (u.reason = 'status') AS bad_status,
       count(*) FILTER (u.reason = 'challenge') AS challenged, count(*) FILTER (f.status = {THROTTLED}) AS throttled
FROM ({USABLE_PAGES_SQL}) u JOIN f USING (fetch_id) GROUP BY ALL
"""
