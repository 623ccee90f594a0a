"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# partition coalescing and skew-join splitting) and Arrow for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Page texts run through the entity-decoding UDF in Arrow batches; at
    # about 10 KB a page, 1,000 rows keep a batch near 10 MB per worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "quire") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` names the shared folder used for lineage cuts and job
    outputs; it is applied only when the session has none configured.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from the session.

    On a cluster it must be configured (``spark.checkpoint.dir``) on storage
    every executor reaches. Only a local-mode session without one gets a
    fresh folder of its own, since there driver and executors share a disk.
    """
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Jobs write every output below it, so a run never overwrites its inputs or
    an earlier run.
    """
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/quire-runs/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session this value, for the jobs that run meanwhile."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def arrow_rows(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Send at most ``rows`` rows at once to the Python workers, for the jobs that run meanwhile."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
