"""Session helpers: a tuned session for local runs and the shared work folder.

Jobs that persist intermediate results (checkpoints, warehouse tables in
work folders) need a folder every executor can reach. It comes from the
session's checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``). Only a local-mode session without one
gets a private temporary folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse relies on: adaptive execution (runtime join choice,
# partition coalescing, skew splitting), ANSI casts, and a UTC session clock
# for anything rendered as text.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "pitwall", **conf: str) -> SparkSession:
    """Get or create a session with the warehouse's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    local = {"spark.driver.memory": "8g"} if master.startswith("local") else {}
    for key, value in {**DEFAULT_CONF, **local, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only for local sessions without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/pitwall-work/{label}-{uuid.uuid4().hex[:12]}"


def fresh_store(spark: SparkSession, label: str):
    """A new, empty table store under the shared work root, with its own catalog namespace."""
    from pitwall.sources.store import TableStore

    root = work_dir(spark, label)
    return TableStore(spark, f"{root}/store", namespace=f"w{uuid.uuid4().hex[:10]}")


def cut_lineage(df: DataFrame, label: str = "lineage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and return a plan that reads it.

    Used where a result feeds many later steps or an iterative loop, so a lost
    executor re-reads the written table instead of recomputing the whole
    lineage. Parquet is written once, columnar and compressed, which is
    cheaper than an RDD checkpoint (rows serialised one by one, computed twice
    unless cached).
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def bucketed(df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder in buckets of ``key``, which later plans use in place of a shuffle."""
    spark = df.sparkSession
    name = f"pitwall_buckets_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", work_dir(spark, "buckets")).saveAsTable(name)
    return spark.table(name)


def checkpoint_state(df: DataFrame) -> DataFrame:
    """Reliably checkpoint small iterative state (rank vectors, labels) in the shared checkpoint folder.

    For state that is rewritten every iteration, Spark's RDD checkpoint costs
    less than a Parquet round trip (no file listing or footer reads on the
    way back). The frame is cached first so it is computed once.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
