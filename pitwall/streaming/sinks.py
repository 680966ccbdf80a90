"""Exactly-once micro-batch sinks for Structured Streaming.

``UpdateLog`` is a ``foreachBatch`` sink for update-mode streams: each
micro-batch's changed rows land in their own folder, and a commit marker
named after the batch id is created only after the write succeeded. A
batch replayed after a restart finds its marker and is skipped, so nothing
is written twice; an interrupted write leaves an unmarked folder that no
reader sees. ``current()`` keeps, per key, the row of the latest batch.

``FirstRowLog`` writes in the same way, but only rows whose key no earlier
batch has stored, so the stored table itself is the memory of the stream.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.sources import fs


class UpdateLog:
    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_commits/{batch_id:020d}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback."""
        if fs.exists(self.spark, self._marker(batch_id)):
            return
        folder = f"{self.path}/batches/{batch_id:020d}-{uuid.uuid4().hex[:8]}"
        df.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(folder)
        fs.write_text(self.spark, self._marker(batch_id), json.dumps({"folder": folder}))

    def committed_folders(self) -> list[str]:
        names = [n for n in fs.list_names(self.spark, f"{self.path}/_commits") if n.isdigit()]
        return [json.loads(fs.read_text(self.spark, f"{self.path}/_commits/{n}"))["folder"] for n in names]

    def current(self) -> DataFrame:
        """Latest committed row per key (a partial aggregation, so no key's history is gathered in one place)."""
        folders = self.committed_folders()
        if not folders:
            raise FileNotFoundError(f"nothing committed under {self.path}")
        rows = self.spark.read.parquet(*folders)
        values = [c for c in rows.columns if c not in self.key and c != "_batch_id"]
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), "_batch_id").alias("_v"))
        return latest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values])


class FirstRowLog(UpdateLog):
    """Stores the first row of each key once.

    Keys seen so far are read back from storage instead of being kept in the
    executors' memory. Stored rows outside the batch's range of the first key
    column are left out, which the statistics of their files mostly decide.
    """

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback."""
        if not fs.exists(self.spark, self._marker(batch_id)):
            super().write_batch(self._unseen(df), batch_id)

    def _unseen(self, df: DataFrame) -> DataFrame:
        rows = df.withColumn("_new", F.lit(1))
        if folders := self.committed_folders():
            first = F.col(self.key[0])
            low, high = df.agg(F.min(first), F.max(first)).first()
            stored = df.sparkSession.read.schema(df.schema).parquet(*folders).select(*self.key)
            near = stored.where(first.isNull() | first.between(low, high))
            rows = rows.unionByName(near.withColumn("_new", F.lit(0)), allowMissingColumns=True)
        # Stored keys sort before new rows, so a new row counts only if nothing comes before it.
        before = F.lag(F.lit(True)).over(Window.partitionBy(*self.key).orderBy("_new"))
        marked = rows.withColumn("_first", before.isNull())
        return marked.where(F.col("_first") & (F.col("_new") == 1)).drop("_first", "_new")

    def rows(self) -> DataFrame:
        """All stored rows."""
        folders = self.committed_folders()
        if not folders:
            raise FileNotFoundError(f"nothing committed under {self.path}")
        return self.spark.read.parquet(*folders).drop("_batch_id")
