"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """About ``rows_per_class`` documents with ``label`` 0 and as many with 1: (text, label), and all rows of each.

    Chosen by the hash of ``doc_id``, so every run takes the same ones. Repeated labels of a document count once,
    as 1 if any says so; other values and nulls are left out. A null text is an empty one.
    """
    marked = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    )
    sizes = {r["label"]: r["n"] for r in marked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("label") == 1, rows_per_class / max(1, sizes.get(1, 0))).otherwise(rows_per_class / max(1, sizes.get(0, 0)))
    chosen = F.broadcast(marked.where(place < share))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").select("text", "label"), sizes
