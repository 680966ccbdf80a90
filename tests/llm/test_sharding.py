import os
from collections import Counter

from pyspark.sql import functions as F

from pitwall.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import ODD, documents


def test_shards_fit_and_none_could_be_merged(spark):
    texts = ["x" * (50 + i % 100) for i in range(2000)]
    shards = assign_shards(documents(spark, texts), 5000).cache()
    assert shards.count() == 2000 and shards.select("doc_id").distinct().count() == 2000
    sizes = {r.shard: r.n for r in shards.groupBy("shard").agg(F.sum("n_bytes").alias("n")).collect()}
    assert max(sizes.values()) <= 5000 and sum(sizes.values()) == sum(map(len, texts))
    for shard in sizes:
        sibling = shard[:-1] + str(1 - int(shard[-1]))
        assert sum(n for s, n in sizes.items() if s.startswith((shard[:-1]))) > 5000, (shard, sibling)
    assert shards.where("shard_bytes <= 0").isEmpty()


def test_odd_rows(spark):
    large = "y" * 900
    rows = [(1, "a" * 100)] * 25 + [(2, large), (3, None), (4, "")]
    shards = assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 500)
    sizes = shards.groupBy("shard").agg(F.sum("n_bytes").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in sizes) == 28 and all(r.n <= 500 or r.rows == 1 or r.n == 900 for r in sizes)
    assert assign_shards(documents(spark, []), 500).count() == 0
    assert {r.shard for r in assign_shards(documents(spark, ODD), 1 << 30).collect()} == {"all"}


def test_written_shards_read_back(spark, scratch):
    docs = documents(spark, [f"text {i}" * 20 for i in range(100)])
    write_shards(docs, os.path.join(scratch, "shards"), 4000)
    back = spark.read.parquet(os.path.join(scratch, "shards"))
    assert back.count() == 100 and back.select("shard").distinct().count() > 2 and set(docs.columns) < set(back.columns)


def test_written_shards_hold_every_row_once(spark, scratch):
    rows = [(None, f"text {i}" * 20) for i in range(30)] + [(7, f"text {i % 3}" * 20) for i in range(60)] + [(8, "copy" * 100)] * 20 + [(None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    write_shards(docs, os.path.join(scratch, "shards"), 10_000)
    back = spark.read.parquet(os.path.join(scratch, "shards"))
    assert Counter(tuple(r) for r in back.select("doc_id", "text").collect()) == Counter(rows)
    assert max(r.n for r in back.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n")).collect() if r.n) <= 10_000
