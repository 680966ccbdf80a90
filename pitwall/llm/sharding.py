"""Shards of limited size by extendible hashing.

Documents are placed by a hash. A shard holds those whose hash starts with the same bits, and only a shard that is
too large is divided by another bit, so shards are as few and as even as the limit allows, and more documents later
divide only the shards that they fill. The directory, which says how many bits count for each prefix, is worked out
from sums of bytes; texts move only if shards are written.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import cut_lineage

#: Usual size of a shard that a training job reads at once.
SHARD_BYTES = 64 << 20
#: Bits by which the first sums are finer than even shards would need.
SPARE_BITS = 4
HASH_BITS = 64


def _prefix(bits: int) -> Column:
    """The first bits of ``_hash`` as a number."""
    return F.shiftrightunsigned("_hash", HASH_BITS - bits) if bits else F.lit(0).cast("bigint")


def _directory(sizes: DataFrame, most: int, done: int, bits: int) -> DataFrame:
    """For each prefix of ``bits`` bits the fewest bits, more than ``done`` or all, under which its shard fits."""
    leaves = sizes.groupBy(_prefix(bits).alias("leaf")).agg(F.sum("n_bytes").alias("n_bytes"))
    depths = leaves.select("leaf", "n_bytes", F.explode(F.sequence(F.lit(done), F.lit(bits))).alias("depth"))
    depths = depths.withColumn("prefix", F.expr(f"shiftrightunsigned(leaf, {bits} - depth)"))
    fits = depths.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("total")).where(F.col("total") <= most)
    return depths.join(fits, ["depth", "prefix"]).groupBy("leaf").agg(F.min("depth").alias("depth"))


def assign_shards(docs: DataFrame, most_bytes: int = SHARD_BYTES, key: str = "doc_id") -> DataFrame:
    """``doc_id, n_bytes, shard, shard_bytes`` for every row of ``docs`` (doc_id, text); ``key`` is given in place of the id.

    ``shard`` is the prefix in binary digits (``all`` where one shard holds everything). A text larger than the limit
    has a shard of its own. Rows equal in id and text have equal hashes; if together they exceed the limit, they are
    numbered and divided into shards with that number after the prefix. A null text has no bytes.
    """
    own = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    rest = cut_lineage(docs.select(key, own.alias("n_bytes"), F.xxhash64("doc_id", "text").alias("_hash")), "sizes")
    total = rest.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    done, bits, placed = 0, min(HASH_BITS - 1, SPARE_BITS + max(0, math.ceil(math.log2(max(1, total / most_bytes))))), []
    while True:
        found = rest.withColumn("leaf", _prefix(bits)).join(_directory(rest, most_bytes, done, bits), "leaf", "left")
        digits = F.lpad(F.conv(F.expr(f"shiftrightunsigned(leaf, {bits} - depth)").cast("string"), 10, 2), F.col("depth"), "0")
        name = F.when(F.col("depth") == 0, "all").otherwise(digits)
        placed.append(found.where("depth is not null").select(key, "n_bytes", name.alias("shard")))
        rest = cut_lineage(found.where("depth is null").select(key, "n_bytes", "_hash"), "oversized")
        if bits == HASH_BITS or rest.isEmpty():
            break
        done, bits = bits + 1, min(HASH_BITS, bits + 8)
    nth = F.row_number().over(Window.partitionBy("_hash").orderBy(key)) - 1
    page = F.floor(nth / F.greatest(F.lit(1), F.floor(most_bytes / F.greatest(F.lit(1), F.col("n_bytes")))))
    full = F.lpad(F.conv(F.hex("_hash"), 16, 2), HASH_BITS, "0")
    placed.append(rest.select(key, "n_bytes", F.concat_ws("-", full, page.cast("string")).alias("shard")))
    shards = placed[0]
    for more in placed[1:]:
        shards = shards.union(more)
    return shards.join(shards.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard").select(key, "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, most_bytes: int = SHARD_BYTES) -> None:
    """Writes every row of ``docs`` as Parquet with one folder ``shard=...`` for each shard.

    Ids may be null or repeated: rows are numbered, and written with their numbers, before shards are assigned.
    """
    rows = cut_lineage(docs.drop("shard").withColumn("_row", F.monotonically_increasing_id()), "numbered")
    shards = assign_shards(rows, most_bytes, key="_row").select("_row", "shard")
    rows.join(shards, "_row").drop("_row").repartition("shard").write.partitionBy("shard").parquet(path)


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`assign_shards` of all documents, 64 MiB a shard."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
