"""Near-duplicate documents: groups of texts that share most of their runs of five words.

Each set of word runs (shingles) is sketched as in SetSketch (Ertl, 2021): every shingle draws exponentially
distributed values for the registers, a register keeps the smallest one, and only the logarithm of it, cut to a whole
number. Registers of the union of two sets are the larger ones of both, and the more two sets share, the more of their
registers agree. Steps:

1. Documents with equal sets are one node, so copies cost nothing from here on.
2. Bands of registers are the keys of buckets. In each bucket one node, another one in every bucket, is the pivot; the
   others are paired with it alone, so the pairs grow with the bucket and not with its square.
3. The likelihood of how two sketches' registers compare gives the similarity of a pair. The likeliest pairs of each
   node are confirmed on their full sets and joined into components.
4. What is left are links between components, among the nodes of buckets that hold several. Of two similar sets, one
   of the few rarest shingles of each must be shared (prefix filtering), if the ones found in a single component count
   as rarest. That rules out texts that share a passage but not the rest, and those of a large group of near copies
   that are edited too much. A shared shingle also tells how large the other set can be, so pages of one template, which
   share much but not enough, do not meet at all. Other pairs are estimated and confirmed as before.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from pitwall.llm.text_arrays import NOT_BLANK, hash_shingles, hash_words, mix, pieces, runs, split_words
from pitwall.operators.graphs import connected_components
from pitwall.session import cut_lineage

SHINGLE_WORDS = 5
#: Documents are linked when their sets share this many of a hundred shingles in either.
LEAST_PERCENT = 75
#: 40 bands of 5 registers: of pairs that are just similar enough, 8 in a million share no band.
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Registers hold logarithms to this base, of values drawn at this rate; a byte then does for sets of a billion.
BASE, RATE = 1.1, 20.0
#: Pairs estimated below this are dropped; for a pair that is similar enough that is five standard deviations off.
LEAST_ESTIMATE = 0.6
#: Pairs of each node that are confirmed first.
FIRST_PAIRS = 3
#: Sets whose sizes differ by less than this factor are looked up together.
SIZE_STEP = 1.05
#: Up to so many ids of documents are sent to all executors; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: A shingle is known by 52 bits of its hash, so that the number of its text fits beside it in 64.
_TEXT_BITS = np.uint64(12)
_SHINGLE_BITS = np.uint64(52)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)

_SKETCH = StructType([StructField(name, BinaryType() if name == "registers" else LongType()) for name in ("n", "low", "high", "registers")])


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of at most 4096 texts, by text, and where each text's begin, with the end of the last."""
    words = split_words(column, NOT_BLANK)
    hashes, text = hash_shingles(hash_words(words), words.first, SHINGLE_WORDS)
    keys = np.sort((text.astype(np.uint64) << _SHINGLE_BITS) | (hashes >> _TEXT_BITS))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(len(column) + 1).astype(np.uint64) << _SHINGLE_BITS) if len(column) < 4096 else np.append(
        np.searchsorted(keys, np.arange(len(column)).astype(np.uint64) << _SHINGLE_BITS), len(keys))
    return keys & np.uint64((1 << 52) - 1), first


def draw_registers(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set the registers of its sketch, as bytes.

    A shingle's values come in ascending order, each for a register drawn at random, so a shingle is done once its
    next value is above all registers of its set.
    """
    sets = len(first) - 1
    smallest = np.full(sets * REGISTERS, np.inf)
    seed, owner = mix(shingles + _GOLDEN), np.repeat(np.arange(sets), np.diff(first))
    value, drawn = np.zeros(len(seed)), 0
    while len(seed):
        steps = int(np.clip((1 << 17) // len(seed), 1, 64))
        bits = mix(seed[:, None] + np.arange(drawn + 1, drawn + steps + 1, dtype=np.uint64) * _GOLDEN)
        uniform = ((bits >> np.uint64(24)).astype(float) + 0.5) / (1 << 40)
        values = value[:, None] + np.cumsum(-np.log(uniform), axis=1) / (RATE * REGISTERS)
        register = (bits & np.uint64(0xFFFFFF)).astype(np.int64) % REGISTERS
        np.minimum.at(smallest, (owner[:, None] * REGISTERS + register).ravel(), values.ravel())
        drawn += steps
        left = values[:, -1] < smallest.reshape(sets, REGISTERS).max(axis=1)[owner]
        seed, owner, value = seed[left], owner[left], values[left, -1]
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 255).astype(np.uint8).reshape(sets, REGISTERS)


@F.arrow_udf(_SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """The size of a text's set, a 128-bit digest of it, and its registers."""
    names = _SKETCH.names
    found = []
    for piece in pieces(texts, rows=4096):
        shingles, first = shingle_sets(piece)
        sums = [np.append(np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(salt))))for salt in (1 << 60, 1 << 61)]
        registers = draw_registers(shingles, first)
        blob = pa.FixedSizeBinaryArray.from_buffers(pa.binary(REGISTERS), len(registers), [None, pa.py_buffer(registers.tobytes())])
        columns = [np.diff(first), *((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums), blob.cast(pa.binary())]
        found.append(pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names))
    return pa.concat_arrays(found) if found else pa.array([], pa.struct([(n, pa.binary() if n == "registers" else pa.int64()) for n in names]))


def likeliest_similarity(ours: np.ndarray, theirs: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of sets of ``n`` and ``m`` shingles under which their registers most likely compare so."""
    above, below = (ours > theirs).sum(axis=1), (ours < theirs).sum(axis=1)
    equal, u, v = ours.shape[1] - above - below, n / (n + m), m / (n + m)

    def chance(share: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(share, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * similarity), chance(v - u * similarity)
        return above * np.log(more) + below * np.log(less) + equal * np.log(np.clip(1 - more - less, 1e-12, 1))

    low, high = np.zeros(len(n)), np.minimum(n / m, m / n)
    for _ in range(25):
        third = (high - low) / 3
        right = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(right, low + third, low), np.where(right, high, high - third)
    return (low + high) / 2


@F.arrow_udf(DoubleType())
def estimate(ours: pa.Array, theirs: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
    """:func:`likeliest_similarity` of two columns of registers and sizes."""
    a, b = (np.array([np.frombuffer(r, np.uint8) for r in x.to_pylist()], np.uint8).reshape(len(x), REGISTERS) for x in (ours, theirs))
    return pa.array(likeliest_similarity(a, b, n.to_numpy().astype(float), m.to_numpy().astype(float)))


@F.arrow_udf(ArrayType(LongType()))
def shingles(texts: pa.Array) -> pa.Array:
    """The set of each text."""
    found = []
    for piece in pieces(texts, rows=4096):
        values, first = shingle_sets(piece)
        found.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.astype(np.int64))))
    return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))


@F.arrow_udf(BooleanType())
def similar(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Whether the full sets of two texts share enough, in whole numbers."""
    found = []
    ours, theirs = (x.cast(pa.large_string()).fill_null("") for x in (ours, theirs))
    for start, stop in runs(pc.add(pc.binary_length(ours), pc.binary_length(theirs)).to_numpy(zero_copy_only=False), rows=4096):
        (a, a_first), (b, b_first) = (shingle_sets(x.slice(start, stop - start)) for x in (ours, theirs))
        for i in range(len(a_first) - 1):
            one, other = a[a_first[i] : a_first[i + 1]], b[b_first[i] : b_first[i + 1]]
            both = len(np.intersect1d(one, other, assume_unique=True))
            found.append(both > 0 and 100 * both >= LEAST_PERCENT * (len(one) + len(other) - both))
    return pa.array(found, pa.bool_())


def _pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are estimated to be similar, with the ``estimate``."""
    a, b = (nodes.select(F.col("node").alias(x), F.col("registers").alias(f"registers_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    found = pairs.join(a, "a").join(b, "b").where("100 * least(n_a, n_b) >= 75 * greatest(n_a, n_b)")
    # Not called deterministic, or Spark would work out the estimate once for the condition and once for the column.
    once = estimate.asNondeterministic()
    return found.select("a", "b", once("registers_a", "registers_b", "n_a", "n_b").alias("estimate")).where(F.col("estimate") >= LEAST_ESTIMATE)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar."""
    a, b = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    found = pairs.select("a", "b").join(a, "a").join(b, "b").where(similar("text_a", "text_b"))
    return cut_lineage(found.select("a", "b"), "links")


def _components(links: DataFrame) -> DataFrame:
    ends = links.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    return connected_components(ends, "node", ["a", "b"])


def _meeting(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` (n, place) once for each ``size`` class in which a row can meet a similar set, and whether as the ``smaller``.

    A set that shares nothing before ``place`` shares at most what is left from there on, which bounds the size of the
    other one. The smaller set of a pair waits in the class of its own size, the larger one looks through those that
    its partners can have. A row that comes too late for any set of its own size or more does not wait.
    """

    def size_class(n: Column) -> Column:
        return F.floor(F.log(n) / math.log(SIZE_STEP)).cast("int")

    n, left = F.col("n"), F.col("n") - F.col("place") + 1
    largest = ((100 + LEAST_PERCENT) * left - LEAST_PERCENT * n) / LEAST_PERCENT
    looks = F.transform(
        F.sequence(size_class(LEAST_PERCENT * n / 100), size_class(F.least(n.cast("double"), largest))),
        lambda size: F.struct(size.alias("size"), F.lit(False).alias("smaller")),
    )
    waits = F.array(F.struct(size_class(n).alias("size"), F.lit(True).alias("smaller")))
    return prefixes.select("*", F.inline(F.when(largest >= n, F.concat(looks, waits)).otherwise(looks)))


def _across(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs (a, b) of the nodes in ``parts`` (node, part) that are in different parts and may be similar.

    Shingles are ordered by rarity, those of a single part before all others. If the rarest shingle that two sets
    share is the i-th of one and the j-th of the other, they share no more than what comes after it. For each shingle
    one part is the main one, and its nodes are compared with those of other parts only.
    """
    rows = texts.join(_few(parts.select(F.col("node").alias("doc_id"))), "doc_id").select(F.col("doc_id").alias("node"), shingles("text").alias("set"))
    rows = rows.join(parts, "node").select("node", "part", F.size("set").alias("n"), F.explode("set").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.min("part").alias("main"), F.max("part").alias("last"), F.count("*").alias("df")).where("main < last").drop("last")
    rows = rows.join(common, "shingle")
    rarest = Window.partitionBy("node").orderBy("df", "shingle")
    rows = rows.withColumn("place", F.col("n") - F.count("*").over(Window.partitionBy("node")) + F.row_number().over(rarest))
    rows = cut_lineage(rows.where(100 * (F.col("n") - F.col("place") + 1) >= LEAST_PERCENT * F.col("n")).drop("df"), "prefixes")
    a, b = (_meeting(rows).select("shingle", "size", *(F.col(c).alias(f"{c}_{x}") for c in ("smaller", "node", "part", "main", "n", "place"))) for x in "ab")
    meet = (a["shingle"] == b["shingle"]) & (a["size"] == b["size"]) & (F.col("smaller_a") == ~F.col("smaller_b"))
    most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    enough = 100 * most >= LEAST_PERCENT * (F.col("n_a") + F.col("n_b") - most)
    apart = (F.col("part_b") == F.col("main_b")) | (F.col("part_a") < F.col("part_b"))
    found = a.where("part_a <> main_a").join(b, meet & (F.col("part_a") != F.col("part_b")) & apart & enough)
    return found.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _few(ids: DataFrame) -> DataFrame:
    """``ids``, marked to be sent to all executors if they are few, so that the texts they select need no shuffle."""
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of similar documents among ``docs`` (doc_id, text): ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that links lead to, and ``kept`` is true for that document. Texts without
    words, and null, are linked with nothing. Rows that share an id are taken as one document with several texts, and
    rows without an id are kept and have no component.
    """
    docs = docs.select("doc_id", "text")
    sketched = cut_lineage(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    digest = ["n", "low", "high"]
    nodes = cut_lineage(
        sketched.where((F.col("n") > 0) & F.col("doc_id").isNotNull()).groupBy(*digest)
        .agg(F.min("doc_id").alias("node"), F.first("registers").alias("registers")),
        "sets",
    )
    # Different sets of fewer than four shingles share at most two thirds, unless one has four.
    members = nodes.where(F.col("n") >= 3).select("node", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    members = members.select("node", F.xxhash64("band", F.substring("registers", F.col("band") * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS))).alias("key"))
    # A node's id, mixed with the key, gives every bucket an order of its own.
    place = F.col("node").bitwiseXOR(F.col("key"))
    buckets = members.groupBy("key").agg(F.min(place).alias("pivot"), F.max(place).alias("last")).where("pivot < last").drop("last")
    shared = cut_lineage(members.join(buckets, "key").withColumn("pivot", F.col("pivot").bitwiseXOR(F.col("key"))), "buckets")
    alike = shared.select(F.col("node").alias("doc_id")).distinct()
    texts = cut_lineage(docs.join(_few(alike), "doc_id", "left_semi"), "texts")

    stars = shared.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    best = Window.partitionBy("a").orderBy(F.desc("estimate"), "b")
    links = _confirmed(_pairs(stars, nodes).withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= FIRST_PAIRS), texts)

    part = F.coalesce("component", "node")
    placed = shared.drop("pivot").join(_components(links), "node", "left").withColumn("part", part).drop("component")
    mixed = placed.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("key")
    parts = cut_lineage(placed.join(mixed, "key").select("node", "part").distinct(), "parts")
    links = links.union(_confirmed(_pairs(_across(texts, parts), nodes), texts))

    found = sketched.join(nodes.select(*digest, "node"), digest, "left").join(_components(links), "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; repeated rows are dropped as well."""
    found = cut_lineage(find_near_duplicates(docs).select("doc_id", "kept"), "groups")
    unique = found.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").isEmpty()
    left = docs.join(_few(found.where(~F.col("kept")).select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)
    return left if unique else left.dropDuplicates(["doc_id", "text"])


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`find_near_duplicates` of all documents."""
    return find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
