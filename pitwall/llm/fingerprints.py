"""Fingerprints of documents as Merkle trees, which tell whether and where two texts differ.

The leaves are paragraphs: lines, divided after full stops and, where none comes for long, at a fixed length. A section
is a run of paragraphs that ends at one whose hash is a multiple of eight, so an edit moves no border beyond its own
section. Sections are hashed from their paragraphs and the root from the sections. Equal roots mean equal texts; where
they differ, equal sections are done and only the others need a look at their paragraphs.

As text, a fingerprint is the root, a colon, and the sections with a hyphen between them, each the hashes of its
paragraphs. The hashes are fast ones and not made to withstand forgery.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from pitwall.llm.text_arrays import hash_runs, pieces, utf8

#: Longest paragraph in bytes.
PARAGRAPH_BYTES = 256
#: A shorter sentence goes with the next one, as many documents share such.
SHORT_BYTES = 24
SECTION_PARAGRAPHS = 8
#: Ids are put in order within blocks of so many, which bounds the documents that are held together.
BLOCK_IDS = 2048
#: Up to so many blocks are put in order by one task and sent to all executors.
FEW_BLOCKS = 1_000_000

_ENDS = np.isin(np.arange(256), (10, 46))


def _paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the paragraphs of all texts start and end in ``data``."""
    ends = np.unique(np.concatenate((np.flatnonzero(_ENDS[data]) + 1, offsets[1:])))
    ends = ends[ends > 0]
    ends = ends[(np.diff(ends, prepend=0) >= SHORT_BYTES) | np.isin(ends, offsets)]
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)[: len(ends)]
    parts = -(-(ends - starts) // PARAGRAPH_BYTES)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + nth * PARAGRAPH_BYTES
    return starts, np.minimum(starts + PARAGRAPH_BYTES, np.repeat(ends, parts))


def fingerprint_texts(column: pa.Array) -> list[str]:
    """The fingerprint of each text."""
    data, offsets = utf8(column)
    starts, ends = _paragraphs(data, offsets)
    paragraphs = hash_runs(data.astype(np.uint64), starts, ends)
    first = np.searchsorted(starts, offsets)
    borders = np.union1d(np.flatnonzero(paragraphs % np.uint64(SECTION_PARAGRAPHS) == 0) + 1, first)
    sections = hash_runs(paragraphs, borders[:-1], borders[1:])
    section = np.searchsorted(borders, first)
    roots = hash_runs(sections, section[:-1], section[1:])
    digits = (paragraphs >> np.uint64(32)).astype(">u4").tobytes().hex()
    return [
        f"{root:016x}:" + "-".join(digits[8 * borders[s] : 8 * borders[s + 1]] for s in range(a, b))
        for root, a, b in zip(roots.tolist(), section.tolist(), section[1:].tolist())
    ]


def likeness(ours: str, theirs: str) -> float:
    """The share of paragraphs that two documents have in common, 1 for equal ones and for two empty ones."""
    if ours == theirs:
        return 1.0
    a, b = (Counter(x.partition(":")[2].split("-")) for x in (ours, theirs))
    same = a & b
    total = sum(len(section) // 8 * n for x in (a, b) for section, n in x.items())
    common = sum(len(section) // 8 * n for section, n in same.items())
    left = [Counter(s[i : i + 8] for s in (x - same).elements() for i in range(0, len(s), 8)) for x in (a, b)]
    return 2 * (common + (left[0] & left[1]).total()) / max(1, total)


def changed_sections(ours: str, theirs: str) -> list[int]:
    """The sections of our document, from 0, that theirs lacks."""
    known = set(theirs.partition(":")[2].split("-"))
    return [i for i, section in enumerate(ours.partition(":")[2].split("-")) if section not in known]


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """:func:`fingerprint_texts` of a column; null is taken as an empty text."""
    return pa.array([f for piece in pieces(texts) for f in fingerprint_texts(piece)], pa.string())


@F.arrow_udf(DoubleType())
def fingerprint_likeness(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """:func:`likeness` of two columns of fingerprints."""
    return pa.array(map(likeness, ours.to_pylist(), theirs.to_pylist()), pa.float64())


def _following(keys: DataFrame) -> DataFrame:
    """For each distinct ``key`` the ``next`` larger one, null for the largest."""
    if keys.limit(FEW_BLOCKS + 1).count() <= FEW_BLOCKS:
        return keys.withColumn("next", F.lead("key").over(Window.orderBy("key")))
    blocks = keys.withColumn("block", _block(F.col("key")))
    heads = blocks.groupBy("block").agg(F.min("key").alias("head"))
    after = _following(heads.select(F.col("block").alias("key"))).join(heads.withColumnRenamed("block", "next"), "next").select(F.col("key").alias("block"), "head")
    own = F.lead("key").over(Window.partitionBy("block").orderBy("key"))
    return blocks.withColumn("own", own).join(after, "block", "left").select("key", F.coalesce("own", "head").alias("next"))


def _block(key: Column) -> Column:
    return F.floor(key / BLOCK_IDS).cast("bigint") if BLOCK_IDS & (BLOCK_IDS - 1) else F.shiftright(key, BLOCK_IDS.bit_length() - 1)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the document with the next larger ``doc_id``; the last one gets the first's.

    Documents move once, to the block of their id. The first one of each block is sent to the block before as well.
    Rows without an id come first, rows that share one in the order of their text.
    """
    docs = docs.withColumn("_id", F.coalesce("doc_id", F.lit(-(1 << 63)).cast("bigint"))).withColumn("_block", _block(F.col("_id")))
    heads = docs.groupBy("_block").agg(F.min("_id").alias("_id"))
    order = _following(heads.select(F.col("_block").alias("key")))
    lowest = heads.agg(F.min("_block")).first()[0]
    order = order.select(F.col("key").alias("_before"), F.coalesce("next", F.lit(lowest)).alias("_block"))
    few = order.limit(FEW_BLOCKS + 1).count() <= FEW_BLOCKS
    guests = heads.join(order, "_block").select("_id", "_before")
    copies = docs.join(F.broadcast(guests) if few else guests, "_id", "left").select(
        *docs.columns,
        F.explode(F.when(F.col("_before").isNull(), F.array(F.struct(F.col("_block").alias("at"), F.lit(False).alias("guest")))).otherwise(
            F.array(F.struct(F.col("_block").alias("at"), F.lit(False).alias("guest")), F.struct(F.col("_before").alias("at"), F.lit(True).alias("guest")))
        )).alias("_place"),
    ).withColumn("_at", F.col("_place.at")).withColumn("_guest", F.col("_place.guest"))
    ordered = Window.partitionBy("_at").orderBy("_guest", "_id", F.xxhash64("text"))
    found = copies.withColumns({f"next_{c}": F.lead(c).over(ordered) for c in columns}).where(~F.col("_guest"))
    return found.drop("_id", "_block", "_place", "_at", "_guest")


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose second half is the start of the next document.

    Columns: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, the last two
    being the likeness to the edited text and to the next document.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("fingerprint", fingerprint("text")), ["text", "fingerprint"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    docs = docs.withColumn("edited_fingerprint", fingerprint("edited"))
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprint_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprint_likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
