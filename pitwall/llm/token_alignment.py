"""Aligns the tokens of two vocabularies over the same text, and counts which tokens stand for the same bytes.

The first vocabulary is byte-level BPE, the second a SentencePiece model; both read a space before each text. Positions
are bytes of the spaced text. Each token start looks for the other side's token that covers it, by an as-of join per
batch, keyed by document. The finds of both directions together are all pairs of overlapping tokens (*links*), and
places where tokens of both sides end cut a text into *groups*, the smallest stretches that both sides spell in whole
tokens. How often two tokens are linked in a corpus tells which token of one vocabulary fits one of the other best.
"""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm.byte_pairs import VOCABULARY, BytePairs
from pitwall.llm.text_arrays import pieces
from pitwall.session import cut_lineage

PIECE_MODEL = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster of two libraries for this vocabulary fails on white space that is much longer.
LONG_BLANK = re.compile(r"\s{10000}")
#: Texts worked on together; with the ids of two tokens their number fits 64 bits.
BATCH_TEXTS = 1 << 14
#: Counts of up to so many pairs of tokens, about 50 MB, go to every executor. More are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

ALIGNMENT = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, links: array<struct<a: int, b: int, n: int>>>"
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])
_FIELDS = ["n_a", "n_b", "n_groups", "n_links", "groups", "links"]


class Spelling:
    """The bytes of each token of a vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array(list(map(len, tokens)))

    def matches(self, ids: list[list[int]], spaced: pa.Array) -> np.ndarray:
        """For each text whether its tokens spell it."""
        flat = np.fromiter((i for text in ids for i in text), np.int32)
        bounds = np.concatenate(([0], np.cumsum(self.sizes[flat])))[np.concatenate(([0], np.cumsum(list(map(len, ids)), dtype=np.int64)))]
        data = self.tokens.take(pa.array(flat)).buffers()[2] if len(flat) else pa.py_buffer(b"")
        spelled = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int64)), data])
        return pc.equal(spelled, spaced.cast(pa.large_binary())).to_numpy(zero_copy_only=False)


class TokenAligner:
    """Encodes texts with both vocabularies and aligns the tokens. ``definition`` and ``model`` are the files' contents."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.definition, self.model = definition, model

    def __reduce__(self):
        return TokenAligner, (self.definition, self.model)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """The tokens of the byte-level vocabulary without special ones. Their ids must be in the order of the merges."""
        pairs = BytePairs(self.definition)
        made = [found & ((1 << 24) - 1) for found in pairs.merges.values()]
        if made != sorted(made):
            raise ValueError("the ids of the byte-level vocabulary are not in the order of its merges")
        return {data: i for i, data in pairs.bytes_of.items() if i not in pairs.special.values()}

    @cached_property
    def fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def steady(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def model_b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def spelling_a(self) -> Spelling:
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for data, i in self.ranks.items():
            tokens[i] = data
        return Spelling(tokens)

    @cached_property
    def spelling_b(self) -> Spelling:
        size, piece = self.model_b.get_piece_size(), self.model_b.id_to_piece
        return Spelling([bytes([int(piece(i)[3:-1], 16)]) if self.model_b.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(size)])

    @cached_property
    def names(self) -> pa.Array:
        """Every number as text, followed by nothing, a comma, a bar and a semicolon."""
        most = max(len(self.spelling_a.sizes), len(self.spelling_b.sizes))
        return pa.array([f"{i}{sign}" for i in range(most) for sign in ("", ",", "|", ";")], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The tokens of both vocabularies; a text that one of them does not spell exactly has none."""
        spaced = [" " + text if text else "" for text in texts]
        a = [self.steady.encode(text, add_special_tokens=False).ids if len(text) >= 10_000 and LONG_BLANK.search(text) else self.fast.encode_ordinary(text) for text in spaced]
        b = self.model_b.encode(texts, num_threads=1)
        whole = pa.array(spaced, pa.large_string())
        right = self.spelling_a.matches(a, whole) & self.spelling_b.matches(b, whole)
        return [ids if ok else [] for ids, ok in zip(a, right)], [ids if ok else [] for ids, ok in zip(b, right)]

    def align(self, texts: list[str]) -> pa.StructArray:
        """The alignment of each text; see :func:`align_tokens`."""
        ids_a, ids_b = self.encode(texts)
        first_a, first_b = (np.concatenate(([0], np.cumsum(list(map(len, ids)), dtype=np.int64))) for ids in (ids_a, ids_b))
        a, b = (np.fromiter((i for text in ids for i in text), np.int64) for ids in (ids_a, ids_b))
        del ids_a, ids_b
        ends_a, ends_b = np.cumsum(self.spelling_a.sizes[a]), np.cumsum(self.spelling_b.sizes[b])
        text_a = np.repeat(np.arange(len(texts)), np.diff(first_a))
        from_a, from_b = covering(text_a, ends_a - self.spelling_a.sizes[a], np.repeat(np.arange(len(texts)), np.diff(first_b)), ends_b - self.spelling_b.sizes[b])
        linked = text_a[from_a]

        # Links of a text that join the same two tokens are counted together.
        shift_a, shift_b = len(self.spelling_a.sizes), len(self.spelling_b.sizes)
        pairs, times = np.unique((linked * shift_a + a[from_a]) * shift_b + b[from_b], return_counts=True)
        bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * (shift_a * shift_b))
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs // shift_b % shift_a, pairs % shift_b, times)], fields=list(_LINK))

        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        groups = np.searchsorted(last_a, first_a)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(first_a)), pa.array(np.diff(first_b)), pa.array(np.diff(groups)), pa.array(np.bincount(linked, minlength=len(texts))),
             self._groups(a, b, last_a, last_b, first_a + first_b), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), links)], _FIELDS,
        )

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, first: np.ndarray) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``. ``last``: each group's last tokens, ``first``: each text's first of all."""
        signs_a, signs_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        signs_a[last_a], signs_b[last_b] = 2, 3
        merged = np.zeros(len(a) + len(b), np.int64)
        merged[np.arange(len(a)) + np.repeat(np.concatenate(([0], last_b[:-1] + 1))[: len(last_b)], np.diff(last_a, prepend=-1))] = a * 4 + signs_a
        merged[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = b * 4 + signs_b
        ends = first[1:][np.diff(first) > 0] - 1
        merged[ends] -= 3
        written = self.names.take(pa.array(merged))
        starts = np.frombuffer(written.buffers()[1], np.int64)[first] if len(merged) else np.zeros(len(first), np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(starts), written.buffers()[2] or pa.py_buffer(b"")]).cast(pa.string())


def covering(text_a: np.ndarray, starts_a: np.ndarray, text_b: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens of both sides, as their places in each.

    Of two overlapping tokens one starts inside the other. Tokens that start together are found from both sides and
    kept once.
    """
    a = pd.DataFrame({"text": text_a, "at": starts_a, "a": np.arange(len(text_a))})
    b = pd.DataFrame({"text": text_b, "at": starts_b, "b": np.arange(len(text_b))})
    over_a = pd.merge_asof(a, b, on="at", by="text")
    over_b = pd.merge_asof(b, a, on="at", by="text")
    inside = starts_a[over_b["a"].to_numpy()] < starts_b
    return np.concatenate((over_a["a"], over_b["a"][inside])), np.concatenate((over_a["b"], over_b["b"][inside]))


def aligner(spark: SparkSession, folder: str):
    """A column function from text to :data:`ALIGNMENT`, with the two vocabulary files in ``folder``, which only the Spark driver reads."""
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as definition, open(os.path.join(folder, PIECE_MODEL), "rb") as model:
        made = TokenAligner(definition.read(), model.read())
    made.ranks
    shared = spark.sparkContext.broadcast(made)

    @F.arrow_udf(ALIGNMENT)
    def align(texts: pa.Array) -> pa.Array:
        found = [shared.value.align(piece.to_pylist()) for piece in pieces(texts, rows=BATCH_TEXTS)]
        return pa.concat_arrays(found) if found else shared.value.align([])

    return align


def align_tokens(docs: DataFrame, folder: str, into: str = "alignment") -> DataFrame:
    """``docs`` with a struct column ``into``, which replaces one of that name.

    ``n_a`` and ``n_b`` count the tokens of both vocabularies, ``n_groups`` and ``n_links`` groups and links. ``groups``
    lists the ids of each group's tokens as ``a1,a2|b1;a3|b2,b3``, ``links`` the linked ids with how often they are.
    Null and empty texts, and those that a vocabulary cannot spell exactly, have no tokens. A text is aligned whole and
    takes about 100 times its size in memory.
    """
    return docs.withColumn(into, aligner(docs.sparkSession, folder)("text"))


def count_links(aligned: DataFrame, column: str = "alignment") -> DataFrame:
    """How often the corpus links two tokens: ``a, b, n, best``; ``best`` if no other token is linked to ``b`` more often."""
    links = aligned.select(F.explode(f"{column}.links").alias("_link")).groupBy("_link.a", "_link.b").agg(F.sum("_link.n").alias("n"))
    links = cut_lineage(links, "token-links")
    most = links.groupBy("b").agg(F.max("n").alias("_most"))
    return links.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("_most")).alias("best"))


def _pair(a: str, b: str) -> Column:
    """Two ids in one number."""
    return F.shiftleft(F.col(a).cast("bigint"), 32) + F.col(b)


def alignment_digests(docs: DataFrame, folder: str) -> DataFrame:
    """How the tokens of each document align: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``n_best`` counts links to the token of the first vocabulary that the corpus links most to the second's, and
    ``count_sum`` adds up how often the corpus has each link. Texts are encoded once; what later steps need is written
    in between, with one row for two tokens that a document links repeatedly.
    """
    digest = F.when(F.col("alignment.n_a") > 0, F.sha2("alignment.groups", 256)).otherwise("")
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(docs.select("doc_id", "text"), folder).select(
        F.monotonically_increasing_id().alias("_row"), "doc_id", "alignment", digest.alias("groups_sha256"))
    aligned = cut_lineage(aligned.select("_row", "doc_id", "groups_sha256", F.struct(*[f"alignment.{c}" for c in (*numbers, "links")]).alias("alignment")), "alignments")
    counts = cut_lineage(count_links(aligned).select(_pair("a", "b").alias("_pair"), F.col("n").alias("_all"), "best"), "link-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    own = aligned.select("_row", F.explode("alignment.links").alias("_link")).select("_row", _pair("_link.a", "_link.b").alias("_pair"), F.col("_link.n").alias("_n"))
    support = own.join(counts, "_pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("_n")).otherwise(0)).alias("n_best"), F.sum(F.col("_n") * F.col("_all")).alias("count_sum"))
    nothing = F.lit(0).cast("bigint")
    return aligned.join(support, "_row", "left").select(
        "doc_id", *[f"alignment.{c}" for c in numbers], F.coalesce("n_best", nothing).alias("n_best"),
        F.coalesce("count_sum", nothing).alias("count_sum"), "groups_sha256",
    )


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`alignment_digests` of all documents, with the vocabularies in the folder that ``TOKENIZER_DIR`` names."""
    return alignment_digests(spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
