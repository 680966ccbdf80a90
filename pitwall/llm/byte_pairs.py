"""Byte-pair encoding and decoding as streams with bounded memory.

Encoding reads text from left to right and writes tokens as soon as no later character can change them. Merges never
cross the border of a word, so a word's tokens are final at its end. A word may be of any length, though (a text
without spaces is one), so it is read with a bounded lookahead: in the encoding of a string, the tokens
before any boundary are the encoding of the string up to there, and two neighbours are always such that their joined
bytes encode to just these two. So the last token of every prefix follows from earlier ones, and a later token can
only start where the bytes read since are the beginning of some token, which the longest token bounds. Tokens that all
those places agree on are final and are dropped from memory. Words are read in alphabetical order, so that one which
begins like the word before it goes on from where they part.

Decoding joins the tokens' bytes and turns them into text step by step; bytes that are no valid UTF-8 become U+FFFD.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import PIECE_BYTES, pieces, runs

#: How text is cut before bytes are merged: English contractions, letters, digits, other signs, and white space, where
#: a space goes with the word that follows it.
_WORDS = r" ?[{letter}]++|'(?:[stmd]|re|ve|ll)| ?[{digit}]++| ?[^\s{letter}{digit}]++|\s+(?!\S)|\s+"
WORDS = regex.compile(_WORDS.format(letter=r"\p{L}", digit=r"\p{N}"))
#: The same for text in ASCII, which the standard library reads in half the time.
ASCII_WORDS = re.compile(_WORDS.format(letter="A-Za-z", digit="0-9"), re.ASCII)
#: A white space after another character always starts a new word, so a long text can be cut there.
CUT = regex.compile(r"(?<=\S)\s")
SEGMENT_CHARS = 1 << 18
#: Words that are read together, and bytes of text that they come from where workers keep words. The more there are, the
#: more of them begin alike.
WAITING_WORDS = 1 << 19
KEEPING_BYTES = 1 << 21
#: Encodings of words that a process keeps; beyond these it starts afresh.
KEPT_WORDS = 600_000
#: The same for a process that keeps none from one batch to the next.
SPARE_WORDS = 100_000
#: Pairs of tokens whose order a process remembers.
KEPT_PAIRS = 500_000
VOCABULARY = "byte_bpe_50k.json"

_TOKEN_BITS = 24
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1
_NO_MERGE = 1 << 60


class BytePairs(dict):
    """A byte-level vocabulary with its merge list; as a mapping, the encoding of single words as int32 bytes."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.definition = definition
        parts = json.loads(definition)
        # Bytes that are printable Latin-1 characters stand for themselves; the others, in order, for those from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        vocabulary = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        id_of = {data: i for i, data in self.bytes_of.items()}
        self.byte_ids = [id_of[bytes([byte])] for byte in range(256)]
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"])
        #: For each pair of tokens its place in the merge list and, in the lower bits, the token it becomes.
        self.merges = {(vocabulary[a], vocabulary[b]): rank << _TOKEN_BITS | vocabulary[a + b] for rank, (a, b) in enumerate(pairs)}
        #: The bytes of all tokens, one after the other; ids that the vocabulary lacks are taken as the empty one at the end.
        known = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)] + [b""]
        self.token_data = np.frombuffer(b"".join(known), np.uint8)
        self.token_sizes = np.array(list(map(len, known)))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.sizes = self.token_sizes.tolist()
        #: Whether one token can follow another, by both ids in one number.
        self.neighbours: dict[int, bool] = {}
        #: Words too long to be kept once they are written.
        self.long: list[str] = []
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __reduce__(self):
        return BytePairs, (self.definition,)

    @cached_property
    def tokens(self) -> dict[bytes, int]:
        """The tokens that merging can make."""
        made = {found & _TOKEN_MASK for found in self.merges.values()}
        return {data: i for i, data in self.bytes_of.items() if i in made or i in self.byte_ids}

    @cached_property
    def beginnings(self) -> set[bytes]:
        """What tokens begin with, short of the whole."""
        return {data[:n] for data in self.tokens for n in range(len(data))}

    @cached_property
    def lookahead(self) -> int:
        """No token is longer, so none that starts further back than this can reach a byte not yet read."""
        return max(map(len, self.tokens))

    def _merged(self, data: bytes) -> list[int]:
        """The encoding of a few bytes by the definition: always the pair that comes first in the merge list."""
        merge, none = self.merges.get, _NO_MERGE
        ids = [self.byte_ids[byte] for byte in data]
        ranks = list(map(merge, zip(ids, ids[1:]), repeat(none)))
        while ranks and (first := min(ranks)) != none:
            at = ranks.index(first)
            ids[at : at + 2] = [merged := first & _TOKEN_MASK]
            del ranks[at]
            if at:
                ranks[at - 1] = merge((ids[at - 1], merged), none)
            if at < len(ranks):
                ranks[at] = merge((merged, ids[at + 1]), none)
        return ids

    @cached_property
    def alone(self) -> dict[bytes, int]:
        """The tokens that their own bytes encode to."""
        return {data: i for data, i in self.tokens.items() if self._merged(data) == [i]}

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can come after ``before`` in an encoding. Answers are kept, as few pairs of tokens are ever asked for."""
        if len(self.neighbours) >= KEPT_PAIRS:
            self.neighbours.clear()
        found = self.neighbours[before << _TOKEN_BITS | token] = self._merged(self.bytes_of[before] + self.bytes_of[token]) == [before, token]
        return found

    def _streamed(self, data: bytes, last: list[int]) -> Iterator[int]:
        """The encoding of a word. ``last`` has the last token of each of its first prefixes, as far as known, and gets the next ones.

        Of the tokens that the bytes so far end with, only one can be the last. Most often it is the one before, grown by a
        byte, or a short one, so these are tried first.
        """
        alone, known, sizes, lookahead = self.alone.get, self.neighbours.get, self.sizes, self.lookahead
        before, done = -1, 0
        size = sizes[last[-1]] if last else 0
        for end in range(len(last) + 1, len(data) + 1):
            start = grown = end - 1 - size
            others = None
            while True:
                token = alone(data[start:end])
                if token is not None:
                    previous = last[start - done - 1] if start > done else before
                    fits = previous < 0 or known(previous << _TOKEN_BITS | token)
                    if fits or (fits is None and self._follows(previous, token)):
                        break
                if others is None:
                    others = chain(range(end - 1, grown, -1), range(grown - 1, max(done, end - lookahead) - 1, -1))
                start = next(others)
            last.append(token)
            size = end - start
            if len(last) >= 4 * lookahead:
                starts = [p for p in range(end - lookahead, end) if data[p:end] in self.beginnings]
                final = os.path.commonprefix([self._chain(last, p - done) for p in [*starts, end]])
                if final:
                    yield from final
                    written = sum(sizes[i] for i in final)
                    before, done, last = final[-1], done + written, last[written:]
        yield from self._chain(last, len(last))

    def _chain(self, last: list[int], end: int) -> list[int]:
        """The tokens up to ``end`` of the bytes that ``last`` covers."""
        found, sizes = [], self.sizes
        while end:
            found.append(token := last[end - 1])
            end -= sizes[token]
        return found[::-1]

    def _learn(self, texts: list[list[str]]) -> None:
        """Encode the words of some texts that are not known yet."""
        new = set().union(*texts).difference(self)
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            new = set().union(*texts)
        before, last = b"", []
        for word in sorted(new):
            if word in self.special:
                self[word] = array("i", [self.special[word]]).tobytes()
                continue
            data = word.encode()
            same = min(len(last), len(data))
            while data[:same] != before[:same]:
                same -= 1
            del last[same:]
            self[word] = array("i", self._streamed(data, last)).tobytes()
            before = data
            if len(data) > self.lookahead:
                self.long.append(word)

    def _segments(self, text: str) -> Iterator[list[str]]:
        """The words of a text, segment by segment. A string of a special token is one word."""
        for part in self.splitter.splititer(text) if self.splitter else [text]:
            if part in self.special:
                yield [part]
                continue
            at = 0
            while at < len(part):
                cut = CUT.search(part, at + SEGMENT_CHARS) if len(part) - at > SEGMENT_CHARS else None
                stop = cut.start() if cut else len(part)
                segment = part[at:stop]
                yield (ASCII_WORDS if segment.isascii() else WORDS).findall(segment)
                at = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text as int32 bytes. Strings of special tokens become those tokens."""
        encoded: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []

        def write() -> None:
            self._learn([words for _, words in waiting])
            for row, words in waiting:
                encoded[row].append(b"".join(map(self.__getitem__, words)))
            waiting.clear()
            while self.long:
                del self[self.long.pop()]

        count = 0
        for row, text in enumerate(texts):
            for words in self._segments(text):
                waiting.append((row, words))
                count += len(words)
                if count >= WAITING_WORDS:
                    write()
                    count = 0
        write()
        return list(map(b"".join, encoded))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of tokens; ids that the vocabulary lacks are left out."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        parts = []
        ids = np.where((ids >= 0) & (ids < len(self.token_sizes)), ids, len(self.token_sizes) - 1)
        for at in range(0, len(ids), SEGMENT_CHARS):
            segment = ids[at : at + SEGMENT_CHARS]
            sizes = self.token_sizes[segment]
            shift = self.token_starts[segment] - np.cumsum(sizes) + sizes
            parts.append(decoder.decode(self.token_data[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()))
        return "".join(parts) + decoder.decode(b"", final=True)


class Tokenizer:
    """Column functions for one vocabulary file: ``encode`` (text to array<int>) and ``decode`` (array<int> to text).

    ``path`` is read by the Spark driver only. With ``keep``, workers keep the encodings of words from one batch of texts
    to the next, which is faster and takes about 120 MB of each. A null text gives no tokens, no tokens give an empty text.

    Both give their results back in pieces, so a worker never holds those of a whole batch, and Spark encodes each text
    once where its tokens are also decoded.
    """

    def __init__(self, spark: SparkSession, path: str, keep: bool = False) -> None:
        with open(path, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(BytePairs(file.read()))

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pairs = shared.value
            for texts in batches:
                for piece in pieces(texts, KEEPING_BYTES if keep else PIECE_BYTES):
                    ids = pairs.encode(piece.to_pylist())
                    bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
                    yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                    if not keep and len(pairs) > SPARE_WORDS:
                        pairs.clear()
            if not keep:
                pairs.clear()

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pairs = shared.value
            for tokens in batches:
                bounds = tokens.offsets.to_numpy()
                for i, j in runs(4 * np.diff(bounds)):
                    values = tokens.values[bounds[i] : bounds[j]].fill_null(-1).to_numpy(zero_copy_only=False)
                    cuts = bounds[i : j + 1] - bounds[i]
                    yield pa.array([pairs.decode(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.string())

        self.encode, self.decode = encode, decode


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``docs`` with ``tokens`` (array<int>), the encoding of ``text``."""
    return docs.withColumn("tokens", tokenizer.encode("text"))


def decode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``docs`` with ``decoded``, the text of ``tokens``."""
    return docs.withColumn("decoded", tokenizer.decode("tokens"))


def token_digests(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Tokens of every document and the text they decode to, as digests: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    tokenizer = Tokenizer(spark, path, keep=True)
    found = decode_documents(encode_documents(docs.select("doc_id", "text"), tokenizer), tokenizer)
    return found.select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`token_digests` of all documents, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return token_digests(spark, spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
