"""Rearranges texts for training models that fill in a missing middle, over compressed texts that can be cut anywhere.

A text is stored as frames: independent zstandard frames of whole tokens, each with how many tokens, characters and
bytes lie before it. A cut decompresses only the frame it falls into, the others move as they are, and digests read one
frame after the other, so the work on a very long text needs no more memory than its compressed form and one frame.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pitwall.llm.text_arrays import pieces

#: Bytes after which a frame ends with the token it is in.
FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentages of texts that are rearranged, and of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42

#: A token ends where a run of signs that are not blank does; blanks at the end of a text are one as well.
_TOKEN_END = re.compile(rb"[^\x20\x09-\x0D]+")

FRAMES = T.ArrayType(T.StructType().add("data", "binary").add("tokens", "long").add("chars", "long").add("bytes", "long"))
INFILLING = T.StructType().add("n", "long").add("form", "string").add("prefix_chars", "long").add("middle_chars", "long").add("output", FRAMES)
_FRAMES, _INFILLING = map(to_arrow_type, (FRAMES, INFILLING))


@cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


class Frame(NamedTuple):
    """Part of a text, compressed, with the numbers of tokens that end in it, characters and bytes."""

    data: bytes
    tokens: int
    chars: int
    bytes: int

    @classmethod
    def of(cls, part: bytes) -> Frame:
        chars = len(part) if part.isascii() else len(part.decode())
        return cls(_codec()[0].compress(part), len(part.split()) + part[-1:].isspace(), chars, len(part))

    def read(self) -> bytes:
        return _codec()[1].decompress(self.data)


class FramedText:
    """A text in frames. Tokens are blanks with the signs that follow them, or blanks at the end."""

    def __init__(self, frames: Iterable[Frame]) -> None:
        self.frames = [f for f in frames if f.bytes]
        self.tokens, self.chars, self.bytes = (list(accumulate((f[i] for f in self.frames), initial=0)) for i in (1, 2, 3))

    @classmethod
    def of(cls, text: bytes) -> FramedText:
        def parts() -> Iterator[bytes]:
            at = 0
            while at < len(text):
                end = _TOKEN_END.search(text, at + FRAME_BYTES) if len(text) - at > FRAME_BYTES else None
                stop = end.end() if end else len(text)
                yield text[at:stop]
                at = stop

        return cls(map(Frame.of, parts()))

    @classmethod
    def stored(cls, frames: list[dict]) -> FramedText:
        """From a column value, whose numbers are those before each frame and which ends with an empty frame."""
        return cls(Frame(f["data"], g["tokens"] - f["tokens"], g["chars"] - f["chars"], g["bytes"] - f["bytes"]) for f, g in zip(frames, frames[1:]))

    def to_store(self) -> list[dict]:
        data = [f.data for f in self.frames] + [b""]
        return [{"data": d, "tokens": t, "chars": c, "bytes": b} for d, t, c, b in zip(data, self.tokens, self.chars, self.bytes)]

    def read(self) -> Iterator[bytes]:
        """The text's bytes, frame by frame."""
        return (f.read() for f in self.frames)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.read():
            digest.update(part)
        return digest.hexdigest()

    def end_of(self, n: int) -> int:
        """The byte at which the first ``n`` tokens end."""
        frame = bisect_right(self.tokens, n) - 1
        left = n - self.tokens[frame]
        if not left:
            return self.bytes[frame]
        part = self.frames[frame].read()
        for place, found in enumerate(_TOKEN_END.finditer(part), 1):
            if place == left:
                return self.bytes[frame] + found.end()
        return self.bytes[frame + 1]

    def part(self, start: int, stop: int) -> list[Frame]:
        """The frames of a range of bytes; only those that the range cuts are read."""
        found = []
        for i in range(max(0, bisect_right(self.bytes, start) - 1), len(self.frames)):
            first, last = max(start, self.bytes[i]), min(stop, self.bytes[i + 1])
            if first >= last:
                break
            whole = last - first == self.frames[i].bytes
            found.append(self.frames[i] if whole else Frame.of(self.frames[i].read()[first - self.bytes[i] : last - self.bytes[i]]))
        return found

    def find(self, marks: list[bytes]) -> list[int]:
        """Where each mark occurs first, -1 if nowhere."""
        places, before, overlap = [-1] * len(marks), b"", max(map(len, marks)) - 1
        for at, part in zip(self.bytes, self.read()):
            part = before + part
            for i, mark in enumerate(marks):
                if places[i] < 0 and (place := part.find(mark)) >= 0:
                    places[i] = at - len(before) + place
            before = part[-overlap:]
        return places


@cache
def _mark(mark: bytes) -> Frame:
    return Frame.of(mark)


def rearrange(text: FramedText, draws: list[int], suffix_first: int = SUFFIX_FIRST) -> tuple[str, int, int, FramedText]:
    """The form of a text (``psm`` or ``spm``), the characters of its prefix and middle, and the output.

    The first two of four random numbers cut the text, the last chooses the order.
    """
    a, b = (text.end_of(n) for n in sorted(draw % (text.tokens[-1] + 1) for draw in draws[:2]))
    prefix, middle, suffix = text.part(0, a), text.part(a, b), text.part(b, text.bytes[-1])
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    first, second = ((SUFFIX, suffix), (PREFIX, prefix)) if form == "spm" else ((PREFIX, prefix), (SUFFIX, suffix))
    output = [frame for mark, frames in (first, second, (MIDDLE, middle)) for frame in (_mark(mark), *frames)]
    return form, sum(f.chars for f in prefix), sum(f.chars for f in middle), FramedText(output)


def restore(output: FramedText, form: str) -> FramedText:
    """The text that was rearranged."""
    if form == "plain":
        return output
    prefix, suffix, middle = output.find([PREFIX, SUFFIX, MIDDLE])
    after = {prefix: suffix, suffix: middle} if form == "psm" else {suffix: prefix, prefix: middle}
    after[middle] = output.bytes[-1]
    return FramedText(frame for mark in (prefix, middle, suffix) for frame in output.part(mark + 3, after[mark]))


@F.arrow_udf(FRAMES)
def to_frames(texts: pa.Array) -> pa.Array:
    """Text as frames, each with the tokens, characters and bytes before it; the last is empty and has the totals. Null is empty."""
    found = [pa.array([FramedText.of(t).to_store() for t in piece.cast(pa.large_binary()).to_pylist()], _FRAMES) for piece in pieces(texts)]
    return pa.concat_arrays(found) if found else pa.array([], _FRAMES)


@F.arrow_udf(T.StringType())
def from_frames(frames: pa.Array) -> pa.Array:
    """The text of frames."""
    return pa.array([b"".join(FramedText.stored(f.as_py()).read()).decode() for f in frames], pa.string())


@F.arrow_udf(T.StringType())
def frames_sha256(frames: pa.Array) -> pa.Array:
    """The SHA-256 of the text of frames, in lower-case hexadecimal digits."""
    return pa.array([FramedText.stored(f.as_py()).sha256() for f in frames], pa.string())


@F.arrow_udf(FRAMES)
def restored_frames(output: pa.Array, form: pa.Array) -> pa.Array:
    """The frames of the text that was rearranged."""
    return pa.array([restore(FramedText.stored(o.as_py()), f.as_py()).to_store() for o, f in zip(output, form)], _FRAMES)


def random_numbers(key: Column, seed: int) -> Column:
    """Four numbers below 2^32 that only depend on the seed and the key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)])


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, into: str = "infilling") -> DataFrame:
    """``docs`` with a struct column ``into``, which replaces one of that name.

    ``n`` counts the tokens of ``text``. Of all texts, ``rearranged`` per cent are cut in three at two random places
    between tokens. ``form`` says how they come out: ``spm`` (suffix, prefix, middle) for ``suffix_first`` per cent of
    them, else ``psm``, each part after its mark ``<P>``, ``<S>`` or ``<M>``. The others are ``plain`` and unchanged, as are
    empty texts, null ones, which count as empty, and those that hold a mark already. ``prefix_chars`` and ``middle_chars`` are null for
    them. ``output`` holds the result in frames: see :func:`from_frames` and :func:`restored_frames`. The same seed and
    ``doc_id`` give the same cuts, so rows that share an id, or have none, are cut alike.
    """
    @F.arrow_udf(INFILLING)
    def arrange(frames: pa.Array, draws: pa.Array, plain: pa.Array) -> pa.Array:
        rows = []
        for stored, numbers, unchanged in zip(frames, draws.to_pylist(), plain.to_pylist()):
            text = FramedText.stored(stored.as_py())
            form, prefix, middle, output = ("plain", None, None, text) if unchanged else rearrange(text, numbers, suffix_first)
            rows.append({"n": text.tokens[-1], "form": form, "prefix_chars": prefix, "middle_chars": middle, "output": output.to_store()})
        return pa.array(rows, _INFILLING)

    draws = random_numbers(F.col("doc_id"), seed)
    plain = (draws[2] % 100 >= rearranged) | (F.length("text") == 0) | F.col("text").rlike("<[PSM]>")
    return docs.withColumn(into, arrange(to_frames("text"), draws, F.coalesce(plain, F.lit(True))))


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged and restored: ``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256``."""
    found = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", "infilling.n", "infilling.form", "infilling.prefix_chars", "infilling.middle_chars",
        frames_sha256("infilling.output").alias("output_sha256"),
        frames_sha256(restored_frames("infilling.output", "infilling.form")).alias("restored_sha256"),
    )
