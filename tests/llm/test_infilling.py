import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from pitwall.llm import infilling
from pitwall.llm.infilling import FramedText, fill_in_middle, frames_sha256, from_frames, rearrange, restore, restored_frames, to_frames
from tests.llm.corpora import ODD, documents, prose

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text, seed=42):
    """The form, cuts and output of a text by the definition, on the whole text at once."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    tokens = TOKEN.findall(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), output


def test_documents_equal_the_definition_and_are_restored(spark):
    rng = random.Random(1)
    texts = [*ODD, *ODD, "has <S> a mark", " \x1c a\x0b\x85b ", *["".join(rng.choices("ab é日\n\t <PS>", k=rng.randint(0, 90))) for _ in range(150)], prose("de", 40_000, 1)]
    found = fill_in_middle(documents(spark, texts, infilling=0)).select(
        "doc_id", "text", "infilling.*", from_frames("infilling.output").alias("written"), frames_sha256("infilling.output").alias("digest"),
        from_frames(restored_frames("infilling.output", "infilling.form")).alias("restored"))
    forms = set()
    for row in found.collect():
        expected = plainly(row.doc_id, row.text)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.written) == expected, ascii(row.text)[:60]
        assert row.restored == (row.text or "") and row.digest == hashlib.sha256(expected[4].encode()).hexdigest()
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


@pytest.mark.parametrize("size", [1, 7, 50])
def test_frames_of_any_size_change_nothing(monkeypatch, size):
    rng = random.Random(size)
    for _ in range(200):
        text = "".join(rng.choices("ab é日\n <", k=rng.randint(1, 120)))
        draws = [rng.randrange(1 << 32) for _ in range(4)]
        monkeypatch.setattr(infilling, "FRAME_BYTES", 1 << 16)
        whole = rearrange(FramedText.of(text.encode()), draws)
        monkeypatch.setattr(infilling, "FRAME_BYTES", size)
        framed = FramedText.of(text.encode())
        assert framed.tokens[-1] == len(TOKEN.findall(text)) and framed.chars[-1] == len(text)
        form, prefix, middle, output = rearrange(framed, draws)
        assert (form, prefix, middle) == whole[:3] and output.sha256() == whole[3].sha256()
        assert b"".join(restore(output, form).read()).decode() == text


def test_a_cut_reads_only_the_frames_it_falls_into(monkeypatch):
    text = FramedText.of(b"word " * 200_000)
    read = []
    monkeypatch.setattr(infilling.Frame, "read", lambda frame, plain=infilling.Frame.read: read.append(frame) or plain(frame))
    _, prefix, middle, output = rearrange(text, [70_001, 130_001, 0, 0])
    assert len(text.frames) > 10 and len(read) <= 6 and (prefix, middle) == (70_001 * 5 - 1, 60_000 * 5)
    assert output.bytes[-1] == text.bytes[-1] + 9


def test_missing_ids_and_empty_tables(spark):
    docs = documents(spark, ["one two three"] * 3).select(F.expr("nullif(doc_id, 1)").alias("doc_id"), "text")
    assert fill_in_middle(docs).count() == 3
    assert {r[0] for r in docs.select(from_frames(to_frames("text"))).collect()} == {"one two three"}
    assert fill_in_middle(docs.limit(0)).count() == 0
