import pyarrow as pa

from pitwall.llm.fingerprints import changed_sections, fingerprint_texts, likeness, with_next
from tests.llm.corpora import ODD, documents, prose


def fingerprints(*texts):
    return fingerprint_texts(pa.array([t or "" for t in texts], pa.large_string()))


def test_equal_texts_and_only_they_have_equal_fingerprints():
    texts = [t or "" for t in ODD] + [prose("en", 200, i) for i in range(50)]
    first, second = fingerprints(*texts), fingerprints(*texts[::-1])[::-1]
    assert first == second and len(set(first)) == len(set(texts))


def test_edits_are_located_and_lower_the_likeness():
    sentences = [prose("en", 12, i) for i in range(200)]
    edited = [*sentences[:100], "Something else altogether stands here.", *sentences[101:]]
    ours, theirs, other = fingerprints(" ".join(sentences), " ".join(edited), prose("de", 2000, 1))
    assert 0.95 < likeness(ours, theirs) < 1 and likeness(ours, other) == 0 and likeness(ours, ours) == 1
    assert 1 <= len(changed_sections(ours, theirs)) <= 3 and changed_sections(ours, ours) == []


def test_next_document_by_id(spark, monkeypatch):
    monkeypatch.setattr("pitwall.llm.fingerprints.BLOCK_IDS", 4)
    monkeypatch.setattr("pitwall.llm.fingerprints.FEW_BLOCKS", 2)
    ids = [5, 6, 7, 8, 30, 31, 900, -3, 10**12]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id bigint, text string")
    order = sorted(ids)
    found = {r.doc_id: r.next_text for r in with_next(docs, ["text"]).collect()}
    assert found == {i: f"text {order[(k + 1) % len(order)]}" for k, i in enumerate(order)}


def test_one_row_and_none(spark):
    docs = documents(spark, ["alone"])
    assert [r.next_text for r in with_next(docs, ["text"]).collect()] == ["alone"]
    assert with_next(docs.limit(0), ["text"]).count() == 0
