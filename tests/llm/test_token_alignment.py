import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pitwall.llm import token_alignment
from pitwall.llm.token_alignment import align_tokens, alignment_digests, count_links
from tests.llm.corpora import ODD, documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts: repeated and special strings, signs that one vocabulary spells in another way, and long white space.
TEXTS = [*ODD, prose("en", 80, 1), prose("de", 60, 2), prose("en", 80, 1), "<s> <|endoftext|> </s><unk>", "a▁b", " two  spaces ", "\n\nx\t", "ab" + " " * 25_000 + "c"]


@pytest.fixture(scope="module")
def tokenizers():
    first = Tokenizer.from_file(os.path.join(FOLDER, token_alignment.VOCABULARY))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, token_alignment.PIECE_MODEL))


def byte_of() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def spans(tokens):
    """(id, start, end) of each (id, bytes)."""
    at, found = 0, []
    for i, data in tokens:
        found.append((i, at, at + len(data)))
        at += len(data)
    return found


def plainly(text, tokenizers):
    """Tokens of both sides, groups and links, by comparing neighbours one after the other."""
    first, second = tokenizers
    signs = byte_of()
    a = first.encode(" " + (text or ""), add_special_tokens=False)
    a = [(i, bytes(signs[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
    b = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
    b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
    if not text or any(b"".join(d for _, d in side) != (" " + text).encode() for side in (a, b)):
        return [], [], "", Counter()
    a, b = spans(a), spans(b)
    links, j = Counter(), 0
    for i, start, end in a:
        while b[j][2] <= start:
            j += 1
        k = j
        while k < len(b) and b[k][1] < end:
            links[i, b[k][0]] += 1
            k += 1
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = {e: ([], []) for e in ends}
    for side, tokens in enumerate((a, b)):
        at = 0
        for i, _, end in tokens:
            while ends[at] < end:
                at += 1
            groups[ends[at]][side].append(str(i))
    return a, b, ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups.values()), links


def test_alignments_equal_a_plain_search(spark, tokenizers):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("abcdeé日 \n.,'01", k=rng.randint(0, 60))) for _ in range(100)]
    expected = [plainly(text, tokenizers) for text in texts]
    corpus = sum((e[3] for e in expected), Counter())
    most = Counter()
    for (_, b), n in corpus.items():
        most[b] = max(most[b], n)
    aligned = align_tokens(documents(spark, texts, alignment=7), FOLDER)
    for row, (a, b, groups, links) in zip(aligned.orderBy("doc_id").collect(), expected):
        found = row.alignment
        assert (found.n_a, found.n_b, found.groups) == (len(a), len(b), groups), ascii(row.text)[:50]
        assert {(x.a, x.b): x.n for x in found.links} == links and found.n_links == links.total()
    assert {(r.a, r.b): (r.n, r.best) for r in count_links(aligned).collect()} == {p: (n, n == most[p[1]]) for p, n in corpus.items()}
    for row, (a, b, groups, links) in zip(alignment_digests(documents(spark, texts), FOLDER).orderBy("doc_id").collect(), expected):
        digest = hashlib.sha256(groups.encode()).hexdigest() if a else ""
        best = sum(n for p, n in links.items() if corpus[p] == most[p[1]])
        total = sum(n * corpus[p] for p, n in links.items())
        assert tuple(row)[1:] == (len(a), len(b), groups.count(";") + 1 if a else 0, links.total(), best, total, digest)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = documents(spark, ["one text", "one text", "another"]).replace({1: 0}, subset="doc_id").selectExpr("nullif(doc_id, 2) doc_id", "text")
    rows = alignment_digests(docs, FOLDER).collect()
    assert Counter(r.doc_id for r in rows) == {0: 2, None: 1} and rows.count(next(r for r in rows if r.doc_id == 0)) == 2
    assert alignment_digests(docs.limit(0), FOLDER).count() == 0
