"""Token counts of prefixes and alignments of two vocabularies, against the tokenizer libraries."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarterflow.llm.token_alignment import align_tokenizers
from quarterflow.llm.token_counts import count_tokens, tokens_of_prefix
from tests.llm.rows import documents, empty, texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")
# made-up texts whose prefixes are split in other ways than the texts are
ODD = ["we're  here,\n\n  they'll　go ", "a<|endoftext|> b  <|endoftext|><|endof", " 'relay  \t x\n", "▁x y", "日本語🙂é́ ab"]


def test_every_prefix_has_its_exact_count(spark):
    library = Tokenizer.from_file(BYTES)
    rows = [(i, text, n) for i, text in enumerate(ODD) for n in range(len(text) + 1)]
    table = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    counted = count_tokens(table, BYTES, budgets=[0, 3, 1000], prefixes=True)
    places = spark.createDataFrame([(i, n) for i, _, n in rows], "doc_id long, chars int")
    found = counted.join(places, "doc_id").select("doc_id", "chars", tokens_of_prefix("prefix_tokens", "chars").alias("n"))
    want = {(i, n): len(library.encode(text[:n], add_special_tokens=False).ids) for i, text, n in rows}
    assert {(r.doc_id, r.chars): r.n for r in found.collect()} == want
    for r in counted.collect():
        fits = [n for n in range(len(ODD[r.doc_id]) + 1) if want[r.doc_id, n] <= 3]
        assert r.fitting == [0, fits[-1], len(ODD[r.doc_id])]


def test_whole_texts_have_the_count_of_the_library(spark):
    library = Tokenizer.from_file(BYTES)
    rows = count_tokens(documents(spark), BYTES).collect()
    assert len(rows) == len(texts()) + 2
    for r in rows:
        if r.doc_id is not None:
            text = texts()[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
            assert r.prefix_tokens is None
    assert count_tokens(empty(spark), BYTES, budgets=[5]).count() == 0


def plainly_aligned(docs: list[tuple]) -> list[tuple]:
    """Rows of the alignment, from byte ranges of whole texts."""
    a, b = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [i for i in range(256) if i not in printable]
    byte = {chr(i): i for i in printable} | {chr(256 + n): i for n, i in enumerate(others)}
    documents, of_docs = defaultdict(int), []
    for _, text in docs:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            of_docs.append(None)
            continue
        ends_a, ends_b = ([sum(map(len, x[: i + 1])) for i in range(len(x))] for x in (bytes_a, bytes_b))
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [
            ([i for i, e in zip(ids_a, ends_a) if low < e <= high], [i for i, e in zip(ids_b, ends_b) if low < e <= high])
            for low, high in zip([0, *cuts], cuts)
        ]
        links = Counter((x, y) for of_a, of_b in groups for x in of_a for y in of_b)
        for pair in links:
            documents[pair] += 1
        of_docs.append((len(ids_a), len(ids_b), groups, links))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    out = []
    for (doc, _), found in zip(docs, of_docs):
        if not found:
            out.append((doc, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = found
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        n_best = sum(n for (x, y), n in links.items() if documents[x, y] == best[x])
        count_sum = sum(n * documents[pair] for pair, n in links.items())
        digest = hashlib.sha256(written.encode()).hexdigest()
        out.append((doc, n_a, n_b, len(groups), sum(links.values()), n_best, count_sum, digest))
    return out


@pytest.mark.parametrize("large_groups", [100_000, 20])
def test_alignment_matches_whole_texts(spark, monkeypatch, large_groups):
    monkeypatch.setattr("quarterflow.llm.groups.LARGE_GROUPS", large_groups)
    rows = [*texts().items(), *((200 + i, t) for i, t in enumerate(ODD)), (10, texts()[10]), (None, ODD[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("copies", F.lit("clash"))
    counts, found = align_tokenizers(table, BYTES, PIECES)
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plainly_aligned(rows), key=key)
    assert counts.groupBy("a").agg(F.max("is_best").alias("any")).where("NOT any").count() == 0


def test_alignment_of_an_empty_table(spark):
    assert [t.count() for t in align_tokenizers(empty(spark), BYTES, PIECES)] == [0, 0]
