"""Encoding against the tokenizer libraries, and packing laws."""

import os
from array import array

import pytest
import tiktoken
from tokenizers import Tokenizer

from quarterflow.llm.bpe import SPLIT, encode_texts, read_ranks
from quarterflow.llm.packing import pack_documents
from tests.llm.rows import documents, empty, texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


def test_encoding_is_exact_and_reversible(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    for r in encode_texts(documents(spark), path).collect():
        if r.doc_id is not None:
            text = texts()[r.doc_id] or ""
            assert list(array("I", bytes(r.ids))) == library.encode_ordinary(text)
            assert bytes(r.decoded) == text.encode()


def test_pieces_hold_every_id_once_with_little_padding(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = documents(spark).dropDuplicates(["doc_id"]).coalesce(1)
    pieces = pack_documents(docs, path).collect()
    sequences: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 2048
    assert sum(2048 - n for n in sequences.values()) < 2048
    for doc, text in texts().items():
        ids, at = [], 0
        for p in sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start):
            assert p.start == at
            ids += array("I", bytes(p.ids))
            at += p.length
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]


def test_empty_table(spark):
    assert pack_documents(empty(spark), os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0


def test_sequences_stay_apart_when_tasks_are_merged(spark):
    docs = documents(spark).repartition(4)
    pieces = pack_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.json")).coalesce(1).collect()
    places = [(p.sequence_id, p.offset) for p in pieces]
    assert len(set(places)) == len(places) and len({sequence >> 33 for sequence, _ in places}) > 1
