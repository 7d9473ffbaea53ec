"""Byte-level BPE against the tiktoken library and as an exact round trip."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from followtrack.llm import byte_bpe

TEXTS = [
    "", " ", "\n\n  a  b\t", "It's 12345 o'clock, they'll say: naïve café — 東京 🎉🎉!",
    "aaaaaaaaaaaaaaaaaaaaaaaaaa" * 40, "x" * 3000, "<|endoftext|> is ordinary text",
    "the quick brown fox " * 500, "\u0000�", "ÉÉÉ" * 600, "  " * 700 + "end",
]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.rank_lines()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_equal_the_library(ranks, library, monkeypatch):
    random.seed(5)
    noise = ["".join(chr(random.choice([32, 10, 39, 115, 97, 233, 0x4E00, 0x1F600, 49])) for _ in range(random.randrange(200)))
             for _ in range(300)]
    monkeypatch.setattr(byte_bpe, "SEGMENT_CHARS", 900)
    vocabulary = byte_bpe.Vocabulary(ranks)
    texts = TEXTS + noise
    for text, packed in zip(texts, vocabulary.encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text), text[:60]
        assert vocabulary.decode(packed) == text.encode()


def test_columns_nulls_and_clashing_names(spark, ranks):
    df = spark.createDataFrame(
        [(1, "hello world", "old"), (1, "hello world", "old"), (2, None, None), (3, "", "x")],
        "doc_id long, text string, Token_Ids string")
    rows = byte_bpe.decode(byte_bpe.encode(df, ranks), ranks).collect()
    assert [bytes(r.decoded) for r in rows] == [b"hello world", b"hello world", b"", b""]
    assert rows[0].text == "hello world" and len(rows[0]) == 4
    assert byte_bpe.encode(df.limit(0), ranks).count() == 0
    unknown = spark.createDataFrame([(bytearray(b"\xff\xff\xff\x7f"),)], "token_ids binary")
    assert byte_bpe.decode(unknown, ranks).first().decoded is None


def test_document_digests(spark, data_dir, ranks, library):
    root = str(data_dir / "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = byte_bpe.token_digests(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
