"""Byte-pair encoding against the tokenizers library."""

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamwise.llm import bpe

TEXTS = [
    None, "", " ", "The cat's hat, they're HERE!", "ΑΣ ΟΔΟΣ", "İstanbul é", "a\x1cb\x1fc", " x y　z\x85q",
    "<|endoftext|>hi<|startoftext|> <|end", "x" * 5000, "ab" * 3000 + " " + "!?" * 2000, "１２３ ①②", "a\x00 ﻿",
    "中文 テスト 한국어 \U0001f468‍\U0001f469", "the the the",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def test_ids_and_texts_equal_the_library(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'mine' as ids", "1 as decoded")
    rows = bpe.decode_documents(bpe.encode_documents(docs)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == want
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)


def test_digests(spark, library, tmp_path):
    spark.createDataFrame([(1, "Two words"), (1, "Two words"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = bpe.document_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
    ids = library.encode("Two words", add_special_tokens=False).ids
    assert [r["n_tokens"] for r in rows] == [len(ids)] * 2 + [0]
    assert rows[0]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert rows[0]["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_scans_and_heap_agree():
    with open(bpe.default_vocabulary(), encoding="utf-8") as f:
        coder = bpe.BytePairCoder(f.read())
    for word in ("international", "aaaaaaaabbbbaaab", "x"):
        parts = [coder.inner[b] for b in word.encode()]
        assert coder.merge(list(parts)) == coder._merge_long(list(parts))


def test_empty_table(spark):
    assert bpe.encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert os.path.exists(bpe.default_vocabulary())
