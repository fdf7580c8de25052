"""Token files: exact round trips, and ids compared with the tokenizer's own."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillsight.llm.token_files import (
    BLOCK, TokenFile, pack_blocks, read_token_file, read_token_files, unpack_blocks, write_token_files,
)
from tillsight.llm.vocabularies import byte_level_encoder, word_level_encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def own_ids(texts, vocabulary=VOCABULARY):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("values", [
    np.zeros(BLOCK), np.arange(3000), np.full(5, 2**32 - 1), np.where(np.arange(2500) % 700, 7, 4_000_000_000),
    np.random.default_rng(1).integers(0, 2**32, 4000), np.random.default_rng(2).zipf(1.3, 9000) % 50_000,
])
def test_blocks_give_back_any_ids(values):
    ids = values.astype("<u4")
    blocks = pack_blocks(ids)
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    assert (unpack_blocks(b"".join(blocks), starts)[:len(ids)] == ids).all()


def test_outliers_do_not_widen_a_block():
    usual = np.random.default_rng(3).integers(0, 64, BLOCK)
    usual[17] = 4_000_000_000
    assert len(pack_blocks(usual)[0]) == 8 + BLOCK * 6 // 8 + 6


@pytest.mark.parametrize("encoder, vocabulary", [(byte_level_encoder, VOCABULARY), (word_level_encoder, WORDS)])
def test_ids_are_those_of_the_tokenizers_library(encoder, vocabulary):
    rng = random.Random(4)
    parts = ["word", "Don't", "it's", "x=1;", "42", "é", "語彙", "\U0001f600", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u3000",
             "\x1f", "\u200b", "\u2003", "\u2028", "'s", "\u2026", "\u0130", "a\u0301", "<", "|", "\x00"]
    texts = ["", " ", "\n ", " \n", "  a", "a  "] + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["<|endoftext|>", "a<|endoftext|> b", " " * 100_000, "x" * 20_000, "\n" * 5000 + "x"]
    texts += ["".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in range(start, start + 64)) for start in (*range(0, 0x3400, 64), *range(0x4e00, 0xd800, 1024))]
    texts += ["\u039f\u0394\u039f\u03a3 \u03a3, \u03a3a", "ANKARALI\u0307, \u0130!?", "don'T we'LL", "I\u0307\u0307s"]
    assert list(map(encoder(vocabulary), texts)) == own_ids(texts, vocabulary)


def test_a_file_gives_back_documents_of_any_length(tmp_path):
    rng = np.random.default_rng(5)
    documents = [(i, rng.integers(0, 50_257, n).astype("<u4").tobytes()) for i, n in enumerate([1, 0, 1023, 1, 1_200_000, 5, 1024 * 300])]
    file = TokenFile(str(tmp_path / "a.ids"), 0)
    for document in documents:
        file.add(*document)
    file.close()
    found = list(read_token_file(str(tmp_path / "a.ids")))
    assert [(i, ids) for i, _, ids in found] == documents
    assert [start for _, start, _ in found] == np.cumsum([0, *(len(ids) // 4 for _, ids in documents)])[:-1].tolist()
    assert os.listdir(tmp_path) == ["a.ids"]


def test_documents_come_back_in_order(spark, tmp_path):
    texts = {7: "Seven cups.", 3: None, 5: "", -1: "minus one\n\nline", 2**40: "far " * 5000, 6: "same", 8: "same"}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()] + [(None, "no id", "x", 1), (7, "Again 7.", "x", 1)],
                                 "doc_id long, text string, start string, tokens int").repartition(3)
    files = write_token_files(docs, VOCABULARY, str(tmp_path), end_id=2)
    rows = read_token_files(files, str(tmp_path)).orderBy("start").collect()
    expected = [(None, "no id"), (-1, texts[-1]), (3, ""), (5, ""), (6, "same"), (7, "Again 7."), (7, texts[7]), (8, "same"), (2**40, texts[2**40])]
    assert [r.doc_id for r in rows] == [i for i, _ in expected]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in rows]
    assert ids == [i + [2] for i in own_ids([t for _, t in expected])]
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    empty = write_token_files(docs.limit(0), VOCABULARY, str(tmp_path / "none"), end_id=2)
    assert read_token_files(empty, str(tmp_path / "none")).count() == 0
