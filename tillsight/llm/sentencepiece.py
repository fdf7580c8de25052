"""SentencePiece encoding by a batched Viterbi search, and decoding.

Words of equal length advance together, one character at a time. The hashes of
the substrings that end there are looked up in the sorted hashes of all pieces,
and the best-scoring way to each place is kept with a pointer back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.slices import slices
from tillsight.sources.tables import read_table

SPACE = "▁"  # stands for a space in pieces
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MAX_CACHED = 400_000  # words, about 80 MB
_SHORT = 32  # characters of words that are worth remembering
ZIPF = 100.0
_CELLS = 1 << 20  # substrings looked up at a time
_FIRST_BITS, _REST_BITS = 20, np.uint64(44)


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Scores that add up over a word's pieces. A model trained by merging
    stores ranks (-1, -2, ..), from which they follow by Zipf's law."""
    if (scores == np.round(scores)).all():
        return -np.log(ZIPF + np.argsort(np.argsort(-scores)))
    return scores


class Pieces:
    """A SentencePiece vocabulary with byte pieces, read from a model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.text = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in usual}
        self.text |= {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) for i in ids if model.is_byte(i)}
        self.byte_ids = np.array([i for _, i in sorted((self.text[i], i) for i in ids if model.is_byte(i))])
        names = [model.id_to_piece(i) for i in usual]
        self.longest = max(map(len, names))
        keys = np.array([self._hashes(_codes([n]))[0, -1] for n in names])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usual)[order]
        self.scores = log_probabilities(np.array([model.get_score(i) for i in usual]))[order]
        # Most substrings are no piece, which a look at the first bits of their hash shows.
        self.maybe = np.zeros(1 << _FIRST_BITS, bool)
        self.maybe[(self.keys >> _REST_BITS).astype(np.int64)] = True
        # A character that no piece holds costs more than any piece.
        self.missing = self.scores.min() - 10.0
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _hashes(codes: np.ndarray) -> np.ndarray:
        """Polynomial hash of each row's prefixes."""
        hashes = np.zeros(codes.shape, np.uint64)
        value = np.zeros(len(codes), np.uint64)
        for i in range(codes.shape[1]):
            value = value * _BASE + codes[:, i] + np.uint64(1)
            hashes[:, i] = value
        return hashes

    def search(self, words: list[str]) -> list[bytes]:
        """Ids (32-bit) of the best-scoring pieces of words that are equally long. Of
        equal scores the one with the longest last piece wins."""
        codes = _codes(words)
        n, length = codes.shape
        prefix = np.concatenate([np.zeros((n, 1), np.uint64), self._hashes(codes)], axis=1)
        power = np.cumprod(np.full(self.longest + 1, _BASE, np.uint64)) * np.uint64(1)
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        back, piece = np.zeros((n, length + 1), np.int64), np.full((n, length + 1), -1)
        for end in range(1, length + 1):
            sizes = np.arange(min(end, self.longest), 0, -1)
            keys = prefix[:, [end]] - prefix[:, end - sizes] * power[sizes - 1]
            found = self.maybe[(keys >> _REST_BITS).astype(np.int64)]
            at = np.zeros(keys.shape, np.int64)
            at[found] = np.minimum(np.searchsorted(self.keys, keys[found]), len(self.keys) - 1)
            found &= self.keys[at] == keys
            score = np.where(found, self.scores[at], np.where(sizes == 1, self.missing, -np.inf))
            score = score + best[:, end - sizes]
            choice = score.argmax(axis=1)
            row = np.arange(n)
            best[:, end], back[:, end] = score[row, choice], end - sizes[choice]
            piece[:, end] = np.where(found[row, choice], self.ids[at[row, choice]], -1)
        return [self._trace(w, b, p) for w, b, p in zip(words, back.tolist(), piece.tolist())]

    def _trace(self, word: str, back: list[int], piece: list[int]) -> bytes:
        found, end = [], len(word)
        while end:
            start = back[end]
            if piece[end] >= 0:
                found.append(piece[end])
            else:
                found += self.byte_ids[list(word[start:end].encode("utf-8", "replace"))][::-1].tolist()
            end = start
        return np.array(found[::-1], np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text's pieces; NULL and empty texts have none."""
        for some in slices(texts):
            yield from self._encode(some)

    def _encode(self, texts: list[str | None]) -> list[np.ndarray]:
        words = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > _MAX_CACHED:
            self.known.clear()
        missing = {w for ws in words for w in ws if w not in self.known}
        by_length: dict[int, list[str]] = {}
        for word in missing:
            by_length.setdefault(len(word), []).append(word)
        for length, alike in by_length.items():
            step = max(1, _CELLS // (length * self.longest))
            for i in range(0, len(alike), step):
                self.known.update(zip(alike[i : i + step], self.search(alike[i : i + step])))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.int32) for ws in words]
        for word in missing:
            if len(word) > _SHORT:
                del self.known[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that `ids` stand for, without the space put before it."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _codes(words: list[str]) -> np.ndarray:
    joined = "".join(words).encode("utf-32-le", "replace")
    return np.frombuffer(joined, "<u4").reshape(len(words), -1).astype(np.uint64)


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def encode_texts(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Adds `ids`, the text's piece ids, and `decoded`, the text read back from
    them. NULL stays NULL and an empty text has no ids. Input columns of these
    names are replaced. A text with the character U+2581 is read back with
    spaces in its place. `model` is a file that every executor can read."""

    @F.pandas_udf("ids array<int>, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        pieces = load_pieces(model)
        ids = [None if t is None else i for t, i in zip(texts, pieces.encode(texts.tolist()))]
        return pd.DataFrame({"ids": ids, "decoded": [None if i is None else pieces.decode(i) for i in ids]})

    return docs.drop("ids", "decoded").withColumn("_both", both(F.col(text))).select(
        *[c for c in docs.columns if c not in ("ids", "decoded")], "_both.ids", "_both.decoded")


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document with the vocabulary piece_bpe_32k.model in
    TOKENIZER_DIR, their number, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, model).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
