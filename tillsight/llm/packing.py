"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are cut into pieces of at most one sequence and dealt into blocks of
bounded size. Several islands pack each block on their own: a child takes whole
well-filled sequences from one parent, loses the sequences of the other that
hold the same pieces, and places what that displaces by best fit. Between
epochs every island's best packing moves on to the next island.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.storage import stored
from tillsight.llm.vocabularies import word_level_encoder
from tillsight.sources.tables import read_table

CAPACITY = 2048
END = b"\0\0\0\0"  # token 0 ends every document


def token_pieces(text: Column, tokenizer: str, capacity: int = CAPACITY) -> Column:
    """Array of (piece, start, length, ids) of a text's tokens and the end
    token, cut every `capacity` tokens; ids are little-endian 32-bit. A NULL
    text counts as empty. `tokenizer` is a file that every executor can read."""

    @F.pandas_udf("array<struct<piece:int,start:bigint,length:bigint,ids:binary>>")
    def cut(texts: pd.Series) -> pd.Series:
        encode = word_level_encoder(tokenizer)

        def pieces(text: str | None) -> list[dict]:
            ids = np.array(encode(text or ""), "<u4").tobytes() + END
            return [
                {"piece": i, "start": at // 4, "length": len(part) // 4, "ids": part}
                for i, at in enumerate(range(0, len(ids), 4 * capacity))
                for part in [ids[at : at + 4 * capacity]]
            ]

        return texts.map(pieces)

    return cut(text)


Packing = list[list[int]]  # the pieces of each sequence


def best_fit(lengths: list[int], packed: Packing, loose: list[int], capacity: int) -> Packing:
    """Adds the `loose` pieces, longest first, each to the fullest sequence
    that still holds it, or else to a new one."""
    result = [list(b) for b in packed]
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_spaces = 0  # bit s is set if some sequence has s tokens of space
    for i, b in enumerate(result):
        space = capacity - sum(lengths[p] for p in b)
        by_space[space].append(i)
        open_spaces |= 1 << space
    for p in sorted(loose, key=lengths.__getitem__, reverse=True):
        need = lengths[p]
        fitting = open_spaces >> need
        if fitting:
            space = need + (fitting & -fitting).bit_length() - 1
            i = by_space[space].pop()
            if not by_space[space]:
                open_spaces ^= 1 << space
            result[i].append(p)
        else:
            space, i = capacity, len(result)
            result.append([p])
        by_space[space - need].append(i)
        open_spaces |= 1 << (space - need)
    return result


def cross(lengths: list[int], a: Packing, b: Packing, rng: np.random.Generator, capacity: int) -> Packing:
    """A child of `a` with some of the better-filled sequences of `b`."""
    fill = np.array([sum(lengths[p] for p in s) for s in b]) / capacity
    injected = [b[i] for i in np.flatnonzero(fill >= rng.uniform(np.median(fill), 1.0)) if rng.random() < 0.5]
    taken = {p for s in injected for p in s}
    whole, loose = list(injected), []
    for s in a:
        if taken.isdisjoint(s) and rng.random() > 0.02:
            whole.append(s)
        else:
            loose += [p for p in s if p not in taken]
    return best_fit(lengths, whole, loose, capacity)


def evolve(lengths: list[int], parents: list[Packing], seed: int, capacity: int = CAPACITY,
           children: int = 12) -> Packing:
    """The best packing found. It stops as soon as no fewer sequences can do."""
    rng = np.random.default_rng(seed)
    least = max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))

    def cost(packing: Packing) -> tuple[int, float]:
        # Of equally many sequences, prefer full ones and few nearly empty ones.
        return len(packing), -float(sum(sum(lengths[p] for p in s) ** 2 for s in packing))

    everything = list(range(len(lengths)))
    population = [*parents, best_fit(lengths, [], everything, capacity)]
    if min(map(len, population)) > least:
        shuffled = rng.permutation(len(lengths)).tolist()
        population.append(best_fit(lengths, best_fit(lengths, [], shuffled[::2], capacity), shuffled[1::2], capacity))
    ranked = sorted(((cost(p), i, p) for i, p in enumerate(population)), key=lambda x: x[:2])
    for n in range(children):
        if ranked[0][0][0] <= least:
            break
        first, second = rng.choice(len(ranked), 2, replace=False)
        child = cross(lengths, ranked[first][2], ranked[second][2], rng, capacity)
        ranked = sorted([*ranked, (cost(child), len(population) + n, child)], key=lambda x: x[:2])[:4]
    return ranked[0][2]


def _epoch(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_at", ignore_index=True)
        parents = [
            list(map(list, rows.groupby(c).indices.values()))
            for c in ("sequence", "migrant") if (rows[c] >= 0).all()
        ]
        island = int(rows["island"].iloc[0])
        packing = evolve(rows["length"].tolist(), parents, island * 7 + len(parents), capacity)
        order = np.array([p for s in packing for p in s])
        rows = rows.loc[order].assign(sequence=np.repeat(np.arange(len(packing)), [len(s) for s in packing]))
        rows["offset"] = rows.groupby("sequence")["length"].cumsum() - rows["length"]
        return rows.assign(sequences=len(packing))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, block_size: int = 8192,
                islands: int = 2, epochs: int = 2) -> DataFrame:
    """Adds `sequence_id` and `offset`, the piece's place in its sequence, to a
    stored table of pieces with a unique `_at` and a `length` from 1 to
    `capacity`. Blocks have about `block_size` pieces, whatever the input."""
    blocks = max(1, -(-pieces.count() // block_size))
    start = pieces.select("_at", "length", F.pmod(F.xxhash64("_at"), F.lit(blocks)).alias("block")).select(
        "*", F.explode(F.array(*map(F.lit, range(islands)))).alias("island"),
        F.lit(-1).cast("long").alias("sequence"), F.lit(-1).cast("long").alias("migrant"),
        F.lit(0).cast("long").alias("offset"), F.lit(0).cast("long").alias("sequences"),
    )
    place = ["block", "island"]
    state = start
    for epoch in range(epochs):
        if epoch:
            state = stored(state, "islands")
            arriving = state.select(
                "_at", "block", ((F.col("island") + 1) % islands).alias("island"), F.col("sequence").alias("migrant"))
            state = state.drop("migrant").join(arriving, ["_at", *place]).select(*start.columns)
        state = state.groupBy(*place).applyInPandas(_epoch(capacity), start.schema)
    state = stored(state, "islands")
    best = state.groupBy("block").agg(F.min(F.struct("sequences", "island"))["island"].alias("island"))
    chosen = state.join(best, place).select(
        "_at", (F.col("block") * (1 << 32) + F.col("sequence")).alias("sequence_id"), "offset")
    return pieces.join(chosen, "_at").drop("_at")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, the
    checksum of its token ids, and its place (sequence_id, offset).

    Every row of `docs` is packed, repeated ones and those without text too
    (they are one end token). Only documents longer than `capacity` are cut.
    """
    cut = docs.select("doc_id", F.explode(token_pieces(F.col("text"), tokenizer, capacity)).alias("p"))
    pieces = stored(cut.select(
        "doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"),
        F.monotonically_increasing_id().alias("_at"),
    ), "pieces")
    return pack_pieces(pieces, capacity)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents with the word-level BPE vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
