"""Near-duplicate documents by a Jaccard join over word n-grams.

All n-grams have one global order, rare ones first, by counts kept in a table
of fixed size. Two sets that are similar enough share one of their first few
n-grams, which brings candidates together. The n-grams are also cut into
fragments. How many each set has per fragment bounds the overlap of a pair, and
for the pairs left, overlaps are counted in each fragment separately and summed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.components import components
from tillsight.llm.groups import MEETING, local_roots, map_whole_groups, meetings
from tillsight.llm.storage import stored
from tillsight.sources.tables import read_table

COUNTERS = 1 << 20
PARTS = 64  # the table of counts is summed in this many parts
FRAGMENT = 4096  # n-grams of the global order whose overlaps are counted at a time
BROADCAST_ROWS = 200_000  # of three numbers; more are joined by a shuffle
_MAX_CACHED = 200_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > _MAX_CACHED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def ngrams(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams, a text of fewer
    words being one n-gram. Only A-Z are lower-cased; words are parted by ASCII
    white space."""
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def ngram_counts(texts: DataFrame, words: int) -> np.ndarray:
    """About how many documents hold an n-gram, at its hash modulo COUNTERS.
    The table has the same size for any corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                total[(ngrams(text, words) % np.uint64(COUNTERS)).astype(np.int64)] += 1
        _HASHES.clear()  # the worker process may serve other work next
        yield pd.DataFrame({"part": range(PARTS), "counts": [p.tobytes() for p in np.split(total, PARTS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        rarity = [np.log2(s + 1.0).round(1).astype(np.float32).tobytes() for s in sums.values()]
        yield pd.DataFrame({"part": list(sums), "rarity": rarity})

    parts = (
        texts.mapInPandas(count, "part int, counts binary").repartition("part")
        .mapInPandas(add, "part int, rarity binary").collect()
    )
    table = np.zeros((PARTS, COUNTERS // PARTS), np.float32)
    for part in parts:
        table[part["part"]] = np.frombuffer(part["rarity"], np.float32)
    return table.ravel()


def size_class(n: int, percent: int) -> int:
    """Similar sets are of the same class, or the larger one of the next."""
    return math.floor(math.log(n) / math.log(100 / percent) + 1e-9)


def fragment_sizes(grams: np.ndarray, size: int, percent: int) -> bytes:
    """How many n-grams (255 at most) fall into each fragment of the hash range.
    Sets that are compared in one size class have equally many fragments."""
    fragments = math.ceil((100 / percent) ** (size + 1) / 4)
    place = (grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
    return np.minimum(np.bincount(place.astype(np.int64), minlength=fragments), 255).astype(np.uint8).tobytes()


def _link_near(percent: int) -> Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]:
    """Links the sets of a group that fragment sizes don't rule out as similar."""
    def work(rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        found, n, ids = [], rows["n"].to_numpy(), rows["set_id"].to_numpy()
        for low, high in zip(bounds[:-1], bounds[1:]):
            sizes = np.stack([np.frombuffer(b, np.uint8) for b in rows["sizes"].iloc[low:high]]).astype(np.int16)
            near = [np.zeros((2, 0), np.int64)]
            for i in range(high - low - 1):
                apart = np.abs(sizes[i + 1 :] - sizes[i]).sum(axis=1)
                allowed = (100 - percent) * (n[low + i] + n[low + i + 1 : high])
                j = np.flatnonzero((100 + percent) * apart <= allowed) + i + 1
                near.append(np.stack([np.full(len(j), i), j]))
            found.append(_stars(ids[low:high], *np.concatenate(near, axis=1)))
        return pd.concat(found)

    return work


def _stars(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """As few links as connect the same ids as the links between positions a and b."""
    roots = local_roots(len(ids), a, b)
    moved = np.flatnonzero(roots != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]]})


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of any two sets: overlaps are counted in each
    fragment of the n-gram order and summed."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shared = np.bincount(place, minlength=len(values)) > 1
    owner, place = owner[shared[place]], (np.cumsum(shared) - 1)[place[shared[place]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), FRAGMENT):
        low, high = np.searchsorted(place, [start, start + FRAGMENT])
        held = np.zeros((len(sets), int(place[high - 1]) - start + 1), np.float32)
        held[owner[low:high], place[low:high] - start] = 1
        total += held @ held.T
    return total


def _link_similar(words: int, percent: int) -> Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]:
    def work(rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        found, texts, ids = [], rows["text"].to_numpy(), rows["set_id"].to_numpy()
        for low, high in zip(bounds[:-1], bounds[1:]):
            sets = [ngrams(t, words) for t in texts[low:high]]
            size = np.array(list(map(len, sets)))
            common = _overlaps(sets)
            union = size[:, None] + size[None, :] - common
            a, b = np.nonzero(np.triu(100 * common >= percent * union, 1))
            found.append(_stars(ids[low:high], a, b))
        return pd.concat(found)

    return work


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                   percent: int = 90) -> DataFrame:
    """One row per row of `docs`: its id, `n_shingles` (distinct word n-grams)
    and `component_id`, the smallest id reachable by links. Documents link when
    their n-gram sets have a Jaccard similarity of `percent` / 100 or more.

    Texts that are NULL or have no word link with nothing. Rows with the same
    words are grouped once and never paired. A NULL id is never the smallest
    unless a whole group has none; a row's own id stands for a group of one.
    """
    texts = docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_id"), F.col(text).cast("binary").alias("text"))
    spark = docs.sparkSession
    rarity = spark.sparkContext.broadcast(ngram_counts(texts.select("text"), words))  # COUNTERS floats

    names = ["n", "set_id", "first", "size", "sizes", "next_sizes"]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            rows = []
            for body in batch["text"]:
                grams = ngrams(body, words)
                same = xxhash.xxh3_64_intdigest(grams.tobytes()) >> 1
                first = len(grams) - -(-percent * len(grams) // 100) + 1 if len(grams) else 0
                order = np.lexsort([grams, rarity.value[(grams % np.uint64(COUNTERS)).astype(np.int64)]])
                size = size_class(max(1, len(grams)), percent)
                rows.append((len(grams), same, grams[order[:first]].view(np.int64), size,
                             *[fragment_sizes(grams, s, percent) for s in (size, size + 1)]))
            yield batch[["id", "text_id"]].join(pd.DataFrame(rows, columns=names))
        _HASHES.clear()

    kind = docs.schema[doc_id].dataType.simpleString()
    sets = stored(texts.mapInPandas(
        describe, f"id {kind}, text_id bigint, n bigint, set_id bigint, first array<bigint>, size int, "
        "sizes binary, next_sizes binary"), "ngram_sets")
    keyed = sets.select(F.explode("first").alias("gram"), "set_id", "size")
    # Sets that share a first n-gram gather around the smallest of them.
    leads = stored(
        keyed.groupBy("gram").agg(F.min("set_id").alias("lead"), F.max("set_id").alias("_last"))
        .filter("lead < _last").select("gram", "lead"), "shared_ngrams")
    members = stored(keyed.join(leads, "gram").select("lead", "set_id", "size").distinct(), "candidates")
    row = F.struct("id", "text_id", "n", F.col("size").alias("own_size"), "sizes", "next_sizes")
    holders = stored(
        sets.groupBy("set_id").agg(F.min(row).alias("row")).join(members.select("set_id").distinct(), "set_id")
        .select("set_id", "row.*"), "candidate_sets")
    sized = members.select("lead", "set_id", F.explode(F.array("size", F.col("size") + 1)).alias("size"))
    fragments = F.when(F.col("size") == F.col("own_size"), F.col("sizes")).otherwise(F.col("next_sizes"))
    compared = meetings(sized, ["lead", "size"], "set_id").join(holders, "set_id").select(
        "lead", "size", *MEETING, "set_id", "n", fragments.alias("sizes"))
    families = components(map_whole_groups(
        compared, ["lead", "size", *MEETING], _link_near(percent), "a bigint, b bigint"))
    families = stored(families.select(F.col("node").alias("set_id"), F.col("root").alias("family")), "families")
    wanted = stored(holders.join(families, "set_id").select(
        "set_id", F.col("id").alias("_id"), F.col("text_id").alias("_text_id")), "wanted_texts")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    same_row = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_id") == F.col("_text_id"))
    bodies = stored(texts.join(wanted, same_row).select("set_id", "text"), "family_texts")
    links = map_whole_groups(
        meetings(families, ["family"], "set_id").join(bodies, "set_id").select("family", *MEETING, "text", "set_id"),
        ["family", *MEETING], _link_similar(words, percent), "a bigint, b bigint")
    roots = components(links).withColumnRenamed("node", "set_id")
    placed = stored(
        sets.join(roots, "set_id", "left").select("id", "n", F.coalesce("root", "set_id").alias("root")), "groups")
    least = stored(
        placed.filter("n > 0").groupBy("root").agg(F.min("id").alias("_least"), F.count(F.lit(1)).alias("_size"))
        .filter("_size > 1"), "group_ids")
    return placed.join(least, F.when(placed["n"] > 0, placed["root"]) == least["root"], "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("_least", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest
    doc_id, with its columns unchanged. Rows without doc_id are kept."""
    found = similar_groups(docs, words=words, percent=percent)
    dropped = stored(found.filter("doc_id <> component_id").select("doc_id").distinct(), "near_duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
