"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation is learnt that turns vectors into balanced binary codes with the
least loss. The codes of several rotations are cut into substrings, one hash
table each. Vectors that share a substring in any table are compared by the
cosine of the original vectors. Equal vectors are merged before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.components import components
from tillsight.llm.groups import MEETING, local_roots, map_whole_groups, meetings
from tillsight.llm.storage import stored
from tillsight.sources.tables import read_table

# Lengths of the substrings, in the order they are tried.
SUBSTRING_BITS = (16, 12, 8, 4)
MOST_TABLES = 128
# Share of pairs at the threshold that may have no substring in common.
MISSED = 0.07


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Orthogonal matrix R for which sample @ R is closest to its own signs."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        signs = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ signs)
        rotation = left @ right
    return rotation


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, whatever their size."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def pairs_at(sample: np.ndarray, threshold: float, count: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with a cosine of `threshold`: vectors of the sample, each with
    itself turned towards another one."""
    rng = np.random.default_rng(0)
    first, other = (sample[rng.integers(0, len(sample), count)] for _ in range(2))
    aside = other - np.einsum("ij,ij->i", first, other)[:, None] * first
    size = np.linalg.norm(aside, axis=1, keepdims=True)
    turned = threshold * first + np.sqrt(max(1 - threshold**2, 0)) * aside / np.maximum(size, 1e-9)
    return first, np.where(size > 1e-9, turned, first)


def learn_tables(sample: np.ndarray, threshold: float, tables: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sample's centre and the planes whose sides make up each table's key.

    Vectors with a common direction are further apart as seen from their
    centre. So tables are added to the first `tables` until pairs at the
    threshold share a key. Where MOST_TABLES aren't enough, keys get shorter, and
    in the end all vectors are compared."""
    centre = sample.mean(axis=0)
    first, second = (x - centre for x in pairs_at(sample, threshold))
    rotations: list[np.ndarray] = []
    for bits in SUBSTRING_BITS:
        cuts = np.array_split(np.arange(sample.shape[1]), -(-sample.shape[1] // bits))
        planes, missed = [], np.ones(len(first), bool)
        while len(planes) < tables or (missed.mean() > MISSED and len(planes) < MOST_TABLES):
            turn, part = divmod(len(planes), len(cuts))
            if turn == len(rotations):
                rotations.append(learn_rotation(sample - centre, turn))
            planes.append(rotations[turn][:, cuts[part]])
            missed &= ((first @ planes[-1] >= 0) != (second @ planes[-1] >= 0)).any(axis=1)
        if missed.mean() <= MISSED:
            return centre, planes
    return centre, [np.zeros((sample.shape[1], 0))]


def hash_tables(vectors: DataFrame, threshold: float, tables: int, sample_size: int) -> DataFrame:
    """Adds `keys`, the vector's key in each table, to rows (at, copies, vector).
    Vectors of each length have tables of their own, learnt on about
    `sample_size` of them; every vector gets its keys."""
    learnt = {}
    for n, count in vectors.groupBy(F.size("vector")).count().collect():
        alike = vectors.filter(F.size("vector") == n)
        share = min(1.0, sample_size / count)
        chosen = alike.filter(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < share * 1_000_000)
        sample = np.array([r[0] for r in chosen.select("vector").limit(2 * sample_size).collect()], float)
        if not len(sample):
            sample = np.array([alike.first()["vector"]], float)
        learnt[n] = learn_tables(unit(sample), threshold, tables)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, alike in batch.groupby(batch["vector"].map(len)):
                centre, planes = learnt[n]
                rows = unit(np.stack(alike["vector"].to_numpy())) - centre
                keys = [(rows @ p >= 0) @ (1 << np.arange(p.shape[1])) for p in planes]
                yield alike.assign(keys=list(np.stack(keys, axis=1).astype(np.int32)))

    return vectors.select("at", "copies", "vector").mapInPandas(
        index, "at bigint, copies bigint, vector array<double>, keys array<int>")


def _compare(threshold: float):
    def work(rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        # Groups are sorted by the length of their vectors.
        length = rows["length"].to_numpy()
        edges = [0, *(np.flatnonzero(length[1:] != length[:-1]) + 1), len(rows)]
        return pd.concat([
            compare(rows.iloc[a:b], bounds[(bounds >= a) & (bounds <= b)] - a) for a, b in zip(edges, edges[1:])])

    def compare(rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        vectors, keys = unit(np.stack(rows["vector"].to_numpy())), np.stack(rows["keys"].to_numpy())
        own, table = rows["_own"].to_numpy(), rows["table"].to_numpy()
        within = (rows["_first"] == rows["_second"]).to_numpy()
        end = np.repeat(bounds[1:], np.diff(bounds))
        a, found = np.arange(len(rows)), []
        for step in range(1, int(np.diff(bounds).max(initial=0))):
            a = a[a + step < end[a]]
            pair = a[within[a] | (own[a] != own[a + step])]
            pair = pair[np.einsum("ij,ij->i", vectors[pair], vectors[pair + step]) >= threshold]
            # Only the first table that a pair shares counts it.
            same = keys[pair] == keys[pair + step]
            pair = pair[same.argmax(axis=1) == table[pair]]
            found.append(np.stack([pair, pair + step]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
        copies = rows["copies"].to_numpy()
        links = np.bincount(np.concatenate([a, b]), copies[np.concatenate([b, a])], len(rows)).astype(np.int64)
        at = rows["at"].to_numpy()
        linked = links > 0
        return pd.DataFrame({"at": at, "links": links, "root": at[local_roots(len(rows), a, b)]})[linked]

    return work


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.9,
                 tables: int = 32, sample_size: int = 20_000) -> DataFrame:
    """One row per row of `vectors`: its id, `n_links` (other rows with a
    cosine of `threshold` or more), `component_id` (smallest id reachable by
    links) and `kept` (it is the component's smallest).

    Vectors that are NULL, zero or hold NULL or non-finite components link with
    nothing. Others link with vectors of their own length. Repeated rows are
    rows of their own and link with each other. A pair at the threshold itself
    is found with a chance of over 0.9, closer ones almost surely. `tables` is
    the least number of hash tables; vectors with a common direction get more.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.col("vector")
    # Equal vectors have equal digests of 128 bits. Vectors that link with nothing have none.
    digest = ["digest", "more_digest"]
    rows = stored(
        vectors.select(
            F.monotonically_increasing_id().alias("at"), F.col(vec_id).alias("id"),
            F.col(embedding).cast("array<double>").alias("vector"))
        .withColumn("_sound", ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0))
        .select("at", "id", "vector", F.when(F.col("_sound"), F.xxhash64(vector)).alias("digest"),
                F.when(F.col("_sound"), F.xxhash64(F.lit(1), vector)).alias("more_digest")), "vectors")
    different = stored(
        rows.filter("digest IS NOT NULL").groupBy(*digest)
        .agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("copies")), "different_vectors")
    indexed = stored(hash_tables(
        rows.select("at", "vector").join(different.select("at", "copies"), "at"), threshold, tables, sample_size),
        "vector_keys")
    keyed = indexed.select("*", F.size("vector").alias("length"), F.posexplode("keys").alias("table", "key"))
    group = ["length", "table", "key"]
    found = stored(map_whole_groups(
        meetings(keyed, group, "at"), [*group, *MEETING], _compare(threshold),
        "at bigint, links bigint, root bigint"), "vector_links")
    roots = components(found.select(F.col("at").alias("a"), F.col("root").alias("b")))
    others = found.groupBy("at").agg(F.sum("links").alias("others"))
    linked = stored(
        different.join(others, "at", "left").join(roots.withColumnRenamed("node", "at"), "at", "left")
        .select(*digest, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "at").alias("root"))
        .filter("n_links > 0"), "linked_vectors")
    all_rows = stored(rows.select("at", "id", *digest).join(linked, digest, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "at").alias("root")),
        "vector_components")
    smallest = stored(all_rows.filter("n_links > 0").groupBy("root").agg(F.min("id").alias("_least")), "smallest_ids")
    component = F.coalesce("_least", "id")
    return all_rows.join(smallest, "root", "left").select(
        F.col("id").alias(vec_id), "n_links", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links of all embeddings at a cosine of 0.9."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
