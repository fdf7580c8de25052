"""Near-duplicate operators against brute force on small made-up rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from tillsight.llm import embeddings, jaccard
from tillsight.llm.components import components
from tillsight.llm.groups import local_roots


def closure(ids, linked):
    """Smallest id reachable from each position over linked(i, j)."""
    pairs = [(i, j) for i in range(len(ids)) for j in range(i) if linked(i, j)]
    a, b = np.array(pairs, int).reshape(-1, 2).T
    roots = local_roots(len(ids), a, b)
    return [min(x for x, r in zip(ids, roots) if r == root) for root in roots]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame(chain + star + [(200, 200)], "a bigint, b bigint")
    found = {r.node: r.root for r in components(links).collect()}
    assert len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(100, 140)}) == 1
    assert found[0] != found[100] and 200 not in found


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(spark, words, percent):
    rng = random.Random(words)
    texts = [None, "", " \n", "One", "one", "one two", "x y z"]
    for _ in range(12):
        base = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.choice([8, 30, 120]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice("uvwxyz") * 3
            texts.append(" ".join(copy))
    ids = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id bigint, text string, size int")

    def grams(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = [grams(t) for t in texts]
    expected = closure(ids, lambda i, j: sets[i] and sets[j] and
                       100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]))
    found = {r.doc_id: r for r in jaccard.similar_groups(docs, words=words, percent=percent).collect()}
    assert [found[i].component_id for i in ids] == expected
    assert [found[i].n_shingles for i in ids] == list(map(len, sets))
    kept = {r.doc_id for r in jaccard.keep_one_of_each(docs, words, percent).collect()}
    assert kept == set(expected)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard.similar_groups(none).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 32))
    vectors = [(c + rng.normal(size=32) * spread).tolist() for c in centres for spread in (0, 0.05, 0.1, 0.3, 0.5)]
    vectors += [vectors[0]] * 3 + [None, [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0], []]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    sound = [v if v and len(v) == 32 and None not in v and np.isfinite(v).all() and any(v) else None for v in vectors]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    linked = lambda i, j: sound[i] is not None and sound[j] is not None and cosine(sound[i], sound[j]) >= 0.9
    found = sorted(embeddings.link_vectors(rows).collect())
    links = [sum(linked(i, j) for j in range(len(sound)) if j != i) for i in range(len(sound))]
    assert sum(r.n_links for r in found) >= 0.9 * sum(links)
    assert all(r.n_links <= n for r, n in zip(found, links))
    same = [r.component_id == c for r, c in zip(found, closure(list(range(len(sound))), linked))]
    assert np.mean(same) > 0.95
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


@pytest.mark.parametrize("shared", [0.5, 0.8])
def test_links_of_vectors_with_a_common_direction(spark, shared):
    rng = np.random.default_rng(6)
    unit = embeddings.unit
    common = np.eye(64)[0] * np.sqrt(shared)
    aside = lambda n: unit(np.c_[np.zeros(n), rng.normal(size=(n, 63))])
    one = aside(1500)
    close = (0.905 - shared) / (1 - shared)  # makes the cosine of each pair 0.905
    turn = aside(1500)
    turn = unit(turn - np.einsum("ij,ij->i", turn, one)[:, None] * one)
    other = close * one + np.sqrt(1 - close**2) * turn
    vectors = np.concatenate([common + np.sqrt(1 - shared) * x for x in (one, other)])
    expected = (vectors @ vectors.T >= 0.9).sum() - len(vectors)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    found = sum(r.n_links for r in embeddings.link_vectors(rows).collect())
    assert expected >= 3000 and 0.9 * expected <= found <= expected


def test_vectors_of_every_length_link_with_their_own(spark):
    rng = np.random.default_rng(7)
    vectors = [rng.normal(size=n).tolist() for n in [48] * 60 + [24] * 20 + [3]]
    rows = spark.createDataFrame(list(enumerate(vectors * 2)), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.link_vectors(rows).collect()}
    assert all(found[i].n_links == 1 and found[i].component_id == i % len(vectors) for i in found)


def test_many_equal_vectors(spark):
    rng = np.random.default_rng(8)
    one, other = rng.normal(size=(2, 32))
    near = one + rng.normal(size=32) * 0.05
    shared = "array(%s)" % ", ".join(f"{x!r}D" for x in one.tolist())
    rows = spark.range(10, 100_010).selectExpr("id AS vec_id", f"{shared} AS embedding").union(
        spark.createDataFrame([(1, other.tolist()), (2, near.tolist()), (3, near.tolist())], "vec_id bigint, embedding array<double>"))
    start = time.perf_counter()
    found = embeddings.link_vectors(rows).groupBy("n_links", "component_id", "kept").count().collect()
    assert time.perf_counter() - start < 60
    assert sorted(map(tuple, found)) == [(0, 1, True, 1), (100_001, 2, False, 100_001), (100_001, 2, True, 1)]


def test_no_sound_vector(spark):
    rows = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in sorted(embeddings.link_vectors(rows).collect())] == [(1, 0, 1, True), (2, 0, 2, True)]
    assert embeddings.link_vectors(rows.limit(0)).count() == 0
