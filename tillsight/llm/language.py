"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector by multiplying their vectors, each permuted by its
place. A text's profile is the sum over its letter triples, and a language's
prototype the sum over its texts. A text belongs to the prototype that its
profile is closest to by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
# In alphabetic scripts two triples of a text are equal about once in so many cases.
USUAL_TRIPLES = 300
CHANCE = 3 / DIMENSIONS**0.5
_BLOCK = 4096  # letter triples bound at a time


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=2_000)
def _letter_vectors(code: int) -> np.ndarray:
    """The letter's vector as permuted for the first, second and third place."""
    signs = np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1
    return np.stack([np.roll(signs, 2), np.roll(signs, 1), signs])


def letter_triples(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Different letter triples of a text and how often each occurs, or None if
    it has no letter. Case is ignored and whatever stands between words counts
    as one gap."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letter = _is_letter()[codes]
    if not letter.any():
        return None
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    codes = np.concatenate([[0], np.where(letter, codes, 0)[kept], [0]]).astype(np.int64)
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def profile(found: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray | None:
    """Unit vector of a text with these `letter_triples`."""
    if found is None:
        return None
    triples, counts = found
    alphabet, places = np.unique(np.stack([triples >> 42, triples >> 21 & 0x1FFFFF, triples & 0x1FFFFF]),
                                 return_inverse=True)
    vectors = np.stack([_letter_vectors(int(c)) for c in alphabet], axis=1)
    first, second, third = places.reshape(3, -1)
    total = np.zeros(DIMENSIONS, np.float64)
    for at in range(0, len(triples), _BLOCK):
        part = slice(at, at + _BLOCK)
        bound = vectors[0, first[part]] * vectors[1, second[part]] * vectors[2, third[part]]
        total += counts[part].astype(np.float32) @ bound.astype(np.float32)
    return total / max(np.linalg.norm(total), 1e-12)


def expected_score(counts: np.ndarray) -> float:
    """About the cosine with its language that a text can have whose triples
    occur `counts` times. It is low for short texts and where few triples repeat."""
    length = counts.sum()
    return float(np.sqrt(min(1 - length / np.square(counts).sum(), length / (length + USUAL_TRIPLES))))


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     max_docs_per_language: int = 4000) -> tuple[list[str], np.ndarray]:
    """Languages and their unit prototypes, learnt from `labelled`.

    Of a language with more than `max_docs_per_language` texts about that many
    are used, chosen by a hash of the text. Rows without text or language are
    left out. Only one vector per language reaches the driver.
    """
    usable = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in usable.groupBy(lang).count().collect()}
    if not sizes:
        return [], np.zeros((0, DIMENSIONS))
    share = F.element_at(F.create_map(*[
        F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_docs_per_language / n))
    ]), F.col(lang))
    chosen = usable.filter(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for body, label in zip(batch[text], batch[lang]):
                vector = profile(letter_triples(body))
                if vector is not None:
                    # Whole numbers add up to the same sum in any order.
                    sums[label] = sums.get(label, 0) + np.rint(vector * 1e6).astype(np.int64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())})

    sums = (
        chosen.select(text, lang).mapInPandas(bundle, "lang string, vector array<bigint>")
        .select("lang", F.posexplode("vector").alias("at", "value"))
        .groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("vector"))
        .collect()
    )
    names = sorted(r["lang"] for r in sums)
    vectors = {r["lang"]: np.array(r["vector"], float) for r in sums}
    found = np.array([vectors[n] / max(np.linalg.norm(vectors[n]), 1e-12) for n in names])
    return names, found.reshape(len(names), DIMENSIONS)


def identify(text: Column, names: list[str], prototypes: np.ndarray) -> Column:
    """Struct of `lang`, the closest prototype's language, `score`, the cosine
    to it (0 if negative), and `expected`, the `expected_score` of the text. A text that is NULL or has no letter, and any
    text where no language was learnt, is `und` with both 0. Of equally close
    languages the first by name is taken."""

    @F.pandas_udf("lang string, score double, expected double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for body in texts:
            triples = letter_triples(body) if names else None
            vector = profile(triples)
            if vector is None:
                rows.append((UNKNOWN, 0.0, 0.0))
            else:
                cosines = prototypes @ vector
                best = int(cosines.argmax())
                rows.append((names[best], float(np.clip(cosines[best], 0.0, 1.0)), expected_score(triples[1])))
        return pd.DataFrame(rows, columns=["lang", "score", "expected"])

    return closest(text)


def keep_known_languages(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """The documents whose text resembles one of the languages that the table
    itself is labelled with, with their columns unchanged. `min_score` is the
    share of the score expected of a text that its score must reach. If no
    language is labelled, all documents with letters stay."""
    names, prototypes = learn_prototypes(docs)
    if not names:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Any text's score can be as high as CHANCE.
    least = F.greatest(min_score * F.col("_found.expected"), F.lit(CHANCE))
    return (
        docs.withColumn("_found", identify(F.col("text"), names, prototypes))
        .filter((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= least))
        .select(*docs.columns)
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the three quarters of them that
    are not held out for measuring accuracy."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    found = identify(F.col("text"), *learn_prototypes(docs.filter(~F.col("held_out"))))
    return docs.withColumn("_found", found).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")
    )
