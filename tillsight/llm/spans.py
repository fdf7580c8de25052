"""Removing passages that repeat across documents.

A window slides over each text's sentences. Every run of several short
sentences or of RUN_LENGTH words is hashed, equal runs are found by a join over
the whole corpus, and sentences that lie in a run which occurred before are
removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.storage import stored
from tillsight.sources.tables import read_table

RUN_SENTENCES = 3
RUN_WORDS = 12
# Any MOST_WORDS places in a row hold a cut that depends on them and on the
# CONTEXT - 1 words before alone. So a run of RUN_LENGTH words is found in every
# repeated passage of MOST_WORDS + CONTEXT - 1 + RUN_LENGTH = 51 words.
MOST_WORDS = 16
CONTEXT = 4
RUN_LENGTH = 32
# Letters of scripts that put no space between words: Thai, Lao, Burmese, Khmer,
# Japanese and Chinese. Each is cut and hashed as a word but counts as half of one.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
            "\uff66-\uff9f\U00020000-\U0003ffff")
WORD = re.compile(rf"(?:[{UNSPACED}][^\s\w{UNSPACED}]*|[^\s{UNSPACED}]+)\s*")
SENTENCE_END = re.compile(rf"[.!?。！？｡][」』）]*(?=\s|\Z|[{UNSPACED}])|\n")
_UNSPACED = re.compile(f"[{UNSPACED}]")


class Cuts(NamedTuple):
    """A text's words in lower case, where each starts in the text (and the
    text's end), the length up to each in half words, and the numbers of the
    words before which it is cut: `ends` at ends of sentences only, `cuts` also
    inside long ones. Both have 0 and the number of words."""

    words: list[str]
    offsets: np.ndarray
    total: np.ndarray
    ends: np.ndarray
    cuts: np.ndarray


def _cuts_inside(words: list[str], ends: np.ndarray) -> list[int]:
    """Cuts inside sentences: behind the word with the least hash of its last
    CONTEXT words, for every MOST_WORDS in a row of which none ends a sentence."""
    ended = np.searchsorted(ends, np.arange(len(words) + 1), "right")
    inside = np.flatnonzero(ended[MOST_WORDS:] == ended[:-MOST_WORDS])
    if not len(inside):
        return []
    single = np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)
    rank, mixed = np.full(len(words), np.iinfo(np.uint64).max), np.uint64(0)
    for i in range(CONTEXT):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + single[i : len(words) - CONTEXT + 1 + i]
    rank[CONTEXT - 1 :] = mixed
    windows = np.lib.stride_tricks.sliding_window_view(rank[::-1], MOST_WORDS)[::-1][inside]
    last = inside + MOST_WORDS - 1 - windows.argmin(axis=1)
    found, least = [-1], -1
    for start, at, value in zip(inside.tolist(), last.tolist(), rank[last].tolist()):
        # In text that repeats itself a cut serves as long as it is in reach.
        if found[-1] < start or value != least:
            found.append(at)
            least = value
    return [at + 1 for at in found[1:]]


def cut_text(text: str) -> Cuts:
    found = WORD.findall(text)
    words = list(map(str.strip, map(str.lower, found)))
    offsets = len(text) - np.cumsum([0, *map(len, reversed(found))])[::-1]
    sizes = [1 if _UNSPACED.match(w) else 2 for w in found] if _UNSPACED.search(text) else [2] * len(found)
    at = np.searchsorted(offsets[:-1], [m.start() for m in SENTENCE_END.finditer(text)], "right")
    ends = sorted({0, len(words), *at.tolist()})
    cuts = sorted({*ends, *_cuts_inside(words, at)})
    offsets[0] = 0
    return Cuts(words, offsets, np.cumsum([0, *sizes]), np.array(ends), np.array(cuts))


def sentences(text: str) -> list[str]:
    """The text cut into sentences that give it back when joined. A sentence
    ends behind `.`, `!`, `?` or `。` or at a line break. Longer ones than MOST_WORDS
    are cut at places that the words around them decide, so that a passage is
    cut alike wherever it stands."""
    return _parts(text, cut_text(text)) or [text] * bool(text)


def _parts(text: str, places: Cuts) -> list[str]:
    return [text[places.offsets[a] : places.offsets[b]] for a, b in zip(places.cuts, places.cuts[1:])]


def runs(text: Cuts) -> tuple[np.ndarray, np.ndarray, int]:
    """First words and ends of the runs, and how many of them go forward.

    From every cut the shortest run goes forward that has RUN_LENGTH words, or
    RUN_SENTENCES sentences and RUN_WORDS words. To every end of a sentence
    one of RUN_LENGTH words leads up, for the last sentences of a passage."""
    total = text.total
    beyond = len(total)
    long = np.searchsorted(total, total[text.cuts] + 2 * RUN_LENGTH)
    ends = np.append(text.ends, [beyond] * RUN_SENTENCES)
    short = np.maximum(np.searchsorted(text.ends, text.cuts, "right") + RUN_SENTENCES - 1,
                       np.searchsorted(text.ends, np.searchsorted(total, total[text.cuts] + 2 * RUN_WORDS)))
    stop = np.minimum(long, ends[np.minimum(short, len(ends) - 1)])
    start = np.searchsorted(total, total[text.ends] - 2 * RUN_LENGTH, "right") - 1
    ahead, behind = stop < beyond, start >= 0
    return (np.concatenate([text.cuts[ahead], start[behind]]), np.concatenate([stop[ahead], text.ends[behind]]),
            int(ahead.sum()))


def run_hashes(body: str) -> np.ndarray:
    """Hashes of a text's runs. Case and white space don't count. Runs forward
    equal only runs forward, as both kinds can cover the same words."""
    text = cut_text(body)
    starts, stops, ahead = runs(text)
    hashes = [xxhash.xxh3_64_intdigest(" ".join(text.words[a:b]), seed=int(i >= ahead))
              for i, (a, b) in enumerate(zip(starts.tolist(), stops.tolist()))]
    return np.array(hashes, np.uint64).view(np.int64)


def drop_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with the repeated passages cut out of `text`, and `n_removed`,
    the number of sentences removed; a column of that name is replaced.

    Of equal runs the first is kept, by doc_id (NULL first) and place in the
    text. No row is dropped: a copy of an earlier document keeps an empty text.
    NULL stays NULL. Rows that repeat both id and text count as one document
    and keep the same sentences.
    """
    names = [c for c in docs.columns if c != "n_removed"]
    row_id = [F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_id")]

    def hash_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(runs=[run_hashes(t) for t in batch.pop("text")])

    kind = docs.schema[doc_id].dataType.simpleString()
    hashed = stored(
        docs.filter(F.col(text).isNotNull()).select(*row_id, F.col(text).alias("text"))
        .mapInPandas(hash_runs, f"id {kind}, text_id bigint, runs array<bigint>"), "sentence_runs")
    places = hashed.select("id", "text_id", F.posexplode("runs").alias("at", "run"))
    place = F.struct("id", "text_id", "at")
    repeated = stored(
        places.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("_last"))
        .filter("first < _last").select("run", "first"), "repeated_runs")
    later = places.join(repeated, "run").filter(place > F.col("first")).groupBy("id", "text_id").agg(
        F.collect_set("at").alias("_starts"))
    later = stored(later, "later_runs")

    @F.pandas_udf("text string, n_removed bigint")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for body, found in zip(texts, starts):
            if found is None:
                rows.append((body, 0))
                continue
            places = cut_text(body)
            parts = _parts(body, places)
            first, end, _ = runs(places)
            gone = np.zeros(len(parts) + 1, np.int64)
            # Sentences that lie in a run as a whole.
            first = np.searchsorted(places.cuts, first[found])
            end = np.searchsorted(places.cuts, end[found], "right") - 1
            np.add.at(gone, first[first < end], 1)
            np.add.at(gone, end[first < end], -1)
            kept = np.cumsum(gone[:-1]) == 0
            rows.append(("".join(p for p, k in zip(parts, kept) if k), int((~kept).sum())))
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    same_row = F.col("_id").eqNullSafe(F.col(doc_id)) & (F.col("_text_id") == F.xxhash64(text))
    matched = docs.select(*names).join(
        later.withColumnsRenamed({"id": "_id", "text_id": "_text_id"}), same_row, "left")
    return matched.withColumn("_cut", cut(F.col(text), F.col("_starts"))).select(
        *[F.col("_cut.text").alias(c) if c == text else F.col(c) for c in names], "_cut.n_removed")


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """The documents without the passages that an earlier one has, in their own
    columns. `n_chars` is counted anew; documents left empty go."""
    found = drop_repeated_spans(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    return found.filter(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


def dedupe_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return drop_repeated_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
