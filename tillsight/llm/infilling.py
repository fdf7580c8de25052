"""Documents rewritten for training models to fill in the middle.

A text is cut at two places between its units (words, and single characters of
any other kind) into prefix, middle and suffix, and these are put in another order
between markers. Where a unit begins is looked up in a learned index: the places
of all units lie close to a few straight lines, so a line predicts the place and a
stored residual corrects it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SPM_PERCENT = 10, 20
MOST_OFF = 127  # largest residual, so that one fits a byte


def unit_places(text: str) -> np.ndarray:
    """Where each unit of `text` begins, in code points, and where the last one
    ends. A unit is a run of the letters A to Z in any case, or one other character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (codes | 32) - np.uint32(97) < 26
    inside = np.zeros(len(codes) + 1, bool)
    inside[1:-1] = letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


@dataclass(frozen=True)
class RankIndex:
    """Sorted numbers found by their rank, from straight lines and residuals.

    Line i covers the ranks from `firsts[i]`, starts at `levels[i]` and rises by
    `slopes[i]` per rank. No number is more than `MOST_OFF` from its line.
    """

    firsts: np.ndarray
    levels: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, values: np.ndarray) -> RankIndex:
        """Starts with one line from end to end. As long as some number is too far
        from its line, the ranks of that line are halved and get a line each."""
        n = len(values)
        firsts = np.array([0])
        while True:
            lasts = np.append(firsts[1:], n) - 1
            levels = values[firsts]
            slopes = (values[lasts] - levels) / np.maximum(lasts - firsts, 1)
            off = values - _predict(np.arange(n), np.repeat(np.arange(len(firsts)), lasts - firsts + 1), firsts, levels, slopes)
            far = np.maximum.reduceat(np.abs(off), firsts) > MOST_OFF
            if not far.any():
                return cls(firsts, levels, slopes, off.astype(np.int8))
            firsts = np.union1d(firsts, (firsts[far] + lasts[far] + 1) // 2)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        lines = np.searchsorted(self.firsts, ranks, side="right") - 1
        return _predict(ranks, lines, self.firsts, self.levels, self.slopes) + self.residuals[ranks]


def _predict(ranks: np.ndarray, lines: np.ndarray, firsts: np.ndarray, levels: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    return levels[lines] + np.rint((ranks - firsts[lines]) * slopes[lines]).astype(np.int64)


def _cuts(text: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Number of units, and the places of the cuts that `a` and `b` choose."""
    found = np.empty((len(text), 3), np.int64)
    for i, (t, x, y) in enumerate(zip(text, a, b)):
        places = unit_places(t)
        n = len(places) - 1
        found[i] = n, *RankIndex.fit(places)[np.array(sorted((x % (n + 1), y % (n + 1))))]
    return pd.DataFrame(found, columns=["units", "first", "second"])


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four random numbers below 2^32 that follow from the document and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Adds to every document:

    units: its number of units. form: `psm` (prefix, suffix, middle), `spm`
    (suffix first) or `plain` (unchanged). prefix_chars, middle_chars: lengths in
    code points, NULL if plain. infilling: the rewritten text.

    A tenth of the documents stay plain, and so do empty texts and those that
    contain a marker. NULL counts as an empty text. The choices follow from doc_id and
    `seed` alone. Input columns with these names are replaced.
    """
    added = ("units", "form", "prefix_chars", "middle_chars", "infilling")
    kept = [c for c in docs.columns if c not in added]
    text = F.coalesce("text", F.lit(""))
    first, second, whether, order = _draws(F.col("doc_id"), seed)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    form = (
        F.when((text == "") | marked | (whether % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(order % 100 < SPM_PERCENT, "spm").otherwise("psm"))
    cuts = F.pandas_udf(_cuts, "units long, first long, second long")
    cut = docs.select(*kept, form.alias("form"), cuts(text, first, second).alias("_cut"))
    begin, end, plain = F.col("_cut.first"), F.col("_cut.second"), F.col("form") == "plain"
    prefix, middle, suffix = (
        F.substring(text, F.lit(1), begin.cast("int")),
        F.substring(text, (begin + 1).cast("int"), (end - begin).cast("int")),
        F.substring(text, (end + 1).cast("int"), F.char_length(text)))
    mark = {m: F.lit(m) for m in (PREFIX, SUFFIX, MIDDLE)}
    return cut.select(
        *kept, F.col("_cut.units").alias("units"), "form",
        F.when(~plain, begin).alias("prefix_chars"), F.when(~plain, end - begin).alias("middle_chars"),
        F.when(plain, text)
        .when(F.col("form") == "psm", F.concat(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle))
        .otherwise(F.concat(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle)).alias("infilling"),
    )


def restored_text(infilling: Column, form: Column) -> Column:
    """The text that `fill_in_middle` rewrote, from its result alone."""
    def between(start: str, end: str | None) -> Column:
        after = F.substring_index(infilling, start, -1)
        return F.substring_index(after, end, 1) if end else after

    return (
        F.when(form == "plain", infilling)
        .when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
        .otherwise(F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))))


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites all documents and digests both the result and the text restored
    from it."""
    done = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("infilling", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("infilling"), F.col("form")), 256).alias("restored_sha256"))
