"""Quality rules whose limits adapt to each language and source.

Every document is measured with SQL functions. Each measure's distribution is
kept per language and source as a quantile sketch. Sketches merge, so a small
source borrows the sketch of its language, and a small language that of all
documents. A limit is the median plus a multiple of the distance to the upper
quartile and a small allowance, and documents are filtered by joining them with
the limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.storage import stored
from tillsight.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
# How far above its group's usual values each measure may lie. Most texts of most
# sources have no symbols or repeats at all, so that their quartiles are equal.
ALLOWANCE = {
    "symbol_rate": 0.2,
    "shout_rate": 0.4,
    "repeat_share": 0.2,
    "dup_line_share": 0.4,
    "word_length": 0.3,
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *ALLOWANCE)


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur more than once, from a sorted array of (hash, start)."""
    def twice(w: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get(windows, j)["hash"] == w["hash"], F.lit(False))
        return same(i - 1) | same(i + 1)

    starts = F.sort_array(F.transform(F.filter(windows, twice), lambda w: w["start"]))
    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        starts, none,
        lambda a, s: F.struct(
            (a["words"] + s + WINDOW - F.greatest(a["end"], s)).alias("words"), (s + WINDOW).alias("end")
        ),
        lambda a: a["words"],
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the columns MEASURES to each row. A NULL text counts as empty: its
    counts are 0 and its rates NULL, which pass every limit. Input columns of
    these names are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = F.col("n_words")
    rate = lambda c: F.when(count > 0, c / count)
    split = (
        docs.drop(*MEASURES)
        .withColumn("_words", F.array_remove(F.split(body, SPACE), ""))
        .withColumn("_lines", lines)
    )
    windows = F.when(
        F.size("_words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("_words") - WINDOW),
            lambda i: F.xxhash64(F.slice("_words", i + 1, WINDOW)),
        ),
    )
    counted = split.withColumn("_windows", windows).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long"),
        "_shouts": F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit(""))),
        "_n_lines": F.size("_lines"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # Sorting is left out for the many texts that repeat nothing.
        "_sorted": F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform(
                "_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
            )),
        ),
    })
    return (
        counted.withColumn(
            "n_repeat_words", F.coalesce(_repeated_words(F.col("_sorted")), F.lit(0)).cast("long"))
        .withColumns({
            "symbol_rate": rate(F.col("n_symbols")),
            "shout_rate": rate(F.col("_shouts")),
            "repeat_share": rate(F.col("n_repeat_words")),
            "dup_line_share": F.when(F.col("_n_lines") > 0, F.col("n_dup_lines") / F.col("_n_lines")),
            # The mean over a few words says little.
            "word_length": F.when(count >= 50, F.col("word_chars") / count),
        })
        .drop("_words", "_lines", "_windows", "_shouts", "_n_lines", "_sorted")
    )


def adaptive_limits(measured: DataFrame, groups: tuple[str, str] = ("lang", "source"),
                    least_docs: int = 100, tolerance: float = 8.0) -> DataFrame:
    """One row per language and source with a `max_<measure>` for each rate.

    A group of fewer than `least_docs` documents uses the limits of its
    language, and a language of fewer those of all documents. NULL is a
    language and a source of its own.
    """
    lang, source = groups
    sketches = measured.groupBy(lang, source).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.kll_sketch_agg_double(m).alias(m) for m in ALLOWANCE],
    )

    def limits(level: DataFrame, prefix: str) -> list[Column]:
        def limit(m: str) -> Column:
            at = lambda q: F.kll_sketch_get_quantile_double(level[m], F.lit(q))
            usual = at(0.5) + tolerance * (at(0.75) - at(0.5))
            return F.when(F.kll_sketch_get_n_double(level[m]) > 0, usual + ALLOWANCE[m])

        return [F.struct(*[limit(m).alias(m) for m in ALLOWANCE]).alias(f"{prefix}_limits"),
                level["_n"].alias(f"{prefix}_n")]

    merged = [F.sum("_n").alias("_n"), *[F.kll_merge_agg_double(m).alias(m) for m in ALLOWANCE]]
    by_lang, overall = sketches.groupBy(lang).agg(*merged), sketches.agg(*merged)
    own = sketches.select(lang, source, *limits(sketches, "own"))
    wider = by_lang.select(F.col(lang).alias("_lang"), *limits(by_lang, "lang"))
    widest = overall.select(*limits(overall, "all")).first()["all_limits"]  # five numbers
    chosen = (
        F.when(F.col("own_n") >= least_docs, F.col("own_limits"))
        .when(F.col("lang_n") >= least_docs, F.col("lang_limits"))
        .otherwise(F.struct(*[F.lit(widest[m]).cast("double").alias(m) for m in ALLOWANCE]))
    )
    return (
        own.join(wider, F.col(lang).eqNullSafe(F.col("_lang")))
        .withColumn("_limit", chosen)
        .select(lang, source, *[F.col("_limit")[m].alias(f"max_{m}") for m in ALLOWANCE])
    )


def judge(measured: DataFrame, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Adds `base_failed` (fewer than 10 words, or over a fifth of the words
    repeated) and `kept` (passes that and every limit of its language and
    source). `measured` should be a stored table: it is read twice."""
    lang, source = groups
    limits = adaptive_limits(measured, groups).withColumnsRenamed({lang: "_lang", source: "_source"})
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.lit(True)
    for m in ALLOWANCE:
        within &= F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True))
    return (
        measured.join(
            limits,
            F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop("_lang", "_source", *[f"max_{m}" for m in ALLOWANCE])
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged,
    also where these are named like a measure."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in (*MEASURES, "base_failed", "kept")}
    judged = judge(stored(measure(docs.withColumnsRenamed(own)), "measured"))
    return judged.filter("kept").select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    measured = stored(measure(docs).select("doc_id", "lang", "source", *MEASURES), "measures")
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *ALLOWANCE,
    )
