"""Reading an export the way the analysis notebook does.

The notebook reads the CSV with its header row, turns missing-value tokens
into NULL and infers each column's type from its values; it then turns the
text margin into percentage points. Here the inference is one distributed
aggregation (does every non-NULL value of a column look like an integer, or
like a number?) whose single result row decides the casts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import INTEGER_TEXT, strip_percent

# The missing-value tokens pandas' CSV reader recognises by default.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Numbers as the notebook's reader accepts them (sign, digits, point, exponent).
FLOAT_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def read_inferred_csv(spark: SparkSession, path: str, na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """CSV with a header row: all columns read as text, tokens to NULL, then
    types inferred as in `infer_types`."""
    text = spark.read.options(header=True, inferSchema=False, escape='"', multiLine=True, lineSep="\n").csv(path)
    return infer_types(text, na_tokens)


def missing_tokens_to_null(df: DataFrame, na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    return df.select(*[
        F.when(~F.col(f"`{c}`").isin(*na_tokens), F.col(f"`{c}`")).alias(c) for c in df.columns
    ])


def infer_types(text: DataFrame, na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Tokens to NULL, then each all-integer column to bigint, each all-numeric
    column to double; other columns stay text."""
    clean = missing_tokens_to_null(text, na_tokens)
    checks = []
    for i, c in enumerate(clean.columns):
        v = F.col(f"`{c}`")
        checks.append(F.bool_and(F.coalesce(v.rlike(INTEGER_TEXT), F.lit(True))).alias(f"i{i}"))
        checks.append(F.bool_and(F.coalesce(v.rlike(FLOAT_TEXT), F.lit(True))).alias(f"f{i}"))
    verdict = clean.agg(*checks).first()
    cols = []
    for i, c in enumerate(clean.columns):
        v = F.col(f"`{c}`")
        if verdict[f"i{i}"]:
            cols.append(v.cast("bigint").alias(c))
        elif verdict[f"f{i}"]:
            cols.append(v.cast("double").alias(c))
        else:
            cols.append(v.alias(c))
    return clean.select(*cols)


def notebook_frame(raw: DataFrame, header_rows, margin: str = "margin_pct",
                   na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """A landed export read as the notebook reads its CSV: the header rows
    (`header_rows` is a predicate Column) are taken as the header, types are
    inferred, and the text margin becomes a double in percentage points."""
    body = raw.filter(~header_rows)
    with_margin = body.withColumn(margin, strip_percent(F.col(margin)))
    return infer_types(with_margin, na_tokens)
