"""Landing and typing of till exports (the raw point-of-sale line table).

A till export arrives as 21 untyped text columns. Each export file starts with
a header row and more header rows can appear inside, so landing is followed by
header removal and strict typing. Lines with a field that cannot be typed are
kept out of the fact and reported, field by field, in a quarantine table.

Everything here is a narrow transformation (scan, filter, project): it runs in
the scan stage with no shuffle and scales linearly with the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.parsing import (
    MONEY,
    parse_day_first_date,
    parse_decimal,
    parse_int,
    parse_percent_fraction,
    parses_or_null,
    strip_percent,
)

# The export's columns, in file order.
LANDING_COLUMNS = (
    "row_id", "order_id", "created_at", "order_date", "order_hour", "shift_bucket",
    "day_of_week", "cust_name", "in_or_out", "item_id", "sku", "item_name", "item_cat",
    "item_size", "quantity", "item_price", "revenue", "unit_cost", "total_cost",
    "contribution", "margin_pct",
)
LANDING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LANDING_COLUMNS])

# A header row repeats the column names as values; these three columns are the
# ones checked, as they can never hold their own name in a real line.
HEADER_PROBE_COLUMNS = ("quantity", "item_price", "revenue")

MONEY_COLUMNS = ("quantity", "item_price", "revenue", "unit_cost", "total_cost", "contribution")

# The typed fact: created_at is dropped, everything else keeps its position.
FACT_COLUMNS = tuple(c for c in LANDING_COLUMNS if c != "created_at")
TYPED_COLUMNS = ("order_date", "order_hour") + MONEY_COLUMNS + ("margin_pct",)


def read_raw_csv(spark: SparkSession, path: str, header: bool = False, line_end: str = "\n") -> DataFrame:
    """Lands CSV exports as 21 text columns, by position, with no inference.

    Fields come back as they were written, with their commas, doubled quotes,
    line breaks and white space; an empty field is NULL. As a field may hold
    line breaks, Spark reads each file in one task: exports should come as many
    files. Lines end with a line feed, or with `line_end`.
    """
    return spark.read.schema(LANDING_SCHEMA).options(
        header=header, escape='"', multiLine=True, lineSep=line_end).csv(path)


def write_csv_exports(rows: DataFrame, path: str, header: bool = False, lines_per_file: int = 100_000) -> None:
    """Writes rows of text as CSV files in a new folder, in the form that
    `read_raw_csv` reads. NULL and empty text both become an empty field. With
    `header`, every file starts with the column names. No file has more than
    `lines_per_file` lines, as each is read in one task."""
    rows.write.options(
        header=header, maxRecordsPerFile=lines_per_file,
        escape='"', nullValue="", emptyValue="", lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def landed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 21 export columns of an already landed table, as text. They are
    taken by position, whatever their names; only the columns named in `keep`
    don't count, and are carried along."""
    numbered = df.toDF(*[c if c in keep else f"_{i}" for i, c in enumerate(df.columns)])
    fields = [c for c in numbered.columns if c not in keep][:len(LANDING_COLUMNS)]
    return numbered.select(
        *[F.col(f).cast("string").alias(c) for f, c in zip(fields, LANDING_COLUMNS, strict=True)], *keep)


def is_header_row() -> Column:
    """True for header rows; a NULL probe never matches (never NULL itself)."""
    hit = None
    for c in HEADER_PROBE_COLUMNS:
        cond = F.col(c) == F.lit(c)
        hit = cond if hit is None else hit | cond
    return F.coalesce(hit, F.lit(False))


def find_header_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(is_header_row())


def drop_header_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(~is_header_row())


def _parsed() -> dict[str, Column]:
    parsed = {
        "order_date": parse_day_first_date(F.col("order_date")),
        "order_hour": parse_int(F.col("order_hour")),
        "margin_pct": parse_percent_fraction(F.col("margin_pct")),
    }
    for c in MONEY_COLUMNS:
        parsed[c] = parse_decimal(F.col(c), MONEY)
    return parsed


def _field_ok() -> dict[str, Column]:
    parsed = _parsed()
    ok = {c: parses_or_null(F.col(c), parsed[c]) for c in TYPED_COLUMNS if c != "margin_pct"}
    ok["margin_pct"] = parses_or_null(strip_percent(F.col("margin_pct")), parsed["margin_pct"])
    return ok


def parsed_field(name: str) -> Column:
    """The typed value of one field of a landed line, NULL if it doesn't parse."""
    return _parsed()[name]


def line_types_cleanly() -> Column:
    ok = _field_ok()
    cond = None
    for c in TYPED_COLUMNS:
        cond = ok[c] if cond is None else cond & ok[c]
    return cond


def typed_sales(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Types header-free export lines into the 20-column sales fact.

    Lines with any field that does not parse are left out (see
    `untypable_fields`); NULL fields stay NULL. Text columns are copied as
    they are and nothing is deduplicated. Columns named in `keep` (such as a
    line's position in its export) are carried along after the fact columns.
    """
    parsed = _parsed()
    return rows.filter(line_types_cleanly()).select(
        *[parsed[c].alias(c) if c in parsed else F.col(c) for c in FACT_COLUMNS], *keep
    )


def untypable_fields(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (line, field) whose non-NULL text does not parse, with the
    columns named in `keep`."""
    ok = _field_ok()
    failures = F.array(*[
        F.when(~ok[c], F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in TYPED_COLUMNS
    ])
    return (
        rows.filter(~line_types_cleanly())
        .select("row_id", *keep, F.inline(F.filter(failures, lambda x: x.isNotNull())))
        .select("row_id", "column_name", "value", *keep)
    )


def sales_fact(raw: DataFrame) -> DataFrame:
    """Landed export -> typed sales fact, as one lazy narrow plan."""
    return typed_sales(drop_header_rows(landed(raw)))
