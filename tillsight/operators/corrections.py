"""What later exports change in the fact: restated days, late re-exports, the
history of each line, and one clean version per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.keys import key_hash, split_by_keys
from tillsight.functions.measures import exact_ratio, rounded
from tillsight.sources.pos_export import is_header_row, line_types_cleanly, parsed_field, typed_sales


def restated_daily_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines, revenue and profit of every date in two versions of the fact, and
    the difference. A line whose date was corrected leaves its old date and
    counts on the new one. Both versions go through one aggregate, whose
    partial sums are all that is shuffled."""
    both = before.select("order_date", "revenue", "contribution", F.lit(False).alias("_after")).unionByName(
        after.select("order_date", "revenue", "contribution", F.lit(True).alias("_after")))
    later = F.col("_after")

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0).cast("decimal(28,4)"))

    days = both.groupBy("order_date").agg(
        F.count_if(~later).alias("lines_before"), F.count_if(later).alias("lines_after"),
        total("revenue", ~later).alias("r0"), total("revenue", later).alias("r1"),
        total("contribution", ~later).alias("p0"), total("contribution", later).alias("p1"),
    )
    return days.select(
        "order_date", "lines_before", "lines_after",
        rounded("r0").alias("revenue_before"), rounded("r1").alias("revenue_after"),
        rounded(F.col("r1") - F.col("r0")).alias("revenue_change"),
        rounded("p0").alias("profit_before"), rounded("p1").alias("profit_after"),
        rounded(F.col("p1") - F.col("p0")).alias("profit_change"),
    ).orderBy(F.asc_nulls_last("order_date"))


def reexport_lateness(reexports: DataFrame, fact: DataFrame) -> DataFrame:
    """Per re-export (`exported_at`): its lines, the lines that fail typing, the
    line ids that `fact` lacks, and how many days after the sale its lines came.

    `reexports` has the 21 landed columns and `exported_at`. Days count from
    the sale date to the export's calendar date, negative if the sale is dated
    later.
    """
    line, typed = ~is_header_row(), line_types_cleanly()
    days = F.when(line & typed, F.date_diff(F.to_date("exported_at"), parsed_field("order_date")))
    summary = reexports.groupBy("exported_at").agg(
        F.count_if(line).alias("lines"),
        F.count_if(line & ~typed).alias("rejected_lines"),
        rounded(exact_ratio(F.sum(days), F.count(days))).alias("avg_days_late"),
        F.max(days).alias("max_days_late"),
    )
    new = (
        reexports.filter(line & typed & F.col("row_id").isNotNull()).select("exported_at", "row_id").distinct()
        .join(fact.select("row_id"), "row_id", "left_anti")
        .groupBy("exported_at").agg(F.count(F.lit(1)).alias("new_row_ids"))
    )
    return summary.join(new, "exported_at", "left").select(
        "exported_at", "lines", "rejected_lines", F.coalesce("new_row_ids", F.lit(0)).alias("new_row_ids"),
        "avg_days_late", "max_days_late",
    ).orderBy("exported_at")


def line_history(fact: DataFrame, reexports: DataFrame) -> DataFrame:
    """Every version of each sales line, with the re-exported line that opened
    it (`from_line`, `valid_from`) and the one that closed it (`to_line`,
    `valid_to`); NULL means the first load, or a version that is still valid.

    `reexports` holds typed lines with `reexport_line_id` and `exported_at`. A
    re-exported line that repeats the only valid version changes nothing; any
    other closes all valid versions of its row_id and opens one. After the
    first, the valid version always equals the latest re-exported line, so it
    is enough to compare each with the one before. Lines without a row_id never
    close. Loaded lines that no re-export names are not shuffled.
    """
    columns = fact.columns
    keyed = reexports.filter(F.col("row_id").isNotNull())
    in_order = Window.partitionBy("row_id").orderBy("reexport_line_id")
    content = F.struct(*columns)
    named, others = split_by_keys(fact, "row_id", keyed.select(key_hash("row_id")))
    # The loaded versions of a row_id: how many, and one of them.
    loaded = (
        named.join(keyed.select("row_id").distinct(), "row_id", "left_semi")
        .groupBy("row_id").agg(F.count(F.lit(1)).alias("_loaded"), F.min(content).alias("_version"))
    )
    previous = F.lag(content).over(in_order)
    unchanged = F.when(F.row_number().over(in_order) > 1, content.eqNullSafe(previous)).otherwise(
        F.coalesce((F.col("_loaded") == 1) & content.eqNullSafe(F.col("_version")), F.lit(False)))
    opened = (
        keyed.join(loaded, "row_id", "left").withColumn("_unchanged", unchanged).filter(~F.col("_unchanged"))
        .select(
            *columns, F.col("reexport_line_id").alias("from_line"), F.col("exported_at").alias("valid_from"),
            F.lead("reexport_line_id").over(in_order).alias("to_line"),
            F.lead("exported_at").over(in_order).alias("valid_to"))
    )
    never = [F.lit(None).cast("bigint"), F.lit(None).cast("timestamp_ntz")]
    closing = opened.groupBy("row_id").agg(F.min(F.struct("from_line", "valid_from")).alias("_close"))
    first = [*columns, never[0].alias("from_line"), never[1].alias("valid_from")]
    still = [never[0].alias("to_line"), never[1].alias("valid_to")]
    return (
        named.join(closing, "row_id", "left").select(
            *first, F.col("_close.from_line").alias("to_line"), F.col("_close.valid_from").alias("valid_to"))
        .unionByName(opened)
        .unionByName(others.select(*first, *still))
        .unionByName(reexports.filter(F.col("row_id").isNull()).select(
            *columns, F.col("reexport_line_id").alias("from_line"), F.col("exported_at").alias("valid_from"), *still))
    )


def typed_reexports(landed_lines: DataFrame) -> DataFrame:
    """The typed lines of landed re-exports, header rows and failures left out."""
    return typed_sales(landed_lines.filter(~is_header_row()), ("reexport_line_id", "exported_at"))


MISSING_TEXT = ("", "N/A")


def tidy_text(sales: DataFrame) -> DataFrame:
    """Removes spaces around every text, turns empty text and N/A into NULL,
    and puts the channel in lower case. Nothing else changes."""
    tidy = []
    for name, kind in sales.dtypes:
        column = F.col(name)
        if kind == "string":
            column = F.trim(column)
            column = F.when(~column.isin(*MISSING_TEXT), F.lower(column) if name == "in_or_out" else column)
        tidy.append(column.alias(name))
    return sales.select(*tidy)


def one_version_per_line(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits the fact into lines to keep and lines in doubt. Equal lines of a
    row_id become one. Where different lines share a row_id nothing tells which
    is right, so all of them are in doubt. Lines without a row_id are kept.

    Most row_ids have one line. Only hashes of the ids are shuffled to find the
    others, and then only the lines of these."""
    columns = sales.columns
    repeated = (
        sales.filter(F.col("row_id").isNotNull()).groupBy(key_hash("row_id"))
        .agg(F.count(F.lit(1)).alias("_lines")).filter("_lines > 1"))
    keyed, single = split_by_keys(sales, "row_id", repeated)
    # The same line has the same smallest and largest version; both are found
    # by one aggregate that combines before its shuffle.
    versions = keyed.groupBy("row_id").agg(
        F.min(F.struct(*columns)).alias("_low"), F.max(F.struct(*columns)).alias("_high"))
    agree = F.col("_low").eqNullSafe(F.col("_high"))
    kept = versions.filter(agree).select("_low.*").unionByName(single)
    return kept, keyed.join(versions.filter(~agree).select("row_id"), "row_id", "left_semi")
