"""Load audits and grain checks for the landed export and the typed fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.keys import distinct_counts
from tillsight.functions.measures import rounded
from tillsight.operators.enrichment import shift_of


def table_shape(df: DataFrame) -> DataFrame:
    """Rows and columns of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows_loaded"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def raw_load_audit(raw: DataFrame) -> DataFrame:
    """Rows, columns, distinct line ids and distinct orders of a landed export,
    before any cleaning."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.lit(len(raw.columns)).cast("int").alias("n_columns"),
    ).crossJoin(distinct_counts(raw, distinct_row_id="row_id", distinct_orders="order_id"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name and the
    number of non-NULL values. All counts come from one aggregation pass; the
    names and types come from the schema."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("ordinal_position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def typed_load_summary(sales: DataFrame) -> DataFrame:
    totals = sales.agg(F.count(F.lit(1)).alias("line_rows"), F.sum("quantity").cast("double").alias("items_sold"))
    return totals.crossJoin(distinct_counts(sales, distinct_row_id="row_id", orders="order_id")).select(
        "line_rows", "distinct_row_id", "orders", "items_sold")


def grain_check(sales: DataFrame) -> DataFrame:
    """Rows against distinct line ids, orders and order-item pairs. The pair is
    the text order_id '-' item_id, NULL when either part is NULL."""
    return sales.agg(F.count(F.lit(1)).alias("rows")).crossJoin(distinct_counts(
        sales, distinct_row_id="row_id", distinct_orders="order_id",
        order_item_pairs=F.concat("order_id", F.lit("-"), "item_id")))


def conflicting_row_ids(sales: DataFrame) -> DataFrame:
    """Line ids on more than one fact row, with how many distinct versions.

    Distinct versions are counted by first grouping on every column (grouping
    treats NULLs as equal), then on row_id; both steps combine map-side.
    """
    versions = sales.filter(F.col("row_id").isNotNull()).groupBy(*sales.columns).agg(
        F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("row_id")
        .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("lines") > 1)
    )


# What a money value and a margin may be off by, from rounding at the till.
MONEY_TOLERANCE, MARGIN_TOLERANCE = "0.01", "0.0001"


def _derived_rules() -> dict[str, tuple[Column, Column]]:
    """Per supplied column: whether a line can be checked, and whether its value
    disagrees with the line's own other values. Ratios are compared as products,
    which are exact."""
    quantity, price, revenue, unit_cost, cost, contribution, margin = map(F.col, (
        "quantity", "item_price", "revenue", "unit_cost", "total_cost", "contribution", "margin_pct"))
    money, share = (F.lit(t).cast("decimal(4,4)") for t in (MONEY_TOLERANCE, MARGIN_TOLERANCE))
    weekday, shift = F.date_format("order_date", "EEEE"), shift_of(F.col("order_hour"))
    filled = lambda *names: reduce(Column.__and__, [F.col(n).isNotNull() for n in names])
    return {
        "revenue": (filled("revenue", "quantity", "item_price"), F.abs(revenue - quantity * price) > money),
        "total_cost": (filled("total_cost", "quantity", "unit_cost"), F.abs(cost - quantity * unit_cost) > money),
        "contribution": (filled("contribution", "revenue", "total_cost"), F.abs(contribution - (revenue - cost)) > money),
        "margin_pct": (filled("margin_pct", "contribution", "revenue") & (revenue != 0),
                       F.abs(margin * revenue - contribution) > share * F.abs(revenue)),
        "day_of_week": (filled("day_of_week", "order_date"), F.col("day_of_week") != weekday),
        "shift_bucket": (filled("shift_bucket", "order_hour"), F.col("shift_bucket") != shift),
    }


def derived_value_audit(sales: DataFrame) -> DataFrame:
    """One row per supplied column that follows from others: lines checked, lines
    that disagree, and the revenue of these."""
    rules = _derived_rules()
    found = sales.agg(*[
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(check).alias("lines_checked"),
            F.count_if(check & wrong).alias("lines_failed"),
            rounded(F.coalesce(F.sum(F.when(check & wrong, F.col("revenue"))), F.lit(0))).alias("revenue_affected"),
        ).alias(rule)
        for rule, (check, wrong) in rules.items()
    ])
    return found.select(F.inline(F.array(*map(F.col, rules))))


def lines_breaking_rules(sales: DataFrame) -> DataFrame:
    """The lines behind `derived_value_audit`: one row per line and rule it breaks."""
    broken = F.array(*[F.when(check & wrong, F.lit(rule)) for rule, (check, wrong) in _derived_rules().items()])
    return sales.select(F.explode(F.array_compact(broken)).alias("rule"), *sales.columns)


def lines_per_order(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("items_in_order"))
        .orderBy(F.desc("items_in_order"))
    )


def order_size_histogram(sales: DataFrame) -> DataFrame:
    per_order = (
        sales.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("items_in_order"))
    )
    return (
        per_order.groupBy("items_in_order")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("items_in_order")
    )


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """A quick look: any n rows, or the first n in `order_by` order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
