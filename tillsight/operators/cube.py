"""The dashboard's sales cube: every total that its filters can ask for."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.measures import rounded

# Dimension and the flag that tells its total from a cell of missing values.
DIMENSIONS = {
    "order_date": "all_dates", "shift_bucket": "all_shifts", "item_cat": "all_categories", "in_or_out": "all_channels",
}


# Sort orders of the dimensions. Every choice of dimensions is the start of one.
SORT_ORDERS = (
    ("order_date", "shift_bucket", "item_cat", "in_or_out"),
    ("shift_bucket", "item_cat", "in_or_out"),
    ("item_cat", "in_or_out", "order_date"),
    ("in_or_out", "order_date", "shift_bucket"),
    ("order_date", "item_cat"),
    ("shift_bucket", "in_or_out"),
)


def dashboard_cube(sales: DataFrame) -> DataFrame:
    """Orders, units, revenue and profit for every combination of date, shift,
    category and channel, and for every total over any of them.

    A dimension that a cell adds up over is NULL and has its flag set; a NULL
    with the flag unset is a real missing value. An order counts once in each
    cell it touches, so orders don't add up over cells.

    Spark's own CUBE would copy every line sixteen times into the shuffle that
    counts distinct orders. Here lines are dealt by order first. Sorting an
    order's lines by some dimensions tells which line is its first in a cell,
    and that line alone counts the order. So the sixteen copies of a line go
    straight into the cells' partial sums: they are neither kept nor shuffled.
    Lines without an order id are dealt by line id.
    """
    dims = list(DIMENSIONS)
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sales.select(
        F.coalesce("order_id", "row_id", F.lit("")).alias("_deal"), F.col("order_id").isNotNull().alias("_ordered"),
        *dims, "quantity", "revenue", "contribution",
    ).repartition(parts, "_deal")
    lines = dealt.groupBy("_deal", "_ordered", *dims).agg(*_sums())
    for i, by in enumerate(SORT_ORDERS):
        in_order = Window.partitionBy("_deal", "_ordered").orderBy(*by)
        lines = lines.withColumn("_before", F.lag(F.struct(*by)).over(in_order)).withColumn(
            f"_shared{i}", _shared_start(by)).drop("_before")
    cells = F.array(*[
        F.struct(
            *[
                column
                for (dim, flag), total in zip(DIMENSIONS.items(), totals)
                for column in ((F.lit(None) if total else F.col(dim)).alias(dim), F.lit(total).alias(flag))
            ],
            (F.col("_ordered") & _first_in_cell({d for d, total in zip(dims, totals) if not total})).alias("_counts"))
        for totals in product((False, True), repeat=len(dims))
    ])
    return lines.select("quantity", "revenue", "contribution", F.explode(cells).alias("_cell")).select(
        "quantity", "revenue", "contribution", "_cell.*",
    ).groupBy(*dims, *DIMENSIONS.values()).agg(
        F.count_if("_counts").alias("orders"),
        F.sum("quantity").cast("double").alias("units_sold"),
        rounded(F.sum("revenue")).alias("revenue"),
        rounded(F.sum("contribution")).alias("profit"),
    )


def _shared_start(by: tuple[str, ...]) -> Column:
    """How many of the first dimensions in `by` a line shares with the line
    before it; -1 for an order's first line."""
    shared = F.when(F.col("_before").isNull(), -1)
    for n, dim in enumerate(by):
        shared = shared.when(~F.col(f"_before.{dim}").eqNullSafe(F.col(dim)), n)
    return shared.otherwise(len(by))


def _first_in_cell(chosen: set[str]) -> Column:
    """Whether a line is its order's first with its values of `chosen`."""
    i = next(i for i, by in enumerate(SORT_ORDERS) if set(by[:len(chosen)]) == chosen)
    return F.col(f"_shared{i}") < len(chosen)


def _sums():
    return [F.sum(c).cast("decimal(28,4)").alias(c) for c in ("quantity", "revenue", "contribution")]
