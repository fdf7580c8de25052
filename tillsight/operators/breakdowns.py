"""Grouped KPI reports over the typed sales fact.

Every report here is one `groupBy(keys).agg(measures)`. The one distinct count
(orders) is planned by Spark as a two-level aggregation whose first shuffle is
keyed on (keys, order_id), so a hot group such as one best-selling stock code
is spread over many tasks; the sums are combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.measures import (
    exact_ratio,
    measure,
    revenue_sum,
    rounded,
)

ITEM = ("item_name", "item_cat", "item_size")
KPI = ("orders", "items_sold", "revenue", "profit", "margin_pct")


def breakdown(
    sales: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Groups the fact by `keys` (NULL is a group of its own) and computes the
    named measures. `order_by` sorts the small aggregated result."""
    out = sales.groupBy(*keys).agg(*[measure(m) for m in measures])
    return out.orderBy(*order_by) if order_by else out


def core_kpis(sales: DataFrame) -> DataFrame:
    return sales.agg(*[measure(m) for m in (
        "total_orders", "total_items_sold", "total_revenue", "total_cost", "total_profit",
        "gross_margin_pct", "avg_order_value", "avg_items_per_order")])


def baseline_kpis(sales: DataFrame) -> DataFrame:
    """Revenue, cost, contribution and margin used as the pricing baseline;
    sums over no values are 0."""
    r = F.coalesce(F.sum("revenue"), F.lit(0))
    c = F.coalesce(F.sum("contribution"), F.lit(0))
    return sales.agg(
        rounded(r).alias("revenue"),
        rounded(F.coalesce(F.sum("total_cost"), F.lit(0))).alias("cost"),
        rounded(c).alias("contribution"),
        rounded(exact_ratio(c, r, percent=True)).alias("overall_margin_pct"),
    )


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["day_of_week"], KPI, [F.desc_nulls_first("revenue")])


def sales_by_shift(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["shift_bucket"], KPI, [F.desc_nulls_first("revenue")])


def sales_by_category(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["item_cat"], KPI, [F.desc_nulls_first("revenue")])


def sales_by_shift_category(sales: DataFrame) -> DataFrame:
    return breakdown(
        sales, ["shift_bucket", "item_cat"], KPI + ("avg_order_value",),
        [F.asc_nulls_last("shift_bucket"), F.desc_nulls_first("revenue")],
    )


def size_pricing(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["item_size"], KPI + ("avg_price_per_item",),
                     [F.desc_nulls_first("revenue")])


def channel_behavior(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["in_or_out"], KPI + ("avg_order_value", "avg_items_per_order"),
                     [F.desc_nulls_first("revenue")])


def peak_hours(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["order_hour"], KPI + ("avg_order_value",),
                     [F.desc_nulls_first("orders")])


def product_profitability(sales: DataFrame) -> DataFrame:
    return breakdown(
        sales, ITEM, ("units_sold", "revenue", "profit", "margin_pct", "profit_per_unit"),
        [F.desc_nulls_first("profit")],
    )


def profit_by_hour(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["order_hour"], ("orders", "revenue", "profit", "margin_pct"),
                     [F.desc_nulls_first("profit")])


def category_investment_map(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["item_cat"], ("orders", "units", "revenue", "profit", "margin_pct"),
                     [F.desc_nulls_first("profit")])


def size_strategy(sales: DataFrame) -> DataFrame:
    return breakdown(
        sales, ["item_size"], ("orders", "units", "revenue", "profit", "margin_pct", "avg_price"),
        [F.desc_nulls_first("profit")],
    )


def category_summary(sales: DataFrame) -> DataFrame:
    return breakdown(
        sales, ["item_cat"],
        ("orders", "units_sold", "revenue", "total_cost", "profit", "margin_pct", "avg_order_value"),
        [F.desc_nulls_first("profit")],
    )


def weekday_hour_heatmap(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["day_of_week", "order_hour"],
                     ("orders", "revenue", "avg_order_value"))


def channel_by_shift(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["shift_bucket", "in_or_out"],
                     ("orders", "items_sold", "revenue", "avg_order_value", "avg_items_per_order"))


def daily_category_kpis(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["order_date", "item_cat"], KPI)


def item_daily_sales(sales: DataFrame) -> DataFrame:
    return breakdown(sales, ["order_date", "sku"], ("units_sold", "revenue", "profit", "avg_price"))


def category_hour_margin(sales: DataFrame) -> DataFrame:
    """Orders, revenue, profit and margin for every (category, hour) cell, to
    see at which hours each category's margin is thin."""
    return breakdown(sales, ["item_cat", "order_hour"], ("orders", "revenue", "profit", "margin_pct"))


def daily_drivers(sales: DataFrame) -> DataFrame:
    return breakdown(
        sales, ["order_date"],
        ("orders", "items_sold", "revenue", "profit", "avg_order_value",
         "avg_items_per_order", "avg_price_per_item"),
        [F.asc_nulls_last("order_date")],
    )


def _chart_sums(sales: DataFrame, key: str, sums: dict[str, str], order: Column) -> DataFrame:
    """Notebook-style grouping: NULL keys dropped, unrounded sums, 0 for none."""
    return (
        sales.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.coalesce(F.sum(src), F.lit(0)).cast("double").alias(out) for out, src in sums.items()])
        .orderBy(order)
    )


def category_contribution(sales: DataFrame) -> DataFrame:
    return _chart_sums(sales, "item_cat", {"revenue": "revenue", "contribution": "contribution"},
                       F.desc_nulls_last("contribution"))


def hourly_contribution(sales: DataFrame) -> DataFrame:
    return _chart_sums(sales, "order_hour", {"contribution": "contribution"},
                       F.asc("order_hour"))


def _share_of(total_over) -> Column:
    return rounded(exact_ratio(F.col("_rev"), F.sum("_rev").over(total_over), percent=True))


def category_mix(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each category's share of revenue, overall or within each period given
    by `by` (e.g. ("order_date",); NULL periods form one period). The share's
    denominator is a window over the aggregated rows, never over lines."""
    keys = [*by, "item_cat"]
    cells = sales.groupBy(*keys).agg(revenue_sum().alias("_rev"))
    out = cells.select(
        *keys,
        rounded("_rev").alias("revenue"),
        _share_of(Window.partitionBy(*by)).alias("revenue_share_pct"),
    )
    return out if by else out.orderBy(F.desc_nulls_first("revenue"))


def daily_category_mix(sales: DataFrame) -> DataFrame:
    """Each category's share of its day's revenue."""
    return category_mix(sales, by=("order_date",))
