"""Pareto, concentration, risk flags and quadrants on hand-checked products."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillsight.operators import breakdowns

FACT_SCHEMA = (
    "row_id string, order_id string, order_date date, order_hour int, shift_bucket string, "
    "day_of_week string, cust_name string, in_or_out string, item_id string, sku string, "
    "item_name string, item_cat string, item_size string, quantity decimal(18,4), "
    "item_price decimal(18,4), revenue decimal(18,4), unit_cost decimal(18,4), "
    "total_cost decimal(18,4), contribution decimal(18,4), margin_pct decimal(18,6)"
)


def fact(spark, lines):
    """lines: (order_id, item_name, item_cat, item_size, quantity, revenue, contribution)."""
    rows = []
    for i, (order, name, cat, size, qty, rev, contrib) in enumerate(lines):
        d = lambda x: None if x is None else Decimal(str(x))
        cost = None if rev is None or contrib is None else d(rev) - d(contrib)
        rows.append((str(i), order, None, 9, "Morning", "Monday", None, "in", None, None, name, cat, size,
                     d(qty), None, d(rev), None, cost, d(contrib), None))
    return spark.createDataFrame(rows, schema=FACT_SCHEMA)


def by_name(df):
    return {r.item_name: r for r in df.collect()}


def test_orders_counted_in_every_group_they_touch(spark):
    sales = fact(spark, [
        ("o1", "Latte", "Hot Drinks", "M", 1, 4, 3),
        ("o1", "Cookie", "Snacks", None, 1, 2, 1),
        ("o2", "Latte", "Hot Drinks", "M", 1, 4, 3),
        (None, "Latte", "Hot Drinks", "M", 1, 4, 3),
    ])
    cats = {r.item_cat: r for r in breakdowns.category_summary(sales).collect()}
    assert cats["Hot Drinks"].orders == 2 and cats["Snacks"].orders == 1
    assert cats["Hot Drinks"].avg_order_value == 6.0
    total = breakdowns.core_kpis(sales).first()
    assert total.total_orders == 2 and total.avg_order_value == 7.0


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    from tillsight.jobs.reports import sales as typed

    base = typed(spark, tables_dir)
    key = lambda r: tuple(str(v) for v in r)
    one = sorted(breakdowns.product_profitability(base.coalesce(1)).collect(), key=key)
    many = sorted(breakdowns.product_profitability(base.repartition(7)).collect(), key=key)
    assert one == many


def test_group_sums_add_up_to_the_total(spark, tables_dir):
    from pyspark.sql import functions as F

    from tillsight.jobs.reports import sales as typed

    base = typed(spark, tables_dir)
    total = base.agg(F.sum("contribution")).first()[0]
    parts = base.groupBy("item_cat").agg(F.sum("contribution").alias("c")).agg(F.sum("c")).first()[0]
    assert total == parts


def test_price_may_rise_a_hundredfold(spark, tables_dir):
    from tillsight.jobs.reports import sales as typed
    from tillsight.operators import scenarios

    plans = spark.createDataFrame(
        [(1, "x", None, Decimal("99"), Decimal("0"))],
        "scenario_id bigint, scenario_name string, item_name string, price_increase decimal(18,4), volume_drop decimal(18,4)")
    row = scenarios.price_volume_stress(typed(spark, tables_dir), plans).first()
    assert row.new_revenue == pytest.approx(100 * row.base_revenue)
