"""The dashboard cube and the reports on baskets, demand, stock and customers,
on hand-made lines."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal

import pytest

from tillsight.operators import baskets, cube, demand, quality, stock
from tillsight.sources.pos_export import sales_fact

from test_typing import frame, line


def fact(spark, *lines):
    return sales_fact(frame(spark, [line(**x) for x in lines]))


def test_cube_tells_a_missing_value_from_a_total(spark):
    cells = cube.dashboard_cube(fact(
        spark, dict(row_id="1", order_id="A"), dict(row_id="2", order_id="A", item_cat=None), dict(row_id="3", order_id="B"),
        dict(row_id="4", order_id=None))).collect()
    total = [r for r in cells if r.all_dates and r.all_shifts and r.all_channels]
    assert {(r.item_cat, r.all_categories): (r.orders, r.revenue) for r in total} == {
        ("Hot Drinks", False): (2, 13.5), (None, False): (1, 4.5), (None, True): (2, 18.0)}
    assert len(cells) == 8 * 3


def test_cube_deals_lines_by_order_and_shuffles_them_once(spark):
    plan = cube.dashboard_cube(fact(spark, {}))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Expand" not in plan


def test_cube_keeps_no_copies_of_lines(spark):
    plan = cube.dashboard_cube(fact(spark, {}))._jdf.queryExecution().executedPlan().toString()
    above_the_copies = plan[:plan.index("Generate explode")]
    copies = above_the_copies[above_the_copies.rindex("Exchange hashpartitioning"):]
    assert copies.count("HashAggregate") == 1 and "_deal" not in copies


def test_an_order_counts_once_in_every_cell_it_touches(spark):
    values = [(d, s, c, i) for d in ("12-02-2024", "13-02-2024", None) for s in ("Morning", None) for c in ("Tea", "Cake")
              for i in ("in", "out")]
    picked = [(str(o), v) for o in range(12) for k, v in enumerate(values) if (k * 7 + o * 5) % 11 < 4]
    cells = cube.dashboard_cube(fact(spark, *[
        dict(row_id=str(n), order_id=o, order_date=d, shift_bucket=s, item_cat=c, in_or_out=i)
        for n, (o, (d, s, c, i)) in enumerate(picked * 2)])).collect()
    orders = {}
    for o, v in picked:
        for totals in itertools.product((False, True), repeat=4):
            cell = tuple(None if t else x for t, x in zip(totals, v)), totals
            orders.setdefault(cell, set()).add(o)
    assert {((r.order_date and r.order_date.strftime("%d-%m-%Y"), *r[1:4]), tuple(r[4:8])): r.orders for r in cells} == {
        cell: len(found) for cell, found in orders.items()}


def test_pairs_come_from_baskets_that_are_sets(spark):
    lines = [dict(order_id=o, item_name=n) for o, n in (
        ("1", "Latte"), ("1", "Latte"), ("1", "Muffin"), ("2", "Latte"), ("2", "Muffin"), ("3", "Latte"), ("4", "tea"),
        ("4", "Zimt"), (None, "Latte"), ("5", None))]
    pairs = [tuple(r) for r in baskets.basket_affinity(fact(spark, *lines)).collect()]
    assert pairs == [
        ("Latte", "Muffin", 2, 3, 2, 0.5, pytest.approx(2 / 3), 1.0, pytest.approx(4 / 3)),
        ("Zimt", "tea", 1, 1, 1, 0.25, 1.0, 1.0, 4.0)]


def test_a_huge_order_is_one_basket(spark):
    lines = spark.range(200_000).selectExpr("'H' AS order_id", "concat('item ', id % 40) AS item_name")
    assert baskets.basket_affinity(lines).count() == 40 * 39 // 2


def test_customers_are_the_same_whatever_the_case_and_outer_spaces(spark):
    found = baskets.customer_value(fact(
        spark, dict(order_id="1", cust_name="Ann Lee"), dict(order_id="1", cust_name=" ANN LEE ", item_name="Bun", quantity="2"),
        dict(order_id="2", cust_name="ann lee", order_date="17-02-2024", item_name="Ale", quantity="2"),
        dict(order_id="3", cust_name="WALK-IN "), dict(order_id="4", cust_name=None), dict(order_id="5", cust_name="  "),
        dict(order_id="6", cust_name="Bo", item_name=None))).collect()
    assert [tuple(r) for r in found] == [
        ("ann lee", 2, dt.date(2024, 2, 12), dt.date(2024, 2, 17), 5.0, 13.5, 11.61, "Ale"),
        ("bo", 1, dt.date(2024, 2, 12), dt.date(2024, 2, 12), None, 4.5, 3.87, None)]


def test_elasticity_follows_the_usual_price_of_each_day(spark):
    # Units follow price ** -2; the single free line and the second price don't count.
    days = [("1", "100"), ("2", "25"), ("4", "6.25")]
    lines = [dict(order_date=f"{i + 1}-02-2024", item_price=p, quantity=q) for i, (p, q) in enumerate(days)]
    lines += [dict(order_date="9-02-2024", item_price="0"), dict(sku="ONE", order_date="1-02-2024"),
              dict(sku="ONE", order_date="2-02-2024", quantity="3"), dict(sku="ONE", order_date="3-02-2024")]
    lines += [dict(sku="TIE", order_date=f"{d}-02-2024", item_price=p) for d in (1, 2, 3) for p in (str(d), "5")]
    found = {r.sku: r for r in demand.price_elasticity(fact(spark, *lines)).collect()}
    latte = found["LAT-M"]
    assert (latte.days, latte.prices) == (3, 3)
    assert math.isclose(latte.elasticity, -2.0) and math.isclose(latte.r_squared, 1.0)
    assert tuple(found["ONE"])[1:] == (3, 1, None, None)
    assert found["TIE"].prices == 1  # of two prices charged equally often the higher counts


def test_correlation_has_five_rows_and_none_without_variance(spark):
    lines = [dict(order_id=str(i), order_date=f"{d}-02-2024") for d in (1, 2, 3) for i in range(d)]
    rows = demand.driver_correlation(fact(spark, *lines)).collect()
    assert len(rows) == 5 and {r.days for r in rows} == {3}
    assert [r.correlation is None for r in rows] == [False, True, True, True, True]
    assert math.isclose(rows[0].r_squared, 1.0)
    assert [r.days for r in demand.driver_correlation(fact(spark, dict(order_date=None))).collect()] == [0] * 5


def test_weekly_effects_add_up_to_the_change(spark):
    lines = [dict(sku=s, order_date=d, quantity=q, revenue=r, total_cost=c) for s, d, q, r, c in (
        ("A", "12-02-2024", "10", "50", "20"), ("B", "13-02-2024", "10", "30", "10"),
        ("A", "26-02-2024", "15", "90", "45"), ("C", "27-02-2024", "5", "20", "5"))]
    found = {r.sku: tuple(r)[2:] for r in demand.weekly_profit_bridge(fact(spark, *lines)).collect()}
    assert found == {"A": (15.0, 0.0, 15.0, 15.0, -15.0), "B": (-20.0, 0.0, -20.0, 0.0, 0.0), "C": (15.0, 0.0, 15.0, 0.0, 0.0)}


TILL = "txn_line_id bigint, created_at timestamp_ntz, item_id string, quantity decimal(18,4)"
MENU = "item_id string, sku string"
RECIPES = "sku string, ing_id bigint, amount decimal(18,4)"
PACKS = "ing_id bigint, ing_name string, unit string, pack_amount decimal(18,4), pack_price decimal(18,4)"


@pytest.fixture
def kitchen(spark):
    noon, d = dt.datetime(2024, 2, 12, 12, 0), Decimal
    lines = spark.createDataFrame(
        [(1, noon, "i1", d(2)), (2, noon, "i1", d(1)), (3, noon, "i2", d(1)), (4, noon, "I1", d(1)), (5, noon, None, d(1))], TILL)
    menu = spark.createDataFrame([("i1", "A"), ("i2", "B"), ("i3", "C")], MENU)
    recipes = spark.createDataFrame(
        [("A", 1, d(5)), ("A", 1, d(5)), ("A", 2, d(1)), ("A", 9, d(1)), ("C", 3, d(1)), ("X", 1, d(1))], RECIPES)
    ingredients = spark.createDataFrame(
        [(1, "beans", "g", d(10), d(4)), (2, "milk", "ml", d(0), d(1)), (3, "ice", "g", d(1), None)], PACKS)
    return lines, menu, recipes, ingredients


def test_identical_recipe_rows_all_use_ingredients(spark, kitchen):
    used = [tuple(r)[1:] for r in stock.ingredient_usage(*kitchen).collect()]
    assert used == [(1, "beans", "g", 30.0, 3.0, 12.0), (2, "milk", "ml", 3.0, None, None), (9, None, None, 3.0, None, None)]


def test_gaps_count_the_lines_they_affect(spark, kitchen):
    assert [tuple(r) for r in stock.master_data_gaps(*kitchen).collect()] == [
        ("no_price", "3", 0), ("no_recipe", "B", 1), ("not_on_menu", "X", 0), ("unknown_ingredient", "9", 2),
        ("unknown_item", "I1", 1)]


def test_cost_variance_is_null_without_a_recipe_cost(spark):
    costs = spark.createDataFrame([("LAT-M", Decimal("1.0000"))], "sku string, unit_cost decimal(18,4)")
    sales = fact(spark, dict(quantity="2", total_cost="1.50"), dict(quantity=None, total_cost=None), dict(sku="NEW"))
    assert [tuple(r) for r in stock.recipe_cost_variance(sales, costs).collect()] == [
        ("LAT-M", 2.0, 1.5, 2.0, 0.5, 7.0), ("NEW", 1.0, 0.63, None, None, None)]


def test_audit_finds_values_that_disagree(spark):
    sales = fact(
        spark, {}, dict(revenue="4.52", contribution="3.89", margin_pct="86.06%"), dict(day_of_week="monday"), dict(order_hour="12"),
        dict(revenue="0", item_price="0", contribution="-0.63", margin_pct=""), dict(total_cost=None))
    found = {r.rule: tuple(r)[1:] for r in quality.derived_value_audit(sales).collect()}
    assert found == {
        "revenue": (6, 1, 4.52), "total_cost": (5, 0, 0.0), "contribution": (5, 0, 0.0), "margin_pct": (5, 0, 0.0),
        "day_of_week": (6, 1, 4.5), "shift_bucket": (6, 1, 4.5)}
    assert sorted(r.rule for r in quality.lines_breaking_rules(sales).collect()) == ["day_of_week", "revenue", "shift_bucket"]


def test_grain_counts_texts_after_dealing_them(spark):
    grain = quality.grain_check(fact(
        spark, dict(row_id="1", order_id="A-1", item_id="2"), dict(row_id="1", order_id="A", item_id="1-2"),
        dict(row_id=None, order_id="A", item_id=None), dict(row_id="2", order_id=None)))
    assert tuple(grain.first()) == (4, 2, 2, 1)
    plan = grain._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "REPARTITION_BY_NUM" in plan
