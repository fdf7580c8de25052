"""Report jobs over the typed sales fact.

Each job takes a Spark session and the folder holding the shop's tables, types
the landed till export (`pos_lines`) into the sales fact as one lazy plan, and
returns the report as a DataFrame. The typed fact is stored once per version
of the export's files and shared by all reports (see `load.sales`).
"""

from __future__ import annotations

from tillsight.jobs.load import sales
from tillsight.operators import (
    baskets, breakdowns, cube, demand, drivers, quality, scenarios, segments, statistics,
)
from tillsight.sources.tables import read_table


def core_kpis(spark, tables_dir):
    return breakdowns.core_kpis(sales(spark, tables_dir))


def baseline_kpis(spark, tables_dir):
    return breakdowns.baseline_kpis(sales(spark, tables_dir))


def sales_by_weekday(spark, tables_dir):
    return breakdowns.sales_by_weekday(sales(spark, tables_dir))


def sales_by_shift(spark, tables_dir):
    return breakdowns.sales_by_shift(sales(spark, tables_dir))


def sales_by_category(spark, tables_dir):
    return breakdowns.sales_by_category(sales(spark, tables_dir))


def sales_by_shift_category(spark, tables_dir):
    return breakdowns.sales_by_shift_category(sales(spark, tables_dir))


def size_pricing(spark, tables_dir):
    return breakdowns.size_pricing(sales(spark, tables_dir))


def channel_behavior(spark, tables_dir):
    return breakdowns.channel_behavior(sales(spark, tables_dir))


def peak_hours(spark, tables_dir):
    return breakdowns.peak_hours(sales(spark, tables_dir))


def product_profitability(spark, tables_dir):
    return breakdowns.product_profitability(sales(spark, tables_dir))


def profit_by_hour(spark, tables_dir):
    return breakdowns.profit_by_hour(sales(spark, tables_dir))


def category_investment_map(spark, tables_dir):
    return breakdowns.category_investment_map(sales(spark, tables_dir))


def size_strategy(spark, tables_dir):
    return breakdowns.size_strategy(sales(spark, tables_dir))


def category_summary(spark, tables_dir):
    return breakdowns.category_summary(sales(spark, tables_dir))


def weekday_hour_heatmap(spark, tables_dir):
    return breakdowns.weekday_hour_heatmap(sales(spark, tables_dir))


def channel_by_shift(spark, tables_dir):
    return breakdowns.channel_by_shift(sales(spark, tables_dir))


def daily_category_kpis(spark, tables_dir):
    return breakdowns.daily_category_kpis(sales(spark, tables_dir))


def item_daily_sales(spark, tables_dir):
    return breakdowns.item_daily_sales(sales(spark, tables_dir))


def category_mix(spark, tables_dir):
    return breakdowns.category_mix(sales(spark, tables_dir))


def daily_category_mix(spark, tables_dir):
    return breakdowns.daily_category_mix(sales(spark, tables_dir))


def category_contribution(spark, tables_dir):
    return breakdowns.category_contribution(sales(spark, tables_dir))


def hourly_contribution(spark, tables_dir):
    return breakdowns.hourly_contribution(sales(spark, tables_dir))


def category_hour_margin(spark, tables_dir):
    return breakdowns.category_hour_margin(sales(spark, tables_dir))


def item_price_changes(spark, tables_dir):
    return drivers.item_price_changes(sales(spark, tables_dir))


def daily_drivers(spark, tables_dir):
    return breakdowns.daily_drivers(sales(spark, tables_dir))


def daily_momentum(spark, tables_dir):
    return drivers.daily_momentum(sales(spark, tables_dir))


def revenue_driver_split(spark, tables_dir):
    return drivers.revenue_driver_split(sales(spark, tables_dir))


def top_items_by_revenue(spark, tables_dir):
    return segments.top_items_by_revenue(sales(spark, tables_dir))


def top_items_by_contribution(spark, tables_dir):
    return segments.top_items_by_contribution(sales(spark, tables_dir))


def margin_leakage(spark, tables_dir):
    return segments.margin_leakage(sales(spark, tables_dir))


def low_margin_items(spark, tables_dir):
    return segments.low_margin_items(sales(spark, tables_dir))


def profit_pareto(spark, tables_dir):
    return segments.profit_pareto(sales(spark, tables_dir))


def profit_concentration(spark, tables_dir):
    return segments.profit_concentration(sales(spark, tables_dir))


def item_strategy_matrix(spark, tables_dir):
    return segments.item_strategy_matrix(sales(spark, tables_dir))


def typed_load_summary(spark, tables_dir):
    return quality.typed_load_summary(sales(spark, tables_dir))


def grain_check(spark, tables_dir):
    return quality.grain_check(sales(spark, tables_dir))


def conflicting_row_ids(spark, tables_dir):
    return quality.conflicting_row_ids(sales(spark, tables_dir))


def lines_per_order(spark, tables_dir):
    return quality.lines_per_order(sales(spark, tables_dir))


def order_size_histogram(spark, tables_dir):
    return quality.order_size_histogram(sales(spark, tables_dir))


def preview_rows(spark, tables_dir):
    return quality.preview(sales(spark, tables_dir), 10)


def margin_describe(spark, tables_dir):
    return statistics.describe(sales(spark, tables_dir))


def margin_cohort_describe(spark, tables_dir):
    return statistics.cohort_describe(sales(spark, tables_dir))


def drink_snack_margin_test(spark, tables_dir):
    return statistics.welch_t_test(sales(spark, tables_dir))


def shift_margin_anova(spark, tables_dir):
    return statistics.one_way_anova(sales(spark, tables_dir))


def approx_margin_quantiles(spark, tables_dir):
    return statistics.approx_quantiles(sales(spark, tables_dir))


def approx_daily_orders(spark, tables_dir):
    return statistics.approx_daily_orders(sales(spark, tables_dir))


def item_price_scenario(spark, tables_dir):
    return scenarios.item_price_scenario(
        sales(spark, tables_dir), read_table(spark, tables_dir, "price_scenarios"))


def price_volume_stress(spark, tables_dir):
    return scenarios.price_volume_stress(
        sales(spark, tables_dir), read_table(spark, tables_dir, "price_scenarios"))


def menu_basket(spark, tables_dir):
    return scenarios.menu_basket(sales(spark, tables_dir))


def menu_basket_totals(spark, tables_dir):
    return scenarios.menu_basket_totals(scenarios.menu_basket(sales(spark, tables_dir)))


def sku_cost_rank(spark, tables_dir):
    return scenarios.sku_cost_rank(scenarios.menu_basket(sales(spark, tables_dir)))


def dashboard_cube(spark, tables_dir):
    return cube.dashboard_cube(sales(spark, tables_dir))


def basket_affinity(spark, tables_dir):
    return baskets.basket_affinity(sales(spark, tables_dir))


def customer_value(spark, tables_dir):
    return baskets.customer_value(sales(spark, tables_dir))


def price_elasticity(spark, tables_dir):
    return demand.price_elasticity(sales(spark, tables_dir))


def driver_correlation(spark, tables_dir):
    return demand.driver_correlation(sales(spark, tables_dir))


def weekly_profit_bridge(spark, tables_dir):
    return demand.weekly_profit_bridge(sales(spark, tables_dir))
