"""The executive report views as Spark SQL over the typed sales fact.

A lasting view is stored by the catalog as text, so these reports exist as
statements besides their DataFrame forms in `tillsight.operators`; the tests
hold each view to the rows of its DataFrame form. `{sales}` stands for the
name of the fact.

Sums are exact decimals. Operands of a division are cast to 22 digits, which
keeps enough decimal places in the quotient to round it correctly.
"""

from __future__ import annotations

TYPED_VIEW = "v_sales_typed"


def _ratio(numerator: str, denominator: str, factor: str = "") -> str:
    """A quotient of exact sums to 2 places; NULL on a zero denominator."""
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(22,4)), CAST({denominator} AS DECIMAL(22,4)))"
    return f"CAST(round({quotient}{factor}, 2) AS DOUBLE)"


_ORDERS = "count(DISTINCT order_id) AS orders"
_REVENUE = "CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue"
_COST = "CAST(round(sum(total_cost), 2) AS DOUBLE) AS total_cost"
_PROFIT = "CAST(round(sum(contribution), 2) AS DOUBLE) AS profit"
_MARGIN = _ratio("sum(contribution)", "sum(revenue)", " * 100BD") + " AS margin_pct"

# Products share one running total where their profits are equal, and a product
# counts as a core driver while the running share, its own profit included, is
# 80% at most.
PROFIT_CONCENTRATION = f"""
WITH items AS (
  SELECT item_name, item_cat, item_size, round(sum(contribution), 2) AS p
  FROM {{sales}} GROUP BY item_name, item_cat, item_size),
bands AS (
  SELECT *, sign(p) * floor(200 * ln(1 + abs(CAST(p AS DOUBLE)))) AS band FROM items),
offsets AS (
  SELECT band, sum(s) OVER () AS total,
         coalesce(sum(s) OVER (ORDER BY band DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM (SELECT band, sum(p) AS s FROM bands WHERE p IS NOT NULL GROUP BY band)),
running AS (
  SELECT b.item_name, b.item_cat, b.item_size, b.p, o.total,
         o.above + sum(b.p) OVER (PARTITION BY b.band ORDER BY b.p DESC
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM bands b JOIN offsets o ON b.band = o.band
  UNION ALL
  SELECT item_name, item_cat, item_size, p, NULL, NULL FROM items WHERE p IS NULL)
SELECT item_name, item_cat, item_size, CAST(p AS DOUBLE) AS profit,
       {_ratio("p", "total", " * 100BD")} AS pct_of_total_profit,
       {_ratio("running", "total", " * 100BD")} AS cumulative_profit_pct,
       CASE WHEN try_divide(CAST(running AS DECIMAL(22,4)), CAST(total AS DECIMAL(22,4))) <= 0.80
            THEN 'Core Profit Drivers' ELSE 'Long Tail' END AS profit_segment
FROM running ORDER BY profit DESC NULLS FIRST
"""

ITEM_STRATEGY_MATRIX = f"""
WITH items AS (
  SELECT item_name, item_cat, item_size, sum(quantity) AS units, {_REVENUE}, {_PROFIT},
         round(try_divide(CAST(sum(contribution) AS DECIMAL(22,4)), CAST(sum(revenue) AS DECIMAL(22,4))) * 100BD, 2)
           AS margin
  FROM {{sales}} GROUP BY item_name, item_cat, item_size),
means AS (SELECT avg(units) AS units, avg(margin) AS margin FROM items)
SELECT item_name, item_cat, item_size, CAST(i.units AS DOUBLE) AS units_sold, revenue, profit,
       CAST(i.margin AS DOUBLE) AS margin_pct,
       CASE WHEN i.units >= m.units AND i.margin >= m.margin THEN 'Star'
            WHEN i.units >= m.units THEN 'Volume Driver'
            WHEN i.margin >= m.margin THEN 'High Margin Niche'
            ELSE 'Weak Performer' END AS item_strategy
FROM items i CROSS JOIN means m ORDER BY profit DESC NULLS FIRST
"""

PROFIT_BY_HOUR = f"""
SELECT order_hour, {_ORDERS}, {_REVENUE}, {_PROFIT}, {_MARGIN}
FROM {{sales}} GROUP BY order_hour ORDER BY profit DESC NULLS FIRST
"""

CATEGORY_INVESTMENT_MAP = f"""
SELECT item_cat, {_ORDERS}, CAST(sum(quantity) AS DOUBLE) AS units, {_REVENUE}, {_PROFIT}, {_MARGIN}
FROM {{sales}} GROUP BY item_cat ORDER BY profit DESC NULLS FIRST
"""

SIZE_STRATEGY = f"""
SELECT item_size, {_ORDERS}, CAST(sum(quantity) AS DOUBLE) AS units, {_REVENUE}, {_PROFIT}, {_MARGIN},
       {_ratio("sum(revenue)", "sum(quantity)")} AS avg_price
FROM {{sales}} GROUP BY item_size ORDER BY profit DESC NULLS FIRST
"""

CATEGORY_SUMMARY = f"""
SELECT item_cat, {_ORDERS}, CAST(sum(quantity) AS DOUBLE) AS units_sold, {_REVENUE}, {_COST}, {_PROFIT}, {_MARGIN},
       {_ratio("sum(revenue)", "count(DISTINCT order_id)")} AS avg_order_value
FROM {{sales}} GROUP BY item_cat ORDER BY profit DESC NULLS FIRST
"""

EXECUTIVE_VIEWS = {
    "v_exec_profit_concentration": PROFIT_CONCENTRATION,
    "v_exec_item_strategy_matrix": ITEM_STRATEGY_MATRIX,
    "v_exec_profit_by_hour": PROFIT_BY_HOUR,
    "v_exec_category_investment_map": CATEGORY_INVESTMENT_MAP,
    "v_exec_size_strategy": SIZE_STRATEGY,
    "v_exec_category_summary": CATEGORY_SUMMARY,
}
