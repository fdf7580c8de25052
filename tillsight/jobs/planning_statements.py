"""SQL statements (DuckDB dialect) stating what the dashboard cube and the jobs
on baskets, demand, stock and customers return."""

from __future__ import annotations

from tillsight.jobs.sql_statements import (
    ENRICH_TRANSACTIONS_SQL, FIRST_ARRIVALS_SQL, ORDERS, PROFIT, QTY, RECIPE_UNIT_COST_SQL, REV, SALES_TYPED_SQL, _div,
)


def _over_sales(body: str) -> str:
    return f"WITH sales AS MATERIALIZED ({SALES_TYPED_SQL}), {body}"


_DIMENSIONS = {"order_date": "all_dates", "shift_bucket": "all_shifts", "item_cat": "all_categories",
               "in_or_out": "all_channels"}

DASHBOARD_CUBE_SQL = _over_sales(
    f"cells AS (SELECT {', '.join(_DIMENSIONS)}, "
    f"{', '.join(f'grouping({d}) = 1 AS {flag}' for d, flag in _DIMENSIONS.items())}, "
    f"{ORDERS} AS orders, {QTY} AS units_sold, {REV} AS revenue, {PROFIT} AS profit "
    f"FROM sales GROUP BY CUBE ({', '.join(_DIMENSIONS)})) SELECT * FROM cells")

BASKET_AFFINITY_SQL = _over_sales("""
baskets AS (SELECT DISTINCT order_id, item_name FROM sales WHERE order_id IS NOT NULL AND item_name IS NOT NULL),
items AS (SELECT item_name, count(*) AS n FROM baskets GROUP BY item_name),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
pairs AS (
  SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_name < b.item_name GROUP BY ALL)
SELECT item_a, item_b, CAST(p.n AS BIGINT) AS orders_together, CAST(a.n AS BIGINT) AS orders_a,
       CAST(b.n AS BIGINT) AS orders_b, p.n / t.n AS support, p.n / a.n AS confidence_a_to_b,
       p.n / b.n AS confidence_b_to_a, p.n * t.n / (a.n * b.n) AS lift
FROM pairs p JOIN items a ON p.item_a = a.item_name JOIN items b ON p.item_b = b.item_name, total t
""")

PRICE_ELASTICITY_SQL = _over_sales("""
prices AS (
  SELECT sku, order_date, item_price, count(*) AS n, sum(quantity) AS q FROM sales
  WHERE sku IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL AND item_price IS NOT NULL GROUP BY ALL),
dates AS (
  SELECT sku, ln(CAST(sum(q) AS DOUBLE)) AS q, ln(CAST(first(item_price ORDER BY n DESC, item_price DESC) AS DOUBLE)) AS p
  FROM prices GROUP BY sku, order_date
  HAVING sum(q) > 0 AND first(item_price ORDER BY n DESC, item_price DESC) > 0)
SELECT sku, CAST(count(*) AS BIGINT) AS days, CAST(count(DISTINCT p) AS BIGINT) AS prices,
       CASE WHEN count(*) > 2 AND count(DISTINCT p) > 1 THEN regr_slope(q, p) END AS elasticity,
       CASE WHEN count(*) > 2 AND count(DISTINCT p) > 1 AND count(DISTINCT q) > 1 THEN regr_r2(q, p) END AS r_squared
FROM dates GROUP BY sku
""")

_CORRELATED = [("revenue", "r", "orders", "o"), ("revenue", "r", "items_per_order", "b"), ("revenue", "r", "avg_price", "p"),
               ("avg_order_value", "a", "items_per_order", "b"), ("avg_order_value", "a", "avg_price", "p")]

DRIVER_CORRELATION_SQL = _over_sales(
    "sums AS (SELECT CAST(sum(revenue) AS DOUBLE) AS r, CAST(count(DISTINCT order_id) AS DOUBLE) AS o, "
    "CAST(sum(quantity) AS DOUBLE) AS q FROM sales WHERE order_date IS NOT NULL GROUP BY order_date), "
    "days AS (SELECT r, o, q / o AS b, r / q AS p, r / o AS a FROM sums WHERE o <> 0 AND q <> 0 AND r IS NOT NULL) "
    + " UNION ALL ".join(
        f"SELECT '{target}' AS target, '{driver}' AS driver, CAST(count(*) AS BIGINT) AS days, "
        f"CASE WHEN min({t}) < max({t}) AND min({d}) < max({d}) THEN corr({t}, {d}) END AS correlation, "
        f"CASE WHEN min({t}) < max({t}) AND min({d}) < max({d}) THEN corr({t}, {d}) ^ 2 END AS r_squared FROM days"
        for target, t, driver, d in _CORRELATED))

WEEKLY_PROFIT_BRIDGE_SQL = _over_sales("""
cells AS (
  SELECT date_trunc('week', order_date) AS w, sku, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS q,
         coalesce(sum(revenue), 0) AS r, coalesce(sum(total_cost), 0) AS c
  FROM sales WHERE order_date IS NOT NULL GROUP BY ALL),
weeks AS (SELECT w, sum(q) AS t, lag(w) OVER (ORDER BY w) AS w0, lag(sum(q)) OVER (ORDER BY w) AS t0 FROM cells GROUP BY w),
pairs AS (
  SELECT w.w, w.t, w.t0, k.sku, coalesce(a.q, 0) AS q, coalesce(a.r, 0) AS r, coalesce(a.c, 0) AS c,
         coalesce(b.q, 0) AS q0, coalesce(b.r, 0) AS r0, coalesce(b.c, 0) AS c0
  FROM weeks w JOIN (SELECT DISTINCT w, sku FROM cells UNION
                     SELECT weeks.w, sku FROM weeks JOIN cells ON cells.w = weeks.w0) k ON k.w = w.w
  LEFT JOIN cells a ON a.w = w.w AND a.sku IS NOT DISTINCT FROM k.sku
  LEFT JOIN cells b ON b.w = w.w0 AND b.sku IS NOT DISTINCT FROM k.sku
  WHERE w.w0 IS NOT NULL)
SELECT CAST(w AS DATE) AS week_start, sku, CAST(round((r - c) - (r0 - c0), 2) AS DOUBLE) AS profit_change,
       round(CASE WHEN q0 <> 0 AND t0 <> 0 THEN (r0 - c0) * (t / t0 - 1) ELSE 0 END, 2) AS volume_effect,
       round(CASE WHEN q0 <> 0 AND t0 <> 0 THEN (r0 - c0) * (q / q0 - t / t0) ELSE (r - c) - (r0 - c0) END, 2) AS mix_effect,
       round(CASE WHEN q0 <> 0 AND t0 <> 0 THEN r - q * r0 / q0 ELSE 0 END, 2) AS price_effect,
       round(CASE WHEN q0 <> 0 AND t0 <> 0 THEN q * c0 / q0 - c ELSE 0 END, 2) AS cost_effect
FROM pairs
""")

CUSTOMER_VALUE_SQL = _over_sales(f"""
named AS (
  SELECT *, lower(trim(cust_name, ' ')) AS customer FROM sales WHERE lower(trim(cust_name, ' ')) NOT IN ('', 'walk-in')),
items AS (SELECT customer, item_name, sum(quantity) AS q FROM named WHERE item_name IS NOT NULL GROUP BY ALL),
usual AS (SELECT customer, first(item_name ORDER BY q DESC, item_name) AS item FROM items WHERE q IS NOT NULL GROUP BY customer)
SELECT n.customer, CAST(count(DISTINCT order_id) AS BIGINT) AS visits, min(order_date) AS first_date,
       max(order_date) AS last_date,
       {_div("datediff('day', min(order_date), max(order_date))", "greatest(count(DISTINCT order_date) - 1, 0)")}
         AS days_between_visits,
       {REV} AS revenue, {PROFIT} AS profit, any_value(item) AS usual_item
FROM named n LEFT JOIN usual u ON n.customer = u.customer GROUP BY n.customer
""")

INGREDIENT_USAGE_SQL = f"""
SELECT order_date, u.ing_id, ing_name, unit, CAST(used AS DOUBLE) AS amount_used,
       CAST(used AS DOUBLE) / nullif(CAST(pack_amount AS DOUBLE), 0) AS packs_used,
       CAST(used AS DOUBLE) / nullif(CAST(pack_amount AS DOUBLE), 0) * CAST(pack_price AS DOUBLE) AS cost
FROM (SELECT order_date, ing_id, sum(quantity * amount) AS used
      FROM ({ENRICH_TRANSACTIONS_SQL}) t JOIN recipe_lines r ON t.sku = r.sku GROUP BY ALL) u
LEFT JOIN ingredients i ON u.ing_id = i.ing_id
"""

RECIPE_COST_VARIANCE_SQL = _over_sales(f"""
sums AS (SELECT sku, sum(quantity) AS q, sum(total_cost) AS c, sum(revenue) AS r FROM sales WHERE sku IS NOT NULL GROUP BY sku)
SELECT s.sku, CAST(q AS DOUBLE) AS units_sold, CAST(round(c, 2) AS DOUBLE) AS booked_cost,
       CAST(round(q * unit_cost, 2) AS DOUBLE) AS recipe_cost, CAST(round(q * unit_cost - c, 2) AS DOUBLE) AS cost_gap,
       CAST(round(r - q * unit_cost, 2) AS DOUBLE) AS profit_at_recipe_cost
FROM sums s LEFT JOIN ({RECIPE_UNIT_COST_SQL}) u ON s.sku = u.sku
""")

MASTER_DATA_GAPS_SQL = f"""
WITH sold AS (SELECT item_id, count(*) AS n FROM ({FIRST_ARRIVALS_SQL}) WHERE item_id IS NOT NULL GROUP BY item_id),
skus AS (SELECT sku, n FROM sold JOIN menu_items USING (item_id)),
uses AS (SELECT ing_id, sum(n) AS n FROM (SELECT DISTINCT sku, ing_id FROM recipe_lines) JOIN skus USING (sku) GROUP BY ing_id),
gaps AS (
  SELECT 'no_recipe' AS issue, sku AS code, (SELECT sum(n) FROM skus s WHERE s.sku = m.sku) AS n
  FROM (SELECT DISTINCT sku FROM menu_items) m WHERE sku NOT IN (SELECT sku FROM recipe_lines)
  UNION ALL SELECT DISTINCT 'not_on_menu', sku, 0 FROM recipe_lines WHERE sku NOT IN (SELECT sku FROM menu_items)
  UNION ALL SELECT 'no_price', CAST(ing_id AS VARCHAR), (SELECT n FROM uses u WHERE u.ing_id = i.ing_id)
  FROM ingredients i WHERE pack_price IS NULL
  UNION ALL SELECT 'unknown_ingredient', CAST(ing_id AS VARCHAR), (SELECT n FROM uses u WHERE u.ing_id = r.ing_id)
  FROM (SELECT DISTINCT ing_id FROM recipe_lines) r WHERE ing_id NOT IN (SELECT ing_id FROM ingredients)
  UNION ALL SELECT 'unknown_item', item_id, n FROM sold WHERE item_id NOT IN (SELECT item_id FROM menu_items))
SELECT issue, code, CAST(coalesce(n, 0) AS BIGINT) AS sold_lines FROM gaps
"""

_AUDIT = {
    "revenue": ("revenue IS NOT NULL AND quantity IS NOT NULL AND item_price IS NOT NULL",
                "abs(revenue - quantity * item_price) > 0.01"),
    "total_cost": ("total_cost IS NOT NULL AND quantity IS NOT NULL AND unit_cost IS NOT NULL",
                   "abs(total_cost - quantity * unit_cost) > 0.01"),
    "contribution": ("contribution IS NOT NULL AND revenue IS NOT NULL AND total_cost IS NOT NULL",
                     "abs(contribution - (revenue - total_cost)) > 0.01"),
    "margin_pct": ("margin_pct IS NOT NULL AND contribution IS NOT NULL AND revenue <> 0",
                   "abs(margin_pct * revenue - contribution) > 0.0001 * abs(revenue)"),
    "day_of_week": ("day_of_week IS NOT NULL AND order_date IS NOT NULL", "day_of_week <> dayname(order_date)"),
    "shift_bucket": ("shift_bucket IS NOT NULL AND order_hour IS NOT NULL",
                     "shift_bucket <> CASE WHEN order_hour < 12 THEN 'Morning' WHEN order_hour < 17 THEN 'Afternoon' "
                     "ELSE 'Evening' END"),
}

DERIVED_VALUE_AUDIT_SQL = _over_sales("audit AS (" + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, CAST(count(*) FILTER (WHERE {check}) AS BIGINT) AS lines_checked, "
    f"CAST(count(*) FILTER (WHERE {check} AND {wrong}) AS BIGINT) AS lines_failed, "
    f"CAST(round(coalesce(sum(revenue) FILTER (WHERE {check} AND {wrong}), 0), 2) AS DOUBLE) AS revenue_affected FROM sales"
    for rule, (check, wrong) in _AUDIT.items()) + ") SELECT * FROM audit")

# The same text that the export's files hold, so empty text comes back as NULL.
SALES_ENRICHED_EXPORT_SQL = f"""
SELECT CAST(txn_line_id AS VARCHAR) AS row_id, nullif(order_id, '') AS order_id,
       strftime(created_at, '%d-%m-%Y %H:%M') AS created_at, strftime(order_date, '%d-%m-%Y') AS order_date,
       CAST(order_hour AS VARCHAR) AS order_hour, shift_bucket, day_of_week, nullif(cust_name, '') AS cust_name,
       nullif(in_or_out, '') AS in_or_out, nullif(item_id, '') AS item_id, nullif(sku, '') AS sku,
       nullif(item_name, '') AS item_name, nullif(item_cat, '') AS item_cat, nullif(item_size, '') AS item_size,
       CAST(quantity AS VARCHAR) AS quantity, CAST(item_price AS VARCHAR) AS item_price, CAST(revenue AS VARCHAR) AS revenue,
       CAST(unit_cost AS VARCHAR) AS unit_cost, CAST(total_cost AS VARCHAR) AS total_cost,
       CAST(contribution AS VARCHAR) AS contribution, CAST(CAST(margin_pct * 100 AS DECIMAL(18,4)) AS VARCHAR) || '%' AS margin_pct
FROM ({ENRICH_TRANSACTIONS_SQL})
"""
