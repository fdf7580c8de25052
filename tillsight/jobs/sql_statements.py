"""SQL statements (DuckDB dialect) stating what each job returns.

Each constant is one standalone statement over the shop's tables registered
as views under their own names (pos_lines, shop_txns, menu_items, ...). They
are written straight from the definitions of the reports, independently of the
Spark code, and the test suite compares every job with its statement.

DuckDB divides decimals as doubles, so ratios rounded to 2 places use integer
arithmetic on the exact sums (`_div`) to round ties half away from zero.
"""

from __future__ import annotations

DEC = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"


def _div(n: str, d: str, places: int = 2) -> str:
    """round(n / d, places) half away from zero, exactly; NULL on d = 0.
    n and d may carry at most 4 decimal places."""
    scale = 10 ** places
    big_n = f"CAST(abs({n}) * 10000 AS HUGEINT)"
    big_d = f"CAST(abs({d}) * 10000 AS HUGEINT)"
    return (f"(CAST(sign({n}) * sign({d}) * ((2 * {scale} * {big_n} + {big_d}) "
            f"// nullif(2 * {big_d}, 0)) AS DOUBLE) / {scale})")


def _ok_money(c: str) -> str:
    return f"({c} IS NULL OR (regexp_full_match({c}, '{DEC}') AND TRY_CAST({c} AS DECIMAL(18,4)) IS NOT NULL))"


_MONEY = ("quantity", "item_price", "revenue", "unit_cost", "total_cost", "contribution")
_MARGIN_TEXT = "nullif(replace(margin_pct, '%', ''), '')"

IS_HEADER = "coalesce(quantity = 'quantity' OR item_price = 'item_price' OR revenue = 'revenue', false)"

LINE_OK = " AND ".join([
    "(order_date IS NULL OR (regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
    "AND try_strptime(order_date, '%d-%m-%Y') IS NOT NULL))",
    "(order_hour IS NULL OR (regexp_full_match(order_hour, '[+-]?[0-9]+') "
    "AND TRY_CAST(order_hour AS INTEGER) IS NOT NULL))",
    *[_ok_money(c) for c in _MONEY],
    f"({_MARGIN_TEXT} IS NULL OR (regexp_full_match({_MARGIN_TEXT}, '{DEC}') "
    f"AND TRY_CAST({_MARGIN_TEXT} AS DECIMAL(30,10)) IS NOT NULL))",
])

SALES_TYPED_SQL = f"""
SELECT row_id, order_id,
       CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) AS order_date,
       CAST(order_hour AS INTEGER) AS order_hour,
       shift_bucket, day_of_week, cust_name, in_or_out, item_id, sku, item_name, item_cat, item_size,
       {", ".join(f"CAST({c} AS DECIMAL(18,4)) AS {c}" for c in _MONEY)},
       CAST(CAST({_MARGIN_TEXT} AS DECIMAL(30,10)) / 100 AS DECIMAL(18,6)) AS margin_pct
FROM pos_lines
WHERE NOT {IS_HEADER} AND {LINE_OK}
"""


def _over_sales(body: str) -> str:
    return f"WITH sales AS ({SALES_TYPED_SQL}) SELECT * FROM ({body}) AS q"


ORDERS = "CAST(count(DISTINCT order_id) AS BIGINT)"
QTY = "CAST(sum(quantity) AS DOUBLE)"
REV = "CAST(round(sum(revenue), 2) AS DOUBLE)"
COST = "CAST(round(sum(total_cost), 2) AS DOUBLE)"
PROFIT = "CAST(round(sum(contribution), 2) AS DOUBLE)"
MARGIN = _div("100 * sum(contribution)", "sum(revenue)")
AOV = _div("sum(revenue)", "count(DISTINCT order_id)")
IPO = _div("sum(quantity)", "count(DISTINCT order_id)")
PRICE = _div("sum(revenue)", "sum(quantity)")
PPU = _div("sum(contribution)", "sum(quantity)")
KPI = f"{ORDERS} AS orders, {QTY} AS items_sold, {REV} AS revenue, {PROFIT} AS profit, {MARGIN} AS margin_pct"


def _grouped(keys: str, measures: str) -> str:
    return _over_sales(f"SELECT {keys}, {measures} FROM sales GROUP BY {keys}")


SALES_BY_WEEKDAY_SQL = _grouped("day_of_week", KPI)
SALES_BY_SHIFT_SQL = _grouped("shift_bucket", KPI)
SALES_BY_CATEGORY_SQL = _grouped("item_cat", KPI)
SALES_BY_SHIFT_CATEGORY_SQL = _grouped("shift_bucket, item_cat", f"{KPI}, {AOV} AS avg_order_value")
SIZE_PRICING_SQL = _grouped("item_size", f"{KPI}, {PRICE} AS avg_price_per_item")
CHANNEL_BEHAVIOR_SQL = _grouped(
    "in_or_out", f"{KPI}, {AOV} AS avg_order_value, {IPO} AS avg_items_per_order")
PEAK_HOURS_SQL = _grouped("order_hour", f"{KPI}, {AOV} AS avg_order_value")
PRODUCT_PROFITABILITY_SQL = _grouped(
    "item_name, item_cat, item_size",
    f"{QTY} AS units_sold, {REV} AS revenue, {PROFIT} AS profit, {MARGIN} AS margin_pct, "
    f"{PPU} AS profit_per_unit")
PROFIT_BY_HOUR_SQL = _grouped(
    "order_hour", f"{ORDERS} AS orders, {REV} AS revenue, {PROFIT} AS profit, {MARGIN} AS margin_pct")
CATEGORY_INVESTMENT_MAP_SQL = _grouped(
    "item_cat", f"{ORDERS} AS orders, {QTY} AS units, {REV} AS revenue, {PROFIT} AS profit, "
    f"{MARGIN} AS margin_pct")
SIZE_STRATEGY_SQL = _grouped(
    "item_size", f"{ORDERS} AS orders, {QTY} AS units, {REV} AS revenue, {PROFIT} AS profit, "
    f"{MARGIN} AS margin_pct, {PRICE} AS avg_price")
CATEGORY_SUMMARY_SQL = _grouped(
    "item_cat", f"{ORDERS} AS orders, {QTY} AS units_sold, {REV} AS revenue, {COST} AS total_cost, "
    f"{PROFIT} AS profit, {MARGIN} AS margin_pct, {AOV} AS avg_order_value")
WEEKDAY_HOUR_HEATMAP_SQL = _grouped(
    "day_of_week, order_hour", f"{ORDERS} AS orders, {REV} AS revenue, {AOV} AS avg_order_value")
CHANNEL_BY_SHIFT_SQL = _grouped(
    "shift_bucket, in_or_out", f"{ORDERS} AS orders, {QTY} AS items_sold, {REV} AS revenue, "
    f"{AOV} AS avg_order_value, {IPO} AS avg_items_per_order")
DAILY_CATEGORY_KPIS_SQL = _grouped("order_date, item_cat", KPI)
ITEM_DAILY_SALES_SQL = _grouped(
    "order_date, sku", f"{QTY} AS units_sold, {REV} AS revenue, {PROFIT} AS profit, {PRICE} AS avg_price")
DAILY_DRIVERS_SQL = _grouped(
    "order_date", f"{ORDERS} AS orders, {QTY} AS items_sold, {REV} AS revenue, {PROFIT} AS profit, "
    f"{AOV} AS avg_order_value, {IPO} AS avg_items_per_order, {PRICE} AS avg_price_per_item")

CATEGORY_HOUR_MARGIN_SQL = _grouped(
    "item_cat, order_hour", f"{ORDERS} AS orders, {REV} AS revenue, {PROFIT} AS profit, {MARGIN} AS margin_pct")

ITEM_PRICE_CHANGES_SQL = _over_sales(
    "SELECT sku, order_date, previous_date, previous_price, avg_price, "
    "round(avg_price - previous_price, 2) AS price_change FROM ("
    "SELECT sku, order_date, avg_price, lag(order_date) OVER w AS previous_date, "
    "lag(avg_price) OVER w AS previous_price FROM ("
    f"SELECT sku, order_date, {PRICE} AS avg_price FROM sales "
    "WHERE sku IS NOT NULL AND order_date IS NOT NULL GROUP BY sku, order_date) "
    "WINDOW w AS (PARTITION BY sku ORDER BY order_date)) "
    "WHERE previous_date IS NOT NULL AND avg_price IS DISTINCT FROM previous_price")

CORE_KPIS_SQL = _over_sales(
    f"SELECT {ORDERS} AS total_orders, {QTY} AS total_items_sold, {REV} AS total_revenue, "
    f"{COST} AS total_cost, {PROFIT} AS total_profit, {MARGIN} AS gross_margin_pct, "
    f"{AOV} AS avg_order_value, {IPO} AS avg_items_per_order FROM sales")

BASELINE_KPIS_SQL = _over_sales(
    "SELECT CAST(round(coalesce(sum(revenue), 0), 2) AS DOUBLE) AS revenue, "
    "CAST(round(coalesce(sum(total_cost), 0), 2) AS DOUBLE) AS cost, "
    "CAST(round(coalesce(sum(contribution), 0), 2) AS DOUBLE) AS contribution, "
    f"{_div('100 * coalesce(sum(contribution), 0)', 'coalesce(sum(revenue), 0)')} AS overall_margin_pct "
    "FROM sales")

CATEGORY_CONTRIBUTION_SQL = _over_sales(
    "SELECT item_cat, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue, "
    "CAST(coalesce(sum(contribution), 0) AS DOUBLE) AS contribution "
    "FROM sales WHERE item_cat IS NOT NULL GROUP BY item_cat")

HOURLY_CONTRIBUTION_SQL = _over_sales(
    "SELECT order_hour, CAST(coalesce(sum(contribution), 0) AS DOUBLE) AS contribution "
    "FROM sales WHERE order_hour IS NOT NULL GROUP BY order_hour")

CATEGORY_MIX_SQL = _over_sales(
    "SELECT item_cat, CAST(round(r, 2) AS DOUBLE) AS revenue, "
    f"{_div('100 * r', 'sum(r) OVER ()')} AS revenue_share_pct "
    "FROM (SELECT item_cat, sum(revenue) AS r FROM sales GROUP BY item_cat)")

DAILY_CATEGORY_MIX_SQL = _over_sales(
    "SELECT order_date, item_cat, CAST(round(r, 2) AS DOUBLE) AS revenue, "
    f"{_div('100 * r', 'sum(r) OVER (PARTITION BY order_date)')} AS revenue_share_pct "
    "FROM (SELECT order_date, item_cat, sum(revenue) AS r FROM sales GROUP BY order_date, item_cat)")

# --- audits ----------------------------------------------------------------

RAW_LOAD_AUDIT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS rows_loaded, CAST(21 AS INTEGER) AS n_columns, "
    "CAST(count(DISTINCT row_id) AS BIGINT) AS distinct_row_id, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders FROM pos_lines")

POS_HEADER_ROWS_SQL = f"SELECT * FROM pos_lines WHERE {IS_HEADER}"

POS_EXPORT_LOAD_SQL = SALES_TYPED_SQL

TYPED_LOAD_SUMMARY_SQL = _over_sales(
    "SELECT CAST(count(*) AS BIGINT) AS line_rows, CAST(count(DISTINCT row_id) AS BIGINT) AS distinct_row_id, "
    f"{ORDERS} AS orders, {QTY} AS items_sold FROM sales")

GRAIN_CHECK_SQL = _over_sales(
    "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT row_id) AS BIGINT) AS distinct_row_id, "
    f"{ORDERS} AS distinct_orders, "
    "CAST(count(DISTINCT order_id || '-' || item_id) AS BIGINT) AS order_item_pairs FROM sales")

CONFLICTING_ROW_IDS_SQL = _over_sales(
    "SELECT row_id, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(DISTINCT (row_id, order_id, order_date, order_hour, shift_bucket, day_of_week, cust_name, "
    "in_or_out, item_id, sku, item_name, item_cat, item_size, quantity, item_price, revenue, unit_cost, "
    "total_cost, contribution, margin_pct)) AS BIGINT) AS versions "
    "FROM sales WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1")

LINES_PER_ORDER_SQL = _over_sales(
    "SELECT order_id, CAST(count(*) AS BIGINT) AS items_in_order FROM sales GROUP BY order_id")

ORDER_SIZE_HISTOGRAM_SQL = _over_sales(
    "SELECT items_in_order, CAST(count(*) AS BIGINT) AS orders FROM "
    "(SELECT order_id, CAST(count(*) AS BIGINT) AS items_in_order FROM sales "
    "WHERE order_id IS NOT NULL GROUP BY order_id) GROUP BY items_in_order")

_TYPED_CHECKS = {
    "order_date": "regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
                  "AND try_strptime(order_date, '%d-%m-%Y') IS NOT NULL",
    "order_hour": "regexp_full_match(order_hour, '[+-]?[0-9]+') AND TRY_CAST(order_hour AS INTEGER) IS NOT NULL",
    **{c: f"regexp_full_match({c}, '{DEC}') AND TRY_CAST({c} AS DECIMAL(18,4)) IS NOT NULL" for c in _MONEY},
}

UNTYPABLE_LINES_SQL = " UNION ALL ".join(
    [f"SELECT row_id, '{c}' AS column_name, {c} AS value FROM pos_lines "
     f"WHERE NOT {IS_HEADER} AND {c} IS NOT NULL AND NOT coalesce({check}, false)"
     for c, check in _TYPED_CHECKS.items()]
    + [f"SELECT row_id, 'margin_pct' AS column_name, margin_pct AS value FROM pos_lines "
       f"WHERE NOT {IS_HEADER} AND {_MARGIN_TEXT} IS NOT NULL AND NOT coalesce("
       f"regexp_full_match({_MARGIN_TEXT}, '{DEC}') AND TRY_CAST({_MARGIN_TEXT} AS DECIMAL(30,10)) IS NOT NULL, false)"]
)

COLUMN_PROFILE_SQL = (
    "SELECT CAST(ordinal_position AS INTEGER) AS ordinal_position, column_name, 'string' AS data_type, "
    "CAST(non_null AS BIGINT) AS non_null FROM (UNPIVOT (SELECT "
    + ", ".join(f"count({c}) AS \"{i + 1}|{c}\"" for i, c in enumerate((
        "row_id", "order_id", "created_at", "order_date", "order_hour", "shift_bucket", "day_of_week",
        "cust_name", "in_or_out", "item_id", "sku", "item_name", "item_cat", "item_size", "quantity",
        "item_price", "revenue", "unit_cost", "total_cost", "contribution", "margin_pct")))
    + " FROM pos_lines) ON COLUMNS(*) INTO NAME k VALUE non_null) "
    ", LATERAL (SELECT CAST(split_part(k, '|', 1) AS INTEGER) AS ordinal_position, "
    "split_part(k, '|', 2) AS column_name)"
)

# --- rankings and segments ----------------------------------------------------

TOP_ITEMS_BY_REVENUE_SQL = _over_sales(
    f"SELECT item_name, item_cat, item_size, {QTY} AS qty, {REV} AS revenue, {PROFIT} AS profit, "
    f"{MARGIN} AS margin_pct FROM sales GROUP BY ALL "
    "ORDER BY revenue DESC NULLS FIRST, item_name ASC NULLS LAST, item_cat ASC NULLS LAST, "
    "item_size ASC NULLS LAST LIMIT 15")

TOP_ITEMS_BY_CONTRIBUTION_SQL = _over_sales(
    "SELECT item_name, CAST(coalesce(sum(contribution), 0) AS DOUBLE) AS contribution FROM sales "
    "WHERE item_name IS NOT NULL GROUP BY item_name ORDER BY sum(contribution) DESC NULLS LAST, item_name LIMIT 10")

MARGIN_LEAKAGE_SQL = _over_sales(
    "SELECT item_name, CAST(r AS DOUBLE) AS revenue, CAST(c AS DOUBLE) AS total_cost, "
    "CAST(p AS DOUBLE) AS contribution, 100 * CAST(p AS DOUBLE) / nullif(CAST(r AS DOUBLE), 0) AS margin_pct "
    "FROM (SELECT item_name, coalesce(sum(revenue), 0) AS r, coalesce(sum(total_cost), 0) AS c, "
    "coalesce(sum(contribution), 0) AS p FROM sales WHERE item_name IS NOT NULL GROUP BY item_name) "
    "ORDER BY p / nullif(r, 0) ASC NULLS LAST, item_name LIMIT 10")

LOW_MARGIN_ITEMS_SQL = _over_sales(
    f"SELECT item_name, item_cat, item_size, {QTY} AS units_sold, {REV} AS revenue, {PROFIT} AS profit, "
    f"{MARGIN} AS margin_pct, {PPU} AS profit_per_unit FROM sales GROUP BY ALL "
    f"HAVING {MARGIN} < 80 OR sum(contribution) < 0")

_PARETO = (
    "SELECT item_name, item_cat, item_size, p, sum(p) OVER () AS t, "
    "CASE WHEN p IS NOT NULL THEN sum(p) OVER (ORDER BY p DESC NULLS LAST "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running "
    "FROM (SELECT item_name, item_cat, item_size, round(sum(contribution), 2) AS p FROM sales GROUP BY ALL)")
_PARETO_COLS = (
    f"item_name, item_cat, item_size, CAST(p AS DOUBLE) AS profit, {_div('100 * p', 't')} AS pct_of_total_profit, "
    f"{_div('100 * running', 't')} AS cumulative_profit_pct")

PROFIT_PARETO_SQL = _over_sales(f"SELECT {_PARETO_COLS} FROM ({_PARETO})")

PROFIT_CONCENTRATION_SQL = _over_sales(
    f"SELECT {_PARETO_COLS}, CASE WHEN t <> 0 AND running * 100 <= 80 * t AND t > 0 "
    "THEN 'Core Profit Drivers' WHEN t < 0 AND running * 100 >= 80 * t THEN 'Core Profit Drivers' "
    f"ELSE 'Long Tail' END AS profit_segment FROM ({_PARETO})")

ITEM_STRATEGY_MATRIX_SQL = _over_sales(
    "SELECT item_name, item_cat, item_size, CAST(u AS DOUBLE) AS units_sold, revenue, profit, "
    "CAST(m AS DOUBLE) AS margin_pct, CASE "
    "WHEN u >= avg(u) OVER () AND m >= avg(m) OVER () THEN 'Star' "
    "WHEN u >= avg(u) OVER () THEN 'Volume Driver' "
    "WHEN m >= avg(m) OVER () THEN 'High Margin Niche' ELSE 'Weak Performer' END AS item_strategy "
    f"FROM (SELECT item_name, item_cat, item_size, sum(quantity) AS u, {REV} AS revenue, {PROFIT} AS profit, "
    f"CAST({MARGIN} AS DECIMAL(18,2)) AS m FROM sales GROUP BY ALL)")

# --- statistics ------------------------------------------------------------------

_V = "CAST(100 * margin_pct AS DOUBLE)"
_SUMMARY = (
    f"CAST(count({_V}) AS BIGINT) AS count, avg({_V}) AS mean, stddev_samp({_V}) AS std, min({_V}) AS min, "
    f"quantile_cont({_V}, 0.25) AS p25, quantile_cont({_V}, 0.5) AS p50, quantile_cont({_V}, 0.75) AS p75, "
    f"max({_V}) AS max")

MARGIN_DESCRIBE_SQL = _over_sales(f"SELECT {_SUMMARY} FROM sales")

MARGIN_COHORT_DESCRIBE_SQL = _over_sales(
    f"SELECT cohort, {_SUMMARY} FROM (SELECT CASE WHEN item_cat IN ('Hot Drinks', 'Cold Drinks') THEN 'drinks' "
    "WHEN item_cat = 'Snacks' THEN 'snacks' END AS cohort, margin_pct FROM sales) WHERE cohort IS NOT NULL "
    "GROUP BY cohort")

# Welch's t and its degrees of freedom; the p-value needs the incomplete beta
# function, which DuckDB lacks, so the tests check it separately.
DRINK_SNACK_T_SQL = _over_sales(
    "SELECT na AS n_drinks, nb AS n_snacks, round((ma - mb) / sqrt(sa / na + sb / nb), 4) AS t_stat, "
    "(sa / na + sb / nb) ^ 2 / ((sa / na) ^ 2 / (na - 1) + (sb / nb) ^ 2 / (nb - 1)) AS df FROM ("
    f"SELECT CAST(count({_V}) FILTER (WHERE item_cat IN ('Hot Drinks', 'Cold Drinks')) AS BIGINT) AS na, "
    f"CAST(count({_V}) FILTER (WHERE item_cat = 'Snacks') AS BIGINT) AS nb, "
    f"avg({_V}) FILTER (WHERE item_cat IN ('Hot Drinks', 'Cold Drinks')) AS ma, "
    f"avg({_V}) FILTER (WHERE item_cat = 'Snacks') AS mb, "
    f"var_samp({_V}) FILTER (WHERE item_cat IN ('Hot Drinks', 'Cold Drinks')) AS sa, "
    f"var_samp({_V}) FILTER (WHERE item_cat = 'Snacks') AS sb FROM sales)")

# For k = 3 groups the F upper tail has a closed form: (1 + 2F/d2)^(-d2/2).
SHIFT_MARGIN_ANOVA_SQL = _over_sales(
    "SELECT round(f, 4) AS f_stat, CAST(2 AS BIGINT) AS df_between, CAST(d2 AS BIGINT) AS df_within, "
    "power(1 + 2 * f / d2, -d2 / 2.0) AS p_value FROM ("
    "SELECT (sum(n * (m - gm) ^ 2) / 2) / (sum(ss) / (sum(n) - 3)) AS f, sum(n) - 3 AS d2 FROM ("
    "SELECT n, m, ss, sum(n * m) OVER () / sum(n) OVER () AS gm FROM ("
    f"SELECT count(*) AS n, avg({_V}) AS m, var_pop({_V}) * count(*) AS ss FROM sales "
    "WHERE shift_bucket IN ('Morning', 'Afternoon', 'Evening') AND margin_pct IS NOT NULL GROUP BY shift_bucket)))")

# --- scenarios and the menu basket ----------------------------------------------

ITEM_PRICE_SCENARIO_SQL = _over_sales(
    "SELECT s.scenario_id, s.scenario_name, s.item_name, CAST(round(t.r, 2) AS DOUBLE) AS rev, "
    "CAST(round(t.c, 2) AS DOUBLE) AS cost, CAST(round(t.p, 2) AS DOUBLE) AS profit, "
    "CAST(round(t.r * (1 + s.price_increase) * (1 - s.volume_drop), 2) AS DOUBLE) AS rev_new, "
    "CAST(round(t.r * (1 + s.price_increase) * (1 - s.volume_drop) - t.c, 2) AS DOUBLE) AS profit_new, "
    "round(100 * CAST(t.r * (1 + s.price_increase) * (1 - s.volume_drop) - t.c AS DOUBLE) "
    "/ nullif(CAST(t.r * (1 + s.price_increase) * (1 - s.volume_drop) AS DOUBLE), 0), 2) AS margin_new_pct "
    "FROM price_scenarios s JOIN (SELECT item_name, coalesce(sum(revenue), 0) AS r, "
    "coalesce(sum(total_cost), 0) AS c, coalesce(sum(contribution), 0) AS p FROM sales "
    "WHERE item_name IS NOT NULL GROUP BY item_name) t ON s.item_name = t.item_name")

PRICE_VOLUME_STRESS_SQL = _over_sales(
    "SELECT s.scenario_id, s.scenario_name, CAST(round(t.r, 2) AS DOUBLE) AS base_revenue, "
    "CAST(round(t.c, 2) AS DOUBLE) AS base_cost, CAST(round(t.p, 2) AS DOUBLE) AS base_profit, "
    "CAST(round(t.r * (1 + s.price_increase) * (1 - s.volume_drop), 2) AS DOUBLE) AS new_revenue, "
    "CAST(round(t.r * (1 + s.price_increase) * (1 - s.volume_drop) - t.c, 2) AS DOUBLE) AS new_profit, "
    "CAST(round(t.r * (1 + s.price_increase) * (1 - s.volume_drop) - t.c - t.p, 2) AS DOUBLE) AS profit_change, "
    "round(100 * CAST(t.r * (1 + s.price_increase) * (1 - s.volume_drop) - t.c - t.p AS DOUBLE) "
    "/ nullif(CAST(t.p AS DOUBLE), 0), 2) AS profit_change_pct "
    "FROM price_scenarios s, (SELECT coalesce(sum(revenue), 0) AS r, coalesce(sum(total_cost), 0) AS c, "
    "coalesce(sum(contribution), 0) AS p FROM sales) t WHERE s.item_name IS NULL")

_BASKET = (
    "SELECT sku, item_name, item_size, median(CAST(item_price AS DOUBLE)) AS one_each_revenue, "
    "median(CAST(unit_cost AS DOUBLE)) AS one_each_cost, "
    "median(CAST(item_price AS DOUBLE)) - median(CAST(unit_cost AS DOUBLE)) AS one_each_profit FROM sales "
    "WHERE sku IS NOT NULL AND item_name IS NOT NULL AND item_size IS NOT NULL GROUP BY ALL")

MENU_BASKET_SQL = _over_sales(_BASKET)

MENU_BASKET_TOTALS_SQL = _over_sales(
    "SELECT coalesce(sum(one_each_revenue), 0) AS one_each_revenue, coalesce(sum(one_each_cost), 0) AS one_each_cost, "
    f"coalesce(sum(one_each_profit), 0) AS one_each_profit FROM ({_BASKET})")

SKU_COST_RANK_SQL = _over_sales(
    f"SELECT sku, item_name, item_size, one_each_cost, one_each_revenue FROM ({_BASKET}) "
    "ORDER BY one_each_cost DESC NULLS LAST, sku, item_name, item_size LIMIT 10")

# --- drivers -------------------------------------------------------------------

_DAYS = (
    "SELECT order_date, sum(revenue) AS r, count(DISTINCT order_id) AS o, sum(quantity) AS q "
    "FROM sales WHERE order_date IS NOT NULL GROUP BY order_date")

DAILY_MOMENTUM_SQL = _over_sales(
    "SELECT order_date, CAST(round(r, 2) AS DOUBLE) AS revenue, "
    "CAST(round(r - r0, 2) AS DOUBLE) AS revenue_change, "
    f"{_div('100 * (r - r0)', 'r0')} AS revenue_change_pct, CAST(o AS BIGINT) AS orders, "
    "CAST(o - o0 AS BIGINT) AS orders_change, "
    f"{_div('100 * (o - o0)', 'o0')} AS orders_change_pct, "
    "round(a - a0, 2) AS aov_change, round(100 * (a - a0) / nullif(a0, 0), 2) AS aov_change_pct "
    "FROM (SELECT *, lag(r) OVER w AS r0, lag(o) OVER w AS o0, lag(a) OVER w AS a0 FROM ("
    f"SELECT *, CAST(r AS DOUBLE) / nullif(o, 0) AS a FROM ({_DAYS})) WINDOW w AS (ORDER BY order_date))")

REVENUE_DRIVER_SPLIT_SQL = _over_sales(
    "SELECT order_date, CAST(r - r0 AS DOUBLE) AS revenue_change, d AS demand_effect, b AS basket_effect, "
    "p AS price_effect, CASE WHEN abs(d) >= abs(b) AND abs(d) >= abs(p) THEN 'demand' "
    "WHEN abs(b) >= abs(p) THEN 'basket' ELSE 'price' END AS main_driver FROM ("
    "SELECT *, (o - o0) * bb0 * pp0 AS d, o * (bb - bb0) * pp0 AS b, o * bb * (pp - pp0) AS p FROM ("
    "SELECT *, lag(r) OVER w AS r0, lag(o) OVER w AS o0, lag(bb) OVER w AS bb0, lag(pp) OVER w AS pp0 FROM ("
    f"SELECT order_date, r, CAST(o AS DOUBLE) AS o, CAST(q AS DOUBLE) / nullif(o, 0) AS bb, "
    f"CAST(r AS DOUBLE) / nullif(CAST(q AS DOUBLE), 0) AS pp FROM ({_DAYS})) WINDOW w AS (ORDER BY order_date)) "
    "WHERE o0 IS NOT NULL AND bb IS NOT NULL AND pp IS NOT NULL AND bb0 IS NOT NULL AND pp0 IS NOT NULL)")

APPROX_DAILY_ORDERS_EXACT_SQL = _over_sales(
    "SELECT order_date, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS approx_orders "
    "FROM sales GROUP BY order_date")

# --- the till feed ---------------------------------------------------------------

FIRST_ARRIVALS_SQL = (
    "SELECT * FROM shop_txns QUALIFY row_number() OVER (PARTITION BY txn_line_id ORDER BY received_at) = 1")

TXN_TIME_FEATURES_SQL = (
    "SELECT txn_line_id, received_at, CAST(created_at AS DATE) AS order_date, "
    "CAST(hour(created_at) AS INTEGER) AS order_hour, dayname(created_at) AS day_of_week, "
    "CASE WHEN hour(created_at) < 12 THEN 'Morning' WHEN hour(created_at) < 17 THEN 'Afternoon' "
    "ELSE 'Evening' END AS shift_bucket FROM shop_txns")

RECIPE_UNIT_COST_SQL = (
    "SELECT r.sku, CASE WHEN count(*) FILTER (WHERE i.pack_price IS NULL OR i.ing_id IS NULL) = 0 "
    "THEN CAST(round(sum(CAST(r.amount AS DECIMAL(38,10)) * i.pack_price / i.pack_amount), 4) AS DECIMAL(18,4)) "
    "END AS unit_cost FROM recipe_lines r LEFT JOIN ingredients i ON r.ing_id = i.ing_id GROUP BY r.sku")

UNMAPPED_TRANSACTIONS_SQL = (
    f"SELECT txn_line_id, order_id, item_id, CASE WHEN item_id IS NULL THEN 'missing' ELSE 'invalid' END AS reason "
    f"FROM ({FIRST_ARRIVALS_SQL}) t WHERE NOT EXISTS (SELECT 1 FROM menu_items m WHERE m.item_id = t.item_id)")

ENRICH_TRANSACTIONS_SQL = (
    "SELECT txn_line_id, order_id, created_at, order_date, order_hour, day_of_week, shift_bucket, cust_name, "
    "in_or_out, item_id, sku, item_name, item_cat, item_size, quantity, item_price, revenue, unit_cost, total_cost, "
    "CAST(revenue - total_cost AS DECIMAL(18,4)) AS contribution, "
    "CAST(round(CAST(revenue - total_cost AS DECIMAL(38,10)) / nullif(revenue, 0), 6) AS DECIMAL(18,6)) AS margin_pct "
    "FROM (SELECT t.txn_line_id, t.order_id, t.created_at, CAST(t.created_at AS DATE) AS order_date, "
    "CAST(hour(t.created_at) AS INTEGER) AS order_hour, dayname(t.created_at) AS day_of_week, "
    "CASE WHEN hour(t.created_at) < 12 THEN 'Morning' WHEN hour(t.created_at) < 17 THEN 'Afternoon' "
    "ELSE 'Evening' END AS shift_bucket, t.cust_name, t.in_or_out, t.item_id, m.sku, m.item_name, m.item_cat, "
    "m.item_size, t.quantity, m.item_price, "
    "CAST(round(t.quantity * m.item_price, 4) AS DECIMAL(18,4)) AS revenue, c.unit_cost, "
    "CAST(round(t.quantity * c.unit_cost, 4) AS DECIMAL(18,4)) AS total_cost "
    f"FROM ({FIRST_ARRIVALS_SQL}) t JOIN menu_items m ON t.item_id = m.item_id "
    f"LEFT JOIN ({RECIPE_UNIT_COST_SQL}) c ON m.sku = c.sku)")

LATE_LINE_REPORT_SQL = (
    "SELECT CAST(created_at AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(*) FILTER (WHERE d > 3600000000) AS BIGINT) AS late_lines, "
    "CAST(count(*) FILTER (WHERE d > 86400000000) AS BIGINT) AS very_late_lines, "
    "CAST(count(*) FILTER (WHERE d < 0) AS BIGINT) AS early_lines, "
    "CAST(trunc(max(d) / 1000000) AS BIGINT) AS max_delay_seconds FROM ("
    f"SELECT created_at, epoch_us(received_at) - epoch_us(created_at) AS d FROM ({FIRST_ARRIVALS_SQL})) "
    "GROUP BY ALL")

TXN_STREAM_INGEST_SQL = FIRST_ARRIVALS_SQL

TXN_STREAM_HOURLY_SALES_SQL = (
    "SELECT date_trunc('hour', created_at) AS window_start, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(sum(quantity) AS DOUBLE) AS units_sold, CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue, "
    f"CAST(round(sum(contribution), 2) AS DOUBLE) AS profit FROM ({ENRICH_TRANSACTIONS_SQL}) GROUP BY ALL")

TXN_STREAM_DAILY_DRIVERS_SQL = (
    f"SELECT order_date, {ORDERS} AS orders, {QTY} AS items_sold, {REV} AS revenue, {PROFIT} AS profit, "
    f"{AOV} AS avg_order_value, {IPO} AS avg_items_per_order, {PRICE} AS avg_price_per_item "
    f"FROM ({ENRICH_TRANSACTIONS_SQL}) GROUP BY order_date")
