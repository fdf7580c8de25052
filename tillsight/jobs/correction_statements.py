"""SQL statements (DuckDB dialect) stating what the jobs on re-exports and the
cleaned fact return, written from their definitions like `sql_statements`."""

from __future__ import annotations

from tillsight.jobs.sql_statements import IS_HEADER, LINE_OK, SALES_TYPED_SQL

FACT = (
    "row_id, order_id, order_date, order_hour, shift_bucket, day_of_week, cust_name, in_or_out, item_id, sku, "
    "item_name, item_cat, item_size, quantity, item_price, revenue, unit_cost, total_cost, contribution, margin_pct")

REEXPORTS_TYPED_SQL = SALES_TYPED_SQL.replace("FROM pos_lines", "FROM pos_reexports").replace(
    "SELECT row_id", "SELECT reexport_line_id, exported_at, row_id", 1)

POS_LINE_UPSERT_SQL = f"""
WITH sales AS ({SALES_TYPED_SQL}), later AS ({REEXPORTS_TYPED_SQL})
SELECT * FROM sales s WHERE NOT EXISTS (SELECT 1 FROM later l WHERE l.row_id = s.row_id)
UNION ALL
SELECT {FACT} FROM later l
WHERE row_id IS NULL OR reexport_line_id = (SELECT max(m.reexport_line_id) FROM later m WHERE m.row_id = l.row_id)
"""

RESTATED_DAILY_SALES_SQL = f"""
WITH lines AS (
  SELECT order_date, revenue AS r, contribution AS p, 0 AS later FROM ({SALES_TYPED_SQL})
  UNION ALL SELECT order_date, revenue, contribution, 1 FROM ({POS_LINE_UPSERT_SQL})),
days AS (
  SELECT order_date, count(*) FILTER (WHERE later = 0) AS n0, count(*) FILTER (WHERE later = 1) AS n1,
         coalesce(sum(r) FILTER (WHERE later = 0), 0) AS r0, coalesce(sum(r) FILTER (WHERE later = 1), 0) AS r1,
         coalesce(sum(p) FILTER (WHERE later = 0), 0) AS p0, coalesce(sum(p) FILTER (WHERE later = 1), 0) AS p1
  FROM lines GROUP BY order_date)
SELECT order_date, CAST(n0 AS BIGINT) AS lines_before, CAST(n1 AS BIGINT) AS lines_after,
       CAST(round(r0, 2) AS DOUBLE) AS revenue_before, CAST(round(r1, 2) AS DOUBLE) AS revenue_after,
       CAST(round(r1 - r0, 2) AS DOUBLE) AS revenue_change,
       CAST(round(p0, 2) AS DOUBLE) AS profit_before, CAST(round(p1, 2) AS DOUBLE) AS profit_after,
       CAST(round(p1 - p0, 2) AS DOUBLE) AS profit_change
FROM days ORDER BY order_date ASC NULLS LAST
"""

REEXPORT_LATENESS_SQL = f"""
WITH sales AS ({SALES_TYPED_SQL}),
later AS (SELECT *, datediff('day', order_date, CAST(exported_at AS DATE)) AS late FROM ({REEXPORTS_TYPED_SQL})),
typed AS (
  SELECT exported_at, sum(late) AS late, count(late) AS dated, max(late) AS latest,
         count(DISTINCT row_id) FILTER (WHERE row_id NOT IN (SELECT row_id FROM sales WHERE row_id IS NOT NULL)) AS new
  FROM later GROUP BY exported_at),
landed AS (
  SELECT exported_at, count(*) FILTER (WHERE NOT {IS_HEADER}) AS lines,
         count(*) FILTER (WHERE NOT {IS_HEADER} AND NOT ({LINE_OK})) AS rejected
  FROM pos_reexports GROUP BY exported_at)
SELECT exported_at, CAST(lines AS BIGINT) AS lines, CAST(rejected AS BIGINT) AS rejected_lines,
       CAST(coalesce(new, 0) AS BIGINT) AS new_row_ids,
       CAST(sign(late) * ((200 * abs(late) + dated) // nullif(2 * dated, 0)) AS DOUBLE) / 100 AS avg_days_late,
       CAST(latest AS INTEGER) AS max_days_late
FROM landed LEFT JOIN typed USING (exported_at) ORDER BY exported_at
"""

_NEVER = "CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP)"

# A re-exported line opens a version unless it repeats the line before it, or,
# as the first of its row_id, the only loaded line.
SALES_LINE_HISTORY_SQL = f"""
WITH sales AS ({SALES_TYPED_SQL}), later AS ({REEXPORTS_TYPED_SQL}),
events AS (
  SELECT row_id, 0 AS step, ({FACT}) AS line, reexport_line_id, exported_at FROM
    (SELECT *, CAST(NULL AS BIGINT) AS reexport_line_id, CAST(NULL AS TIMESTAMP) AS exported_at FROM sales)
  WHERE row_id IS NOT NULL
  UNION ALL SELECT row_id, reexport_line_id, ({FACT}), reexport_line_id, exported_at FROM later WHERE row_id IS NOT NULL),
compared AS (
  SELECT *, lag(line) OVER w IS NOT DISTINCT FROM line AND lag(row_id) OVER w IS NOT NULL
            AND NOT (lag(step) OVER w = 0 AND count(*) FILTER (WHERE step = 0) OVER (PARTITION BY row_id) > 1) AS same
  FROM events WINDOW w AS (PARTITION BY row_id ORDER BY step)),
opened AS (
  SELECT *, lead(reexport_line_id) OVER w AS to_line, lead(exported_at) OVER w AS valid_to
  FROM compared WHERE step > 0 AND NOT same WINDOW w AS (PARTITION BY row_id ORDER BY step)),
first_close AS (SELECT row_id AS id, min(reexport_line_id) AS to_line, arg_min(exported_at, reexport_line_id) AS valid_to
                FROM opened GROUP BY row_id)
SELECT {FACT}, CAST(NULL AS BIGINT) AS from_line, CAST(NULL AS TIMESTAMP) AS valid_from, c.to_line, c.valid_to
FROM sales LEFT JOIN first_close c ON sales.row_id = c.id
UNION ALL
SELECT {FACT}, l.reexport_line_id, l.exported_at, o.to_line, o.valid_to
FROM later l JOIN (SELECT reexport_line_id, to_line, valid_to FROM opened) o ON o.reexport_line_id = l.reexport_line_id
UNION ALL
SELECT {FACT}, reexport_line_id, exported_at, {_NEVER} FROM later WHERE row_id IS NULL
"""

_TEXTS = ("row_id", "order_id", "shift_bucket", "day_of_week", "cust_name", "item_id", "sku", "item_name", "item_cat",
          "item_size")
_TIDY = ", ".join(f"nullif(nullif(trim({c}, ' '), ''), 'N/A') AS {c}" for c in _TEXTS)

CLEAN_SALES_FACT_SQL = f"""
WITH tidy AS (
  SELECT * REPLACE ({_TIDY}, lower(nullif(nullif(trim(in_or_out, ' '), ''), 'N/A')) AS in_or_out)
  FROM ({POS_LINE_UPSERT_SQL})),
versions AS (SELECT DISTINCT * FROM tidy WHERE row_id IS NOT NULL)
SELECT * FROM versions WHERE row_id IN (SELECT row_id FROM versions GROUP BY row_id HAVING count(*) = 1)
UNION ALL SELECT * FROM tidy WHERE row_id IS NULL
"""
