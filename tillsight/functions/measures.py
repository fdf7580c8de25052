"""Shared sales measures as Spark Column expressions.

Every report in the package is a grouping of the typed sales fact followed by
some of these measures. Sums are exact decimal sums that skip NULLs; money is
rounded half away from zero to 2 places only at the end; ratios are taken from
the unrounded sums and are NULL when the denominator is zero or NULL.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and take part in partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width used for exact sums when they enter a division. 18 integer digits is
# far beyond any money or unit total, and keeps Spark's decimal division at 16
# fractional digits instead of the 6 it falls back to for wider operands.
RATIO_OPERAND = "decimal(22,4)"
# Operands for ratios of derived values (averages, scenario amounts) that carry
# more than 4 decimals; the quotient keeps 12 fractional digits.
FINE_RATIO_OPERAND = "decimal(26,8)"


def hundred() -> Column:
    return F.lit(100).cast("decimal(3,0)")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num: str | Column, den: str | Column, percent: bool = False,
                operand: str = RATIO_OPERAND) -> Column:
    """num / den as an exact decimal; NULL on a zero or NULL denominator."""
    r = F.try_divide(col(num).cast(operand), col(den).cast(operand))
    return r * hundred() if percent else r


def rounded(value: str | Column, places: int = 2) -> Column:
    """Decimal rounding half away from zero, returned as a double."""
    return F.round(col(value), places).cast("double")


def ratio(num: str | Column, den: str | Column, places: int = 2, percent: bool = False) -> Column:
    return rounded(exact_ratio(num, den, percent), places)


def orders() -> Column:
    """Distinct non-NULL order ids; not additive across groups."""
    return F.count_distinct("order_id")


def qty_sum() -> Column:
    return F.sum("quantity")


def revenue_sum() -> Column:
    return F.sum("revenue")


def cost_sum() -> Column:
    return F.sum("total_cost")


def contribution_sum() -> Column:
    return F.sum("contribution")


# Named measures used by the reports. Each maps an output name to an
# aggregate expression over the typed fact.
MEASURES = {
    "orders": orders,
    "total_orders": orders,
    "items_sold": lambda: qty_sum().cast("double"),
    "total_items_sold": lambda: qty_sum().cast("double"),
    "units": lambda: qty_sum().cast("double"),
    "units_sold": lambda: qty_sum().cast("double"),
    "qty": lambda: qty_sum().cast("double"),
    "revenue": lambda: rounded(revenue_sum()),
    "total_revenue": lambda: rounded(revenue_sum()),
    "total_cost": lambda: rounded(cost_sum()),
    "profit": lambda: rounded(contribution_sum()),
    "total_profit": lambda: rounded(contribution_sum()),
    "margin_pct": lambda: ratio(contribution_sum(), revenue_sum(), percent=True),
    "gross_margin_pct": lambda: ratio(contribution_sum(), revenue_sum(), percent=True),
    "avg_order_value": lambda: ratio(revenue_sum(), orders()),
    "avg_items_per_order": lambda: ratio(qty_sum(), orders()),
    "avg_price_per_item": lambda: ratio(revenue_sum(), qty_sum()),
    "avg_price": lambda: ratio(revenue_sum(), qty_sum()),
    "profit_per_unit": lambda: ratio(contribution_sum(), qty_sum()),
}


def measure(name: str) -> Column:
    return MEASURES[name]().alias(name)


def percentage_points(c: str | Column = "margin_pct") -> Column:
    """A stored line margin (a fraction) in percentage points, as a double."""
    return (col(c) * hundred()).cast("double")
