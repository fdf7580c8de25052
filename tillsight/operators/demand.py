"""How demand follows price, what drives daily sales, and what explains a
week's change in profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.measures import RATIO_OPERAND, exact_ratio, rounded


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Per stock code, the slope of log units on log price over its days: the
    percentage by which units change when the price rises by one percent.

    A day's price is the one charged on most of its lines (on a tie the
    higher). Days without units or at a price of zero are left out. With fewer
    than three days or a single price there is no slope.
    """
    priced = sales.filter(
        F.col("sku").isNotNull() & F.col("order_date").isNotNull()
        & F.col("quantity").isNotNull() & F.col("item_price").isNotNull())
    days = (
        priced.groupBy("sku", "order_date", "item_price")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"))
        .groupBy("sku", "order_date")
        .agg(F.sum("_units").alias("units"), F.max(F.struct("_lines", "item_price"))["item_price"].alias("price"))
        .filter((F.col("units") > 0) & (F.col("price") > 0))
    )
    log_units, log_price = F.log(F.col("units").cast("double")), F.log(F.col("price").cast("double"))
    fit = days.groupBy("sku").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_distinct("price").alias("prices"),
        F.regr_slope(log_units, log_price).alias("_slope"),
        F.regr_r2(log_units, log_price).alias("_r2"),
        (F.min("units") < F.max("units")).alias("_varies"),
    )
    enough = (F.col("days") >= 3) & (F.col("prices") > 1)
    return fit.select(
        "sku", "days", "prices",
        F.when(enough, F.col("_slope")).alias("elasticity"),
        F.when(enough & F.col("_varies"), F.col("_r2")).alias("r_squared"),
    ).orderBy("sku")


# What may drive a day's revenue, and its order value.
DRIVERS = {
    "revenue": ("orders", "items_per_order", "avg_price"),
    "avg_order_value": ("items_per_order", "avg_price"),
}


def driver_correlation(sales: DataFrame) -> DataFrame:
    """Correlation over days of revenue and order value with what may drive
    them. Days on which a ratio doesn't exist are left out; without at least
    two days, or where one side never varies, there is no correlation."""
    days = sales.filter(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.sum("revenue").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("_units"),
    ).select(
        F.col("revenue").cast("double").alias("revenue"),
        F.col("orders").cast("double").alias("orders"),
        exact_ratio("_units", "orders").cast("double").alias("items_per_order"),
        exact_ratio("revenue", "_units").cast("double").alias("avg_price"),
        exact_ratio("revenue", "orders").cast("double").alias("avg_order_value"),
    ).dropna()
    varies = {c: F.min(c) < F.max(c) for c in days.columns}
    pairs = [(target, driver) for target, drivers in DRIVERS.items() for driver in drivers]

    def correlation(a: str, b: str) -> Column:
        return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))

    found = days.agg(F.count(F.lit(1)).alias("days"), *[
        F.when(varies[t] & varies[d], correlation(t, d)).alias(f"{t} {d}") for t, d in pairs])
    return found.select("days", F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.lit(d).alias("driver"), F.col(f"{t} {d}").alias("correlation"))
        for t, d in pairs
    ]))).select("target", "driver", "days", "correlation", (F.col("correlation") * F.col("correlation")).alias("r_squared"))


def weekly_profit_bridge(sales: DataFrame) -> DataFrame:
    """Splits the change of each stock code's profit since the previous week
    with sales into the effects of total volume, product mix, price and cost.

    The effects add up to the change. A stock code without units in the
    earlier week has all of its change in the mix effect.
    """
    none = F.lit(0).cast(RATIO_OPERAND)
    cells = (
        sales.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "week").alias("week_start"), "sku")
        .agg(*[F.coalesce(F.sum(source), none).cast(RATIO_OPERAND).alias(name)
               for name, source in (("q", "quantity"), ("r", "revenue"), ("c", "total_cost"))])
    )
    in_order = Window.orderBy("week_start")
    weeks = cells.groupBy("week_start").agg(F.sum("q").alias("t")).select(
        "week_start", "t", F.lag("t").over(in_order).alias("t0"),
        F.lag("week_start").over(in_order).alias("_earlier"), F.lead("week_start").over(in_order).alias("_next"))
    # Every cell is the current one of its own week and the earlier one of the next.
    current = cells.select("week_start", "sku", "q", "r", "c", *[none.alias(x) for x in ("q0", "r0", "c0")])
    earlier = cells.join(weeks.select("week_start", "_next"), "week_start").filter(F.col("_next").isNotNull()).select(
        F.col("_next").alias("week_start"), "sku", *[none.alias(x) for x in ("q", "r", "c")],
        F.col("q").alias("q0"), F.col("r").alias("r0"), F.col("c").alias("c0"))
    pair = (
        current.unionByName(earlier).groupBy("week_start", "sku")
        .agg(*[F.sum(x).alias(x) for x in ("q", "r", "c", "q0", "r0", "c0")])
        .join(weeks.filter(F.col("_earlier").isNotNull()).select("week_start", "t", "t0"), "week_start")
    )
    q, r, c, q0, r0, c0, t, t0 = (F.col(x).cast("double") for x in ("q", "r", "c", "q0", "r0", "c0", "t", "t0"))
    change, comparable = F.expr("(r - c) - (r0 - c0)"), (q0 != 0) & (t0 != 0)
    effects = {
        "volume_effect": (r0 - c0) * (F.try_divide(t, t0) - 1),
        "mix_effect": (r0 - c0) * (F.try_divide(q, q0) - F.try_divide(t, t0)),
        "price_effect": r - F.try_divide(q * r0, q0),
        "cost_effect": F.try_divide(q * c0, q0) - c,
    }
    return pair.select(
        "week_start", "sku", rounded(change).alias("profit_change"),
        *[F.round(F.when(comparable, e).otherwise(change.cast("double") if name == "mix_effect" else F.lit(0.0)), 2).alias(name)
          for name, e in effects.items()],
    ).orderBy("week_start", "sku")
