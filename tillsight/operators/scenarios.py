"""Pricing what-ifs and the one-of-each menu basket.

A scenario names its scope in `item_name`: one item (all sizes merged), or
NULL for the whole business. The fact is reduced to one row per scope and
equi-joined to the scenario table on that scope, so the join input is one row
per item name plus one business row, whatever the size of the fact.
Scenario revenue is base revenue x (1 + price increase) x (1 - volume drop);
costs are held unchanged, as in the original what-if, which understates profit
when costs vary with volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import FINE_RATIO_OPERAND, exact_ratio, rounded

# Widths chosen so that revenue x (1 + increase) x (1 - drop) keeps all 12
# fractional digits: factors up to +-9999.9999, money up to 10^16.
FACTOR = "decimal(8,4)"
SCENARIO_MONEY = "decimal(20,4)"


def _scope_totals(sales: DataFrame, by_item: bool) -> DataFrame:
    sums = [
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(SCENARIO_MONEY).alias("_rev"),
        F.coalesce(F.sum("total_cost"), F.lit(0)).cast(SCENARIO_MONEY).alias("_cost"),
        F.coalesce(F.sum("contribution"), F.lit(0)).cast(SCENARIO_MONEY).alias("_profit"),
    ]
    if by_item:
        return sales.filter(F.col("item_name").isNotNull()).groupBy("item_name").agg(*sums)
    return sales.agg(*sums).withColumn("item_name", F.lit(None).cast("string"))


def _new_revenue():
    up = (F.lit(1) + F.col("price_increase")).cast(FACTOR)
    keep = (F.lit(1) - F.col("volume_drop")).cast(FACTOR)
    return F.col("_rev") * up * keep


def item_price_scenario(sales: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Scenarios that name an item sold at least once: new revenue, profit and
    margin with costs unchanged."""
    item_scenarios = scenarios.filter(F.col("item_name").isNotNull())
    totals = _scope_totals(sales.join(item_scenarios.select("item_name").distinct(), "item_name", "left_semi"), True)
    joined = item_scenarios.join(totals, "item_name", "inner").withColumn("_rev_new", _new_revenue())
    profit_new = F.col("_rev_new") - F.col("_cost")
    return joined.select(
        "scenario_id", "scenario_name", "item_name",
        rounded("_rev").alias("rev"),
        rounded("_cost").alias("cost"),
        rounded("_profit").alias("profit"),
        rounded("_rev_new").alias("rev_new"),
        rounded(profit_new).alias("profit_new"),
        rounded(exact_ratio(profit_new, "_rev_new", percent=True, operand=FINE_RATIO_OPERAND)).alias("margin_new_pct"),
    ).orderBy("scenario_id")


def price_volume_stress(sales: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Business-wide scenarios (NULL item_name) against the baseline."""
    business = scenarios.filter(F.col("item_name").isNull())
    totals = _scope_totals(sales, False)
    joined = business.join(totals, business["item_name"].eqNullSafe(totals["item_name"]), "inner")
    joined = joined.withColumn("_new", _new_revenue())
    new_profit = F.col("_new") - F.col("_cost")
    change = new_profit - F.col("_profit")
    return joined.select(
        "scenario_id", "scenario_name",
        rounded("_rev").alias("base_revenue"),
        rounded("_cost").alias("base_cost"),
        rounded("_profit").alias("base_profit"),
        rounded("_new").alias("new_revenue"),
        rounded(new_profit).alias("new_profit"),
        rounded(change).alias("profit_change"),
        rounded(exact_ratio(change, "_profit", percent=True, operand=FINE_RATIO_OPERAND)).alias("profit_change_pct"),
    ).orderBy("scenario_id")


BASKET_KEYS = ("sku", "item_name", "item_size")


def menu_basket(sales: DataFrame) -> DataFrame:
    """Per stock code (with its name and size): the median line price and
    unit cost, i.e. the typical takings, cost and profit of selling one.
    Lines with a NULL key are left out; each line is one observation."""
    keyed = sales.filter(F.col("sku").isNotNull() & F.col("item_name").isNotNull()
                         & F.col("item_size").isNotNull())
    return keyed.groupBy(*BASKET_KEYS).agg(
        F.median("item_price").cast("double").alias("one_each_revenue"),
        F.median("unit_cost").cast("double").alias("one_each_cost"),
    ).withColumn("one_each_profit", F.col("one_each_revenue") - F.col("one_each_cost"))


def menu_basket_totals(basket: DataFrame) -> DataFrame:
    cols = ("one_each_revenue", "one_each_cost", "one_each_profit")
    return basket.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in cols])


def sku_cost_rank(basket: DataFrame, n: int = 10) -> DataFrame:
    return (
        basket.orderBy(F.desc_nulls_last("one_each_cost"), *[F.asc(c) for c in BASKET_KEYS])
        .select(*BASKET_KEYS, "one_each_cost", "one_each_revenue")
        .limit(n)
    )
