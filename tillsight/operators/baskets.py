"""What is bought together, and what customers come back for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import exact_ratio, rounded


def basket_affinity(sales: DataFrame) -> DataFrame:
    """For every pair of item names that share an order: how many orders hold
    both, and the support, confidence and lift of the pair.

    An order's basket is its set of item names, so repeated lines and sizes
    don't matter. A set is gathered per order (sets combine before the shuffle,
    so even an order of millions of lines arrives as at most one set per task)
    and equal baskets are counted together before any pair is made: the pairs
    follow the number of different baskets, not the number of orders.
    """
    baskets = (
        sales.filter(F.col("order_id").isNotNull() & F.col("item_name").isNotNull())
        .groupBy("order_id").agg(F.array_sort(F.collect_set("item_name")).alias("items"))
        .groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    )
    items = baskets.select(F.explode("items").alias("item"), "orders").groupBy("item").agg(F.sum("orders").alias("n"))
    total = baskets.agg(F.sum("orders").cast("double")).scalar()
    pairs = (
        baskets.select("orders", "items", F.posexplode("items").alias("at", "item_a"))
        .select("orders", "item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
        .groupBy("item_a", "item_b").agg(F.sum("orders").alias("orders_together"))
    )
    both, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return (
        pairs.join(items.toDF("item_a", "orders_a"), "item_a").join(items.toDF("item_b", "orders_b"), "item_b")
        .select(
            "item_a", "item_b", "orders_together", "orders_a", "orders_b",
            (both / total).alias("support"),
            (both / a).alias("confidence_a_to_b"),
            (both / b).alias("confidence_b_to_a"),
            (both * total / (a * b)).alias("lift"),
        )
        .orderBy(F.desc("orders_together"), "item_a", "item_b")
    )


# Till name of sales without a loyalty customer.
WALK_IN = "walk-in"


def customer_value(sales: DataFrame) -> DataFrame:
    """Per loyalty customer: visits, first and last date, the mean number of
    days between visits, revenue, profit and the item bought most.

    Names are compared without outer spaces and without regard to case. Lines
    without a name and walk-in sales are left out.
    """
    named = sales.withColumn("customer", F.lower(F.trim("cust_name"))).filter(
        F.col("customer").isNotNull() & ~F.col("customer").isin("", WALK_IN))
    items = (
        named.filter(F.col("item_name").isNotNull())
        .groupBy("customer", "item_name").agg(F.sum("quantity").alias("units"))
        .filter(F.col("units").isNotNull())
        .groupBy("customer").agg(F.min_by("item_name", F.struct(-F.col("units"), "item_name")).alias("usual_item"))
    )
    value = named.groupBy("customer").agg(
        F.count_distinct("order_id").alias("visits"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count_distinct("order_date").alias("_dates"),
        rounded(F.sum("revenue")).alias("revenue"),
        rounded(F.sum("contribution")).alias("profit"),
    )
    between = exact_ratio(F.date_diff("last_date", "first_date"), F.greatest(F.col("_dates") - 1, F.lit(0)))
    return value.join(items, "customer", "left").select(
        "customer", "visits", "first_date", "last_date", rounded(between).alias("days_between_visits"),
        "revenue", "profit", "usual_item",
    ).orderBy(F.desc_nulls_last("revenue"), "customer")
