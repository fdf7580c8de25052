"""Ingredients used by sales, and what is missing or out of date in the menu,
recipe and ingredient tables.

Sold lines are added up per day or item before they meet the recipes, so no
join multiplies lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import rounded


def ingredient_usage(lines: DataFrame, menu: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Amount of each ingredient that each day's sales used, also in packs and
    money.

    `lines` are till lines without redeliveries; those not on the menu or
    without a recipe use nothing. Every row of a recipe counts, identical ones
    too. Packs and cost are NULL where the ingredient, its pack size or its
    price is unknown.
    """
    sold = (
        lines.join(menu.select("item_id", "sku"), "item_id")
        .groupBy(F.to_date("created_at").alias("order_date"), "sku")
        .agg(F.sum("quantity").cast("decimal(22,4)").alias("_sold"))
    )
    recipe = recipes.groupBy("sku", "ing_id").agg(F.sum("amount").cast("decimal(14,4)").alias("_amount"))
    used = (
        sold.join(recipe, "sku").groupBy("order_date", "ing_id")
        .agg(F.sum(F.col("_sold") * F.col("_amount")).cast("double").alias("amount_used"))
    )
    packs = F.try_divide("amount_used", F.col("pack_amount").cast("double"))
    return used.join(ingredients, "ing_id", "left").select(
        "order_date", "ing_id", "ing_name", "unit", "amount_used",
        packs.alias("packs_used"), (packs * F.col("pack_price").cast("double")).alias("cost"),
    ).orderBy("order_date", "ing_id")


def recipe_cost_variance(sales: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Per stock code, the cost booked on its sales against what current recipes
    and pack prices make of the same units, and the profit at that cost."""
    sums = sales.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.sum("quantity").cast("decimal(22,4)").alias("q"), F.sum("total_cost").alias("c"), F.sum("revenue").alias("r"))
    recipe = F.col("q") * F.col("unit_cost").cast("decimal(14,4)")
    return sums.join(unit_costs, "sku", "left").select(
        "sku", F.col("q").cast("double").alias("units_sold"), rounded("c").alias("booked_cost"),
        rounded(recipe).alias("recipe_cost"), rounded(recipe - F.col("c")).alias("cost_gap"),
        rounded(F.col("r") - recipe).alias("profit_at_recipe_cost"),
    ).orderBy("sku")


def master_data_gaps(lines: DataFrame, menu: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """One row per gap between the tables, with how many sold lines it affects.

    no_recipe: a menu item's stock code without a recipe. not_on_menu: a recipe
    for a stock code that isn't sold. no_price: an ingredient without a current
    price. unknown_ingredient: a recipe uses an ingredient that isn't listed.
    unknown_item: lines were sold under an id that isn't on the menu.
    """
    sold = lines.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    by_sku = sold.join(menu.select("item_id", "sku"), "item_id").groupBy("sku").agg(F.sum("n").alias("n"))
    by_ingredient = (
        recipes.select("sku", "ing_id").distinct().join(by_sku, "sku").groupBy("ing_id").agg(F.sum("n").alias("n")))
    menu_skus, recipe_skus = menu.select("sku").distinct(), recipes.select("sku").distinct()
    no_price = ingredients.filter(F.col("pack_price").isNull()).select("ing_id").distinct()
    unlisted = recipes.select("ing_id").distinct().join(ingredients, "ing_id", "left_anti")
    gaps = {
        "no_recipe": menu_skus.join(recipe_skus, "sku", "left_anti").join(by_sku, "sku", "left"),
        "not_on_menu": recipe_skus.join(menu_skus, "sku", "left_anti").withColumn("n", F.lit(0)),
        "no_price": no_price.join(by_ingredient, "ing_id", "left"),
        "unknown_ingredient": unlisted.join(by_ingredient, "ing_id", "left"),
        "unknown_item": sold.join(menu, "item_id", "left_anti"),
    }
    return reduce(DataFrame.unionByName, [
        rows.select(
            F.lit(issue).alias("issue"), F.col(rows.columns[0]).cast("string").alias("code"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("sold_lines"))
        for issue, rows in gaps.items()
    ]).orderBy("issue", "code")
