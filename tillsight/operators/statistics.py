"""Distribution summaries and hypothesis tests of line margins.

Every line is one observation in percentage points (100 x the stored
fraction); NULL margins are skipped. The tests reduce the fact to a count, a
mean and a variance per group in one distributed aggregation and compute the
statistic and p-value on that single small result, so no sample is collected.

Exact quartiles use Spark's `percentile`, whose state is a map from distinct
value to count, so its memory grows with distinct margins (a few thousand for
a menu), not with rows. For continuous values use the approximate variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.distributions import f_upper_tail, student_t_two_sided
from tillsight.functions.measures import percentage_points

QUARTILES = (0.25, 0.5, 0.75)
DRINKS = ("Hot Drinks", "Cold Drinks")
SNACKS = ("Snacks",)


def _summary(v: Column) -> list[Column]:
    q = F.percentile(v, F.array(*[F.lit(x) for x in QUARTILES]))
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q[0].alias("p25"),
        q[1].alias("p50"),
        q[2].alias("p75"),
        F.max(v).alias("max"),
    ]


def describe(df: DataFrame, value: Column | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles, max."""
    v = percentage_points() if value is None else value
    return df.select(v.alias("_v")).agg(*_summary(F.col("_v")))


def cohort_label(cohorts: dict[str, Sequence[str]], key: str = "item_cat") -> Column:
    label = None
    for name, members in cohorts.items():
        cond = F.col(key).isin(*members)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


DRINK_SNACK = {"drinks": DRINKS, "snacks": SNACKS}


def cohort_describe(sales: DataFrame, cohorts: dict[str, Sequence[str]] = DRINK_SNACK) -> DataFrame:
    labelled = sales.select(cohort_label(cohorts).alias("cohort"), percentage_points().alias("_v"))
    return (
        labelled.filter(F.col("cohort").isNotNull())
        .groupBy("cohort")
        .agg(*_summary(F.col("_v")))
    )


def welch_t_test(sales: DataFrame, cohorts: dict[str, Sequence[str]] = DRINK_SNACK,
                 nulls: str = "omit") -> DataFrame:
    """Two-sided unequal-variance t-test of line margin, first cohort minus
    second: n per cohort, t (4 places), Welch-Satterthwaite df and p-value.
    With nulls="propagate", a missing margin in either cohort makes the
    statistic and p-value NULL; "omit" skips missing margins."""
    (a_name, a), (b_name, b) = list(cohorts.items())
    v = percentage_points()
    in_a = F.col("item_cat").isin(*a)
    in_b = F.col("item_cat").isin(*b)
    stats = sales.filter(in_a | in_b).agg(
        F.count(F.when(in_a, v)).alias("na"),
        F.count(F.when(in_b, v)).alias("nb"),
        F.avg(F.when(in_a, v)).alias("ma"),
        F.avg(F.when(in_b, v)).alias("mb"),
        F.var_samp(F.when(in_a, v)).alias("sa"),
        F.var_samp(F.when(in_b, v)).alias("sb"),
        F.count_if(F.col("margin_pct").isNull()).alias("missing"),
    )
    va = F.col("sa") / F.col("na")
    vb = F.col("sb") / F.col("nb")
    valid = (F.col("na") >= 2) & (F.col("nb") >= 2) & ((F.col("sa") > 0) | (F.col("sb") > 0))
    if nulls == "propagate":
        valid = valid & (F.col("missing") == 0)
    t = (F.col("ma") - F.col("mb")) / F.sqrt(va + vb)
    df = (va + vb) * (va + vb) / (va * va / (F.col("na") - 1) + vb * vb / (F.col("nb") - 1))
    with_t = stats.select(
        F.col("na").alias(f"n_{a_name}"),
        F.col("nb").alias(f"n_{b_name}"),
        F.when(valid, t).alias("_t"),
        F.when(valid, df).alias("df"),
    )
    return with_t.select(
        f"n_{a_name}", f"n_{b_name}",
        F.round(F.col("_t"), 4).alias("t_stat"),
        "df",
        student_t_two_sided(F.col("_t"), F.col("df")).alias("p_value"),
    )


SHIFTS = ("Morning", "Afternoon", "Evening")


def one_way_anova(
    sales: DataFrame, group: str = "shift_bucket", levels: Sequence[str] = SHIFTS,
    nulls: str = "omit",
) -> DataFrame:
    """One-way analysis of variance of line margin over `levels` of `group`.

    Per group count n, mean m and population variance; the within sum of
    squares is sum(n * var_pop), so a one-row group adds 0. With
    nulls="propagate", a missing margin in any group makes F and p NULL.
    """
    k = len(levels)
    v = percentage_points()
    groups = (
        sales.filter(F.col(group).isin(*levels))
        .groupBy(group)
        .agg(F.count(v).alias("n"), F.avg(v).alias("m"), F.var_pop(v).alias("vp"),
             F.count_if(F.col("margin_pct").isNull()).alias("missing"))
        .filter(F.col("n") > 0)
    )
    everything = Window.partitionBy()
    grand_mean = F.sum(F.col("n") * F.col("m")).over(everything) / F.sum("n").over(everything)
    totals = groups.select("*", grand_mean.alias("gm")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("N"),
        F.sum(F.col("n") * (F.col("m") - F.col("gm")) * (F.col("m") - F.col("gm"))).alias("between"),
        F.sum(F.col("n") * F.col("vp")).alias("within"),
        F.sum("missing").alias("missing"),
    )
    d1 = F.lit(k - 1)
    d2 = F.col("N") - F.lit(k)
    between = F.col("between")
    valid = (F.col("groups") == F.lit(k)) & (d2 > 0) & (F.col("within") > 0)
    if nulls == "propagate":
        valid = valid & (F.col("missing") == 0)
    f = F.when(valid, (between / d1) / (F.col("within") / d2))
    out = totals.select(f.alias("_f"), d1.cast("bigint").alias("df_between"), d2.cast("bigint").alias("df_within"))
    return out.select(
        F.round("_f", 4).alias("f_stat"),
        "df_between", "df_within",
        f_upper_tail(F.col("_f"), F.col("df_between"), F.col("df_within")).alias("p_value"),
    )


def approx_quantiles(
    sales: DataFrame,
    key: str = "item_cat",
    quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10000,
) -> DataFrame:
    """Per group, an exact count and approximate quantiles (relative rank
    error about 1/accuracy) from mergeable sketches of bounded size."""
    v = percentage_points()
    q = F.percentile_approx(v, list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (
        sales.filter(F.col("margin_pct").isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"), q.alias("_q"))
        .select(key, "count", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
    )


def approx_daily_orders(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and HyperLogLog++ distinct orders per day."""
    return sales.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
    )
