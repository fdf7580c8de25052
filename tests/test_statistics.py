"""Distribution summaries and hypothesis tests against brute-force values."""

from __future__ import annotations

import math
import statistics as st
from decimal import Decimal

import pytest

from tillsight.operators import statistics

from test_segments import FACT_SCHEMA


def margins(spark, lines):
    """lines: (item_cat, shift_bucket, margin fraction or None)."""
    rows = [
        (str(i), f"o{i}", None, 9, shift, None, None, None, None, None, "x", cat, None,
         None, None, None, None, None, None, None if m is None else Decimal(str(m)))
        for i, (cat, shift, m) in enumerate(lines)
    ]
    return spark.createDataFrame(rows, schema=FACT_SCHEMA)


def t_pdf(x, nu):
    c = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(nu * math.pi)
    return math.exp(c - (nu + 1) / 2 * math.log1p(x * x / nu))


def two_sided_t_by_integration(t, nu, steps=200_000):
    h = abs(t) / steps
    s = t_pdf(0, nu) + t_pdf(abs(t), nu)
    for i in range(1, steps):
        s += (4 if i % 2 else 2) * t_pdf(i * h, nu)
    return 1 - 2 * s * h / 3


DRINKS = [0.80, 0.85, 0.90, 0.70, 0.88, 0.86]
SNACKS = [0.60, 0.65, 0.50, 0.62]


def test_welch_matches_brute_force(spark):
    lines = ([("Hot Drinks", "Morning", m) for m in DRINKS[:3]]
             + [("Cold Drinks", "Evening", m) for m in DRINKS[3:]]
             + [("Snacks", "Afternoon", m) for m in SNACKS]
             + [("Snacks", "Morning", None), ("Other", "Morning", 0.1)])
    out = statistics.welch_t_test(margins(spark, lines)).first()
    a = [100 * x for x in DRINKS]
    b = [100 * x for x in SNACKS]
    va, vb = st.variance(a) / len(a), st.variance(b) / len(b)
    t = (st.mean(a) - st.mean(b)) / math.sqrt(va + vb)
    nu = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert (out.n_drinks, out.n_snacks) == (6, 4)
    assert out.t_stat == round(t, 4)
    assert out.df == pytest.approx(nu, rel=1e-9)
    assert out.p_value == pytest.approx(two_sided_t_by_integration(t, nu), abs=1e-7)


def test_swapping_cohorts_negates_t(spark):
    lines = [("Hot Drinks", "Morning", m) for m in DRINKS] + [("Snacks", "Morning", m) for m in SNACKS]
    df = margins(spark, lines)
    fwd = statistics.welch_t_test(df).first()
    rev = statistics.welch_t_test(df, {"snacks": ("Snacks",), "drinks": ("Hot Drinks", "Cold Drinks")}).first()
    assert fwd.t_stat == -rev.t_stat and fwd.p_value == pytest.approx(rev.p_value)


def test_welch_is_null_for_too_few_values(spark):
    lines = [("Hot Drinks", "Morning", 0.8), ("Hot Drinks", "Morning", 0.7), ("Snacks", "Morning", 0.5)]
    out = statistics.welch_t_test(margins(spark, lines)).first()
    assert out.t_stat is None and out.df is None and out.p_value is None


def test_anova_matches_closed_form(spark):
    groups = {"Morning": [0.80, 0.82, 0.85, 0.90], "Afternoon": [0.70, 0.75, 0.72], "Evening": [0.88, 0.86]}
    lines = [("Hot Drinks", g, m) for g, ms in groups.items() for m in ms]
    lines += [("Hot Drinks", "Night", 0.1), ("Hot Drinks", None, 0.2), ("Hot Drinks", "Morning", None)]
    out = statistics.one_way_anova(margins(spark, lines)).first()
    vals = {g: [100 * m for m in ms] for g, ms in groups.items()}
    n = sum(len(v) for v in vals.values())
    grand = sum(sum(v) for v in vals.values()) / n
    between = sum(len(v) * (st.mean(v) - grand) ** 2 for v in vals.values()) / 2
    within = sum(sum((x - st.mean(v)) ** 2 for x in v) for v in vals.values()) / (n - 3)
    f = between / within
    assert (out.df_between, out.df_within) == (2, n - 3)
    assert out.f_stat == round(f, 4)
    assert out.p_value == pytest.approx((1 + 2 * f / (n - 3)) ** (-(n - 3) / 2), rel=1e-9)


def test_anova_is_null_when_a_group_is_empty(spark):
    lines = [("Hot Drinks", "Morning", 0.8), ("Hot Drinks", "Morning", 0.7), ("Hot Drinks", "Evening", 0.5),
             ("Hot Drinks", "Evening", 0.6)]
    out = statistics.one_way_anova(margins(spark, lines)).first()
    assert out.f_stat is None and out.p_value is None


def test_describe_uses_exact_interpolated_quartiles(spark):
    lines = [("Snacks", "Morning", m) for m in (0.01, 0.02, 0.03, 0.10)] + [("Snacks", "Morning", None)]
    out = statistics.describe(margins(spark, lines)).first()
    assert out["count"] == 4
    assert out.p50 == pytest.approx(2.5) and out.p25 == pytest.approx(1.75) and out.p75 == pytest.approx(4.75)
    assert out["min"] == pytest.approx(1.0) and out["max"] == pytest.approx(10.0)
    assert out.std == pytest.approx(st.stdev([1, 2, 3, 10]))


def test_describe_over_no_values(spark):
    out = statistics.describe(margins(spark, [("Snacks", "Morning", None)])).first()
    assert out["count"] == 0 and out.mean is None and out.p50 is None and out.std is None


def test_cohorts_leave_other_categories_out(spark):
    lines = [("Hot Drinks", "Morning", 0.8), ("Cold Drinks", "Morning", 0.6), ("Snacks", "Morning", 0.5),
             ("Merch", "Morning", 0.9)]
    rows = {r.cohort: r for r in statistics.cohort_describe(margins(spark, lines)).collect()}
    assert set(rows) == {"drinks", "snacks"}
    assert rows["drinks"]["count"] == 2 and rows["drinks"].mean == pytest.approx(70.0)
    assert rows["snacks"].std is None


def test_approx_quantiles_rank_within_tolerance(spark, tables_dir):
    from pyspark.sql import functions as F

    from tillsight.jobs.reports import sales as typed

    fact = typed(spark, tables_dir)
    approx = {r.item_cat: r for r in statistics.approx_quantiles(fact).collect()}
    values = (fact.filter(F.col("margin_pct").isNotNull())
              .select("item_cat", (F.col("margin_pct") * 100).cast("double").alias("v")).collect())
    by_cat: dict = {}
    for r in values:
        by_cat.setdefault(r.item_cat, []).append(r.v)
    for cat, vs in by_cat.items():
        vs.sort()
        n = len(vs)
        assert approx[cat]["count"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = approx[cat][col]
            lo = next(i for i, x in enumerate(vs) if x == pytest.approx(v, abs=1e-9)) + 1
            hi = n - next(i for i, x in enumerate(reversed(vs)) if x == pytest.approx(v, abs=1e-9))
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_daily_orders_close_to_exact(spark, tables_dir):
    from pyspark.sql import functions as F

    from tillsight.jobs.reports import sales as typed

    fact = typed(spark, tables_dir)
    exact = {r.order_date: r for r in fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")).collect()}
    for r in statistics.approx_daily_orders(fact).collect():
        e = exact[r.order_date]
        assert r.lines == e.lines
        tolerance = 0.05 * e.orders if e.orders >= 1000 else 50
        assert abs(r.approx_orders - e.orders) <= tolerance


def test_missing_margins_propagate_on_request(spark):
    lines = ([("Hot Drinks", "Morning", m) for m in DRINKS] + [("Snacks", "Afternoon", m) for m in SNACKS]
             + [("Snacks", "Evening", None), ("Hot Drinks", "Evening", 0.5), ("Hot Drinks", "Evening", 0.6)])
    df = margins(spark, lines)
    assert statistics.welch_t_test(df).first().p_value is not None
    assert statistics.welch_t_test(df, nulls="propagate").first().p_value is None
    assert statistics.one_way_anova(df).first().f_stat is not None
    assert statistics.one_way_anova(df, nulls="propagate").first().f_stat is None
