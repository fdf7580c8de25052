"""Tail probabilities of Student's t and Fisher's F as Spark expressions.

Both reduce to the regularised incomplete beta function I(x; a, b), which
Spark evaluates through Apache Commons Math (shipped with Spark) by
`try_reflect`. It is applied to the single aggregated row of a test, never to
line-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).cast("double")


def student_t_two_sided(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with `df` degrees of freedom."""
    return regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F >= f) for Fisher's F with (d1, d2) degrees of freedom."""
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)
