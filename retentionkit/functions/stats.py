"""Statistical helpers written as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile.
Z_95 = 1.959964
#: Where the series and the continued fraction below both reach full precision.
SWITCH = 2.5
TERMS = 80


def erfc(x: Column) -> Column:
    """The complementary error function, which Spark lacks, to about 1e-15.

    Near zero it is one minus the series x * sum((2x^2)^n / (1 * 3 * ... * (2n + 1))), whose
    terms are all positive; further out it is Laplace's continued fraction.
    """
    z = F.abs(x)
    scale = F.exp(-z * z) / math.sqrt(math.pi)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(TERMS)), F.struct(z.alias("term"), z.alias("total")),
        lambda state, n: F.struct(
            (state["term"] * 2 * z * z / (2 * n + 1)).alias("term"),
            (state["total"] + state["term"] * 2 * z * z / (2 * n + 1)).alias("total")),
        lambda state: 1 - 2 * scale * state["total"])
    fraction = scale / F.aggregate(F.sequence(F.lit(TERMS), F.lit(1), F.lit(-1)), z,
                                   lambda below, n: z + n / (2 * below))
    tail = F.when(z < SWITCH, series).otherwise(fraction)
    return F.when(x >= 0, tail).otherwise(2 - tail)


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return erfc(F.abs(z) / F.sqrt(F.lit(2.0)))


def chi2_1df_upper_tail(x: Column) -> Column:
    """P(X >= x) for a chi-square variable with one degree of freedom."""
    return erfc(F.sqrt(x / F.lit(2.0)))


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.when(b != 0, a / b)
