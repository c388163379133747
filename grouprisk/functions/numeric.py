"""Column expressions for arithmetic with explicit infinity and NaN handling.

Spark's ANSI mode raises on division by zero, and ``try_divide`` folds +Inf, -Inf and NaN into
one null. The repayment features need the IEEE result and then map each case on purpose, so
division goes through :func:`ieee_divide`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F



def pos_inf() -> Column:
    return F.lit(float("inf"))


def neg_inf() -> Column:
    return F.lit(float("-inf"))


def nan() -> Column:
    return F.lit(float("nan"))


def ieee_divide(num: Column, den: Column) -> Column:
    """num / den as IEEE doubles: x/0 is +Inf or -Inf, 0/0 is NaN; null in, null out."""
    num = num.cast("double")
    den = den.cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(num > 0, pos_inf())
        .when(num < 0, neg_inf())
        .otherwise(nan())
    )


def null_divide(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ratios with an empty denominator)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def is_infinite(c: Column) -> Column:
    return (c == pos_inf()) | (c == neg_inf())


def is_finite(c: Column) -> Column:
    """True for a real number; false for null, NaN and infinities."""
    return c.isNotNull() & ~F.isnan(c) & ~is_infinite(c)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def infinite_to(c: Column, value) -> Column:
    """Replace +Inf and -Inf by ``value`` (a literal or a column)."""
    value = value if isinstance(value, Column) else F.lit(value)
    return F.when(is_infinite(c), value).otherwise(c)


def round_pct(c: Column, digits: int = 9) -> Column:
    """Round a percentage before comparing it with a boundary such as 100%.

    Summed money can land a hair either side of an exact boundary; rounding to many places
    keeps "paid exactly in full" on the right side.
    """
    return F.round(c, digits)


def below(c: Column, threshold: float, digits: int = 9) -> Column:
    """1 if the rounded value is below the threshold, 0 if not, null if unknown."""
    return (round_pct(c, digits) < F.lit(threshold)).cast("int")


def clamp(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Hold a value inside [lo, hi]; null stays null (``least``/``greatest`` skip nulls)."""
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def strict_mean(c: Column) -> Column:
    """Mean that is null when any value is null, as in R's ``mean`` without ``na.rm``.

    IEEE semantics are kept: one infinite member makes the mean infinite.
    """
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def sem(c: Column) -> Column:
    """Standard error of the mean: sqrt(sample variance / n); null below two values."""
    return F.sqrt(F.var_samp(c) / F.count(c))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided standard normal tail probability 2 * (1 - Phi(|z|)).

    Spark has no ``erf``, so the complementary error function is evaluated with the Chebyshev
    fit published in Numerical Recipes (``erfcc``), fractional error below 1.2e-7 everywhere.
    """
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * x)
    poly = F.lit(0.17087277)
    for coeff in (-0.82215223, 1.48851587, -1.13520398, 0.27886807, -0.18628806,
                  0.09678418, 0.37409196, 1.00002368, -1.26551223):
        poly = F.lit(coeff) + t * poly
    erfc = t * F.exp(-x * x + poly)
    return F.when(z.isNotNull(), erfc)


def log_factorial(n: Column) -> Column:
    """ln(n!) of a whole number from 0 on, by Stirling's series (error below 1e-11).

    The series is accurate for large arguments only, so it is taken 8 steps further up.
    """
    x = n.cast("double") + 1.0
    z = x + 8.0
    steps = x
    for i in range(1, 8):
        steps = steps * (x + float(i))
    series = 1.0 / (12.0 * z) - 1.0 / (360.0 * z ** 3) + 1.0 / (1260.0 * z ** 5) - 1.0 / (1680.0 * z ** 7)
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2.0 * math.pi) + series - F.log(steps)


def log_choose(n: Column, k: Column) -> Column:
    """ln of the number of ways to choose k of n."""
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)
