"""Distribution tail functions for drift tests (no SciPy needed).

Plain-Python scalars, applied through Arrow-batched pandas UDFs to the small
per-column result rows of a drift test.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from rentlens.session import ship_by_value


def ks_pvalue(d: float, n: float, m: float) -> float:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value, 2 sum (-1)^(k-1) exp(-2 k^2 x^2)."""
    if d is None or n is None or m is None or n <= 0 or m <= 0 or math.isnan(d):
        return float("nan")
    if d == 0:
        return 1.0
    x = d * math.sqrt(n * m / (n + m))
    if x < 0.18:
        return 1.0  # the series equals 1 to double precision here but converges slowly
    total, k = 0.0, 1
    while True:
        term = math.exp(-2.0 * k * k * x * x)
        total += term if k % 2 == 1 else -term
        if term < 1e-18 or k > 100000:
            break
        k += 1
    return min(1.0, max(0.0, 2.0 * total))


def _gamma_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series (x < a + 1)."""
    term = total = 1.0 / a
    ap = a
    for _ in range(100000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cf(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by Lentz's continued fraction (x >= a + 1)."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(stat: float, dof: float) -> float:
    """Upper tail of the chi-square distribution: Q(dof / 2, stat / 2)."""
    if stat is None or dof is None or math.isnan(stat) or dof <= 0:
        return float("nan")
    a, x = dof / 2.0, stat / 2.0
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return _gamma_cf(a, x)


def z_pvalue(z: float) -> float:
    """Two-sided normal p-value erfc(|z| / sqrt 2)."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


@pandas_udf(DoubleType())
def ks_pvalue_udf(d: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
    return pd.Series([ks_pvalue(a, b, c) for a, b, c in zip(d, n, m)], dtype="float64")


@pandas_udf(DoubleType())
def chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if (s is None or pd.isna(s)) else chi2_sf(s, k) for s, k in zip(stat, dof)],
                     dtype="float64")


@pandas_udf(DoubleType())
def z_pvalue_udf(z: pd.Series) -> pd.Series:
    return pd.Series([z_pvalue(v) for v in z], dtype="float64")


ship_by_value(sys.modules[__name__])
