"""Distribution functions as built-in Spark column expressions.

Spark has no ``erfc`` or ``lgamma``.  These helpers build them from built-in
functions only, so they stay in the JVM and need no Python worker.  They are
emitted as SQL text and parsed in one call: built column by column, the
constant tables and higher-order functions cost thousands of round trips
between Python and the JVM per use.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# ln Gamma(n + 3/2) for n = 0..59: the denominators of the power series of erf.
_LGAMMA_HALF = [math.lgamma(n + 1.5) for n in range(60)]

# ln(n!) for n = 0..29; larger arguments use Stirling's series.
_LOG_FACTORIAL = [math.lgamma(n + 1.0) for n in range(30)]

_CONTINUED_FRACTION_DEPTH = 80
_SQRT_PI = math.sqrt(math.pi)
_HALF_LOG_TWO_PI = 0.5 * math.log(2.0 * math.pi)


def z_critical(alpha: float = 0.05) -> float:
    """Two-sided standard normal critical value, 1.959964 for alpha 0.05."""
    return NormalDist().inv_cdf(1.0 - alpha / 2.0)


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _d(v: float) -> str:
    """A double literal in SQL text."""
    return f"({float(v)!r}D)"


def _bind(arg: str, var: str, body: str) -> str:
    """Evaluate ``arg`` once and name it ``var`` inside ``body`` (SQL text)."""
    return f"transform(array(CAST(({arg}) AS DOUBLE)), {var} -> {body})[0]"


def erfc_sql(x: str) -> str:
    """SQL text of the complementary error function of the SQL expression ``x``.

    Below 2 it sums the positive power series of erf,
    ``erf(x) = sum_n exp(-x^2 + (2n+1) ln x - lnGamma(n + 3/2))``; from 2 up it
    evaluates the continued fraction of erfc from the tail.  Relative error is
    below 1e-12 for x >= 0; x <= 0 gives 1.
    """
    terms = ", ".join(_d(c) for c in _LGAMMA_HALF)
    series = (f"aggregate(transform(array({terms}), (_erf_c, _erf_n) -> "
              f"exp(-_erf_x * _erf_x + (2 * _erf_n + 1) * ln(_erf_x) - _erf_c)), 0D, (_erf_a, _erf_t) -> _erf_a + _erf_t)")
    fraction = (f"aggregate(sequence({_CONTINUED_FRACTION_DEPTH}, 1, -1), _erf_x, "
                f"(_erf_a, _erf_k) -> _erf_x + (CAST(_erf_k AS DOUBLE) / 2D) / _erf_a)")
    body = (f"CASE WHEN _erf_x IS NULL THEN CAST(NULL AS DOUBLE) WHEN _erf_x <= 0D THEN 1D "
            f"WHEN _erf_x < 2D THEN 1D - {series} "
            f"ELSE exp(-_erf_x * _erf_x) / ({_d(_SQRT_PI)} * {fraction}) END")
    return _bind(x, "_erf_x", body)


def chi2_sf_1df_sql(stat: str) -> str:
    """SQL text of the upper tail of chi-square with one degree of freedom."""
    return _bind(stat, "_chi_s", f"CASE WHEN _chi_s IS NULL THEN CAST(NULL AS DOUBLE) ELSE "
                                 f"{erfc_sql('sqrt(greatest(_chi_s, 0D) / 2D)')} END")


def normal_two_sided_p_sql(z: str) -> str:
    """SQL text of 2 x (1 - Phi(|z|))."""
    return erfc_sql(f"abs(CAST(({z}) AS DOUBLE)) / {_d(math.sqrt(2.0))}")


def log_factorial_sql(n: str) -> str:
    """SQL text of ln(n!) for an integer n >= 0: a table up to 29, Stirling's series above.

    ``n`` is repeated inline rather than bound through a higher-order function,
    so the expression stays in generated code; it is evaluated for every point
    of a Fisher support, and callers pass cheap arithmetic on columns.
    """
    table = ", ".join(_d(v) for v in _LOG_FACTORIAL)
    v = f"({n})"
    z = f"(CAST({v} AS DOUBLE) + 1D)"
    stirling = (f"(({z} - 0.5D) * ln({z}) - {z} + {_d(_HALF_LOG_TWO_PI)} + 1D / (12D * {z}) "
                f"- 1D / (360D * power({z}, 3)) + 1D / (1260D * power({z}, 5)) - 1D / (1680D * power({z}, 7)))")
    return (f"(CASE WHEN {v} < {len(_LOG_FACTORIAL)} THEN element_at(array({table}), CAST({v} AS INT) + 1) "
            f"ELSE {stirling} END)")


def erfc(x: str) -> Column:
    """Complementary error function of a SQL expression (a column name or text)."""
    return F.expr(erfc_sql(x))


def chi2_sf_1df(stat: str) -> Column:
    """Upper tail of chi-square with one degree of freedom of a SQL expression."""
    return F.expr(chi2_sf_1df_sql(stat))


def normal_two_sided_p(z: str) -> Column:
    """Two-sided normal p-value of a SQL expression."""
    return F.expr(normal_two_sided_p_sql(z))


def log_factorial(n: str) -> Column:
    """ln(n!) of an integer SQL expression."""
    return F.expr(log_factorial_sql(n))


def round_half_even(x, digits: int) -> Column:
    """Half-to-even rounding to ``digits`` decimals, as Python's ``round`` does.

    ``rint`` rounds the binary product half to even, like Python, whereas
    ``bround`` rounds the shortest decimal form (2.675 gives 2.68 there and 2.67
    here); it is also several times cheaper per row.
    """
    scale = float(10 ** digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)
