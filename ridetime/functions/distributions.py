"""Distribution and loss formulas as native Column expressions.

mu = ``loc``, sigma = ``scale``; z = (y - mu)/sigma for Normal and
(ln y - mu)/sigma for LogNormal. Everything stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LOGNORMAL = "lognormal"
NORMAL = "normal"
QUANTILE = "quantile"
DISTRIBUTION_FAMILIES = (LOGNORMAL, NORMAL)

# Default quantile levels of the quantile network and of stored quantile forecasts.
DEFAULT_LEVELS = (0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95)

HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)

# Hart (1968) rational approximation of the standard normal tail, in the form
# given by West (2005). Coefficients of P (7) and Q (8), highest power first.
_HART_P = (3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
           112.079291497871, 221.213596169931, 220.206867912376)
_HART_Q = (8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
           296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _horner(coeffs, x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_cdf(z) -> Column:
    """Standard normal CDF, accurate to about 1e-16 over the whole line; null stays null."""
    z = _col(z)
    a = F.least(F.abs(z), F.lit(40.0))
    tail = F.exp(-a * a / 2.0) * _horner(_HART_P, a) / _horner(_HART_Q, a)
    return F.when(z.isNull(), F.lit(None).cast("double")).when(z > 0, 1.0 - tail).otherwise(tail)


def standard_score(family, y, loc, scale) -> Column:
    """z of ``y`` under the family; null for LogNormal when y <= 0."""
    family, y, loc, scale = _col(family) if isinstance(family, Column) else F.lit(family), _col(y), _col(loc), _col(scale)
    log_y = F.when(y > 0, F.log(y))
    return F.when(family == LOGNORMAL, (log_y - loc) / scale).otherwise((y - loc) / scale)


def dist_cdf(family, y, loc, scale) -> Column:
    """Predicted CDF at ``y`` on a 0-1 scale; LogNormal gives 0 for y <= 0."""
    fam = family if isinstance(family, Column) else F.lit(family)
    y = _col(y)
    cdf = normal_cdf(standard_score(fam, y, loc, scale))
    return F.when((fam == LOGNORMAL) & (y <= 0), F.lit(0.0)).otherwise(cdf)


def dist_mean(family, loc, scale) -> Column:
    """Normal: mu. LogNormal: exp(mu + sigma^2 / 2)."""
    fam = family if isinstance(family, Column) else F.lit(family)
    loc, scale = _col(loc), _col(scale)
    return F.when(fam == LOGNORMAL, F.exp(loc + scale * scale / 2.0)).otherwise(loc)


def dist_std(family, loc, scale) -> Column:
    """Normal: sigma. LogNormal: mean * sqrt(exp(sigma^2) - 1)."""
    fam = family if isinstance(family, Column) else F.lit(family)
    loc, scale = _col(loc), _col(scale)
    return F.when(fam == LOGNORMAL,
                  F.exp(loc + scale * scale / 2.0) * F.sqrt(F.expm1(scale * scale))).otherwise(scale)


def dist_median(family, loc) -> Column:
    """Normal: mu. LogNormal: exp(mu)."""
    fam = family if isinstance(family, Column) else F.lit(family)
    loc = _col(loc)
    return F.when(fam == LOGNORMAL, F.exp(loc)).otherwise(loc)


def neg_log_likelihood(family, y, loc, scale) -> Column:
    """ln sigma + ln(2 pi)/2 + z^2/2, plus ln y for LogNormal."""
    fam = family if isinstance(family, Column) else F.lit(family)
    y, scale = _col(y), _col(scale)
    z = standard_score(fam, y, loc, scale)
    base = F.log(scale) + F.lit(HALF_LOG_2PI) + z * z / 2.0
    return F.when(fam == LOGNORMAL, base + F.log(y)).otherwise(base)


def crps(family, y, loc, scale) -> Column:
    """Continuous ranked probability score of ``y`` under a Normal or LogNormal forecast, in units of y.

    The integral of (F(x) - [x >= y])^2 over x, in closed form. Normal, with
    z = (y - mu) / sigma: sigma (z (2 Phi(z) - 1) + 2 phi(z) - 1 / sqrt(pi)).
    LogNormal, with z = (ln y - mu) / sigma and y > 0:
    y (2 Phi(z) - 1) - 2 exp(mu + sigma^2 / 2) (Phi(z - sigma) - Phi(-sigma / sqrt(2))).
    """
    fam = family if isinstance(family, Column) else F.lit(family)
    y, loc, scale = _col(y), _col(loc), _col(scale)
    z = standard_score(fam, y, loc, scale)
    pdf = F.exp(-z * z / 2.0) / F.lit(math.sqrt(2.0 * math.pi))
    normal = scale * (z * (2.0 * normal_cdf(z) - 1.0) + 2.0 * pdf - F.lit(1.0 / math.sqrt(math.pi)))
    lognormal = (y * (2.0 * normal_cdf(z) - 1.0)
                 - 2.0 * F.exp(loc + scale * scale / 2.0)
                 * (normal_cdf(z - scale) - normal_cdf(-scale / F.lit(math.sqrt(2.0)))))
    return F.when(fam == LOGNORMAL, lognormal).otherwise(normal)


def lognormal_density(y, loc, scale) -> Column:
    """exp(-z^2/2) / (y sigma sqrt(2 pi)), per unit of y."""
    y, scale = _col(y), _col(scale)
    z = standard_score(F.lit(LOGNORMAL), y, loc, scale)
    return F.exp(-z * z / 2.0) / (y * scale * F.lit(math.sqrt(2.0 * math.pi)))


def pinball_loss(y, quantiles, levels=DEFAULT_LEVELS) -> Column:
    """Mean over levels t of max(t d, (t - 1) d), d = y - quantile."""
    y, q = _col(y), _col(quantiles)
    terms = []
    for i, t in enumerate(levels):
        d = y - F.get(q, F.lit(i))
        terms.append(F.greatest(d * t, d * (t - 1.0)))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total / float(len(levels))


def quantile_name(level: float) -> str:
    """Column name of a level: hundredths, rounded, three digits (0.05 -> q_005)."""
    return f"q_{int(round(level * 100)):03d}"


def quantile_columns(quantiles, levels=DEFAULT_LEVELS) -> list[Column]:
    """One column per level, named by :func:`quantile_name`."""
    names = [quantile_name(t) for t in levels]
    if len(set(names)) != len(names):
        raise ValueError(f"quantile levels {levels} give colliding column names")
    if list(levels) != sorted(levels):
        raise ValueError("quantile levels must be increasing")
    q = _col(quantiles)
    return [F.get(q, F.lit(i)).alias(n) for i, n in enumerate(names)]


def central_interval(family, loc, scale, coverage: float = 0.7) -> tuple[Column, Column]:
    """Bounds of the central ``coverage`` interval of a Normal or LogNormal."""
    k = normal_quantile(0.5 + coverage / 2.0)
    fam = family if isinstance(family, Column) else F.lit(family)
    loc, scale = _col(loc), _col(scale)
    lo, hi = loc - scale * k, loc + scale * k
    return (F.when(fam == LOGNORMAL, F.exp(lo)).otherwise(lo),
            F.when(fam == LOGNORMAL, F.exp(hi)).otherwise(hi))


def normal_quantile(p: float) -> float:
    """Inverse standard normal CDF for a driver-side constant (bisection on erfc)."""
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if 0.5 * math.erfc(-mid / math.sqrt(2.0)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def uniform_from_hash(seed: int, *cols) -> Column:
    """A uniform value in (0, 1) from a 64-bit hash of ``seed`` and ``cols``.

    Depends only on the row's values, so it is the same however rows are partitioned.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    # keep 53 bits, shift into the open interval
    bits = F.shiftrightunsigned(h, 11)
    return (bits.cast("double") + 0.5) / F.lit(float(2 ** 53))


def standard_normal_from_hash(seed: int, *cols) -> Column:
    """A standard normal draw by Box-Muller on two hashed uniforms of the row."""
    u1 = uniform_from_hash(seed, F.lit("u1"), *cols)
    u2 = uniform_from_hash(seed, F.lit("u2"), *cols)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def dist_sample(family, loc, scale, seed: int, *key_cols) -> Column:
    """One seeded draw per row: mu + sigma * eps, exponentiated for LogNormal."""
    fam = family if isinstance(family, Column) else F.lit(family)
    eps = standard_normal_from_hash(seed, *key_cols)
    x = _col(loc) + _col(scale) * eps
    return F.when(fam == LOGNORMAL, F.exp(x)).otherwise(x)
