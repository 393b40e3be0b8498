"""Seeded random numbers and normal-distribution functions as column expressions.

All randomness is a hash of (seed, stream, row id), so the same seed gives the same
values under any partitioning or retry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, stream: int, row_id: Column) -> Column:
    """A uniform draw in (0, 1) from 53 hashed bits of (seed, stream, row id)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(stream), row_id), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def std_normal(seed: int, stream: int, row_id: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = uniform(seed, 2 * stream, row_id)
    u2 = uniform(seed, 2 * stream + 1, row_id)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def _horner(coeffs: list[float], x: Column) -> Column:
    """coeffs[0] + coeffs[1] x + ... evaluated in Horner form."""
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


# Coefficients of Wichura's algorithm AS 241 (PPND16), Applied Statistics 37 (1988),
# for the standard normal quantile; relative accuracy about 1e-16.
_A = [3.3871328727963666080e0, 1.3314166789178437745e+2, 1.9715909503065514427e+3,
      1.3731693765509461125e+4, 4.5921953931549871457e+4, 6.7265770927008700853e+4,
      3.3430575583588128105e+4, 2.5090809287301226727e+3]
_B = [1.0, 4.2313330701600911252e+1, 6.8718700749205790830e+2, 5.3941960214247511077e+3,
      2.1213794301586595867e+4, 3.9307895800092710610e+4, 2.8729085735721942674e+4,
      5.2264952788528545610e+3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def normal_quantile(p: Column) -> Column:
    """The standard normal quantile of p in (0, 1); NULL outside."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _horner(_A, r_central) / _horner(_B, r_central)
    tail_p = F.when(q < 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _horner(_C, r - F.lit(1.6)) / _horner(_D, r - F.lit(1.6))
    far = _horner(_E, r - F.lit(5.0)) / _horner(_F, r - F.lit(5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central).otherwise(signed_tail))


# Abramowitz and Stegun 26.2.17 for the normal CDF; absolute error below 7.5e-8.
_AS_P = 0.2316419
_AS_B = [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429]


def normal_cdf(z: Column) -> Column:
    """The standard normal CDF of z."""
    x = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * x)
    poly = t * _horner(_AS_B, t)
    pdf = F.exp(-x * x / F.lit(2.0)) / F.lit(math.sqrt(2 * math.pi))
    upper = pdf * poly
    return F.when(z >= 0, F.lit(1.0) - upper).otherwise(upper)
