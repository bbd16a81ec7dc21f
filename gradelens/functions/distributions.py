"""Normal and Student's t distribution functions.

The quantile functions use plain arithmetic and are cheap enough to evaluate on every row. The tail probabilities
call Spark's bundled Commons Math library through reflection and are intended for one row per model.
"""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import as_non_nullable, evaluate_polynomial

# Wichura (1988), algorithm AS 241: numerator and denominator coefficients of the normal quantile.
_CENTRAL_COEFFS = (
    (
        3.3871328727963666080,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.18700749205790830,
        5394.1960214247511077,
        21213.794301586595867,
        39307.895800092710610,
        28729.085735721942674,
        5226.4952788528545610,
    ),
)
_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.63033784615654529590,
        5.76949722146069140550,
        3.64784832476320460504,
        1.27045825245236838258,
        0.241780725177450611770,
        0.0227238449892691845833,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.67638483018380384940,
        0.689767334985100004550,
        0.148103976427480074590,
        0.0151986665636164571966,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        6.65790464350110377720,
        5.46378491116411436990,
        1.78482653991729133580,
        0.296560571828504891230,
        0.0265321895265761230930,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.599832206555887937690,
        0.136929880922735805310,
        0.0148753612908506148525,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)

# t quantiles use a lookup table up to this many degrees of freedom; above it the expansion is accurate to 1e-11.
_MAX_TABULATED_DOF = 200
# From this threshold, t and normal tail probabilities agree to seven decimals and the beta function loses precision.
_NORMAL_APPROX_DOF = 10_000_000


def with_normal_quantile(df: DataFrame, output_col: str, p: Column) -> DataFrame:
    """Add the standard normal quantile (inverse CDF) of `p`, which must be strictly between 0 and 1."""
    offset = F.col("_p") - 0.5
    tail_distance = F.col("_depth")
    is_central = F.abs(offset) <= 0.425
    tail_distance_expr = F.sqrt(-F.log(F.least("_p", 1.0 - F.col("_p"))))
    shifted = (
        F.when(is_central, 0.180625 - offset * offset)
        .when(tail_distance <= 5.0, tail_distance - 1.6)
        .otherwise(tail_distance - 5.0)
    )

    def piecewise_polynomial(index: int) -> Column:
        central, tail, far_tail = (
            evaluate_polynomial("_shifted", coeffs[index])
            for coeffs in (_CENTRAL_COEFFS, _TAIL_COEFFS, _FAR_TAIL_COEFFS)
        )
        return (
            F.when(is_central, central)
            .when(tail_distance <= 5.0, tail)
            .otherwise(far_tail)
        )

    factor = F.when(is_central, offset).otherwise(F.signum(offset))
    return (
        df.withColumn("_p", as_non_nullable(p))
        .withColumn(
            "_depth",
            F.when(is_central, 0.0).otherwise(as_non_nullable(tail_distance_expr)),
        )
        .withColumn("_shifted", shifted)
        .withColumn(
            output_col, factor * piecewise_polynomial(0) / piecewise_polynomial(1)
        )
        .drop("_p", "_depth", "_shifted")
    )


def normal_survival(z: Column) -> Column:
    """Return the standard normal survival function, P(Z > z)."""
    return F.when(
        z.isNotNull(), 0.5 * _call_special_function("Erf", "erfc", z / math.sqrt(2.0))
    )


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided t-test p-value for a correlation `r` over `n` pairs, or null if `n` < 3."""
    dof = n - 2
    r_squared = r * r
    return (
        F.when(r.isNull() | (dof < 1), None)
        .when(r_squared >= 1.0, 0.0)
        .when(
            dof >= _NORMAL_APPROX_DOF,
            2.0 * normal_survival(F.sqrt(dof * r_squared / (1.0 - r_squared))),
        )
        .otherwise(
            1.0
            - _call_special_function(
                "Beta", "regularizedBeta", r_squared, F.lit(0.5), dof / 2.0
            )
        )
    )


def t_critical_value(dof: Column, confidence: float = 0.95) -> Column:
    """Return the two-sided Student's t critical value at the given confidence level, or null if `dof` < 1."""
    z = NormalDist().inv_cdf((1.0 + confidence) / 2.0)
    # Abramowitz and Stegun 26.7.5: asymptotic expansion of the quantile in powers of 1/dof.
    expansion_coeffs = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    table_value = F.get(
        F.lit(_build_t_critical_table(confidence)), (dof - 1).cast("int")
    )
    asymptotic_value = sum(
        coeff * F.pow(dof, -power) for power, coeff in enumerate(expansion_coeffs)
    )
    return F.when(dof > _MAX_TABULATED_DOF, asymptotic_value).otherwise(table_value)


@cache
def _build_t_critical_table(confidence: float) -> np.ndarray:
    """Compute critical values for dof = 1, 2, ... by bisection on the angle atan(t / sqrt(dof)).

    The angle's density is proportional to cos ** (dof - 1), which Gauss-Legendre quadrature integrates to
    machine precision.
    """
    dof = np.arange(1, _MAX_TABULATED_DOF + 1)
    nodes, weights = np.polynomial.legendre.leggauss(64)

    def integrate_density(angle: np.ndarray) -> np.ndarray:
        return angle * (
            np.cos(np.outer(angle, (nodes + 1) / 2)) ** (dof[:, None] - 1) @ weights
        )

    low = np.zeros(len(dof))
    high = np.full(len(dof), math.pi / 2)
    target = confidence * integrate_density(high)
    for _ in range(55):
        midpoint = (low + high) / 2
        below_target = integrate_density(midpoint) < target
        low = np.where(below_target, midpoint, low)
        high = np.where(below_target, high, midpoint)
    return np.sqrt(dof) * np.tan(high)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.java_method(java_class, F.lit(method), *args).cast("double")
