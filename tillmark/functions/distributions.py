"""Normal and Student's t distributions as column expressions.

Tail probabilities are only computed on result rows, one per test, so numerical integration or a
call to the Commons Math library bundled with Spark is cheap enough. The normal quantile is computed
once per observation, so it uses plain arithmetic that Spark's code generation can compile.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF_CLASS = "org.apache.commons.math3.special.Erf"

# Smaller p-values are reported as zero.
MIN_P_VALUE = 1e-12

# Number of quadrature nodes on each side of zero, and the step size between them.
_QUADRATURE_NODES = 288
_QUADRATURE_STEP = 1 / 64

# Numerator and denominator coefficients of the normal quantile, constant term first
# (Wichura 1988, algorithm AS 241).
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666080e0,
        1.3314166789178437745e2,
        1.9715909503065514427e3,
        1.3731693765509461125e4,
        4.5921953931549871457e4,
        6.7265770927008700853e4,
        3.3430575583588128105e4,
        2.5090809287301226727e3,
    ),
    (
        1.0,
        4.2313330701600911252e1,
        6.8718700749205790830e2,
        5.3941960214247511077e3,
        2.1213794301586595867e4,
        3.9307895800092710610e4,
        2.8729085735721942674e4,
        5.2264952788528545610e3,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734e0,
        4.63033784615654529590e0,
        5.76949722146069140550e0,
        3.64784832476320460504e0,
        1.27045825245236838258e0,
        2.41780725177450611770e-1,
        2.27238449892691845833e-2,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187e0,
        1.67638483018380384940e0,
        6.89767334985100004550e-1,
        1.48103976427480074590e-1,
        1.51986665636164571966e-2,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.65790464350110377720e0,
        5.46378491116411436990e0,
        1.78482653991729133580e0,
        2.96560571828504891230e-1,
        2.65321895265761230930e-2,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        5.99832206555887937690e-1,
        1.36929880922735805310e-1,
        1.48753612908506148525e-2,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial whose coefficients are given constant term first."""
    value = F.lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        value = value * x + coefficient
    return value


def _evaluate_rational(
    x: Column, numerator: Sequence[float], denominator: Sequence[float]
) -> Column:
    return evaluate_polynomial(x, numerator) / evaluate_polynomial(x, denominator)


def normal_quantile(p: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) of ``p``, for 0 < p < 1."""
    q = p - 0.5
    r = F.sqrt(-F.log(F.least(p, 1 - p)))
    return (
        F.when(
            F.abs(q) <= 0.425,
            q * _evaluate_rational(0.180625 - q * q, *_CENTRAL_COEFFICIENTS),
        )
        .when(r <= 5, F.signum(q) * _evaluate_rational(r - 1.6, *_TAIL_COEFFICIENTS))
        .otherwise(F.signum(q) * _evaluate_rational(r - 5, *_FAR_TAIL_COEFFICIENTS))
    )


def normal_upper_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    erfc = F.java_method(F.lit(_ERF_CLASS), F.lit("erfc"), z / math.sqrt(2))
    return F.when(z.isNotNull(), erfc.cast("double") / 2)


def student_two_tails(t: Column, dof: Column) -> Column:
    """Return the two-tailed p-value of ``t`` under Student's t with ``dof`` degrees of freedom.

    Divides the density's integral above ``|t|`` by its integral above zero, both computed by
    double-exponential quadrature (Takahasi and Mori 1974). Using ``log1p`` keeps the result
    accurate for any sample size.
    """
    dof = F.when(dof > 0, dof.cast("double"))

    def integrate_tail(lower: Column) -> Column:
        def add_node(acc: Column, node: Column) -> Column:
            offset = F.exp(F.sinh(node * _QUADRATURE_STEP) * (math.pi / 2))
            density = F.exp(-(dof + 1) / 2 * F.log1p((lower + offset) ** 2 / dof))
            return acc + density * offset * F.cosh(node * _QUADRATURE_STEP)

        return F.aggregate(
            F.sequence(F.lit(-_QUADRATURE_NODES), F.lit(_QUADRATURE_NODES)),
            F.lit(0.0),
            add_node,
        )

    return integrate_tail(F.abs(t).cast("double")) / integrate_tail(F.lit(0.0))


def zero_small_p_value(p: Column) -> Column:
    """Replace p-values below ``MIN_P_VALUE`` with zero, as they are too small to be meaningful."""
    return F.when(p < MIN_P_VALUE, 0.0).otherwise(p)
