"""Distribution functions that Spark lacks: the normal quantile and the Student's t tail probability."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, log, signum, sqrt, when

# Coefficient pairs (numerator, denominator) of Wichura's rational approximations (Algorithm AS 241, 1988), in
# descending order of degree.
_CENTRAL_COEFFICIENTS = (
    (2.5090809287301226727e3, 5.2264952788528545610e3),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (3.3871328727963666080, 1.0),
)
_NEAR_TAIL_COEFFICIENTS = (
    (7.7454501427834140764e-4, 1.0507500716444168432e-9),
    (2.2723844989269184583e-2, 5.4759380849953449460e-4),
    (2.4178072517745061177e-1, 1.5198666563616457197e-2),
    (1.2704582524523683826, 1.4810397642748007459e-1),
    (3.6478483247632046050, 6.8976733498510000455e-1),
    (5.7694972214606914055, 1.6763848301838038494),
    (4.6303378461565452959, 2.0531916266377588219),
    (1.4234371107496835773, 1.0),
)
_FAR_TAIL_COEFFICIENTS = (
    (2.0103343992922881327e-7, 2.0442631033899397856e-15),
    (2.7115555687434875782e-5, 1.4215117583164458887e-7),
    (1.2426609473880784386e-3, 1.8463183175100546818e-5),
    (2.6532189526576123093e-2, 7.8686913114561325910e-4),
    (2.9656057182850489123e-1, 1.4875361290850614853e-2),
    (1.7848265399172913358, 1.3692988092273580531e-1),
    (5.4637849111641143699, 5.9983220655588793769e-1),
    (6.6579046435011037772, 1.0),
)


def _evaluate_rational(
    x: Column, coefficients: Sequence[tuple[float, float]]
) -> Column:
    numerator, denominator = (
        reduce(lambda acc, coeff: acc * x + coeff, coeffs)
        for coeffs in zip(*coefficients)
    )
    return numerator / denominator


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile of a probability strictly between 0 and 1, accurate to about 16 digits."""
    offset = probability - 0.5
    r = sqrt(-log(least(probability, 1 - probability)))
    central = offset * _evaluate_rational(
        0.425**2 - offset * offset, _CENTRAL_COEFFICIENTS
    )
    tail = when(r <= 5, _evaluate_rational(r - 1.6, _NEAR_TAIL_COEFFICIENTS)).otherwise(
        _evaluate_rational(r - 5, _FAR_TAIL_COEFFICIENTS)
    )
    return when(F.abs(offset) <= 0.425, central).otherwise(signum(offset) * tail)


def correlation_p_value(r: float, n: int) -> float:
    """Return the two-sided t-test p-value for a Pearson correlation ``r`` over ``n`` > 2 independent pairs."""
    if abs(r) >= 1:
        return 0.0
    if r * r == 0:
        return 1.0
    a, r_squared = (n - 2) / 2, r * r
    log_beta = (
        math.lgamma(a) + math.lgamma(0.5) - math.lgamma(a + 0.5)
        if a < 1e6
        else _log_beta_of_half(a)
    )
    prefactor = math.exp(a * math.log1p(-r_squared) + math.log(abs(r)) - log_beta)
    if r_squared > 1.5 / (a + 2.5):
        return prefactor * _beta_continued_fraction(a, 0.5, 1 - r_squared) / a
    return 1 - 2 * prefactor * _beta_continued_fraction(0.5, a, r_squared)


def _log_beta_of_half(a: float) -> float:
    """Approximate ``ln B(a, 1/2)`` for large ``a``, where subtracting log-gammas would lose precision."""
    return math.log(math.pi / a) / 2 + 1 / (8 * a)


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 500) -> float:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) by backward recurrence."""
    tail = 0.0
    for m in range(depth, -1, -1):
        tail = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / (1 + tail)
        if m:
            tail = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / (1 + tail)
    return 1 / (1 + tail)
