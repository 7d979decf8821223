"""Survival functions (upper-tail probabilities) used to compute p-values for the drift tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, reflect, sequence, when

MIN_P_VALUE = 1e-9

# Below this statistic the Kolmogorov tail is 1 to double precision; above it, the series converges in this many terms.
_KOLMOGOROV_MIN_STATISTIC = 0.15
_KOLMOGOROV_TERMS = 40


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square P(X >= statistic): 1 for zero degrees of freedom, null for a null statistic."""
    gamma_class = lit("org.apache.commons.math3.special.Gamma")
    p_value = reflect(
        gamma_class, lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    ).cast("double")
    return when(
        statistic.isNotNull(), when(dof > 0, _clamp_p_value(p_value)).otherwise(1.0)
    )


def normal_two_sided_tail(z_score: Column) -> Column:
    """Return P(|Z| >= |z_score|). A squared standard normal is chi-square with one degree of freedom."""
    return chi_square_tail(z_score * z_score, lit(1))


def kolmogorov_tail(scaled_statistic: Column) -> Column:
    """Return P(K >= scaled_statistic) for the limiting Kolmogorov distribution."""
    series_sum = aggregate(
        sequence(lit(1), lit(_KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, k: acc
        + F.pow(-1.0, k - 1) * exp(-2 * F.pow(k * scaled_statistic, 2)),
    )
    return when(scaled_statistic < _KOLMOGOROV_MIN_STATISTIC, 1.0).otherwise(
        _clamp_p_value(2 * series_sum)
    )


def _clamp_p_value(p_value: Column) -> Column:
    return when(p_value < MIN_P_VALUE, 0.0).when(p_value > 1.0, 1.0).otherwise(p_value)
