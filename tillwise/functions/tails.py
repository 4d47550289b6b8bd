"""Survival functions that convert test statistics to p-values. They run once per test, after Spark's aggregation."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit, pandas_udf, transform, when

# Both series for the Kolmogorov distribution (x < 1 and x >= 1) converge to double precision in this many terms.
# For x <= 0.1 the tail probability is 1 to that precision.
_SERIES_TERMS = range(1, 6)


def kolmogorov_p_value(statistic: Column) -> Column:
    """Return the upper-tail probability of ``statistic`` under the asymptotic Kolmogorov-Smirnov distribution."""

    def survival_function(x: Column) -> Column:
        large_x_series = sum(
            exp(-2.0 * k * k * x * x) * (2.0 if k % 2 else -2.0) for k in _SERIES_TERMS
        )
        small_x_series = sum(
            exp(-(((2 * k - 1) * math.pi) ** 2) / (8 * x * x)) for k in _SERIES_TERMS
        )
        return (
            when(x >= 1, large_x_series)
            .when(x > 0.1, 1 - math.sqrt(math.tau) * small_x_series / x)
            .otherwise(1.0)
        )

    return transform(array(statistic), survival_function)[0]


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the probability that a chi-square variable exceeds ``statistic``, or 1 for zero degrees of freedom."""

    def survival_function(x: float, dof: int) -> float:
        if not (dof > 0 and x > 0):
            return 1.0
        # For integer dof the tail is a finite sum of Poisson terms (Abramowitz and Stegun 26.4.4 and 26.4.5).
        # Terms more than ten standard deviations from the mean are negligible at double precision.
        mean, shift = x / 2, dof % 2 / 2
        radius = 10 * math.sqrt(mean) + 40
        counts = (
            np.arange(
                min(max(0, int(mean - radius)), dof // 2),
                min(int(mean + radius), dof // 2),
            )
            + shift
        )
        terms = (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in counts
        )
        return min(
            1.0, math.fsum(terms) + (math.erfc(math.sqrt(mean)) if shift else 0.0)
        )

    @pandas_udf("double")
    def p_value_udf(statistics: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series(map(survival_function, statistics, dof), dtype="float64")

    return p_value_udf(statistic, degrees_of_freedom)


def two_sided_normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return chi_square_p_value(F.pow(z, 2), lit(1))
