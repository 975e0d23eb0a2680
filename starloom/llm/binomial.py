"""The exact binomial CDF, implemented with built-in Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return P(X <= successes) for a binomial X, with `probability` strictly between 0 and 1.

    The result is at most d if and only if the Clopper-Pearson upper bound at confidence 1 - d is at
    most `probability`. Terms more than ten standard deviations from the largest one are below double
    precision and are skipped, so billions of trials need only thousands of terms.
    """
    half_width = ceil(10 * sqrt(trials * probability * (1 - probability))) + 50
    mean = ceil(trials * probability)
    lower = greatest(least(successes, mean) - half_width, lit(0))
    upper = least(successes, trials, mean + half_width)

    def add_term(acc: Column, k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        log_probability = k * math.log(probability) + (trials - k) * math.log1p(
            -probability
        )
        return acc + exp(log_coefficient + log_probability)

    return least(aggregate(sequence(lower, upper), lit(0.0), add_term), lit(1.0))


def _log_factorial(count: Column) -> Column:
    """Return log(count!), using Stirling's series (accurate to 12 decimals) above Spark's factorial limit of 20."""
    n = count.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = n * log(n) - n + log(2 * math.pi * n) / 2 + series
    return when(count <= 20, log(factorial(count.cast("int")))).otherwise(stirling)
