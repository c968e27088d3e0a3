"""Metric calculations shared by the marts and reports."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prior weight for seller ratings, as a number of pseudo-orders at the marketplace's mean score.
PRIOR_ORDERS = 15


def round2(value: Column) -> Column:
    """Round to two decimal places by scaling as a double and rounding half to even.

    Neither built-in is suitable: ``round`` rounds 17.625 up, and ``bround`` operates on the decimal representation
    rather than the double.
    """
    return F.rint(value * 100) / 100


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def percent_true(condition: Column) -> Column:
    """Aggregate function: return the percentage of rows where ``condition`` is true, ignoring nulls."""
    return F.avg(condition.cast("int")) * 100


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean of the non-null values."""
    return F.try_divide(
        F.sum(value.cast("double") * weight), F.sum(F.when(value.isNotNull(), weight))
    )


def smoothed_rating(
    score_sum: Column,
    num_ratings: Column,
    prior_mean: Column,
    prior_orders: int = PRIOR_ORDERS,
) -> Column:
    """Return the Bayesian average, so that a single five-star order cannot outrank a long history of good ratings."""
    return F.try_divide(
        score_sum + prior_mean * prior_orders, num_ratings + prior_orders
    )


def binomial_tail(successes: int, trials: int, rate: float) -> float:
    """Return the exact binomial tail probability ``P(X >= successes)``.

    Terms are summed moving away from the mean until they no longer change the total.
    """
    if successes <= 0 or not 0 < rate < 1:
        return float(successes <= 0 or rate >= 1)
    is_above_mean = successes > trials * rate
    total = 0.0
    for k in (
        range(successes, trials + 1) if is_above_mean else range(successes - 1, -1, -1)
    ):
        log_coefficient = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        term = math.exp(
            log_coefficient + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        )
        if total + term == total:
            break
        total += term
    return total if is_above_mean else 1 - total


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching rule, or ``default``."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def band_from(value: Column, bounds: Sequence[int]) -> Column:
    """Return the largest bound at or below ``value``, or -1 if ``value`` is null or below all ``bounds``."""
    return first_match(
        ((value >= bound, bound) for bound in sorted(bounds, reverse=True)), -1
    )
