"""Linear and logistic regression models whose predictions are plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"


@dataclass(frozen=True)
class RegressionFit:
    """A fitted model. ``coefficients`` is keyed by term, including the intercept, and is empty for empty input."""

    coefficients: dict[str, float]
    row_count: int
    r_squared: float | None = None

    def linear_score(self, decimals: int = 6) -> Column:
        """Return the linear predictor. Coefficients are rounded so that task summation order does not affect it."""
        terms = (
            F.lit(round(coefficient, decimals))
            * (1 if term == INTERCEPT else F.col(term))
            for term, coefficient in self.coefficients.items()
        )
        return sum(terms, F.lit(0.0))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> RegressionFit:
    """Fit ordinary least squares in one pass via the normal equations. Collinear terms get one optimal solution."""
    terms = ["1", *features, label]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    cross_products = (f"sum(double({terms[i]}) * {terms[j]})" for i, j in index_pairs)
    count, label_varies, *sums = df.selectExpr(
        "count(*)", f"min({label}) < max({label})", *cross_products
    ).first()
    if count == 0:
        return RegressionFit({}, 0)
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(index_pairs, sums):
        moments[i, j] = moments[j, i] = value
    gram = moments[:-1, :-1]
    xty = moments[:-1, -1]
    yty = moments[-1, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    coefficients = (
        np.linalg.lstsq(gram / np.outer(scale, scale), xty / scale, rcond=1e-12)[0]
        / scale
    )
    ss_residual = yty - coefficients @ xty
    ss_total = yty - xty[0] ** 2 / count
    r_squared = float(1 - ss_residual / ss_total) if label_varies else None
    return RegressionFit(
        dict(zip([INTERCEPT, *features], coefficients.tolist())), count, r_squared
    )


def log_odds(positives: float, total: float) -> float:
    """Return the log-odds of a rate, with a pseudocount of 0.5 per class to keep it finite."""
    return math.log((positives + 0.5) / (total - positives + 0.5))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight_col: str | None = None,
    reg_param: float = 1e-3,
) -> RegressionFit:
    """Fit a logistic regression on a 0/1 label. Fall back to an intercept-only model if either class is missing."""
    df = df.withColumn("_weight", F.col(weight_col) if weight_col else F.lit(1))
    class_counts = dict(df.groupBy(label).sum("_weight").collect())
    count = sum(class_counts.values())
    if len(class_counts) < 2:
        return RegressionFit(
            {INTERCEPT: log_odds(class_counts.get(1, 0), count)}, count
        )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df
    )
    model = LogisticRegression(
        labelCol=label, weightCol="_weight", regParam=reg_param
    ).fit(vectors)
    return RegressionFit(
        {
            INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients.toArray().tolist())),
        },
        count,
    )


def sigmoid(score: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-score))
