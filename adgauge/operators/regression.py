"""Linear regression from moment matrices (sums of cross-products).

The sums are additive across groups of rows, so one aggregation serves every target, time split,
feature subset and penalty, whereas an MLlib estimator would rescan the data for each.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# A feature whose variance is this small relative to its mean square is treated as constant.
CONSTANT_INPUT_TOLERANCE = 1e-12


def compute_moment_matrices(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> dict[tuple, np.ndarray]:
    """Collect the sum of ``v v'`` per group, where ``v = [1, *columns]``. Intended for a small number of groups."""
    terms = ["1D", *columns]
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    matrices = {}
    for *group, values in df.groupBy(*keys).agg(expr(f"array({sums_sql})")).collect():
        upper = np.zeros((len(terms), len(terms)))
        upper[np.triu_indices(len(terms))] = values
        matrices[tuple(group)] = upper + np.triu(upper, 1).T
    return matrices


def fit_ridge(
    moments: np.ndarray, penalty: float, features: Sequence[int] | None = None
) -> tuple[float, list[float]]:
    """Fit a ridge regression with the last column of ``moments`` as the target; return the intercept and weights.

    ``penalty`` applies to standardized weights. Columns that are constant, or not listed in
    ``features`` when it is given, get weight 0.
    """
    products = moments[1:, 1:] / moments[0, 0]
    means = moments[0, 1:] / moments[0, 0]
    covariance = products - np.outer(means, means)
    weights = np.zeros(len(means) - 1)
    candidates = range(len(weights)) if features is None else features
    if active := [
        i
        for i in candidates
        if covariance[i, i] > CONSTANT_INPUT_TOLERANCE * max(1.0, products[i, i])
    ]:
        cov_xx = covariance[np.ix_(active, active)]
        weights[active] = np.linalg.lstsq(
            cov_xx + penalty * np.diag(np.diag(cov_xx)), covariance[active, -1]
        )[0]
    return float(means[-1] - weights @ means[:-1]), weights.tolist()
