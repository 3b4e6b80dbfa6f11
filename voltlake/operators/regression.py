"""Single-pass ordinary least squares regression.

MLlib silently falls back to an approximate solver when a fit has no unique solution. This module
aggregates the rows to means and covariances in Spark, so rank deficiency can be detected.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fit is rank-deficient if the scaled feature covariance matrix has an eigenvalue below this.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A regression result: the row count, plus coefficients and RMSE if the solution is unique."""

    rows: int
    intercept: float | None = None
    slopes: dict[str, float] = field(default_factory=dict)
    rmse: float | None = None


def fit_least_squares(
    df: DataFrame, features: Mapping[str, Column], target: Column
) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept. All values must be non-null."""
    training_df = df.select(*features.values(), target).toDF(*features, "_target")
    columns = training_df.columns
    count, means, upper_triangle = training_df.select(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *(F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))
        ),
    ).first()
    if count <= len(features):
        return LinearFit(count)

    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    scale = np.sqrt(np.diag(cov_xx) + np.square(means[:-1]))
    if (
        not scale.all()
        or np.linalg.eigvalsh(cov_xx / np.outer(scale, scale))[0] < RANK_TOLERANCE
    ):
        return LinearFit(count)

    slopes = np.linalg.solve(cov_xx, cov_xy)
    mse = max(covariance[-1, -1] - slopes @ cov_xy, 0.0)
    intercept = means[-1] - slopes @ means[:-1]
    return LinearFit(
        count, float(intercept), dict(zip(features, slopes.tolist())), float(mse**0.5)
    )
