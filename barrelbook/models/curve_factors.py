"""Principal component analysis (PCA) of differential curves: level, slope and curvature factors."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.markets import is_grade
from barrelbook.operators.keys import all_not_null
from barrelbook.prices.curves import TENORS

_LOADING_TOLERANCE = 1e-9


def curve_factors(curves: DataFrame, num_components: int = 3) -> DataFrame:
    """Compute the principal components of complete grade curves, mean-centred per market.

    The executors aggregate all curves into one 6x6 scatter matrix. Each component's sign is chosen
    so that its first non-zero loading is positive. Returns no rows if every market's curve is
    constant.
    """
    scatter = _pooled_scatter_matrix(curves.filter(is_grade() & all_not_null(*TENORS)))
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    top_indices = np.argsort(-eigenvalues)[: num_components if scatter.any() else 0]
    loadings = eigenvectors.T[top_indices]
    first_nonzero = (np.abs(loadings) > _LOADING_TOLERANCE).argmax(
        axis=1, keepdims=True
    )
    loadings *= np.sign(np.take_along_axis(loadings, first_nonzero, axis=1))
    component, tenor = np.indices(loadings.shape, dtype=np.int32) + 1
    factors = {
        "component": component.ravel(),
        "tenor": tenor.ravel(),
        "loading": loadings.ravel(),
        "variance_share": np.repeat(
            eigenvalues[top_indices].clip(min=0) / scatter.trace(), len(TENORS)
        ),
    }
    return curves.sparkSession.createDataFrame(pa.table(factors))


def _pooled_scatter_matrix(curves: DataFrame) -> np.ndarray:
    tenor_pairs = list(combinations_with_replacement(TENORS, 2))
    # Compare the exact prices, since the covariance of identical doubles may not be exactly zero.
    has_variance = F.greatest(*(F.min(tenor) < F.max(tenor) for tenor in TENORS))
    market_scatter = curves.groupBy("market").agg(
        has_variance.alias("moves"),
        *((F.covar_pop(a, b) * F.count("*")).alias(a + b) for a, b in tenor_pairs)
    )
    sums = (
        market_scatter.filter("moves")
        .agg(*(F.sum(a + b) for a, b in tenor_pairs))
        .fillna(0.0)
        .first()
    )
    scatter = np.zeros((len(TENORS), len(TENORS)))
    scatter[np.triu_indices(len(TENORS))] = sums
    return scatter + np.triu(scatter, 1).T
