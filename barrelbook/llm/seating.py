"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

In the standard terminology, a restaurant is a context, a dish is a word type and a customer is one
occurrence of it. Predictions depend on the seating arrangement only through its table counts, so
individual assignments are marginalised out (Teh, "A Bayesian interpretation of interpolated
Kneser-Ney", 2006). Conditional on the rest of the arrangement, the ``c`` customers of a dish occupy
``t`` tables with probability proportional to

    S(c, t) * product over i < t of (strength + discount * (other tables + i)) * P(dish in parent)

where ``S`` is the generalised Stirling number for the discount.
"""

from typing import NamedTuple

import numpy as np

from barrelbook.llm.batches import offsets, positions_within_runs

# Stirling numbers are precomputed up to this many customers. Larger counts use an asymptotic
# approximation, which changes the expected count by less than one table.
_STIRLING_TABLE_SIZE = 256
# The probability mass of ``t`` is negligible beyond this many standard deviations from the mode.
_SAMPLING_RADIUS = 8


class Prior(NamedTuple):
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def new_table_share(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the probability of a new table, i.e. of backing off to the parent distribution."""
        return (self.strength + self.discount * tables) / (self.strength + customers)


def sample_table_counts(
    customers: np.ndarray,
    other_tables: np.ndarray,
    parent_probs: np.ndarray,
    prior: Prior,
    quantiles: np.ndarray,
) -> np.ndarray:
    """Sample each dish's table count in ``[1, customers]`` by inverse CDF at ``quantiles``."""
    if not len(customers):
        return customers
    stirling = _StirlingRatios(prior.discount)

    def log_odds(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the log odds of ``tables + 1`` versus ``tables``."""
        weight = prior.strength + prior.discount * (other_tables[dishes] + tables)
        return stirling.log_ratio(customers[dishes], tables) + np.log(
            weight * parent_probs[dishes]
        )

    lower = np.ones_like(customers)
    upper = customers.copy()
    frequent = np.flatnonzero(customers > _STIRLING_TABLE_SIZE)
    while len(active := frequent[lower[frequent] < upper[frequent]]):
        mid = (lower[active] + upper[active]) // 2
        increasing = log_odds(active, mid) > 0
        lower[active[increasing]], upper[active[~increasing]] = (
            mid[increasing] + 1,
            mid[~increasing],
        )
    mode = lower[frequent]
    radius = (_SAMPLING_RADIUS * np.sqrt(mode + _STIRLING_TABLE_SIZE)).astype(np.int64)
    lower[frequent] = np.maximum(mode - radius, 1)
    upper[frequent] = np.minimum(mode + radius, customers[frequent])

    # Flatten the candidate table counts of all dishes into one array.
    widths = upper - lower + 1
    starts = offsets(widths)
    dishes = np.repeat(np.arange(len(customers)), widths)
    candidates = lower[dishes] + positions_within_runs(widths)
    log_weights = np.cumsum(
        log_odds(dishes, np.maximum(candidates - 1, 1)) * (candidates > lower[dishes])
    )
    weights = np.exp(
        log_weights - np.maximum.reduceat(log_weights, starts[:-1])[dishes]
    )
    cum_weights = np.concatenate([[0], np.cumsum(weights)])
    targets = cum_weights[starts[:-1]] + quantiles * np.diff(cum_weights[starts])
    return candidates[
        np.clip(np.searchsorted(cum_weights, targets) - 1, starts[:-1], starts[1:] - 1)
    ]


class _StirlingRatios:
    """Lookup table for ``log(S(c, t + 1) / S(c, t))``, where ``1 <= t < c``."""

    def __init__(self, discount: float) -> None:
        self._exact = np.zeros((_STIRLING_TABLE_SIZE + 1, _STIRLING_TABLE_SIZE + 1))
        log_stirling = np.zeros(1)
        for n_customers in range(1, _STIRLING_TABLE_SIZE):
            log_existing_table = log_stirling + np.log(
                n_customers - discount * np.arange(1, n_customers + 1)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
            )
            self._exact[n_customers + 1, 1 : n_customers + 1] = np.diff(log_stirling)
        # At the saddle point z of the generating function (1 - (1 - z) ** discount) ** t, the
        # ratio times t depends only on t / c. Evaluate both on a grid of z for interpolation.
        log_one_minus_z = -np.logaddexp(0, np.linspace(60, -15, 4096))
        self._scaled = -np.expm1(discount * log_one_minus_z) / discount
        self._share = (
            self._scaled
            * np.exp((1 - discount) * log_one_minus_z)
            / -np.expm1(log_one_minus_z)
        )

    def log_ratio(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        ratios = self._exact[
            np.minimum(customers, _STIRLING_TABLE_SIZE),
            np.minimum(tables, _STIRLING_TABLE_SIZE),
        ]
        is_large = customers > _STIRLING_TABLE_SIZE
        scaled = np.interp(
            tables[is_large] / customers[is_large], self._share, self._scaled
        )
        ratios[is_large] = np.log(scaled / tables[is_large])
        return ratios
