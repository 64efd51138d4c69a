"""Detect calm and stressed regimes in grade differentials.

Two models are compared for each grade. The baseline is a mean-reverting process with a single
level. The alternative is a hidden Markov model that switches rarely between two states, each with
its own level, volatility and trading activity. Stress is reported only if the two-state model
scores higher after penalties for its switches and extra parameters, and its levels are well
separated. This avoids false positives from noise, slow drift and price jumps at contract rolls.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.markets import is_grade
from barrelbook.functions.quantities import barrels, has_valid_quantity
from barrelbook.functions.statistics import mean
from barrelbook.prices.series import SERIES_KEY
from barrelbook.schemas import DOUBLE, LONG, TEXT, schema

# Serialise this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SMOOTHING_QUOTES = 5
_NUM_EXTRA_PARAMETERS = 3
# Upper bound on the AR(1) coefficient. With a higher value, the single-state model could explain
# several weeks of deep discounts as drift.
_MAX_AUTOCORRELATION = 0.7
# Price shocks follow a Student's t distribution, so an isolated jump does not trigger a switch.
_DEGREES_OF_FREEDOM = 4
# The levels must differ by this many standard deviations of the calm price.
_MIN_SEPARATION = 3
# Prices are quoted in cents, so each state's scale is floored at one cent.
_MIN_SCALE = 0.01


def detect_discount_regimes(
    series: DataFrame,
    trades: DataFrame,
    switch_probability: float = 0.01,
    min_depth: float = 0.5,
) -> DataFrame:
    """Segment each grade's history into calm and stressed periods.

    A period's first date marks a regime switch. The stressed state is the less frequent one, and
    its discount is at least ``min_depth`` dollars deeper. ``switch_probability`` is the prior
    probability of a switch at any quote. ``evidence`` is the grade's log odds of the two-state
    model over the single-state model; if no stress is detected it is zero and the history is one
    calm period. The fit uses the full history and is not a forecast. Each grade is fitted in a
    single task, and its size is bounded by the number of calendar days.
    """
    daily_volumes = (
        trades.filter(has_valid_quantity() & is_grade())
        .groupBy("market", F.to_date("trade_ts").alias("settlement_date"))
        .agg(F.sum(barrels()).alias("barrels"))
    )
    observations = (
        series.filter(is_grade())
        .join(daily_volumes, list(SERIES_KEY), "left")
        .select(
            *SERIES_KEY, "price", F.coalesce("barrels", F.lit(0.0)).alias("barrels")
        )
    )
    labelled = observations.groupBy("market").applyInArrow(
        lambda grade_table: _label(
            grade_table.sort_by("settlement_date"), switch_probability, min_depth
        ),
        schema(
            *observations.schema.toNullable(), spell=LONG, regime=TEXT, evidence=DOUBLE
        ),
    )
    return labelled.groupBy("market", "spell", "regime").agg(
        F.min("settlement_date").alias("first_date"),
        F.max("settlement_date").alias("last_date"),
        F.count("*").alias("quote_count"),
        mean("price").alias("mean_price"),
        F.max("evidence").alias("evidence"),
        F.sum("barrels").alias("barrels_traded"),
    )


def _label(
    grade_table: pa.Table, switch_probability: float, min_depth: float
) -> pa.Table:
    prices = grade_table["price"].cast(pa.float64()).to_numpy()
    padded = np.pad(prices, _SMOOTHING_QUOTES // 2, mode="reflect")
    rolling_median = np.median(sliding_window_view(padded, _SMOOTHING_QUOTES), axis=1)
    # Replace outliers, such as sign flips or 10x errors, so they are not detected as regimes.
    outlier_threshold = 4 * np.median(np.abs(np.diff(prices, prepend=prices[0])))
    prices = np.where(
        np.abs(prices - rolling_median) > outlier_threshold, rolling_median, prices
    )
    log_volume = np.log1p(grade_table["barrels"].to_numpy())

    switch_penalty = math.log((1 - switch_probability) / switch_probability)
    calm_path = np.zeros(len(prices), np.int64)
    score_threshold = _score_path(
        _compute_transition_scores(prices, log_volume, calm_path, switch_penalty),
        calm_path,
    )
    score_threshold += _NUM_EXTRA_PARAMETERS / 2 * math.log(len(prices))

    # Viterbi training: alternate between fitting the state parameters and decoding the best path.
    path = (
        rolling_median < (rolling_median.min() + np.median(rolling_median)) / 2
    ).astype(np.int64)
    best_score, best_path = -math.inf, calm_path
    while _SMOOTHING_QUOTES <= path.sum() <= len(path) / 2:
        transition_scores = _compute_transition_scores(
            prices, log_volume, path, switch_penalty
        )
        if (score := _score_path(transition_scores, path)) <= best_score:
            break
        best_score = score
        best_path = path
        path = _find_viterbi_path(transition_scores)
    calm_prices = prices[best_path == 0]
    max_stressed_mean = calm_prices.mean() - max(
        _MIN_SEPARATION * calm_prices.std(), min_depth
    )
    if (
        best_score <= score_threshold
        or prices[best_path == 1].mean() > max_stressed_mean
    ):
        best_score, best_path = score_threshold, calm_path
    labels = {
        "spell": np.cumsum(np.diff(best_path, prepend=-1) != 0),
        "regime": np.where(best_path, "stressed", "calm"),
        "evidence": np.full(len(prices), best_score - score_threshold),
    }
    return pa.table(dict(zip(grade_table.column_names, grade_table.columns)) | labels)


def _compute_transition_scores(
    prices: np.ndarray, log_volume: np.ndarray, path: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Fit the state parameters to ``path`` and return log scores by (step, from state, to state)."""

    def mean_by_state(values: np.ndarray, states: np.ndarray) -> np.ndarray:
        return np.bincount(states, values, 2) / np.maximum(
            np.bincount(states, minlength=2), 1
        )

    deviations = prices[:, None] - mean_by_state(prices, path)
    residuals = deviations[np.arange(len(path)), path]
    autocorrelation = np.clip(
        residuals[1:] @ residuals[:-1] / (residuals @ residuals + _MIN_SCALE**2),
        0,
        _MAX_AUTOCORRELATION,
    )
    scale = mean_by_state(
        np.abs(residuals[1:] - autocorrelation * residuals[:-1]), path[1:]
    ).clip(_MIN_SCALE)
    shocks = (
        deviations[1:, None, :] - autocorrelation * deviations[:-1, :, None]
    ) / scale
    price_nll = (_DEGREES_OF_FREEDOM + 1) / 2 * np.log1p(
        shocks**2 / _DEGREES_OF_FREEDOM
    ) + np.log(scale)
    volume_sq_zscore = (
        log_volume[1:, None, None] - mean_by_state(log_volume, path)
    ) ** 2 / (log_volume.var() or 1)
    return -price_nll - volume_sq_zscore / 2 - switch_penalty * (1 - np.eye(2))


def _score_path(transition_scores: np.ndarray, path: np.ndarray) -> float:
    return transition_scores[
        np.arange(len(transition_scores)), path[:-1], path[1:]
    ].sum()


def _find_viterbi_path(transition_scores: np.ndarray) -> np.ndarray:
    scores, backpointers = np.zeros(2), []
    for step_scores in transition_scores:
        candidate_scores = scores[:, None] + step_scores
        scores = candidate_scores.max(axis=0)
        backpointers.append(candidate_scores.argmax(axis=0))
    reversed_path = [scores.argmax()]
    for backpointer in reversed(backpointers):
        reversed_path.append(backpointer[reversed_path[-1]])
    return np.array(reversed_path[::-1])
