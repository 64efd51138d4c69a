"""Classify trades as financial or physical.

The model is a logistic regression on a trade's commercial terms, its size class, and a
leave-one-out target encoding of its market. Trades with identical features are aggregated first, so
training and scoring run on distinct feature combinations. The model size does not depend on the
number of markets.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.instruments import is_monthly
from barrelbook.functions.markets import (
    FINANCIAL,
    PHYSICAL,
    is_combination,
    is_differential,
)
from barrelbook.functions.quantities import barrels_per_day, has_valid_quantity
from barrelbook.operators.joins import join_lookup
from barrelbook.storage.scratch import materialize, new_scratch_path
from barrelbook.volumes.monthly import sum_by_delivery_month

_CATEGORICAL_COLUMNS = ("trade_uom", "invoice_uom", "settlement", "price_index")
_NUM_HASH_FEATURES = 32_768
# Pseudo-count that smooths each market's share of financial trades towards the global share.
_PRIOR_TRADES = 20
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 2**31 - 1


def classify_trades(trades: DataFrame, cutoff: date) -> DataFrame:
    """Train on the labelled trades before ``cutoff`` and score all remaining trades."""
    predicted_type = F.when(F.col("financial_probability") >= 0.5, FINANCIAL).otherwise(
        PHYSICAL
    )
    return (
        _score_trades(trades, cutoff, keep=["ref_id"])
        .filter(~F.col("is_example"))
        .select(
            "ref_id",
            "trade_type",
            "financial_probability",
            predicted_type.alias("predicted_type"),
        )
    )


def estimate_physical_volume(trades: DataFrame, cutoff: date) -> DataFrame:
    """Estimate physical barrels per day by delivery month and market, including unlabelled trades.

    Each unlabelled trade is weighted by its probability of being physical. Unlike hard
    classification, this keeps the total unbiased.
    """
    volume_cols = ["ref_id", "market", "start_date", "end_date", "volume"]
    label = F.col("trade_type")
    daily_rate = barrels_per_day()
    physical_rate = F.when(label == PHYSICAL, daily_rate).otherwise(0.0)
    unlabelled_rate = F.when(label.isin(PHYSICAL, FINANCIAL), 0.0).otherwise(daily_rate)
    return sum_by_delivery_month(
        _score_trades(trades, cutoff, keep=volume_cols).filter(
            has_valid_quantity() & F.col("market").isNotNull()
        ),
        ["market"],
        labelled_physical=physical_rate,
        unlabelled=unlabelled_rate,
        estimated_physical=physical_rate
        + unlabelled_rate * (1 - F.col("financial_probability")),
    )


def _score_trades(trades: DataFrame, cutoff: date, keep: Sequence[str]) -> DataFrame:
    label = F.col("trade_type")
    is_before_cutoff = F.to_date("trade_ts") < cutoff
    is_training_row = (label.isin(PHYSICAL, FINANCIAL) & is_before_cutoff).eqNullSafe(
        True
    )
    features = _categorical_features()
    trade_features = trades.select(
        *keep, label, is_training_row.alias("is_example"), *features.values()
    )
    label_counts = materialize(
        trade_features.groupBy(*features).agg(
            F.count_if(F.col("is_example") & (label == PHYSICAL)).alias("physical"),
            F.count_if(F.col("is_example") & (label == FINANCIAL)).alias("financial"),
        )
    )
    scores = _predict_financial_probability(label_counts, list(features)).select(
        *features, "financial_probability"
    )
    return join_lookup(trade_features, scores, list(features), "inner")


def _categorical_features() -> dict[str, Column]:
    market_kind = (
        F.when(is_combination(), "spread")
        .when(is_differential(), "grade")
        .when(F.col("market").isNotNull(), "outright")
    )
    features = {name: F.col(name) for name in _CATEGORICAL_COLUMNS} | {
        "market_kind": market_kind,
        "period_kind": F.when(is_monthly(), "month").when(~is_monthly(), "longer"),
        "size_class": F.floor(F.log2(barrels_per_day())).cast("string"),
        "market_code": F.col("market"),
    }
    return {
        name: F.coalesce(feature, F.lit("(unknown)")).alias(name)
        for name, feature in features.items()
    }


def _predict_financial_probability(
    label_counts: DataFrame, feature_cols: list[str]
) -> DataFrame:
    physical_count, financial_count = label_counts.agg(
        F.sum("physical"), F.sum("financial")
    ).first()
    if not physical_count or not financial_count:
        constant_probability = (
            1.0 if financial_count else 0.0 if physical_count else 0.5
        )
        return label_counts.withColumn(
            "financial_probability", F.lit(constant_probability)
        )

    market_counts = label_counts.groupBy("market_code").agg(
        F.sum("physical").alias("market_physical"),
        F.sum("financial").alias("market_financial"),
    )
    label_counts = join_lookup(label_counts, market_counts, ["market_code"])
    base_rate = financial_count / (physical_count + financial_count)
    train_df = label_counts.select(
        "*", F.posexplode(F.array("physical", "financial")).alias("label", "trades")
    ).filter(F.col("trades") > 0)
    # Leave-one-out: exclude each training trade from its market's counts, as scored trades are.
    train_df = train_df.withColumns(
        {
            "market_physical": F.col("market_physical") - (1 - F.col("label")),
            "market_financial": F.col("market_financial") - F.col("label"),
        }
    )
    # An L2 penalty of 1 / (number of trades) is a standard normal prior on each coefficient.
    estimator = LogisticRegression(
        weightCol="trades",
        regParam=1 / (physical_count + financial_count),
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    # Save and reload: a freshly fitted model references the session, which is not serialisable.
    model_path = new_scratch_path(label_counts.sparkSession, "model")
    estimator.fit(_build_features(train_df, feature_cols, base_rate)).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        _build_features(label_counts, feature_cols, base_rate)
    )
    return scored.withColumn("financial_probability", vector_to_array("probability")[1])


def _build_features(
    df: DataFrame, feature_cols: list[str], base_rate: float
) -> DataFrame:
    smoothed_financial = F.col("market_financial") + _PRIOR_TRADES * base_rate
    smoothed_physical = F.col("market_physical") + _PRIOR_TRADES * (1 - base_rate)
    input_cols = [
        "market_odds",
        *(name for name in feature_cols if name != "market_code"),
    ]
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(
        df.withColumn("market_odds", F.log(smoothed_financial / smoothed_physical))
    )
