"""Test the models against dense NumPy solutions, simple baselines and holdout data."""

import math
from calendar import monthrange
from collections import defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barrelbook import schemas
from barrelbook.models import (
    curve_factors,
    curve_fit,
    discount_index,
    fair_price,
    queries,
    regimes,
    segments,
    trade_type,
    volume_forecast,
)
from barrelbook.prices.curves import TENORS
from barrelbook.sources.snapshot import read_table
from barrelbook.sql_specs import load_sql_spec
from barrelbook.volumes.flows import sum_volume_by_trade_date
from tests.support import assert_rows, create_df, collect_rows, run_sql

CUTOFF = queries.DEFAULT_CUTOFF
SERIES_SCHEMA = "market string, settlement_date date, price decimal(18,6), price_change decimal(19,6)"
GRADES_ONLY_FILTER = "WHERE market NOT IN ('CS', 'CL') AND market NOT LIKE '%/%'"


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def solve_dense_curve(quotes):
    """Fit one price per month to (first month, last month, value) quotes by dense least squares."""
    months = range(
        min(quote[0] for quote in quotes), max(quote[1] for quote in quotes) + 1
    )
    days = np.array([monthrange(month // 12, month % 12 + 1)[1] for month in months])
    coverage = np.array(
        [[first <= month <= last for month in months] for first, last, _ in quotes]
    )
    weights = coverage * days / (coverage @ days)[:, None]
    penalty = math.sqrt(0.01) * np.diff(np.eye(len(months)), axis=0)
    targets = [float(value) for *_, value in quotes] + [0] * len(penalty)
    prices = np.linalg.lstsq(np.vstack([weights, penalty]), targets)[0]
    month_starts = [date(month // 12, month % 12 + 1, 1) for month in months]
    return zip(month_starts, prices.tolist(), coverage.sum(axis=0).tolist())


def test_fitted_curves_match_dense_least_squares(spark, data_dir):
    curves = defaultdict(list)
    for settlement_date, market, _, value, start, _, months in collect_rows(
        run_sql(data_dir, load_sql_spec("whole_month_quotes"))
    ):
        first = start.year * 12 + start.month - 1
        curves[settlement_date, market].append((first, first + months - 1, value))
    expected = {
        (*key, month): (pytest.approx(price, abs=1e-7), quote_count)
        for key, quotes in curves.items()
        if any(last > first for first, last, _ in quotes)
        for month, price, quote_count in solve_dense_curve(quotes)
    }
    fitted = collect_rows(queries.monthly_curve_fit(spark, data_dir))
    assert len(fitted) == len(expected)
    assert {row[:3]: row[3:] for row in fitted} == expected


def test_curve_fit_handles_mistyped_far_future_end_date(spark):
    quote = ("2024-03-01", "HVY", "Cal-25", -12, "2025-01-01", "9025-12-31")
    fitted_df = curve_fit.fit_monthly_curves(
        create_df(spark, schemas.SETTLEMENTS, [quote])
    )
    summary_df = fitted_df.agg(
        F.count("*"), F.min("fitted_price"), F.max("fitted_price")
    )
    assert_rows(summary_df, [(7001 * 12, -12.0, -12.0)])


def solve_dense_index(quotes):
    """Fit a two-way fixed-effects index to a connected set of (market, day, price) quotes."""
    markets, days = (sorted({quote[field] for quote in quotes}) for field in (0, 1))
    design = [[effect in quote[:2] for effect in markets + days] for quote in quotes]
    effects = np.linalg.lstsq(
        np.array(design, float), [float(price) for *_, price in quotes]
    )[0]
    return dict(zip(days, effects[len(markets) :] + effects[: len(markets)].mean()))


def collect_index_values(index_df):
    return dict(collect_rows(index_df.select("settlement_date", "index_value")))


def test_discount_index_matches_dense_least_squares(spark, data_dir):
    series_sql = f"SELECT market, settlement_date, price FROM ({load_sql_spec('spot_daily_series')})"
    expected = solve_dense_index(
        collect_rows(run_sql(data_dir, f"{series_sql} {GRADES_ONLY_FILTER}"))
    )
    assert collect_index_values(
        queries.common_discount_index(spark, data_dir)
    ) == pytest.approx(expected)


def test_discount_index_handles_sparse_and_disconnected_components(spark):
    rng = Random(5)
    chain = [
        (f"R{n}", day(n + lag), rng.randrange(-20, 0))
        for n in range(12)
        for lag in (0, 1)
    ]
    pair = [("A", day(50), 4), ("A", day(51), 6), ("B", day(51), 16)]
    isolated = [("C", day(60), -3)]
    index_df = discount_index.common_discount_index(
        create_df(spark, SERIES_SCHEMA, chain + pair + isolated)
    )
    expected = solve_dense_index(chain) | {day(50): 9, day(51): 11, day(60): -3}
    assert collect_index_values(index_df) == pytest.approx(expected)


def test_curve_factors_match_svd(spark, data_dir):
    curves = run_sql(
        data_dir, f"FROM ({load_sql_spec('forward_curves')}) {GRADES_ONLY_FILTER}"
    ).to_pandas()
    values = curves[list(TENORS)].dropna().astype(float)
    centred = values - values.groupby(curves.market).transform("mean")
    _, singular_values, loadings = np.linalg.svd(centred, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (
            component + 1,
            tenor + 1,
            loading * np.sign(loadings[component, 0]),
            variance_ratios[component],
        )
        for component in range(3)
        for tenor, loading in enumerate(loadings[component])
    ]
    assert_rows(queries.forward_curve_factors(spark, data_dir), expected)


def test_constant_curves_have_no_factors(spark):
    tenor_schema = ", ".join(f"{tenor} decimal(18,6)" for tenor in TENORS)
    curves = [("HVY", *["0.1"] * 6), ("LGT", *[7] * 6)] * 21
    constant_df = create_df(spark, f"market string, {tenor_schema}", curves)
    assert curve_factors.curve_factors(constant_df.repartition(5)).isEmpty()


def test_cluster_inertia_is_no_worse_than_price_band_baseline(spark, data_dir):
    result_df = queries.grade_segments(spark, data_dir)
    features_sql = f"""
        SELECT market, avg(price), stddev_pop(price), count(*)
        FROM ({load_sql_spec("spot_daily_series")}) {GRADES_ONLY_FILTER} GROUP BY market HAVING count(*) >= 20
    """
    assert_rows(
        result_df.drop("segment"), collect_rows(run_sql(data_dir, features_sql))
    )

    grades = result_df.toPandas().sort_values(["mean_price", "market"])
    features = grades[["mean_price", "price_deviation", "quote_count"]]
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()

    def compute_inertia(groups):
        return sum(len(group) * group.var(axis=0).sum() for group in groups)

    assert set(grades.segment) == {1, 2, 3, 4}
    clusters = [scaled[grades.segment == segment] for segment in (1, 2, 3, 4)]
    assert (
        compute_inertia(clusters) <= compute_inertia(np.array_split(scaled, 4)) + 1e-9
    )


def test_identical_grades_share_a_segment(spark):
    prices = {"A": -9, "B": -9, "C": -9, "D": -2, "E": -2}
    series_df = create_df(
        spark,
        SERIES_SCHEMA,
        [(m, day(n), p) for m, p in prices.items() for n in range(20)],
    )
    actual = dict(
        collect_rows(segments.cluster_grades(series_df).select("market", "segment"))
    )
    assert actual == {"A": 1, "B": 1, "C": 1, "D": 2, "E": 2}


def test_classifier_beats_per_unit_base_rate_on_holdout(spark, sample_dir):
    trades = run_sql(sample_dir, "FROM trades").to_pandas().set_index("ref_id")
    labels = trades.trade_type.map({"Physical": 0.0, "Financial": 1.0})
    is_train = labels.notna() & (trades.trade_ts < pd.Timestamp(CUTOFF))
    rate_by_unit = labels[is_train].groupby(trades.trade_uom).mean()
    baseline = trades.trade_uom.map(rate_by_unit).fillna(labels[is_train].mean())[
        ~is_train
    ]

    scores = (
        queries.trade_type_classifier(spark, sample_dir).toPandas().set_index("ref_id")
    )
    probability = scores.financial_probability
    assert (
        sorted(scores.index) == sorted(baseline.index)
        and probability.between(0, 1).all()
    )
    assert ((scores.predicted_type == "Financial") == (probability >= 0.5)).all()
    assert ((probability - labels) ** 2).mean() < 0.9 * (
        (baseline - labels) ** 2
    ).mean()


def test_classifier_does_not_leak_holdout_labels(spark, odd_dir):
    def score_trades(df, cutoff=CUTOFF):
        scored_df = trade_type.classify_trades(df, cutoff)
        return dict(collect_rows(scored_df.select("ref_id", "financial_probability")))

    trades_df = read_table(spark, odd_dir, "trades")
    label = F.when(F.to_date("trade_ts") < CUTOFF, F.col("trade_type")).otherwise(
        "Financial"
    )
    assert score_trades(trades_df.withColumn("trade_type", label)) == pytest.approx(
        score_trades(trades_df)
    )
    assert set(score_trades(trades_df, cutoff=date(2000, 1, 1)).values()) == {0.5}


def test_physical_volume_is_recovered_when_holdout_labels_are_masked(spark, sample_dir):
    trades_df = read_table(spark, sample_dir, "trades").dropna(
        subset=["trade_type", "trade_ts"]
    )
    masked_label = F.when(F.to_date("trade_ts") < CUTOFF, F.col("trade_type"))
    volumes_df = trade_type.estimate_physical_volume(
        trades_df.withColumn("trade_type", masked_label), CUTOFF
    )
    imputed = volumes_df.agg(
        F.sum(F.col("estimated_physical") - F.col("labelled_physical"))
    ).first()[0]
    expected_sql = f"""
        SELECT sum(rate * len(months)) FROM ({load_sql_spec("measurable_trades")})
        WHERE trade_type = 'Physical' AND market IS NOT NULL AND trade_date >= '{CUTOFF}'
    """
    assert [(pytest.approx(imputed, rel=0.05),)] == collect_rows(
        run_sql(sample_dir, expected_sql)
    )


def test_imputed_volume_is_bounded_by_unlabelled_volume(spark, odd_dir):
    volumes = queries.physical_volume_estimate(spark, odd_dir).toPandas()
    imputed = volumes.estimated_physical - volumes.labelled_physical
    assert imputed.sum() > 0 and imputed.between(-1e-6, volumes.unlabelled + 1e-6).all()


def test_fair_prices_beat_previous_daily_mean_on_holdout(spark, sample_dir):
    baseline_sql = f"""
        SELECT count(*), median(abs(price - coalesce(mean_price, 0)))
        FROM trades ASOF LEFT JOIN (
            SELECT market, trade_ts::DATE AS day, avg(price) AS mean_price
            FROM trades WHERE price IS NOT NULL GROUP BY ALL
        ) AS days ON days.market = trades.market AND trade_ts::DATE > day
        WHERE trades.market IS NOT NULL AND trade_ts >= '{CUTOFF}'
    """
    [(trade_count, baseline_error)] = collect_rows(run_sql(sample_dir, baseline_sql))
    scored = queries.trade_fair_price_model(spark, sample_dir).toPandas()
    assert len(scored) == trade_count and np.isfinite(scored.expected_price).all()
    assert (
        scored.price.astype(float) - scored.expected_price
    ).abs().median() < baseline_error


def test_fair_prices_do_not_leak_same_day_or_future_prices(spark, odd_dir):
    trades_df, settlements_df = (
        read_table(spark, odd_dir, name) for name in ("trades", "settlements")
    )
    as_of = date(2024, 2, 29)
    known_ids_df = trades_df.where(F.to_date("trade_ts") <= as_of).select("ref_id")

    def predict_prices(shift):
        def shift_prices(df, price_col, date_col):
            offset = F.when(F.to_date(date_col) >= as_of, shift).otherwise(0)
            return df.withColumn(price_col, F.col(price_col) + offset)

        scored_df = fair_price.estimate_fair_prices(
            shift_prices(trades_df, "price", "trade_ts"),
            shift_prices(settlements_df, "settlement_value", "settlement_date"),
            CUTOFF,
        )
        return dict(
            collect_rows(
                scored_df.join(known_ids_df, "ref_id").select(
                    "ref_id", "expected_price"
                )
            )
        )

    original = predict_prices(shift=0)
    assert original and all(map(math.isfinite, original.values()))
    assert predict_prices(shift=2) == pytest.approx(original)


def test_volume_forecasts_beat_global_ratio_baseline_on_holdout(spark, sample_dir):
    samples = f"""
        SELECT market, delivery_month, sum(added) FILTER (trade_date <= forecast_day) AS known,
               sum(added) AS final, forecast_day <= max(max(trade_date)) OVER () AS is_due
        FROM (SELECT *, (delivery_month - INTERVAL 1 MONTH)::DATE + 6 AS forecast_day
              FROM ({load_sql_spec("delivery_volume_buildup")}))
        GROUP BY market, delivery_month, forecast_day
    """
    samples = run_sql(sample_dir, samples).to_pandas().dropna()
    train = samples[samples.delivery_month < date(2024, 1, 1)]
    holdout = samples[(samples.delivery_month > date(2024, 1, 1)) & samples.is_due]
    baseline = holdout.known * train.final.sum() / train.known.sum()

    result_df = queries.delivery_volume_forecast(spark, sample_dir)
    assert_rows(result_df.drop("forecast_volume"), holdout.itertuples(index=False))
    forecasts = result_df.toPandas()
    assert (forecasts.forecast_volume >= forecasts.known_volume).all()
    error = (forecasts.forecast_volume - forecasts.final_volume).abs().sum()
    assert error < (baseline - holdout.final).abs().sum()


def test_volume_forecasts_do_not_leak_trades_after_forecast_day(spark, sample_dir):
    def forecast_february(df):
        forecasts_df = volume_forecast.forecast_volumes(df, date(2024, 1, 1))
        return forecasts_df.where("delivery_month = '2024-02-01'").select(
            "market", "forecast_volume"
        )

    volume_df = sum_volume_by_trade_date(read_table(spark, sample_dir, "trades"))
    is_known = (F.col("trade_date") <= "2024-01-07") | (
        F.col("delivery_month") != "2024-02-01"
    )
    assert_rows(
        forecast_february(volume_df.where(is_known)),
        collect_rows(forecast_february(volume_df)),
    )


def generate_stable_grades(count):
    """Generate stable price series with white noise, slow drift or occasional sign errors."""
    rng, records = Random(8), []
    for grade_id in range(count):
        deviation = 0
        for n in range(250):
            deviation = deviation * (0.95 if grade_id % 3 == 1 else 0) + rng.gauss(
                0, 0.02
            )
            sign = -1 if grade_id % 3 == 2 and n % 90 == 40 else 1
            records.append(
                (f"CALM{grade_id}", day(n), round(sign * (deviation - 5), 3), None)
            )
    return records


def test_noise_and_drift_are_not_classified_as_stress(spark):
    empty_trades_df = create_df(spark, schemas.TRADES, [])
    spells = regimes.detect_discount_regimes(
        create_df(spark, SERIES_SCHEMA, generate_stable_grades(30)), empty_trades_df
    ).collect()
    assert (
        sum(spell.quote_count for spell in spells if spell.regime == "stressed")
        < 0.01 * 7500
    )


def test_detects_injected_stress_periods_and_their_dates(spark):
    rng = Random(6)
    onsets = {f"G{grade_id}": 20 + 9 * grade_id for grade_id in range(6)}
    records = [("FLAT", day(n), -4, 0) for n in range(120)] + generate_stable_grades(9)
    for market, onset in onsets.items():
        previous_price = None
        for n in range(120):
            price_drop, stddev = (8, 0.8) if onset <= n < onset + 30 else (0, 0.2)
            price = round(rng.gauss(-onset / 5 - price_drop, stddev), 3)
            records.append(
                (
                    market,
                    day(n),
                    price,
                    previous_price and round(price - previous_price, 3),
                )
            )
            previous_price = price
    empty_trades_df = create_df(spark, schemas.TRADES, [])
    spells_df = regimes.detect_discount_regimes(
        create_df(spark, SERIES_SCHEMA, records), empty_trades_df
    )
    stressed_spells = spells_df.where("regime = 'stressed'").collect()
    assert sorted(spell.market for spell in stressed_spells) == sorted(onsets)
    for spell in stressed_spells:
        assert abs(spell.first_date - day(onsets[spell.market])).days <= 2
        assert abs(spell.last_date - day(onsets[spell.market] + 29)).days <= 5


def test_regimes_alternate_and_cover_every_quote(spark, data_dir):
    spells = (
        queries.discount_regime_detection(spark, data_dir)
        .toPandas()
        .sort_values("spell")
    )
    quotes = run_sql(
        data_dir, f"FROM ({load_sql_spec('spot_daily_series')}) {GRADES_ONLY_FILTER}"
    ).to_pandas()
    quote_counts = spells.groupby("market").quote_count.sum()
    assert quote_counts.to_dict() == quotes.market.value_counts().to_dict()
    assert (spells.regime != spells.groupby("market").regime.shift()).all()


def test_classifier_handles_high_cardinality_market_feature(spark):
    # Six trades per market, with the last in the holdout set. Market is the only predictive feature.
    market_id = F.floor(F.col("id") / 6)
    trades_df = spark.range(6 * 10_000).select(
        F.col("id").alias("ref_id"),
        F.concat(F.lit("G"), market_id).alias("market"),
        F.when(F.hash(market_id) > 0, "Financial")
        .otherwise("Physical")
        .alias("trade_type"),
        F.date_add(F.lit(CUTOFF), (F.col("id") % 6 - 5).cast("int"))
        .cast("timestamp_ntz")
        .alias("trade_ts"),
    )
    scored_df = trade_type.classify_trades(trades_df.to(schemas.TRADES), CUTOFF)
    assert scored_df.where("predicted_type = trade_type").count() == 10_000
