"""Cluster grades by the mean, standard deviation and quote count of their differential."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.markets import is_grade
from barrelbook.functions.statistics import mean
from barrelbook.operators.ordering import with_row_number
from barrelbook.storage.scratch import materialize

_FEATURES = ("mean_price", "price_deviation", "quote_count")
_SCALED_FEATURES = [f"scaled_{name}" for name in _FEATURES]


def cluster_grades(
    series: DataFrame, num_segments: int = 4, min_quotes: int = 20, seed: int = 7
) -> DataFrame:
    """Cluster the grades with k-means on standardised features. Segment 1 is the cheapest.

    K-means can converge to a poor local optimum, so it is compared with a baseline of equal-sized
    price bands. The result with the lower within-cluster sum of squared errors (SSE) is returned.
    """
    price = F.col("price")
    price_stddev = F.when(F.min(price) < F.max(price), F.stddev_pop(price)).otherwise(
        0.0
    )
    grade_features = materialize(
        series.filter(is_grade())
        .groupBy("market")
        .agg(
            mean(price).alias("mean_price"),
            price_stddev.alias("price_deviation"),
            F.count("*").alias("quote_count"),
        )
        .filter(F.col("quote_count") >= min_quotes)
    )
    num_segments = (
        grade_features.select(*_FEATURES).distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return grade_features.withColumn("segment", F.lit(1))

    scaled_df = _standardise_features(grade_features)
    candidates = []
    for clustered_df in (
        _cluster_with_kmeans(scaled_df, num_segments, seed),
        _assign_price_bands(scaled_df, num_segments),
    ):
        cluster_stats = (
            clustered_df.groupBy("group")
            .agg(
                F.avg("mean_price").alias("price"),
                _within_cluster_sse().alias("spread"),
            )
            .collect()
        )
        if len(cluster_stats) == num_segments:
            clusters_by_price = [
                row.group for row in sorted(cluster_stats, key=lambda row: row.price)
            ]
            segment = F.array_position(F.lit(clusters_by_price), F.col("group")).cast(
                "int"
            )
            result = clustered_df.select(
                *grade_features.columns, segment.alias("segment")
            )
            candidates.append((sum(row.spread for row in cluster_stats), result))
    return min(candidates, key=lambda candidate: candidate[0])[1]


def _standardise_features(grade_features: DataFrame) -> DataFrame:
    def compute_moments(name: str) -> Column:
        has_variance = F.min(name) < F.max(name)
        return F.struct(F.avg(name), F.when(has_variance, F.stddev_pop(name)))

    moments = grade_features.agg(*map(compute_moments, _FEATURES)).first()
    return grade_features.withColumns(
        {
            scaled_name: (F.col(name) - avg) / stddev if stddev else F.lit(0.0)
            for name, scaled_name, (avg, stddev) in zip(
                _FEATURES, _SCALED_FEATURES, moments, strict=True
            )
        }
    )


def _within_cluster_sse() -> Column:
    return F.count("*") * sum(F.var_pop(name) for name in _SCALED_FEATURES)


def _cluster_with_kmeans(
    scaled_df: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    assembled_df = VectorAssembler(
        inputCols=_SCALED_FEATURES, outputCol="features"
    ).transform(scaled_df)
    return (
        KMeans(k=num_segments, seed=seed, predictionCol="group")
        .fit(assembled_df)
        .transform(assembled_df)
    )


def _assign_price_bands(scaled_df: DataFrame, num_segments: int) -> DataFrame:
    """Bucket grades by mean price into near-equal bands, larger bands first, like ``ntile``."""
    band_size, remainder = divmod(scaled_df.count(), num_segments)
    position = F.col("position") - 1
    band = F.greatest(
        F.floor(position / (band_size + 1)), F.floor((position - remainder) / band_size)
    )
    ranked_df = with_row_number(scaled_df, [], ["mean_price", "market"], "position")
    return ranked_df.withColumn("group", band.cast("int"))
