"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillmart.models.training import clamp
from tillmart.storage.generations import Generations

_RFM_FEATURES = ("recency_days", "order_rows", "revenue")
_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, scales array<double>"
)


def _log_features() -> list[Column]:
    return [log1p(clamp(col(name), 0, 1e300)) for name in _RFM_FEATURES]


def _scaled_features(means: Sequence[float], scales: Sequence[float]) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_log_features(), means, scales)
    ]


def train_segments(
    buyers: DataFrame, model_path: str, num_segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means and save one row per segment with its centroid and the feature scaling parameters.

    Features are log-transformed and standardised. Segments are numbered in ascending order of revenue.
    """
    spark = buyers.sparkSession
    num_buyers, means, stddevs = buyers.agg(
        count("*"),
        array(*map(avg, _log_features())),
        array(*map(stddev_pop, _log_features())),
    ).first()
    means = [mean or 0.0 for mean in means]
    scales = [1 / stddev if (stddev or 0) > 1e-12 else 0.0 for stddev in stddevs]
    centroids = [[0.0] * len(_RFM_FEATURES)]
    if num_buyers:
        features = buyers.select(
            array_to_vector(array(*_scaled_features(means, scales))).alias("features")
        )
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans_model = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=3e-3, solver="row"
        ).fit(features)
        centroids = sorted(
            (centroid.tolist() for centroid in kmeans_model.clusterCenters()),
            key=lambda centroid: centroid[::-1],
        )
    model = spark.tvf.posexplode(lit(centroids)).toDF("segment", "centre")
    Generations(spark, model_path).write(
        model.withColumns({"means": lit(means), "scales": lit(scales)})
    )


def assign_segments(buyers: DataFrame, model_path: str) -> DataFrame:
    """Assign each buyer the `segment` of the nearest saved centroid, including buyers not seen in training."""

    def squared_distance(
        centroid: Sequence[float], means: Sequence[float], scales: Sequence[float]
    ) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(_scaled_features(means, scales), centroid)
        )

    model = (
        Generations(buyers.sparkSession, model_path, _MODEL_SCHEMA).latest().collect()
    )
    distances = [
        struct(
            squared_distance(row.centre, row.means, row.scales).alias("distance"),
            lit(row.segment).alias("segment"),
        )
        for row in model
    ]
    return buyers.withColumn("segment", array_min(array(*distances))["segment"])
