"""Cluster establishments into hygiene segments with k-means."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import sum_columns, share
from kitchenscope.functions.text import is_closure
from kitchenscope.operators.summaries import critical_share
from kitchenscope.sources.files import read_json, write_json
from kitchenscope.sources.scratch import materialize

FEATURES = (
    "mean_hygiene_index",
    "mean_violation_count",
    "critical_share",
    "closure_share",
)


def build_establishment_profiles(scored_df: DataFrame) -> DataFrame:
    """Compute and materialize the four features for each establishment with a hygiene index."""
    profiles_df = scored_df.groupBy("camis").agg(
        F.avg("hygiene_index").alias("mean_hygiene_index"),
        F.avg("violation_count").alias("mean_violation_count"),
        critical_share(),
        share(is_closure(F.col("action"))).alias("closure_share"),
    )
    return materialize(profiles_df.dropna(subset=["mean_hygiene_index"]))


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters and the segment centroids in standardised units."""

    feature_means: list[float]
    feature_spreads: list[float]
    segment_means: list[list[float]]

    def standardized(self) -> list[Column]:
        """Return the features as z-scores; a constant feature maps to 0."""
        scaling_params = zip(
            FEATURES, self.feature_means, self.feature_spreads, strict=True
        )
        return [
            (F.col(name) - mean) / sd if sd else F.lit(0.0)
            for name, mean, sd in scaling_params
        ]

    def assign(self, profiles_df: DataFrame) -> DataFrame:
        """Add `segment`, the 1-based index of the nearest centroid."""
        features = self.standardized()
        distances = [
            sum_columns(
                (feature - coord) ** 2
                for feature, coord in zip(features, centroid, strict=True)
            )
            for centroid in self.segment_means
        ]
        distance_array = F.array(*distances)
        nearest = F.array_position(distance_array, F.array_min(distance_array))
        return profiles_df.withColumn("segment", nearest.cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and centroids to a JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        """Load the segmentation saved at `path`."""
        params = read_json(spark, path)
        if params is None:
            raise InputError(f"no segmentation at {path}")
        return cls(**params)


def fit_segments(
    profiles_df: DataFrame, n_segments: int = 5, seed: int = 0
) -> Segmentation:
    """Fit up to `n_segments` segments, numbered in ascending order of mean hygiene index."""
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES
    ]
    scaling_params = profiles_df.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*stddevs)
    ).first()
    model = Segmentation(*scaling_params, segment_means=[[0.0] * len(FEATURES)])
    if not any(model.feature_spreads):
        return model
    features_df = profiles_df.select(
        array_to_vector(F.array(*model.standardized())).alias("features")
    )
    centroids = (
        KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01)
        .fit(features_df)
        .clusterCenters()
    )
    model = replace(model, segment_means=[centroid.tolist() for centroid in centroids])
    mean_index_df = (
        model.assign(profiles_df)
        .groupBy("segment")
        .agg(F.avg(FEATURES[0]).alias("level"))
    )
    ranked = sorted(mean_index_df.collect(), key=lambda row: (row.level, row.segment))
    return replace(
        model, segment_means=[model.segment_means[row.segment - 1] for row in ranked]
    )
