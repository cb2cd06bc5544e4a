"""Cluster contacts by their call, enquiry and payment behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from leadledger.operators.checkpoints import materialize
from leadledger.operators.ranking import number_few
from leadledger.operators.skew import get_shuffle_partitions

_BEHAVIOUR_FEATURES = ("calls", "talk_seconds", "deals", "revenue")
_NUM_INITIALISATIONS = 3
# A fit converges when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


def contact_segments(profiles: DataFrame, segments: int = 5) -> DataFrame:
    """Assign each contact profile a k-means ``segment``, numbered by descending size.

    The features are long-tailed, so they are log-transformed and standardised. Many contacts share
    the same feature vector, so the model is fitted on distinct vectors weighted by count.
    """
    log_features = materialize(
        profiles.select(
            "contact_id",
            *(
                log1p(greatest(name, lit(0))).alias(name)
                for name in _BEHAVIOUR_FEATURES
            ),
        )
    )
    contacts = _standardise_features(log_features)
    # MLlib samples initial centroids per partition; fix partitioning and order for reproducibility.
    points = materialize(
        contacts.groupBy(*_BEHAVIOUR_FEATURES)
        .agg(count("*").alias("weight"), F.min("contact_id").alias("least_id"))
        .repartition(get_shuffle_partitions(profiles.sparkSession), "least_id")
        .sortWithinPartitions("least_id")
    )
    k = points.limit(segments).count()
    if k < 2:
        return log_features.select("contact_id", lit(1).alias("segment"))
    model = _fit_best_kmeans(_with_features(points), k)
    clusters = (
        model.transform(_with_features(points))
        .groupBy("prediction")
        .agg(F.sum("weight").alias("size"), F.min("least_id").alias("least_id"))
    )
    return (
        model.transform(_with_features(contacts))
        .join(broadcast(number_few(clusters, desc("size"), "least_id")), "prediction")
        .selectExpr("contact_id", "position AS segment")
    )


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit with several seeds and select the model by fewest empty clusters, then lowest cost."""
    # Each initialisation step finds at least one more centroid, even with very few points.
    kmeans = KMeans(
        k=k,
        initSteps=k,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        weightCol="weight",
    )
    models = [kmeans.setSeed(seed).fit(points) for seed in range(_NUM_INITIALISATIONS)]

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), float(
            f"{model.summary.trainingCost:.6e}"
        )

    return min(models, key=get_selection_key)


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*_BEHAVIOUR_FEATURES)))


def _standardise_features(df: DataFrame) -> DataFrame:
    stats = df.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name)).alias(name)
            for name in _BEHAVIOUR_FEATURES
        )
    ).first()
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                _BEHAVIOUR_FEATURES, stats, strict=True
            )
        }
    )
