"""Customer segmentation using k-means on activity, amounts and online session usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, lit, log1p

from riskloom.functions.numeric import or_zero
from riskloom.models.vectors import SEED, WEIGHT_COL, training_set, with_feature_vector
from riskloom.schema import AMOUNT
from riskloom.sources.scratch import materialize

N_SEGMENTS = 5
SEGMENT_FEATURES = ("log_events", "log_amount", "online_share")


def compute_segment_features(log: DataFrame) -> DataFrame:
    """Return each customer's ``num_events`` and standardised ``SEGMENT_FEATURES``."""
    features = log.groupBy("customer_id").agg(
        count("*").alias("num_events"),
        log1p(count("*")).alias("log_events"),
        log1p(avg(F.abs(or_zero(AMOUNT)))).alias("log_amount"),
        (count("session_id") / count("*")).alias("online_share"),
    )
    customers = materialize(features, "customers").rows
    feature_stats = customers.selectExpr(
        *(
            f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c})) AS {c}"
            for c in SEGMENT_FEATURES
        )
    ).first()
    return customers.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                SEGMENT_FEATURES, feature_stats
            )
        }
    )


def segment_customers(log: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Return each customer's ``num_events`` and ``segment``. Segment 0 is the least active."""
    customers = with_feature_vector(compute_segment_features(log), SEGMENT_FEATURES)
    estimator = KMeans(
        k=n_segments, maxIter=200, tol=1e-3, seed=SEED, weightCol=WEIGHT_COL
    )
    with training_set(customers.select("features")) as examples:
        if examples.count() == 1:
            # All customers have identical features, and MLlib cannot cluster a single point.
            return customers.select(
                "customer_id", "num_events", lit(0).alias("segment")
            )
        model = estimator.fit(examples)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_by_cluster = [sorted(centroids).index(centroid) for centroid in centroids]
    segment = get(lit(segment_by_cluster), col("prediction"))
    return model.transform(customers).select(
        "customer_id", "num_events", segment.alias("segment")
    )
