"""Customer segmentation by order frequency, spend and support load."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from tillhouse.functions.numbers import ZERO_TOLERANCE
from tillhouse.operators.rows import drop_null_keys
from tillhouse.storage.scratch import materialize_with_metrics


def customer_segments(
    orders: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer a `segment` by k-means. `orders` needs `order_total` and `ticket_count`.

    The order count is log-transformed so that a walk-in account does not dominate the scale, and
    all three features are standardised.
    """
    profiles = (
        drop_null_keys(orders, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            avg("order_total").alias("avg_order_value"),
            avg("ticket_count").alias("avg_tickets"),
        )
    )
    features = {
        "frequency": log("order_count"),
        "value": col("avg_order_value"),
        "support": col("avg_tickets"),
    }
    profiles, metrics = materialize_with_metrics(
        profiles,
        **{f"{name}_mean": avg(value) for name, value in features.items()},
        **{f"{name}_spread": stddev_pop(value) for name, value in features.items()},
    )
    scaled_features = [
        (value - metrics[f"{name}_mean"]) / stddev
        for name, value in features.items()
        if (stddev := metrics[f"{name}_spread"] or 0.0) > ZERO_TOLERANCE
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
