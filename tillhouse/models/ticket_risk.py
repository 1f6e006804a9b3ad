"""Support ticket risk prediction for orders."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    hour,
    lit,
    log2,
    pmod,
    transform,
    xxhash64,
)

from tillhouse.functions.times import utc_literal
from tillhouse.models.logistic import predict_probability
from tillhouse.operators.joins import attach_aggregate
from tillhouse.operators.rows import drop_null_keys
from tillhouse.plans import gold
from tillhouse.reports.entities import deduplicate_orders

# Products are hashed into this many buckets to bound the size of each order's product set.
_PRODUCT_BUCKETS = 2**12
_NUM_FEATURES = 2**14

_SIZE_BUCKETS_PER_DOUBLING = 3


def predict_ticket_risk(
    orders: DataFrame, items: DataFrame, tickets: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders dated before `cutoff` and predict the ticket `risk` of those from then on.

    Features are limited to what is known when an order is placed: its store, service type, hour,
    size and products. `had_ticket` is the outcome observed so far, for evaluation.
    """
    dated_orders = drop_null_keys(
        deduplicate_orders(orders, "store_id", "service_type"), ["ordered_at"]
    )
    item_features = items.groupBy("order_id").agg(
        count("*").alias("size"),
        collect_set(pmod(xxhash64("product_id"), lit(_PRODUCT_BUCKETS))).alias(
            "products"
        ),
    )
    enriched = attach_aggregate(
        dated_orders, item_features, "order_id", {"size": 0, "products": array()}
    )
    ticket_counts = gold.ticket_counts(tickets)
    labelled = attach_aggregate(
        enriched, ticket_counts, "order_id", {"ticket_count": 0}
    )
    order_features = array(
        _categorical_feature("store", col("store_id")),
        _categorical_feature("service", col("service_type")),
        _categorical_feature("hour", hour("ordered_at")),
        _categorical_feature(
            "size", floor(log2(col("size") + 1) * _SIZE_BUCKETS_PER_DOUBLING)
        ),
    )
    examples = labelled.select(
        "order_id",
        (col("ticket_count") > 0).alias("had_ticket"),
        (col("ordered_at") < utc_literal(cutoff)).alias("is_training"),
        concat(
            order_features,
            transform("products", lambda p: _categorical_feature("product", p)),
        ).alias("traits"),
    )
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    scored = predict_probability(
        hasher.transform(examples).drop("traits"), "had_ticket", "risk", prior=10.0
    )
    return scored.select("order_id", "had_ticket", "risk")


def _categorical_feature(name: str, value: Column) -> Column:
    return concat_ws("=", lit(name), value.cast("string"))
