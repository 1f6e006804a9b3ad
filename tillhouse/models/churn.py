"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    log1p,
    when,
)

from tillhouse.models.logistic import predict_probability
from tillhouse.operators.joins import key_join
from tillhouse.operators.rows import drop_null_keys
from tillhouse.operators.skew import find_hot_keys
from tillhouse.reports.entities import filter_dated_orders

HORIZON_DAYS = 90

_RECENT_SPANS = (30, 90, 180)


def churn_risk(orders: DataFrame, tickets: DataFrame, cutoff: date) -> DataFrame:
    """Predict each customer's probability of placing no order in the 90 days from `cutoff`.

    Only customers with an order before `cutoff` are scored. The model trains on features as of one
    horizon earlier and labels observed before `cutoff`, so no data from that day onwards leaks in.
    `churned` is the actual outcome, for evaluation.
    """
    history = drop_null_keys(filter_dated_orders(orders), ["customer_id"])
    complaints = (
        drop_null_keys(tickets, ["ticket_id"])
        .groupBy("order_id")
        .agg(F.min("loaded_at").cast("date").alias("complaint_day"))
    )
    age = datediff("as_of", "order_day")
    is_past = age > 0
    snapshots = (
        key_join(history, complaints, "order_id", hot=find_hot_keys(orders, "order_id"))
        .withColumn("as_of", explode(lit([cutoff - timedelta(HORIZON_DAYS), cutoff])))
        .groupBy("customer_id", "as_of")
        .agg(
            count_if(is_past).alias("orders"),
            F.min(when(is_past, age)).alias("days_silent"),
            F.max(age).alias("days_known"),
            count_if(is_past & (col("complaint_day") < col("as_of"))).alias(
                "complaints"
            ),
            *(
                count_if(age.between(1, days)).alias(f"orders_{days}")
                for days in _RECENT_SPANS
            ),
            (count_if(age.between(1 - HORIZON_DAYS, 0)) == 0).alias("churned"),
        )
        .filter("orders > 0")
    )
    # Orders expected since the last one at the customer's own rate, smoothed towards one a month.
    missed_orders = expr("days_silent * orders / (days_known - days_silent + 30)")
    count_cols = ["orders", "days_silent", "days_known", "complaints"]
    feature_cols = [
        *count_cols,
        *(f"orders_{days}" for days in _RECENT_SPANS),
        missed_orders,
    ]
    examples = snapshots.select(
        "customer_id",
        "churned",
        (col("as_of") < cutoff).alias("is_training"),
        array_to_vector(array(*map(log1p, feature_cols))).alias("features"),
    )
    scored = predict_probability(examples, "churned", "churn_risk", prior=1.0)
    return scored.select("customer_id", "churned", "churn_risk")
