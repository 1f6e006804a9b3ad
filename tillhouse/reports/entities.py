"""Shared definitions of order days, stores, orders and tickets over exports with duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.times import coerce_timestamp
from tillhouse.operators.rows import drop_null_keys


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a null `order_date` and add the calendar date as `order_day`."""
    with_day = orders.withColumn("order_day", col("order_date").cast("date"))
    return drop_null_keys(with_day, ["order_date"])


def deduplicate_stores(stores: DataFrame) -> DataFrame:
    """Return one row per `store_id`, taking the minimum name and district."""
    return stores.groupBy(col("id").alias("store_id")).agg(
        F.min("name").alias("store_name"), F.min("district").alias("district")
    )


def deduplicate_orders(orders: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per `order_id` with its earliest date (`ordered_at`) and attribute minimums."""
    min_exprs = [F.min(name).alias(name) for name in attributes]
    valid_orders = drop_null_keys(orders, ["order_id"])
    return valid_orders.groupBy("order_id").agg(
        F.min("order_date").alias("ordered_at"), *min_exprs
    )


def aggregate_by_ticket(tickets: DataFrame, *measures: Column) -> DataFrame:
    """Compute the given aggregates for each non-null `ticket_id`."""
    return drop_null_keys(tickets, ["ticket_id"]).groupBy("ticket_id").agg(*measures)


def ticket_lifetimes(tickets: DataFrame, *measures: Column) -> DataFrame:
    """Return each ticket's earliest `created_at` and latest `closed_at` (null if still open).

    Tickets that have no creation time or were closed before it are excluded.
    """
    lifetimes = aggregate_by_ticket(
        tickets,
        F.min("ticket_created_at").alias("created_at"),
        F.max(coerce_timestamp(col("closed_at"))).alias("closed_at"),
        *measures,
    )
    return lifetimes.filter("created_at <= coalesce(closed_at, created_at)")
