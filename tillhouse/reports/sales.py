"""Order value reports by store, day and service type.

Unless noted otherwise, `orders` must include an `order_total` column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    try_divide,
    unix_date,
)

from tillhouse.functions.times import month_start
from tillhouse.operators.aggregates import max_row_by
from tillhouse.operators.joins import key_join
from tillhouse.operators.quantiles import exact_percentiles
from tillhouse.operators.rows import drop_null_keys
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans import gold
from tillhouse.reports.entities import filter_dated_orders, deduplicate_stores

ROLLING_DAYS = 28


def order_overview(
    orders: DataFrame,
    lines: DataFrame,
    tickets: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Enrich each order row with its total, ticket count, store and latest customer email.

    Totals are computed from `lines`, so `orders` does not need an `order_total` column.
    """
    contacts = customers.select("customer_id", "loaded_at", "email")
    emails = max_row_by(contacts, ["customer_id"], ["loaded_at", "email"]).drop(
        "loaded_at"
    )
    order_keys = orders.select("order_id", "customer_id", "order_date", "store_id")
    overview = gold.with_total_and_tickets(order_keys, lines, tickets)
    for join_key, dim_df in (
        ("store_id", deduplicate_stores(stores)),
        ("customer_id", emails),
    ):
        overview = key_join(
            overview, dim_df, join_key, hot=find_hot_keys(orders, join_key)
        )
    return overview.drop("store_id")


def store_daily_order_value(orders: DataFrame) -> DataFrame:
    """Compute order count, distinct customers, revenue and average order value per store and day."""
    order_count, *revenue_measures = _order_value_measures()
    customer_count = count_distinct("customer_id").alias("customer_count")
    return (
        filter_dated_orders(orders)
        .groupBy("store_id", "order_day")
        .agg(order_count, customer_count, *revenue_measures)
    )


def order_value_rollup(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute monthly order value per store, with store and district subtotals and a grand total.

    `grain` distinguishes rollup nulls from nulls in the data. The rollup expands each row once
    per level, so it runs on monthly aggregates rather than on individual orders.
    """
    monthly = orders.groupBy(
        "store_id", month_start(col("order_date")).alias("order_month")
    ).agg(*_order_value_measures())
    grain = lit(["month", "store", "district", "all"])[bit_count(grouping_id())]
    levels = ("district", "store_id", "order_month")
    sum_exprs = [F.sum(name).alias(name) for name in ("order_count", "revenue")]
    return (
        key_join(monthly, deduplicate_stores(stores), "store_id")
        .rollup(*levels)
        .agg(grain.alias("grain"), *sum_exprs)
        .select("grain", *levels, "order_count", "revenue")
        .withColumn("avg_order_value", try_divide("revenue", "order_count"))
    )


def rolling_order_value(orders: DataFrame) -> DataFrame:
    """Compute each store's average order value for the trailing and previous 28-day windows.

    The windows run over daily aggregates, so each store's partition has at most one row per day
    regardless of order volume.
    """
    daily = (
        drop_null_keys(filter_dated_orders(orders), ["store_id"])
        .groupBy("store_id", "order_day")
        .agg(*_order_value_measures())
    )
    store_window = Window.partitionBy("store_id").orderBy(unix_date("order_day"))
    trailing_window = store_window.rangeBetween(1 - ROLLING_DAYS, 0)
    previous_window = store_window.rangeBetween(1 - 2 * ROLLING_DAYS, -ROLLING_DAYS)

    def average_over(window) -> Column:
        return try_divide(
            F.sum("revenue").over(window), F.sum("order_count").over(window)
        )

    return daily.select(
        "store_id",
        "order_day",
        F.sum("order_count").over(trailing_window).alias("order_count_28d"),
        average_over(trailing_window).alias("avg_order_value_28d"),
        average_over(previous_window).alias("previous_avg_order_value"),
    )


def order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of order value per service type."""
    fractions = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    percentiles = exact_percentiles(orders, "service_type", "order_total", fractions)
    return percentiles.withColumnRenamed("value_count", "order_count")


def _order_value_measures() -> list[Column]:
    return [
        count("*").alias("order_count"),
        F.sum("order_total").alias("revenue"),
        avg("order_total").alias("avg_order_value"),
    ]
