"""Product reports: sales, margins, supply usage and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, size

from tillhouse.functions.numbers import (
    round_to_cents,
    money_sum,
    nan_to_null,
    to_long_strict,
)
from tillhouse.functions.times import week_start
from tillhouse.operators.baskets import find_frequent_itemsets, count_repeated_pairs
from tillhouse.operators.joins import key_join
from tillhouse.operators.rows import drop_null_keys
from tillhouse.reports.entities import deduplicate_orders


def top_products_per_store(
    orders: DataFrame, lines: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each store's top products by revenue, counting duplicate orders as the mart does.

    Both sides are pre-aggregated and sales are weighted by each order's row count, which avoids
    join fan-out for orders with many lines and many duplicates.
    """
    order_sales = (
        drop_null_keys(lines, ["product_id"])
        .groupBy("order_id", "product_id")
        .agg(*_sales_measures())
    )
    order_counts = (
        drop_null_keys(orders, ["store_id"]).groupBy("order_id", "store_id").count()
    )
    sales = (
        key_join(order_sales, order_counts, "order_id", "inner")
        .groupBy("store_id", "product_id")
        .agg(
            F.sum(col("units") * col("count")).alias("units"),
            round_to_cents(F.sum(col("revenue") * col("count"))).alias("revenue"),
        )
    )
    rank_window = Window.partitionBy("store_id").orderBy(desc("revenue"), "product_id")
    position = row_number().over(rank_window).alias("position")
    ranked = sales.select("store_id", position, "product_id", "units", "revenue")
    return ranked.filter(col("position") <= top_n)


def product_margin(lines: DataFrame, supplies: DataFrame) -> DataFrame:
    """Compute units, revenue, supply cost per unit and margin for each product sold."""
    sales = (
        drop_null_keys(lines, ["product_id"])
        .groupBy("product_id")
        .agg(*_sales_measures())
    )
    unit_cost = F.sum(nan_to_null(col("cost"))).alias("unit_cost")
    costs = supplies.distinct().groupBy("product_id").agg(unit_cost)
    margin = col("revenue") - col("units") * col("unit_cost")
    return key_join(sales, costs, "product_id").withColumn("margin", margin)


def supply_usage(orders: DataFrame, items: DataFrame, supplies: DataFrame) -> DataFrame:
    """Compute the units of each perishable supply used per store and week.

    Items are aggregated by store, week and product before the one-to-many join to supplies.
    """
    valid_orders = drop_null_keys(
        deduplicate_orders(orders, "store_id"), ["store_id", "ordered_at"]
    )
    order_weeks = valid_orders.withColumn("week_start", week_start(col("ordered_at")))
    units = F.sum(to_long_strict(col("quantity"), "quantity")).alias("units")
    order_units = items.groupBy("order_id", "product_id").agg(units)
    weekly_units = (
        key_join(order_units, order_weeks, "order_id", "inner")
        .groupBy("store_id", "week_start", "product_id")
        .agg(F.sum("units").alias("units"))
    )
    perishables = drop_null_keys(supplies.filter("perishable"), ["id"])
    product_supplies = perishables.select(
        "product_id", col("id").alias("supply_id")
    ).distinct()
    return (
        key_join(weekly_units, product_supplies, "product_id", "inner")
        .groupBy("store_id", "week_start", "supply_id")
        .agg(F.sum("units").alias("units_used"))
    )


def product_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their `lift`."""
    pairs = count_repeated_pairs(items.select("order_id", "product_id"))
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def frequent_baskets(
    items: DataFrame, min_orders: int = 10, min_support: float = 0.001
) -> DataFrame:
    """Find frequent itemsets of two or more products, as candidates for set menus."""
    itemsets = find_frequent_itemsets(
        items.select("order_id", "product_id"), min_orders, min_support
    )
    products = col("items").alias("products")
    set_size = size("items").alias("set_size")
    return itemsets.select(products, set_size, "basket_count", "support")


def _sales_measures() -> list[Column]:
    return [
        F.sum("quantity").alias("units"),
        money_sum(col("line_total")).alias("revenue"),
    ]
