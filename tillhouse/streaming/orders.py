"""Streaming jobs for raw orders and items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.numbers import money_sum, nan_to_null
from tillhouse.functions.times import hour_start
from tillhouse.operators.joins import in_range_of, null_safe_join
from tillhouse.operators.rows import drop_null_keys
from tillhouse.plans import silver
from tillhouse.storage.warehouse import Table, Warehouse
from tillhouse.streaming.runner import build_batch_writer, build_upsert_writer

ORDER_TOTALS = Table("gold", "live_order_totals")
HOURLY_ORDERS = Table("gold", "live_hourly_orders")
DISTINCT_ITEMS = Table("bronze", "distinct_items")

LATE_AFTER_HOURS = 24


def order_totals(
    warehouse: Warehouse, raw_items: DataFrame, raw_products: DataFrame
) -> DataStreamWriter:
    """Maintain each order's line count, total and latest load time. `raw_products` is static."""
    lines = drop_null_keys(
        silver.fact_order_items(raw_items, raw_products), ["order_id"]
    ).select(
        "order_id",
        lit(1).alias("line_count"),
        col("line_total").alias("order_total"),
        col("loaded_at").alias("last_loaded_at"),
    )

    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(
            F.sum("line_count").alias("line_count"),
            money_sum(col("order_total")).alias("order_total"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    return build_upsert_writer(warehouse, ORDER_TOTALS, lines, ["order_id"], aggregate)


def hourly_orders(warehouse: Warehouse, raw_orders: DataFrame) -> DataStreamWriter:
    """Count orders per store and event-time hour, counting those over a day late separately."""
    is_late = col("loaded_at") > timestamp_add(
        "HOUR", lit(LATE_AFTER_HOURS), "order_date"
    )
    orders = drop_null_keys(silver.dim_orders(raw_orders), ["order_date"]).select(
        "store_id",
        hour_start(col("order_date")).alias("hour_start"),
        (~is_late).cast("int").alias("order_count"),
        is_late.cast("int").alias("late_count"),
    )

    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("store_id", "hour_start").agg(
            F.sum("order_count").alias("order_count"),
            F.sum("late_count").alias("late_count"),
        )

    return build_upsert_writer(
        warehouse, HOURLY_ORDERS, orders, ["hour_start", "store_id"], aggregate
    )


def distinct_items(warehouse: Warehouse, raw_items: DataFrame) -> DataStreamWriter:
    """Deduplicate item rows across batches, no matter how late a duplicate arrives.

    Duplicates share the same `loaded_at`, so only stored rows in the batch's range are compared.
    """

    def append_new_rows(rows: DataFrame, batch_id: int) -> None:
        new_rows = rows.distinct()
        if warehouse.version(DISTINCT_ITEMS):
            existing = warehouse.read(DISTINCT_ITEMS).filter(
                in_range_of(rows, "loaded_at")
            )
            new_rows = null_safe_join(new_rows, existing, rows.columns, "left_anti")
        warehouse.append(DISTINCT_ITEMS, new_rows, batch=batch_id)

    items = raw_items.withColumn("amount", nan_to_null(col("amount")))
    return build_batch_writer(warehouse, DISTINCT_ITEMS, items, append_new_rows)
