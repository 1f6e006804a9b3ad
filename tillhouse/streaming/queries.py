"""Entry points that run the streaming jobs on all available data in the Parquet source tables.

Each job writes to a temporary warehouse and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dataset import Dataset
from tillhouse.sources import schemas
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import orders, tickets
from tillhouse.streaming.runner import read_parquet_stream, run_available_now


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each order's total from the item stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_items = read_parquet_stream(spark, dataset.location("raw_items"), schemas.ITEMS)
    run_available_now(
        orders.order_totals(warehouse, raw_items, dataset["raw_products"])
    )
    return warehouse.read(orders.ORDER_TOTALS)


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time and very late orders by store and hour from the order stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_orders = read_parquet_stream(
        spark, dataset.location("raw_orders"), schemas.ORDERS
    )
    run_available_now(orders.hourly_orders(warehouse, raw_orders))
    return warehouse.read(orders.HOURLY_ORDERS)


def stream_item_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered rows in the item stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_items = read_parquet_stream(spark, dataset.location("raw_items"), schemas.ITEMS)
    run_available_now(orders.distinct_items(warehouse, raw_items))
    return warehouse.read(orders.DISTINCT_ITEMS)


def stream_ticket_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ticket feed, quarantine malformed lines and return the valid records."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feed = read_parquet_stream(
        spark, dataset.location("ticket_feed"), schemas.TICKET_FEED
    )
    run_available_now(tickets.land_feed(warehouse, feed))
    return warehouse.read(tickets.LANDED_TICKETS)


def stream_tickets_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the support mart from the ticket stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_tickets = read_parquet_stream(
        spark, dataset.location("raw_tickets"), schemas.TICKETS
    )
    run_available_now(tickets.ticket_counts(warehouse, raw_tickets))
    known_orders = dataset.orders.select("order_id", "customer_id", "order_date")
    return tickets.live_tickets_per_order(warehouse, known_orders)


def stream_ticket_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each ticket from the ticket stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_tickets = read_parquet_stream(
        spark, dataset.location("raw_tickets"), schemas.TICKETS
    )
    run_available_now(tickets.ticket_status(warehouse, raw_tickets))
    return warehouse.read(tickets.TICKET_STATUS)


def stream_order_ticket_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and ticket streams to find tickets created within 48 hours after an order."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_orders = read_parquet_stream(
        spark, dataset.location("raw_orders"), schemas.ORDERS
    )
    raw_tickets = read_parquet_stream(
        spark, dataset.location("raw_tickets"), schemas.TICKETS
    )
    run_available_now(tickets.match_orders(warehouse, raw_orders, raw_tickets))
    return warehouse.read(tickets.MATCHES)
