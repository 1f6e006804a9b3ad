"""Run individual silver and gold transformations on a directory of Parquet source tables.

Each step isolates one rule's effect on a source, the quickest way to debug an unexpected value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tillhouse.functions import numbers, text, times
from tillhouse.operators import aggregates, columns, joins, rows, skew
from tillhouse.plans import gold, silver
from tillhouse.plans.dataset import Dataset


def rename_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with `id` renamed to `customer_id`."""
    raw_customers = Dataset(spark, data_dir)["raw_customers"]
    return columns.rename_if_absent(raw_customers, {"id": "customer_id"})


def resolve_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kiosk items with the available product key resolved to `product_id`."""
    items = Dataset(spark, data_dir)["kiosk_items"]
    return columns.resolve_key(
        items, "product_id", silver.ITEM_PRODUCT_KEYS, "kiosk_items"
    )


def normalize_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with canonical column names."""
    raw_tickets = Dataset(spark, data_dir)["raw_tickets"]
    return columns.normalize_aliases(raw_tickets, silver.TICKET_ALIASES)


def pick_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kiosk line item's unit price and the name of its source column."""
    lines, name = columns.pick_column(
        lookup_join(spark, data_dir), silver.UNIT_PRICES, 0.0
    )
    unit_price = columns.without_nan(lines, name).alias("unit_price")
    return lines.select("order_item_id", lit(name).alias("price_column"), unit_price)


def default_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kiosk items with the missing `quantity` column defaulted to 1."""
    default = lit(1).cast("bigint")
    return columns.with_default(
        Dataset(spark, data_dir)["kiosk_items"], "quantity", default
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kiosk items after checking for the key columns that the fact table requires."""
    items = Dataset(spark, data_dir)["kiosk_items"]
    return columns.require_columns(items, ["order_id", "sku"], "kiosk_items")


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with a non-null `order_id`."""
    return rows.drop_null_keys(Dataset(spark, data_dir)["raw_tickets"], ["order_id"])


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank lines of the ticket dumps."""
    return rows.drop_blank_lines(Dataset(spark, data_dir)["ticket_feed"], "line_text")


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank lines per ticket dump; fail if the entire feed has none."""
    lines = rows.require_non_empty(drop_blank_lines(spark, data_dir), "ticket_feed")
    return aggregates.count_by(lines, "feed_id", "line_text", "line_count")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing item amounts with 0, matching how order totals treat them."""
    return rows.fill_missing(Dataset(spark, data_dir)["raw_items"], {"amount": 0.0})


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join kiosk items to kiosk products on `sku`."""
    dataset = Dataset(spark, data_dir)
    return joins.lookup_join(dataset["kiosk_items"], dataset["kiosk_products"], "sku")


def attach_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its count of items that have an amount."""
    dataset = Dataset(spark, data_dir)
    priced_counts = aggregates.count_by(
        dataset.items, "order_id", "amount", "priced_items"
    )
    orders = dataset.orders.select("order_id", "customer_id")
    hot_keys = skew.find_hot_keys(orders, "order_id")
    return joins.attach_aggregate(
        orders, priced_counts, "order_id", {"priced_items": 0}, hot_keys
    )


def attach_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's quantity with the mean quantity across all items."""
    items = Dataset(spark, data_dir).items.select("order_item_id", "quantity")
    return joins.attach_scalar(items, avg("quantity"), "avg_quantity")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum line totals per order ID, including IDs missing from the orders table."""
    return gold.order_totals(Dataset(spark, data_dir).lines)


def ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per order ID, including IDs missing from the orders table."""
    return gold.ticket_counts(Dataset(spark, data_dir).tickets)


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw and title-cased last name."""
    title_cased = text.title_case(col("last_name")).alias("titled")
    return Dataset(spark, data_dir)["raw_customers"].select(
        "id", "last_name", title_cased
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw date and the parsed UTC timestamp."""
    parsed = times.coerce_timestamp(col("order_date")).alias("ordered_at")
    return Dataset(spark, data_dir)["raw_orders"].select("id", "order_date", parsed)


def to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each item's amount to double, giving the unit price used in totals."""
    unit_price = numbers.to_double(col("amount"), "amount").alias("unit_price")
    return Dataset(spark, data_dir)["raw_items"].select("id", unit_price)


def to_long_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw quantity and its value cast to long."""
    units = numbers.to_long_strict(col("quantity"), "quantity").alias("units")
    return Dataset(spark, data_dir)["raw_items"].select("id", "quantity", units)


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's unit price, integer quantity and total."""
    lines = Dataset(spark, data_dir).lines
    return lines.select("order_item_id", "amount", "quantity", "line_total")
