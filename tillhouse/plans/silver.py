"""Silver models that conform raw tables with drifting column names to canonical schemas.

No model drops rows, and unrecognized columns pass through.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.numbers import line_total, to_double, to_long_strict
from tillhouse.functions.text import title_case
from tillhouse.operators.columns import (
    normalize_aliases,
    parse_time_if_present,
    pick_column,
    rename_if_absent,
    require_columns,
    resolve_key,
    with_column,
    with_default,
    without_nan,
)
from tillhouse.operators.joins import lookup_join

log = logging.getLogger(__name__)

# Source aliases for each column, in order of precedence.
ORDER_ALIASES = {
    "order_id": ("order_id", "id"),
    "customer_id": ("customer_id", "user_id"),
}
ITEM_PRODUCT_KEYS = ("product_id", "product", "sku")
CATALOG_KEYS = ("product_id", "id", "sku")
UNIT_PRICES = ("amount", "price")
TICKET_ALIASES = {
    "ticket_id": ("id", "ticket_id"),
    "order_id": ("order_id", "orderID"),
    "ticket_created_at": ("created_at", "ticket_created_at"),
    "ticket_status": ("status", "ticket_status"),
    "ticket_channel": ("channel", "ticket_channel"),
}

TICKET_KEYS = ("ticket_id", "order_id")


def dim_customers(raw_customers: DataFrame) -> DataFrame:
    """Return customers keyed by `customer_id`, with title-cased names."""
    customers = rename_if_absent(raw_customers, {"id": "customer_id"})
    name_columns = [
        name for name in ("first_name", "last_name") if name in customers.columns
    ]
    return customers.withColumns({name: title_case(col(name)) for name in name_columns})


def dim_orders(raw_orders: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return orders keyed by `order_id` and `customer_id`, with `order_date` as a UTC timestamp."""
    orders = normalize_aliases(raw_orders, ORDER_ALIASES)
    return parse_time_if_present(orders, "order_date", date_formats)


def order_items(raw_items: DataFrame) -> DataFrame:
    """Return items keyed by `order_item_id`, `order_id` and `product_id`, before pricing."""
    items = rename_if_absent(raw_items, {"id": "order_item_id"})
    items = resolve_key(items, "product_id", ITEM_PRODUCT_KEYS, "raw_items")
    return require_columns(items, ["order_id"], "raw_items")


def product_catalog(raw_products: DataFrame) -> DataFrame:
    """Return products keyed by `product_id`."""
    return resolve_key(raw_products, "product_id", CATALOG_KEYS, "raw_products")


def fact_order_items(raw_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return one row per item and matching product, with an integer `quantity` and a `line_total`.

    The unit price is resolved per table, not per row: `amount` if that column exists, else
    `price`, else 0. Quantity defaults to 1 if the `quantity` column is missing. A null or
    non-finite quantity, or a non-numeric unit price, fails the job.
    """
    items = order_items(raw_items)
    products = product_catalog(raw_products)
    if conflicts := sorted(
        {*UNIT_PRICES, "quantity"} & set(items.columns) & set(products.columns)
    ):
        log.warning(
            "Items and products both have %s, so line totals use neither copy",
            conflicts,
        )

    lines, price_column = pick_column(
        lookup_join(items, products, "product_id"), UNIT_PRICES, 0.0
    )
    lines = with_default(lines, "quantity", 1).withColumns(
        {
            **{
                name: without_nan(lines, name)
                for name in UNIT_PRICES
                if name in lines.columns
            },
            price_column: to_double(col(price_column), price_column),
            "quantity": to_long_strict(col("quantity"), "quantity"),
        }
    )
    return with_column(
        lines, "line_total", line_total(col(price_column), col("quantity"))
    )


def tickets(raw_tickets: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return tickets keyed by `ticket_id` and `order_id`, with a UTC creation timestamp."""
    df = require_columns(
        normalize_aliases(raw_tickets, TICKET_ALIASES), TICKET_KEYS, "tickets"
    )
    return parse_time_if_present(df, "ticket_created_at", date_formats)
