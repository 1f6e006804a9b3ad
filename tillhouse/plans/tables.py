"""The names of the warehouse's core tables."""

from tillhouse.storage.warehouse import Table


def bronze_table(source: str) -> Table:
    """Return the bronze table for a source such as `raw_orders`."""
    return Table("bronze", f"bronze_{source}")


RAW_CUSTOMERS = bronze_table("raw_customers")
RAW_ORDERS = bronze_table("raw_orders")
RAW_ITEMS = bronze_table("raw_items")
RAW_PRODUCTS = bronze_table("raw_products")
RAW_TICKETS = bronze_table("raw_tickets")

DIM_CUSTOMERS = Table("silver", "dim_customers")
DIM_ORDERS = Table("silver", "dim_orders")
FACT_ORDER_ITEMS = Table("silver", "fact_order_items")
TICKETS = Table("silver", "tickets")

AVG_ORDER_VALUE = Table("gold", "gold_avg_order_value")
TICKETS_PER_ORDER = Table("gold", "gold_tickets_per_order")
