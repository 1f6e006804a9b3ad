"""DDL schemas for the store chain's exports and feeds."""

CUSTOMERS = (
    "id bigint, first_name string, last_name string, email string, phone string,"
    " loaded_at timestamp_ntz"
)
ORDERS = (
    "id bigint, user_id bigint, order_date string, status string, store_id bigint,"
    " service_type string, note string, loaded_at timestamp_ntz"
)
ITEMS = (
    "id bigint, order_id bigint, product_id bigint, quantity double, amount double,"
    " loaded_at timestamp_ntz"
)
PRODUCTS = "id bigint, name string, price double, category string"
STORES = "id bigint, name string, district string, opened_at string, tax_rate double"
SUPPLIES = "id bigint, name string, cost double, perishable boolean, product_id bigint"
TICKETS = (
    "id string, order_id bigint, created_at string, status string, channel string,"
    " category string, parent_id string, closed_at string, message string, tags array<string>,"
    " meta struct<priority: string, sla_hours: bigint>, loaded_at timestamp_ntz"
)
TICKET_FEED = (
    "line_id bigint, feed_id bigint, line_text string, fetched_at timestamp_ntz"
)

SCHEMAS_BY_SOURCE = {
    "raw_customers": CUSTOMERS,
    "raw_orders": ORDERS,
    "raw_items": ITEMS,
    "raw_products": PRODUCTS,
    "raw_stores": STORES,
    "raw_supplies": SUPPLIES,
    "raw_tickets": TICKETS,
}
