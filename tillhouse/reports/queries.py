"""Entry points for running each report on a directory of Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dataset import Dataset
from tillhouse.reports import customers, estimates, products, quality, sales, support
from tillhouse.sources import schemas

# Join and grouping keys of the large tables.
JOIN_KEYS = (
    ("raw_items", "product_id"),
    ("raw_items", "order_id"),
    ("raw_orders", "user_id"),
    ("raw_orders", "store_id"),
)


def order_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its total, ticket count, store and customer email."""
    data = Dataset(spark, data_dir)
    stores = data["raw_stores"]
    return sales.order_overview(
        data.orders, data.lines, data.tickets, stores, data.customers
    )


def store_daily_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order and customer counts, revenue and average order value per store and day."""
    return sales.store_daily_order_value(Dataset(spark, data_dir).valued_orders)


def order_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value by district, store and month, with subtotals."""
    data = Dataset(spark, data_dir)
    return sales.order_value_rollup(data.valued_orders, data["raw_stores"])


def rolling_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's average order value for the trailing and previous 28-day windows."""
    return sales.rolling_order_value(Dataset(spark, data_dir).valued_orders)


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles per service type."""
    return sales.order_value_percentiles(Dataset(spark, data_dir).valued_orders)


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten products by revenue."""
    data = Dataset(spark, data_dir)
    return products.top_products_per_store(data.orders, data.lines)


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, supply cost and margin for each product sold."""
    data = Dataset(spark, data_dir)
    return products.product_margin(data.lines, data["raw_supplies"])


def supply_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usage of each perishable supply per store and week."""
    data = Dataset(spark, data_dir)
    return products.supply_usage(data.orders, data.items, data["raw_supplies"])


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are ordered together, with their lift."""
    return products.product_pairs(Dataset(spark, data_dir).items)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product itemsets, as candidates for set menus."""
    return products.frequent_baskets(Dataset(spark, data_dir).items)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime orders, spend and ticket volume."""
    data = Dataset(spark, data_dir)
    return customers.lifetime_value(data.customers, data.measured_orders)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) scores."""
    return customers.rfm_scores(Dataset(spark, data_dir).valued_orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly customer cohort in each later month."""
    return customers.cohort_retention(Dataset(spark, data_dir).orders)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer account with its validity period (SCD Type 2)."""
    return customers.build_customer_history(Dataset(spark, data_dir)["raw_customers"])


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by shared emails or phone numbers."""
    return customers.identity_groups(Dataset(spark, data_dir).customers)


def ticket_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each product's orders that have a ticket."""
    data = Dataset(spark, data_dir)
    return support.ticket_rate_by_product(data.orders, data.items, data.tickets)


def ticket_rate_by_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket volume per order value decile."""
    return support.ticket_rate_by_order_value(Dataset(spark, data_dir).measured_orders)


def time_to_first_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each order to its first ticket."""
    data = Dataset(spark, data_dir)
    return support.time_to_first_ticket(data.orders, data.tickets)


def ticket_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets and affected orders by tag and priority."""
    return support.tag_counts(Dataset(spark, data_dir).tickets)


def ticket_sla_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket resolution time and SLA attainment per channel."""
    return support.sla_attainment(Dataset(spark, data_dir).tickets)


def ticket_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets opened, closed and still open on each day."""
    return support.daily_backlog(Dataset(spark, data_dir).tickets)


def ticket_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticket to the root ticket of its thread."""
    return support.resolve_thread_roots(Dataset(spark, data_dir).tickets)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the source tables that have no parent row."""
    return quality.orphan_references(
        Dataset(spark, data_dir).named(*schemas.SCHEMAS_BY_SOURCE)
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs and report whether their rows conflict."""
    keyed_tables = (
        "raw_customers",
        "raw_orders",
        "raw_items",
        "raw_products",
        "raw_tickets",
    )
    return quality.duplicate_keys(Dataset(spark, data_dir).named(*keyed_tables))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality for each column of the large source tables."""
    large_tables = ("raw_customers", "raw_orders", "raw_items")
    return quality.column_profile(Dataset(spark, data_dir).named(*large_tables))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue between the item fact table and the order mart."""
    data = Dataset(spark, data_dir)
    return quality.revenue_reconciliation(data.orders, data.lines)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per load date that arrived late or with an unparseable date."""
    return quality.late_arrivals(Dataset(spark, data_dir).orders)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store over the trailing 28 days."""
    return estimates.active_customers(Dataset(spark, data_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    return estimates.order_value_quantiles(Dataset(spark, data_dir).valued_orders)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot product, order, customer and store keys in the large tables."""
    data = Dataset(spark, data_dir)
    columns = {f"{table}.{key}": data[table].select(key) for table, key in JOIN_KEYS}
    return estimates.hot_keys(columns)


def sampled_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average order value and its standard error from a 10% sample of orders."""
    data = Dataset(spark, data_dir)
    return estimates.sampled_aov(data.orders, data.lines)
