"""Entry points that run the models and jobs on a directory of Parquet source tables.

Queries that write tables use a temporary warehouse and read their results back from it.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, count, lit

from tillhouse.functions.numbers import money_sum
from tillhouse.functions.times import utc_literal
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import (
    erasure,
    gold,
    incremental,
    refresh,
    silver,
    tables,
    ticket_dumps,
    till_exports,
)
from tillhouse.plans.dataset import Dataset
from tillhouse.session import run_concurrently
from tillhouse.sources.locations import parquet_sources
from tillhouse.storage.scratch import scratch_folder
from tillhouse.storage.warehouse import Table, Warehouse

# Rows loaded on or after this date form the increment since the last full refresh.
INCREMENT_START = date(2025, 3, 1)

# Load dates that mark the boundaries between order batches.
ORDER_BATCH_LIMITS = (date(2024, 7, 1), date(2025, 1, 1))

# Customers with no records loaded on or after this date are considered dormant.
DORMANT_SINCE = date(2024, 7, 1)

ORDER_COLUMNS = ("order_id", "customer_id", "order_date")

MART_PREVIEW = (
    "SELECT * FROM gold_gold_tickets_per_order ORDER BY order_id NULLS LAST LIMIT 20"
)

MEAN_TICKETS = (
    "SELECT avg(ticket_count) AS avg_tickets_per_order FROM gold_gold_tickets_per_order"
)

DISTRICT_SCORECARD = """
WITH stores AS (
    SELECT id AS store_id, min(district) AS district FROM bronze_bronze_raw_stores GROUP BY id
), figures AS (
    SELECT store_id, count(*) AS orders, sum(order_total) AS revenue, 0 AS tickets, 0 AS undated
    FROM gold_gold_avg_order_value GROUP BY store_id
    UNION ALL
    SELECT store_id, 0, 0, sum(ticket_count), 0 FROM gold_gold_tickets_per_order GROUP BY store_id
    UNION ALL
    SELECT store_id, 0, 0, 0, count_if(order_date IS NULL) FROM silver_dim_orders GROUP BY store_id
)
SELECT district,
       count(DISTINCT store_id) AS store_count,
       sum(orders) AS order_count,
       sum(undated) AS undated_orders,
       sum(revenue) / sum(orders) AS avg_order_value,
       sum(tickets) / sum(orders) AS tickets_per_order
FROM figures LEFT JOIN stores USING (store_id)
GROUP BY district
"""


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    raw_customers = Dataset(spark, data_dir)["raw_customers"]
    return refresh.CUSTOMERS.store(Warehouse.temporary(spark), raw_customers)


def dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order dimension."""
    return refresh.ORDERS.store(
        Warehouse.temporary(spark), Dataset(spark, data_dir)["raw_orders"]
    )


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-item fact table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return refresh.ORDER_ITEMS.store(warehouse, data["raw_items"], data["raw_products"])


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conformed support tickets table."""
    raw_tickets = Dataset(spark, data_dir)["raw_tickets"]
    return refresh.TICKETS.store(Warehouse.temporary(spark), raw_tickets)


def gold_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its total and the overall average order value."""
    data = Dataset(spark, data_dir)
    return refresh.ORDER_VALUE_MART.store(
        Warehouse.temporary(spark), data.orders, data.lines
    )


def gold_tickets_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its support ticket count."""
    data = Dataset(spark, data_dir)
    return refresh.SUPPORT_MART.store(
        Warehouse.temporary(spark), data.orders, data.tickets
    )


def overall_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and average order value."""
    return gold.overall_aov(Dataset(spark, data_dir).valued_orders)


def orders_with_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that have at least one support ticket."""
    data = Dataset(spark, data_dir)
    return gold.orders_with_tickets(gold.tickets_per_order(data.orders, data.tickets))


def avg_tickets_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the support mart and query the average number of tickets per order with SQL."""
    gold_tickets_per_order(spark, data_dir)
    return spark.sql(MEAN_TICKETS)


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the support mart and query its first 20 rows by order id with SQL."""
    gold_tickets_per_order(spark, data_dir)
    return spark.sql(MART_PREVIEW)


def kiosk_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-item fact for kiosks, which send string SKUs and no quantity or amount."""
    data = Dataset(spark, data_dir)
    return silver.fact_order_items(data["kiosk_items"], data["kiosk_products"])


def kiosk_gold_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-value mart for kiosk orders, which already have an `order_total` column."""
    silver_tables = {
        tables.DIM_ORDERS: silver.dim_orders(Dataset(spark, data_dir)["kiosk_orders"]),
        tables.FACT_ORDER_ITEMS: kiosk_fact_order_items(spark, data_dir),
    }
    warehouse = _create_warehouse(spark, silver_tables)
    refresh.build_models(warehouse, [refresh.ORDER_VALUE_MART])
    return warehouse.read(tables.AVG_ORDER_VALUE)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, run the hourly gold refresh, and return the union of both marts."""
    warehouse = _create_warehouse(spark, _mart_inputs(Dataset(spark, data_dir)))
    return union_marts(refresh.gold_refresh(spark, warehouse.root, in_catalog=False))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts from historical rows, merge the increment, and join the results."""
    inputs = _mart_inputs(Dataset(spark, data_dir))
    is_new = col("loaded_at") >= utc_literal(INCREMENT_START)
    warehouse = _create_warehouse(
        spark, {t: df.filter(~is_new) for t, df in inputs.items()}
    )
    refresh.build_models(warehouse, refresh.GOLD)
    incremental.apply_increment(
        warehouse, 1, *(df.filter(is_new) for df in inputs.values())
    )

    order_values = warehouse.read(tables.AVG_ORDER_VALUE)
    ticket_counts = warehouse.read(tables.TICKETS_PER_ORDER).filter("ticket_count > 0")
    return gold.with_measures(
        order_values.select(*ORDER_COLUMNS, "order_total", "overall_avg_order_value"),
        ticket_counts.select("order_id", "ticket_count").distinct(),
    )


def gold_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the increment adds to the marts or restates."""
    data = Dataset(spark, data_dir)
    return incremental.changes_since(
        INCREMENT_START, data.orders, data.lines, data.tickets
    )


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order exports in batches by load date and return each order's current state."""
    raw_orders = Dataset(spark, data_dir)["raw_orders"]
    warehouse = Warehouse.temporary(spark)
    for start, end in pairwise((None, *ORDER_BATCH_LIMITS, None)):
        batch = (
            raw_orders.filter(col("loaded_at") >= utc_literal(start))
            if start
            else raw_orders
        )
        batch = batch.filter(col("loaded_at") < utc_literal(end)) if end else batch
        incremental.upsert_orders(warehouse, batch)
    current_orders = warehouse.read(incremental.CURRENT_ORDERS)
    return current_orders.select(*ORDER_COLUMNS, "status", "store_id", "loaded_at")


def table_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts three times on growing inputs and summarize the two retained versions."""
    inputs = _mart_inputs(Dataset(spark, data_dir))
    root = scratch_folder(spark, "warehouse")
    warehouse = Warehouse(spark, root, in_catalog=False, keep_versions=2)
    for cutoff in (ORDER_BATCH_LIMITS[-1], INCREMENT_START, None):
        is_loaded = col("loaded_at") < utc_literal(cutoff) if cutoff else lit(True)
        run_concurrently(
            spark, lambda t: warehouse.replace(t, inputs[t].filter(is_loaded)), inputs
        )
        refresh.build_models(warehouse, refresh.GOLD)

    measures = {
        tables.AVG_ORDER_VALUE: "order_total",
        tables.TICKETS_PER_ORDER: "ticket_count",
    }
    return union_by_name(
        *(
            warehouse.read(table, version).agg(
                lit(table.name).alias("table_name"),
                lit(versions_back).alias("versions_back"),
                count("*").alias("row_count"),
                money_sum(col(measure)).cast("double").alias("measure_sum"),
            )
            for table, measure in measures.items()
            for versions_back, version in enumerate(warehouse.readable_versions(table))
        )
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase dormant customers and return the resulting customers, orders and tickets."""
    data = Dataset(spark, data_dir)
    columns = ("customer_id", "loaded_at")
    activity = union_by_name(
        data.customers.select(*columns), data.orders.select(*columns)
    )
    last_seen = activity.groupBy("customer_id").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    dormant_ids = last_seen.filter(
        col("loaded_at") < utc_literal(DORMANT_SINCE)
    ).select("customer_id")
    sources = (
        "raw_customers",
        "raw_orders",
        "raw_items",
        "raw_products",
        "raw_tickets",
    )
    warehouse = _create_warehouse(
        spark, {tables.bronze_table(s): data[s] for s in sources}
    )
    for models in (refresh.SILVER, refresh.GOLD):
        refresh.build_models(warehouse, models)
    erasure.erase_customers(spark, warehouse.root, dormant_ids, in_catalog=False)

    output_columns = {
        tables.AVG_ORDER_VALUE: ("customer_id", "order_id", "note AS personal_text"),
        tables.DIM_CUSTOMERS: ("customer_id", "email AS personal_text"),
        tables.TICKETS: ("order_id", "message AS personal_text"),
    }
    return union_by_name(
        *(
            warehouse.read(table).selectExpr(f"'{table.name}' AS table_name", *columns)
            for table, columns in output_columns.items()
        )
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze and silver table's row count and columns, recorded at write time."""
    warehouse = Warehouse.temporary(spark)
    refresh.land_sources(warehouse, parquet_sources(data_dir))
    refresh.build_models(warehouse, refresh.SILVER)
    return warehouse.inventory().select(
        "table_name",
        col("rows_written").alias("row_count"),
        array_sort("column_names").alias("column_names"),
    )


def table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables written by a full refresh."""
    warehouse = refresh.rebuild(Warehouse.temporary(spark), parquet_sources(data_dir))
    return warehouse.inventory().select("layer", "table_name", "flat_name")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed items, found again by nothing but their name and the warehouse folder."""
    warehouse = _create_warehouse(
        spark, {tables.RAW_ITEMS: Dataset(spark, data_dir)["raw_items"]}
    )
    return Warehouse(spark, warehouse.root).read(tables.RAW_ITEMS)


def adhoc_warehouse_sql(
    spark: SparkSession, data_dir: str, sql: str = DISTRICT_SCORECARD
) -> DataFrame:
    """Run ad hoc SQL on a freshly built warehouse. Defaults to the district scorecard query."""
    refresh.rebuild(Warehouse.temporary(spark), parquet_sources(data_dir))
    return spark.sql(sql)


def bronze_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ticket dumps into bronze and select their known JSON keys."""
    feed = Dataset(spark, data_dir)["ticket_feed"]
    bronze_df = ticket_dumps.land_dumps(Warehouse.temporary(spark), feed)
    return bronze_df.select("feed_id", *ticket_dumps.KNOWN_KEYS)


def feed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load conformed tickets from the dumps that pass validation."""
    feed = Dataset(spark, data_dir)["ticket_feed"]
    return ticket_dumps.load_tickets(Warehouse.temporary(spark), feed)


def feed_gold_tickets_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the support mart from the ticket dumps via the bronze and silver layers."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    mart = ticket_dumps.refresh_support_mart(
        warehouse, data["ticket_feed"], data["raw_orders"]
    )
    return mart.select(*ORDER_COLUMNS, "ticket_count")


def malformed_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed JSON line in the ticket dumps with its location."""
    return ticket_dumps.malformed_lines(Dataset(spark, data_dir)["ticket_feed"])


def ticket_feed_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ticket dump passes validation, with the reason for any failure."""
    return ticket_dumps.build_validation_report(Dataset(spark, data_dir)["ticket_feed"])


def ticket_feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the ticket dumps: keys, their types, frequency and when they occur."""
    return ticket_dumps.key_drift(Dataset(spark, data_dir)["ticket_feed"])


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the till exports that pass validation."""
    exports = Dataset(spark, data_dir)["csv_exports"]
    return till_exports.scan_files(Warehouse.temporary(spark), exports)


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each till export."""
    return till_exports.column_types(Dataset(spark, data_dir)["csv_exports"])


def csv_require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which required key columns are present or missing in each till export."""
    return till_exports.required_columns(Dataset(spark, data_dir)["csv_exports"])


def csv_dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single order dimension from the till order exports."""
    return till_exports.dim_orders(Dataset(spark, data_dir)["csv_exports"])


def csv_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid amount and quantity values in the till item exports."""
    return till_exports.cast_failures(Dataset(spark, data_dir)["csv_exports"])


def csv_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single order-item fact table from the till item exports."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return till_exports.fact_order_items(
        warehouse, data["csv_exports"], data["raw_products"]
    )


def union_marts(warehouse: Warehouse) -> DataFrame:
    """Union both marts with a `mart` source column; the other mart's measures are null."""
    measures = {
        tables.AVG_ORDER_VALUE: ("order_total", "overall_avg_order_value"),
        tables.TICKETS_PER_ORDER: ("ticket_count",),
    }
    return union_by_name(
        *(
            warehouse.read(table).select(
                lit(table.name).alias("mart"), *ORDER_COLUMNS, *columns
            )
            for table, columns in measures.items()
        )
    )


def _mart_inputs(data: Dataset) -> dict[Table, DataFrame]:
    return {
        tables.DIM_ORDERS: data.orders,
        tables.FACT_ORDER_ITEMS: data.lines,
        tables.TICKETS: data.tickets,
    }


def _create_warehouse(
    spark: SparkSession, contents: dict[Table, DataFrame]
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark, lambda table: warehouse.replace(table, contents[table]), contents
    )
    return warehouse
