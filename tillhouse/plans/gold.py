"""The two order-level marts and their summary metrics.

Items and tickets are pre-aggregated by order before being joined to the orders, so the join
never fans out. Skewed order ids are salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from tillhouse.functions.numbers import money_sum
from tillhouse.operators.aggregates import count_by, sum_by
from tillhouse.operators.columns import require_columns
from tillhouse.operators.joins import attach_aggregate, attach_scalar
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.skew import find_hot_keys


def order_totals(lines: DataFrame) -> DataFrame:
    """Compute `order_total` for each `order_id` that has line items."""
    require_columns(lines, ["order_id", "line_total"], "fact_order_items")
    return sum_by(lines, "order_id", "line_total", "order_total")


def ticket_counts(tickets: DataFrame) -> DataFrame:
    """Compute `ticket_count` per `order_id`, counting non-null ticket ids including duplicates."""
    require_columns(tickets, ["order_id", "ticket_id"], "tickets")
    return count_by(tickets, "order_id", "ticket_id", "ticket_count")


def with_measures(orders: DataFrame, measures: DataFrame) -> DataFrame:
    """Left join `measures` to the orders on `order_id`, defaulting to 0 for unmatched orders."""
    require_columns(orders, ["order_id"], "dim_orders")
    defaults = {name: 0 for name in measures.columns if name != "order_id"}
    return attach_aggregate(
        orders, measures, "order_id", defaults, find_hot_keys(orders, "order_id")
    )


def with_order_total(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `order_total` to each order row, defaulting to 0 for orders without line items."""
    return with_measures(orders, order_totals(lines))


def avg_order_value(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the order-value mart: each order row with its total and the average over all rows."""
    return with_overall_average(with_order_total(orders, lines))


def with_overall_average(orders: DataFrame) -> DataFrame:
    return attach_scalar(orders, avg("order_total"), "overall_avg_order_value")


def tickets_per_order(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Build the support mart: each order row with its `ticket_count`, defaulting to 0."""
    return with_measures(orders, ticket_counts(tickets))


def with_total_and_tickets(
    orders: DataFrame, lines: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Add `order_total` and `ticket_count` to each order row using one aggregation and one join."""
    child_rows = union_by_name(
        lines.select("order_id", "line_total"), tickets.select("order_id", "ticket_id")
    )
    measures = child_rows.groupBy("order_id").agg(
        money_sum(col("line_total")).alias("order_total"),
        count("ticket_id").alias("ticket_count"),
    )
    return with_measures(orders, measures)


def order_value_headline() -> dict[str, Column]:
    """Return the aggregate expression for the order-value mart's summary metric."""
    return {"overall_avg_order_value": avg("order_total")}


def support_headline() -> dict[str, Column]:
    """Return the aggregate expression for the support mart's summary metric."""
    return {"orders_with_tickets": count_if(col("ticket_count") > 0)}


def overall_aov(orders: DataFrame) -> DataFrame:
    """Return a single row with the number of order rows and their average `order_total`."""
    return _aggregate_measures(
        orders, {"order_count": count("*"), **order_value_headline()}
    )


def orders_with_tickets(mart: DataFrame) -> DataFrame:
    """Return a single row with the number of support mart rows that have at least one ticket."""
    return _aggregate_measures(mart, support_headline())


def _aggregate_measures(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    return df.agg(*(measure.alias(name) for name, measure in measures.items()))
