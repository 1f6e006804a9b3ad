"""Support ticket reports: ticket rates, resolution times and backlog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    lower,
    make_date,
    sequence,
    struct,
    trim,
    try_divide,
)

from tillhouse.functions.numbers import round_to_cents
from tillhouse.functions.times import seconds_between
from tillhouse.operators.graphs import find_roots
from tillhouse.operators.joins import attach_scalar, key_join
from tillhouse.operators.quantiles import with_quantile_scores
from tillhouse.operators.rows import drop_null_keys, union_by_name
from tillhouse.operators.skew import find_hot_keys
from tillhouse.reports.entities import (
    deduplicate_orders,
    aggregate_by_ticket,
    ticket_lifetimes,
)
from tillhouse.storage.scratch import materialize

_SECONDS_PER_HOUR = 3600


def ticket_rate_by_product(
    orders: DataFrame, items: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute the fraction of each product's orders that have a ticket, ignoring orphaned items."""
    known_orders = orders.select("order_id", lit(1).alias("known"))
    ticket_flags = (
        union_by_name(known_orders, tickets.select("order_id", "ticket_id"))
        .groupBy("order_id")
        .agg(
            count("known").alias("known"), (count("ticket_id") > 0).alias("had_ticket")
        )
        .filter("known > 0")
    )
    order_products = (
        drop_null_keys(items, ["product_id"])
        .select("order_id", "product_id")
        .distinct()
    )
    return (
        key_join(order_products, ticket_flags, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            count("*").alias("order_count"),
            count_if("had_ticket").alias("ticketed_orders"),
        )
        .withColumn("ticket_rate", try_divide("ticketed_orders", "order_count"))
    )


def ticket_rate_by_order_value(orders: DataFrame) -> DataFrame:
    """Compute ticket volume per order value decile. Requires `order_total` and `ticket_count`."""
    counts_by_total = materialize(
        orders.groupBy(round_to_cents(col("order_total")).alias("total")).agg(
            count("*").alias("orders"),
            count_if(col("ticket_count") > 0).alias("ticketed"),
            F.sum("ticket_count").alias("tickets"),
        )
    )
    scored = with_quantile_scores(
        counts_by_total, {"decile": col("total")}, bands=10, weight="orders"
    )
    return scored.groupBy("decile").agg(
        F.sum("orders").alias("order_count"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.sum("ticketed").alias("ticketed_orders"),
        (F.sum("tickets") / F.sum("orders")).alias("avg_tickets"),
    )


def time_to_first_ticket(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the first ticket created at or after each order, with the delay in whole seconds."""
    valid_tickets = drop_null_keys(tickets, ["ticket_id", "order_id"]).select(
        "order_id", "ticket_created_at", "ticket_id"
    )
    hot_keys = find_hot_keys(tickets, "order_id")
    wait_seconds = floor(seconds_between(col("ordered_at"), col("ticket_created_at")))
    return (
        key_join(
            valid_tickets, deduplicate_orders(orders), "order_id", "inner", hot_keys
        )
        .filter("ticket_created_at >= ordered_at")
        .groupBy("order_id", "ordered_at")
        .agg(F.min(struct("ticket_created_at", "ticket_id")).alias("first"))
        .select("order_id", "ordered_at", "first.ticket_id", "first.ticket_created_at")
        .withColumn("wait_seconds", wait_seconds.cast("bigint"))
    )


def tag_counts(tickets: DataFrame) -> DataFrame:
    """Count distinct tickets and orders per tag and priority. Tags are trimmed and lowercased."""
    ticket_tags = drop_null_keys(tickets, ["ticket_id"]).select(
        "ticket_id", "order_id", "meta.priority", explode("tags").alias("tag")
    )
    return (
        ticket_tags.filter(trim("tag") != "")
        .groupBy(lower(trim("tag")).alias("tag"), "priority")
        .agg(
            count_distinct("ticket_id").alias("distinct_tickets"),
            count_distinct("order_id").alias("distinct_orders"),
        )
    )


def sla_attainment(tickets: DataFrame) -> DataFrame:
    """Compute average resolution time and the number of SLAs met and missed per channel."""
    lifetimes = ticket_lifetimes(
        tickets,
        F.min(lower("ticket_channel")).alias("channel"),
        F.min("meta.sla_hours").alias("sla_hours"),
    )
    resolution_seconds = seconds_between(col("created_at"), col("closed_at"))
    sla_seconds = col("sla_hours").cast("decimal(19, 0)") * _SECONDS_PER_HOUR
    return lifetimes.groupBy("channel").agg(
        count("*").alias("distinct_tickets"),
        count("closed_at").alias("closed_tickets"),
        avg(resolution_seconds.cast("double") / _SECONDS_PER_HOUR).alias(
            "avg_hours_to_close"
        ),
        count_if(resolution_seconds <= sla_seconds).alias("met_count"),
        count_if(resolution_seconds > sla_seconds).alias("missed_count"),
    )


def daily_backlog(tickets: DataFrame) -> DataFrame:
    """Count the tickets opened, closed and still open each day, including days with no activity."""
    events = ticket_lifetimes(tickets).unpivot(
        [], ["created_at", "closed_at"], "event", "at"
    )
    daily = materialize(
        drop_null_keys(events, ["at"])
        .groupBy(col("at").cast("date").alias("backlog_day"))
        .agg(
            count_if(col("event") == "created_at").alias("opened_count"),
            count_if(col("event") == "closed_at").alias("closed_count"),
        )
        .withColumn("change", col("opened_count") - col("closed_count"))
    )
    date_spine = daily.select(
        explode(sequence(F.min("backlog_day"), F.max("backlog_day"))).alias(
            "backlog_day"
        )
    )
    # Partition the running total by year, carrying earlier years forward as an opening balance.
    year = F.year("backlog_day")
    yearly = daily.groupBy(year.alias("year")).agg(F.sum("change").alias("change"))
    carryover = (
        attach_scalar(yearly, F.max("year"), "last_year")
        .withColumn("later_year", explode(sequence("year", "last_year")))
        .filter("later_year > year")
        .select(make_date("later_year", lit(1), lit(1)).alias("backlog_day"), "change")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("opened_count", "closed_count", "change")
    ]
    all_days = (
        union_by_name(daily, date_spine, carryover)
        .fillna(0)
        .groupBy("backlog_day")
        .agg(*sum_exprs)
    )
    running_total = F.sum("change").over(
        Window.partitionBy(year).orderBy("backlog_day")
    )
    return all_days.withColumn("open_at_end", running_total).drop("change")


def resolve_thread_roots(tickets: DataFrame) -> DataFrame:
    """Return each ticket's thread root, depth and size, or nulls if its ancestry has a cycle."""
    edges = aggregate_by_ticket(tickets, F.min("parent_id").alias("parent_id"))
    ticket_roots = find_roots(edges).toDF("ticket_id", "root_id", "depth")
    thread_sizes = ticket_roots.groupBy("root_id").agg(count("*").alias("thread_size"))
    return key_join(
        ticket_roots,
        thread_sizes,
        "root_id",
        hot=find_hot_keys(ticket_roots, "root_id"),
    )
