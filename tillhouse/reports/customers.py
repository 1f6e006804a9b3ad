"""Customer reports: lifetime value, RFM scores, retention, history and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    explode,
    length,
    lower,
    months_between,
    regexp_replace,
    struct,
    trim,
    try_divide,
    unix_date,
    when,
)

from tillhouse.functions.numbers import round_to_cents
from tillhouse.functions.times import epoch_seconds, month_start
from tillhouse.operators.columns import rename_if_absent
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import attach_aggregate, key_join
from tillhouse.operators.ordering import SlicedWindow
from tillhouse.operators.quantiles import with_quantile_scores
from tillhouse.operators.rows import drop_null_keys
from tillhouse.operators.skew import find_hot_keys, materialize_key_counts
from tillhouse.reports.entities import filter_dated_orders
from tillhouse.storage.scratch import materialize

TRACKED_COLUMNS = ("first_name", "last_name", "email", "phone")
MIN_PHONE_DIGITS = 7


def lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders, spend and tickets per customer. `orders` needs totals and ticket counts."""
    activity = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.sum("order_total").alias("lifetime_value"),
        avg("order_total").alias("avg_order_value"),
        F.sum("ticket_count").alias("total_tickets"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )
    defaults = {"order_count": 0, "lifetime_value": 0.0, "total_tickets": 0}
    return attach_aggregate(
        _distinct_customer_ids(customers), activity, "customer_id", defaults
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Assign each customer quintile scores (1 to 5) for recency, frequency and spend."""
    customers = (
        drop_null_keys(filter_dated_orders(orders), ["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.max("order_day").alias("last_order_day"),
            count("*").alias("order_count"),
            round_to_cents(F.sum("order_total")).alias("spend"),
        )
    )
    metric_exprs = {
        "recency_score": unix_date("last_order_day"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend"),
    }
    return with_quantile_scores(materialize(customers), metric_exprs, bands=5)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of new customers that orders in each later month.

    The per-customer month set and per-cohort window are bounded by the number of calendar months.
    """
    months = collect_set(month_start(col("order_date"))).alias("months")
    customers = (
        drop_null_keys(orders, ["customer_id"]).groupBy("customer_id").agg(months)
    )
    active_months = customers.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", try_divide("active_customers", "cohort_size"))
    )


def build_customer_history(raw_customers: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with each version valid from its load time until the next change.

    Timestamp ties resolve to the greatest tracked values. Values are compared and kept unmodified.
    """
    renamed = rename_if_absent(
        raw_customers, {"id": "customer_id", "loaded_at": "valid_from"}
    )
    snapshots = drop_null_keys(renamed, ["customer_id"])
    window = SlicedWindow(snapshots, "customer_id", epoch_seconds(col("valid_from")))
    deduplicated = snapshots.groupBy("customer_id", "valid_from").agg(
        F.max(struct(*TRACKED_COLUMNS)).alias("state")
    )
    with_previous = window.lag(deduplicated, col("state"), "previous")
    versions = with_previous.filter("state IS DISTINCT FROM previous")
    return window.lead(versions, col("valid_from"), "valid_to").select(
        "customer_id", "valid_from", "valid_to", "state.*"
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that share an email or phone number, directly or transitively.

    Each account is linked only to the lowest customer ID with the same contact. This gives the
    same connected components as linking all pairs, but with one edge per account and contact,
    even for a widely shared contact such as a front-desk phone.
    """
    email = lower(trim("email"))
    phone = regexp_replace("phone", "[^0-9]", "")
    match_keys = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    contacts = customers.select(
        "customer_id", explode(match_keys).alias("contact")
    ).dropna()
    shared = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .filter("least < greatest")
    )
    hot_keys = find_hot_keys(contacts, "contact")
    edges = key_join(contacts, shared, "contact", "inner", hot_keys).select(
        "customer_id", "least"
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "customer_id")
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    groups, hot_components = materialize_key_counts(groups, "component", "group_size")
    memberships = key_join(components, groups, "component", hot=hot_components).drop(
        "component"
    )
    defaults = {"group_id": col("customer_id"), "group_size": 1}
    return attach_aggregate(
        _distinct_customer_ids(customers), memberships, "customer_id", defaults
    )


def _distinct_customer_ids(customers: DataFrame) -> DataFrame:
    return drop_null_keys(customers, ["customer_id"]).select("customer_id").distinct()
