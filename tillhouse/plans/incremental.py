"""Update warehouse tables incrementally from new rows instead of running a full refresh."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, when

from tillhouse.functions.numbers import round_to_cents, money_sum, snap_to_zero
from tillhouse.functions.times import utc_literal
from tillhouse.operators.aggregates import max_row_by
from tillhouse.operators.joins import in_range_of, key_join
from tillhouse.operators.rows import drop_null_keys, union_by_name
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans import gold, refresh, silver, tables
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Table, Warehouse

CURRENT_ORDERS = Table("silver", "current_orders")

# Deduplication order: keep the latest export, breaking ties by the highest remaining values.
_EXPORT_RANKING = ("loaded_at", "status", "customer_id", "store_id", "order_date_text")

# The function each mart uses to aggregate child rows (items or tickets) by order.
_MEASURES = {
    refresh.ORDER_VALUE_MART: gold.order_totals,
    refresh.SUPPORT_MART: gold.ticket_counts,
}


def upsert_orders(warehouse: Warehouse, raw_orders: DataFrame) -> DataFrame:
    """Upsert re-exported orders into `silver.current_orders`, which has one row per order.

    An existing row is replaced only by a higher-ranking export, so the upsert is idempotent and
    batches may arrive out of order.
    """
    orders = silver.dim_orders(
        raw_orders.withColumn("order_date_text", col("order_date"))
    )
    return warehouse.merge(
        CURRENT_ORDERS,
        drop_null_keys(orders, ["order_id"]),
        ["order_id"],
        lambda exports: max_row_by(exports, ["order_id"], _EXPORT_RANKING),
    )


def apply_increment(
    warehouse: Warehouse,
    batch_id: int,
    orders: DataFrame,
    lines: DataFrame,
    tickets: DataFrame,
) -> None:
    """Append a numbered batch of conformed rows to the silver tables, and update both marts.

    Batches may arrive out of order. Retrying a completed or interrupted batch is idempotent.
    """
    new_rows = {
        tables.DIM_ORDERS: orders,
        tables.FACT_ORDER_ITEMS: lines,
        tables.TICKETS: tickets,
    }
    run_concurrently(
        warehouse.spark,
        lambda t: warehouse.append(t, new_rows[t], batch=batch_id),
        new_rows,
    )
    update_marts(warehouse)


def update_marts(warehouse: Warehouse) -> None:
    """Update both marts with the rows appended to the silver tables since their last build.

    Falls back to a full rebuild if a mart is missing or one of its inputs has been replaced.

    The order-value mart stores the overall average on every row, so it is rewritten in full. For
    the support mart, only files containing a changed order are rewritten. These are range
    partitioned by order id, so increments of recent orders do not touch older files.
    """
    run_concurrently(
        warehouse.spark, lambda mart: _update_mart(warehouse, mart), refresh.GOLD
    )


def _update_mart(warehouse: Warehouse, mart: refresh.Model) -> None:
    mart_version = warehouse.version(mart.table)
    input_versions = mart.input_versions(warehouse)
    prev_versions = mart_version and mart_version.built_from
    if prev_versions == input_versions:
        return
    new_orders, new_child_rows = (
        (
            warehouse.appended_between(
                table, prev_versions[str(table)], input_versions[str(table)]
            )
            if prev_versions
            else None
        )
        for table in mart.inputs
    )
    if new_orders is None or new_child_rows is None:
        refresh.build_models(warehouse, [mart])
        return

    aggregate = _MEASURES[mart]
    child_table = mart.inputs[1]
    history = warehouse.read(child_table, input_versions[str(child_table)])
    deltas = aggregate(new_child_rows)
    inserts = gold.with_measures(
        new_orders, aggregate(_get_child_rows(new_orders, history))
    )
    if mart is refresh.ORDER_VALUE_MART:
        merged_df = union_by_name(
            _apply_deltas(warehouse.read(mart.table, mart_version.number), deltas),
            inserts,
        )
        merged_df = gold.with_overall_average(merged_df.drop("overall_avg_order_value"))
        warehouse.replace(
            mart.table, merged_df, measures=mart.headline(), built_from=input_versions
        )
        return

    def merge_changes(affected_df: DataFrame) -> DataFrame:
        # Materialize first, since range partitioning reads its input twice.
        df = materialize(union_by_name(_apply_deltas(affected_df, deltas), inserts))
        return df.repartitionByRange("order_id", col("_metadata.row_index"))

    warehouse.revise(
        mart.table,
        mart_version,
        deltas.select("order_id"),
        merge_changes,
        built_from=input_versions,
    )


def _get_child_rows(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Return all items or tickets for the orders, including any that arrived before their order.

    When ids increase over time, filtering on the new id range lets the scan skip most of history.
    """
    order_ids = drop_null_keys(orders, ["order_id"]).select("order_id")
    candidates = history.filter(in_range_of(order_ids, "order_id"))
    hot_keys = find_hot_keys(candidates, "order_id")
    return key_join(candidates, order_ids.distinct(), "order_id", "left_semi", hot_keys)


def _apply_deltas(mart: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add each order's delta to its measure. Rows outside the changed id range skip the join."""
    _, measure = deltas.columns
    in_range = in_range_of(deltas, "order_id")
    joined_df = gold.with_measures(
        mart.filter(in_range), deltas.toDF("order_id", "_change")
    )
    updated_df = joined_df.withColumn(
        measure, snap_to_zero(col(measure) + col("_change"))
    ).drop("_change")
    return union_by_name(updated_df, mart.filter(~in_range.eqNullSafe(True)))


def changes_since(
    cutoff: date, orders: DataFrame, lines: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return the orders 'added' to the marts or 'restated' by rows loaded on or after `cutoff`.

    The old and new states are computed in a single aggregation. Totals are compared in cents.
    """
    is_old = col("loaded_at") < utc_literal(cutoff)
    combined_df = union_by_name(
        orders.select("order_id", is_old.alias("order_is_old")),
        lines.select("order_id", "loaded_at", "line_total"),
        tickets.select("order_id", "loaded_at", "ticket_id"),
    )
    order_existed = bool_or("order_is_old")
    old_total = round_to_cents(money_sum(when(is_old, col("line_total"))))
    old_ticket_count = count(when(is_old, col("ticket_id")))
    order_states = (
        drop_null_keys(combined_df, ["order_id"])
        .groupBy("order_id")
        .agg(
            when(order_existed, "restated")
            .when(~order_existed, "added")
            .alias("change_type"),
            when(order_existed, old_total).alias("old_total"),
            round_to_cents(money_sum(col("line_total"))).alias("new_total"),
            when(order_existed, old_ticket_count).alias("old_ticket_count"),
            count("ticket_id").alias("new_ticket_count"),
        )
    )
    return order_states.filter(
        "change_type = 'added' OR old_total != new_total OR old_ticket_count != new_ticket_count"
    )
