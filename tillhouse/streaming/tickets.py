"""Streaming jobs for support tickets."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    is_variant_null,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.json_text import json_value
from tillhouse.functions.times import epoch_seconds, seconds_between
from tillhouse.operators.columns import parse_time_if_present
from tillhouse.operators.joins import salt_hot_keys
from tillhouse.operators.rows import drop_null_keys, union_by_name
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans import gold, silver
from tillhouse.plans.ticket_dumps import KNOWN_KEYS, parse_json_lines
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Table, Warehouse
from tillhouse.streaming.runner import build_batch_writer, build_upsert_writer

LANDED_TICKETS = Table("silver", "live_tickets")
QUARANTINE = Table("bronze", "quarantined_ticket_lines")
TICKET_COUNTS = Table("gold", "live_ticket_counts")
TICKET_STATUS = Table("silver", "live_ticket_status")
MATCH_EVENTS = Table("silver", "order_ticket_events")
MATCHES = Table("gold", "live_order_ticket_matches")

MATCH_WITHIN_SECONDS = 48 * 3600

# Maximum number of period ranges a batch scans in the event history. Ranges are merged to fit.
_MAX_PERIOD_RANGES = 64


def land_feed(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Append valid feed records to the landing table and quarantine malformed lines.

    A stream cannot resolve aliases across a full dump, so each line uses its first non-null alias.
    """

    def coalesce_aliases(aliases: tuple[str, ...]) -> Column:
        values = (col("fields")[alias] for alias in aliases)
        first_non_null = coalesce(
            *(when(~is_variant_null(value), value) for value in values)
        )
        return json_value(first_non_null, KNOWN_KEYS[aliases[0]])

    conformed_cols = [
        coalesce_aliases(aliases).alias(key)
        for key, aliases in silver.TICKET_ALIASES.items()
    ]

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_json_lines(batch_df)
        records = parsed.filter("fields IS NOT NULL").select(
            "line_id", "feed_id", *conformed_cols
        )
        outputs = {
            LANDED_TICKETS: parse_time_if_present(records, "ticket_created_at"),
            QUARANTINE: parsed.filter("is_malformed").select(*batch_df.columns),
        }
        run_concurrently(
            warehouse.spark,
            lambda t: warehouse.append(t, outputs[t], batch=batch_id),
            outputs,
        )

    return build_batch_writer(warehouse, LANDED_TICKETS, feed, route_batch)


def ticket_counts(warehouse: Warehouse, raw_tickets: DataFrame) -> DataStreamWriter:
    """Maintain a running ticket count per order ID, including orders that have not arrived yet."""
    tickets = drop_null_keys(silver.tickets(raw_tickets), silver.TICKET_KEYS)

    def sum_ticket_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(F.sum("ticket_count").alias("ticket_count"))

    increments = tickets.select("order_id", lit(1).alias("ticket_count"))
    return build_upsert_writer(
        warehouse, TICKET_COUNTS, increments, ["order_id"], sum_ticket_counts
    )


def live_tickets_per_order(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Return the support mart as of the last batch written by `ticket_counts`."""
    return gold.with_measures(orders, warehouse.read(TICKET_COUNTS))


def ticket_status(warehouse: Warehouse, raw_tickets: DataFrame) -> DataStreamWriter:
    """Upsert the latest state of each ticket, handling out-of-order records."""
    records = drop_null_keys(silver.tickets(raw_tickets), ["ticket_id"]).select(
        "ticket_id",
        "ticket_status",
        "order_id",
        col("loaded_at").alias("first_loaded_at"),
        col("loaded_at").alias("last_loaded_at"),
        lit(1).alias("record_count"),
    )

    def merge_ticket_states(df: DataFrame) -> DataFrame:
        states = df.groupBy("ticket_id").agg(
            F.max(struct("last_loaded_at", "ticket_status", "order_id")).alias(
                "latest"
            ),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.sum("record_count").alias("record_count"),
        )
        return states.select("*", "latest.*").select(*df.columns)

    return build_upsert_writer(
        warehouse, TICKET_STATUS, records, ["ticket_id"], merge_ticket_states
    )


def match_orders(
    warehouse: Warehouse, raw_orders: DataFrame, raw_tickets: DataFrame
) -> DataStreamWriter:
    """Join each order to its tickets created in the next 48 hours and append the matches.

    Both streams are stored in a narrow event table. A match is emitted by the batch in which its
    second row arrives, so it appears exactly once regardless of arrival order or lateness.
    """
    orders = silver.dim_orders(raw_orders).select(
        "order_id", col("order_date").alias("at"), "store_id"
    )
    tickets = drop_null_keys(silver.tickets(raw_tickets), ["ticket_id"]).select(
        "order_id", col("ticket_created_at").alias("at"), "ticket_id"
    )
    period = floor(epoch_seconds(col("at")) / MATCH_WITHIN_SECONDS).cast("int")
    events = drop_null_keys(
        union_by_name(orders, tickets), ["order_id", "at"]
    ).withColumn("period", period)

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = batch_df.withColumns(
            {"batch": lit(batch_id), "event_no": monotonically_increasing_id()}
        ).sortWithinPartitions("period")
        all_events = warehouse.append(MATCH_EVENTS, batch_events, batch=batch_id)
        matches = _match_within_interval(
            all_events.filter(
                adjacent_period_filter(all_events.filter(f"batch = {batch_id}"))
            ),
            batch_id,
        )
        warehouse.append(MATCHES, matches, batch=batch_id)

    return build_batch_writer(warehouse, MATCHES, events, append_matches)


def adjacent_period_filter(events: DataFrame) -> Column:
    """Build a range filter covering the events' own and adjacent periods, for Parquet pushdown.

    Ranges are split at the largest gaps, so an outlier date does not cause a scan of the years in
    between. The collect is safe because the number of distinct periods is bounded by the calendar.
    """
    periods = sorted(row.period for row in events.select("period").distinct().collect())
    if not periods:
        return lit(False)
    gaps = [(end - start, start, end) for start, end in zip(periods, periods[1:])]
    largest_gaps = sorted((gap for gap in gaps if gap[0] > 3), reverse=True)[
        : _MAX_PERIOD_RANGES - 1
    ]
    bounds = sorted(
        [
            periods[0],
            periods[-1],
            *(bound for _, *gap_bounds in largest_gaps for bound in gap_bounds),
        ]
    )
    ranges = zip(bounds[::2], bounds[1::2])
    return reduce(
        or_, (col("period").between(low - 1, high + 1) for low, high in ranges)
    )


def _match_within_interval(events: DataFrame, batch_id: int) -> DataFrame:
    """Return the order-ticket matches that include at least one row from this batch.

    Events are bucketed into periods the length of the match interval. An order joins only to
    tickets in the same or next period, so a frequent ID is not compared across the full history.
    Hot keys are salted on whichever side is skewed.
    """
    common_cols = ("order_id", "batch", "event_no")
    orders = events.filter("ticket_id IS NULL").select(
        *common_cols,
        "store_id",
        col("at").alias("order_date"),
        explode(array("period", col("period") + 1)).alias("period"),
    )
    tickets = events.filter("ticket_id IS NOT NULL").select(
        *common_cols, "ticket_id", col("at").alias("ticket_created_at"), "period"
    )
    order_hot_keys, ticket_hot_keys = (
        find_hot_keys(df, "order_id") for df in (orders, tickets)
    )
    orders, tickets = salt_hot_keys(
        orders, tickets, "order_id", order_hot_keys, "order_salt", "event_no"
    )
    tickets, orders = salt_hot_keys(
        tickets, orders, "order_id", ticket_hot_keys, "ticket_salt", "event_no"
    )
    is_new = col("batch") == batch_id
    join_keys = ["order_id", "period", "order_salt", "ticket_salt"]
    candidate_pairs = union_by_name(
        orders.filter(is_new).join(tickets, join_keys).drop("batch", "event_no"),
        orders.filter(~is_new)
        .join(tickets.filter(is_new), join_keys)
        .drop("batch", "event_no"),
    )
    elapsed_seconds = seconds_between(col("order_date"), col("ticket_created_at"))
    return candidate_pairs.filter(
        elapsed_seconds.between(0, MATCH_WITHIN_SECONDS)
    ).drop(*join_keys[1:])
