"""Test that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, lit, when

from tests import tangled
from tests.helpers import (
    assert_no_task_skew,
    assert_matches_sql,
    assert_rows_equal,
    read_source_rows,
)
from tests.plain_feed import to_landed_row, parse_feed
from tillhouse.crosscheck import load_crosscheck_sql
from tillhouse.operators import skew
from tillhouse.plans.dataset import Dataset
from tillhouse.streaming import orders, queries, tickets
from tillhouse.streaming.runner import read_parquet_stream, run_available_now


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Run a streaming job over shuffled rows in three micro-batches, replaying the first."""

    def run(job, *sources: str) -> None:
        def write_batches(*batch_ids: int) -> None:
            for source in sources:
                rows = tangled.TABLES[source].copy()
                random.Random(source).shuffle(rows)
                for batch_id in batch_ids:
                    tangled.write_rows(
                        tmp_path / source / f"{batch_id}.parquet",
                        source,
                        rows[batch_id::3],
                    )

        def run_stream() -> None:
            streams = [
                read_parquet_stream(
                    spark,
                    str(tmp_path / source),
                    tangled.TABLE_SCHEMAS[source],
                    max_bytes_per_batch=1,
                )
                for source in sources
            ]
            run_available_now(job(warehouse, *streams))

        write_batches(0)
        run_stream()
        # Delete the checkpoint's commit log to simulate a crash just after the sink write.
        (commits_dir,) = Path(tmp_path).glob("**/checkpoint/commits")
        for commit_file in commits_dir.iterdir():
            commit_file.unlink()
        write_batches(1, 2)
        run_stream()
        assert {"0", "1", "2"} <= {
            commit_file.name for commit_file in commits_dir.iterdir()
        }

    return run


@pytest.mark.parametrize(
    ("name", "job", "table", "sources"),
    [
        (
            "stream_hourly_orders",
            orders.hourly_orders,
            orders.HOURLY_ORDERS,
            ["raw_orders"],
        ),
        (
            "stream_item_dedup",
            orders.distinct_items,
            orders.DISTINCT_ITEMS,
            ["raw_items"],
        ),
        (
            "stream_ticket_status",
            tickets.ticket_status,
            tickets.TICKET_STATUS,
            ["raw_tickets"],
        ),
        (
            "stream_order_ticket_match",
            tickets.match_orders,
            tickets.MATCHES,
            ["raw_orders", "raw_tickets"],
        ),
    ],
)
def test_stream_is_correct_after_batching_and_replay(
    warehouse, deliver, tangled_dir, name, job, table, sources
):
    deliver(job, *sources)
    assert_matches_sql(
        warehouse.read(table), tangled_dir, load_crosscheck_sql("streaming", name)
    )


def test_order_totals_are_correct_after_batching_and_replay(
    spark, warehouse, deliver, tangled_dir
):
    products = Dataset(spark, tangled_dir)["raw_products"]
    deliver(
        lambda warehouse, items: orders.order_totals(warehouse, items, products),
        "raw_items",
    )
    expected = load_crosscheck_sql("streaming", "stream_order_totals")
    assert_matches_sql(warehouse.read(orders.ORDER_TOTALS), tangled_dir, expected)


def test_ticket_counts_are_correct_after_batching_and_replay(
    spark, warehouse, deliver, tangled_dir
):
    deliver(tickets.ticket_counts, "raw_tickets")
    mart = tickets.live_tickets_per_order(warehouse, Dataset(spark, tangled_dir).orders)
    assert_matches_sql(
        mart, tangled_dir, load_crosscheck_sql("plans", "gold_tickets_per_order")
    )


def test_landing_is_correct_after_batching_and_replay(warehouse, deliver, tangled_dir):
    deliver(tickets.land_feed, "ticket_feed")
    lines = parse_feed(read_source_rows(tangled_dir, "ticket_feed"))
    assert_rows_equal(
        warehouse.read(tickets.LANDED_TICKETS),
        [to_landed_row(line) for line in lines if line.record is not None],
    )
    assert_rows_equal(
        warehouse.read(tickets.QUARANTINE).select("line_id", "line_text"),
        [(line.line_id, line.text) for line in lines if line.record is None],
    )


def test_landing_matches_python_reference(spark, data_dir):
    lines = parse_feed(read_source_rows(data_dir, "ticket_feed"))
    expected = [to_landed_row(line) for line in lines if line.record is not None]
    assert_rows_equal(queries.stream_ticket_landing(spark, data_dir), expected)


def test_matches_are_unchanged_when_both_sides_are_salted(
    spark, tangled_dir, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    expected = load_crosscheck_sql("streaming", "stream_order_ticket_match")
    assert_matches_sql(
        queries.stream_order_ticket_match(spark, tangled_dir), tangled_dir, expected
    )


@pytest.mark.parametrize("copied_id", ["ticket", None])
def test_duplicate_tickets_or_orders_do_not_skew_interval_join(
    spark, monkeypatch, copied_id
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    is_duplicate = col("id") >= 6000
    events = spark.range(9000, numPartitions=2).select(
        when(is_duplicate, 0).otherwise(floor(col("id") / 2)).alias("order_id"),
        when(is_duplicate, copied_id)
        .when(col("id") % 2 == 0, "ticket")
        .alias("ticket_id"),
        col("id").alias("event_no"),
        lit("2024-01-01").cast("timestamp_ntz").alias("at"),
        *(lit(0).alias(name) for name in ("store_id", "period", "batch")),
    )
    assert_no_task_skew(spark, lambda: tickets._match_within_interval(events, 0))


@pytest.mark.parametrize("periods", [[], [5, 900, 902], [*range(0, 1000, 5)]])
def test_adjacent_period_filter_prunes_history(spark, frame, periods):
    history = spark.range(-10, 1010).toDF("period")
    is_adjacent = tickets.adjacent_period_filter(frame("period int", periods))
    selected = {row.period for row in history.filter(is_adjacent).collect()}
    adjacent = {period + offset for period in periods for offset in (-1, 0, 1)}
    assert selected == adjacent if len(periods) < 64 else selected > adjacent
