"""Check that estimates are within their documented error bounds of the exact values."""

import math
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from tests.helpers import assert_rows_equal, open_duckdb
from tillhouse.crosscheck import prepend_definitions
from tillhouse.reports import estimates, queries


@pytest.fixture(scope="module")
def orders(data_dir):
    columns = "store_id, customer_id, order_date::DATE, order_total"
    with open_duckdb(data_dir) as conn:
        return conn.sql(
            prepend_definitions(f"SELECT {columns} FROM measured_orders")
        ).fetchall()


def test_active_customers_within_error_bounds(spark, data_dir, orders):
    daily_customers = defaultdict(set)
    for store_id, customer_id, day, _ in orders:
        if None not in (store_id, customer_id, day):
            daily_customers[store_id, day].add(customer_id)
    estimated_rows = queries.approx_active_customers(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimated_rows) == sorted(daily_customers)
    for store_id, day, estimate in estimated_rows:
        active_ids = set().union(
            *(
                daily_customers.get((store_id, day - timedelta(n)), ())
                for n in range(28)
            )
        )
        assert estimate == pytest.approx(len(active_ids), rel=0.05, abs=2)


def test_active_customers_at_high_cardinality(spark):
    orders_df = spark.range(600_000).selectExpr(
        "1 AS store_id",
        "id DIV 2 AS customer_id",
        "make_date(2024, 1, 1 + id % 3) AS order_date",
    )
    estimated_counts = [
        row[2]
        for row in estimates.active_customers(orders_df).orderBy("order_day").collect()
    ]
    assert estimated_counts == pytest.approx([200_000, 300_000, 300_000], rel=0.03)


def test_order_value_quantiles_within_error_bounds(spark, data_dir, orders):
    totals_by_month = defaultdict(list)
    for *_, day, total in orders:
        if day:
            totals_by_month[day.replace(day=1)].append(total)
    estimated_rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimated_rows} == {
        month: len(totals_by_month[month]) for month in totals_by_month
    }
    for month, n, *quantiles in estimated_rows:
        totals = sorted(totals_by_month[month])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.002) * n - 1)
            max_rank = math.ceil((q + 0.002) * n + 1)
            assert (
                totals[max(min_rank, 1) - 1] - 1e-9
                <= estimate
                <= totals[min(max_rank, n) - 1] + 1e-9
            )


def test_detects_hot_keys_among_rare_keys_and_nulls(spark):
    key = expr("CASE WHEN id < 50000 THEN NULL WHEN id % 100 = 0 THEN -1 ELSE id END")
    hot_keys_df = estimates.hot_keys(
        {"key": spark.range(100_000, numPartitions=7).select(key)}
    )
    assert_rows_equal(hot_keys_df, [("key", -1, 500, 50_000)])


def test_sampled_aov_is_deterministic_and_within_error_bounds(spark, data_dir, orders):
    totals = [total for *_, total in orders]
    sample_size, estimate, standard_error = queries.sampled_aov(spark, data_dir).first()
    assert abs(sample_size - len(totals) / 10) <= 1.5 * math.sqrt(len(totals))
    assert abs(estimate - statistics.mean(totals)) <= 5 * statistics.stdev(
        totals
    ) / math.sqrt(sample_size)
    assert_rows_equal(
        queries.sampled_aov(spark, data_dir), [(sample_size, estimate, standard_error)]
    )


def test_full_sample_returns_exact_mean_and_standard_error(frame):
    orders_df = frame("order_id int", [1, 1, 2, None])
    lines_df = frame(
        "order_id int, line_total double", [(1, 2.0), (1, 3.0), (2, 8.0), (None, 9.0)]
    )
    expected = (4, 4.5, statistics.stdev([5, 5, 8, 0]) / 2)
    assert_rows_equal(
        estimates.sampled_aov(orders_df, lines_df, fraction=1.0), [expected]
    )
    assert_rows_equal(
        estimates.sampled_aov(orders_df.limit(1), lines_df, fraction=1.0),
        [(1, None, None)],
    )
