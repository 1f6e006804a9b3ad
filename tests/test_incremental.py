import random

import pytest

from tests import tangled
from tests.helpers import assert_matches_sql, assert_rows_equal, settings
from tillhouse.crosscheck import load_crosscheck_sql
from tillhouse.plans import incremental, refresh, silver, tables
from tillhouse.sources import schemas
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def batches(frame):
    """Return a helper that randomly splits a `tangled` source table into three batches."""

    def split_into_batches(table: str):
        rows = tangled.TABLES[table].copy()
        random.Random(table).shuffle(rows)
        bounds = [0, len(rows) * 7 // 10, len(rows) * 9 // 10, len(rows)]
        return [
            frame(schemas.SCHEMAS_BY_SOURCE[table], rows[a:b])
            for a, b in zip(bounds, bounds[1:])
        ]

    return split_into_batches


def test_upserts_are_idempotent_and_independent_of_batch_order(
    warehouse, batches, tangled_dir
):
    order_batches = batches("raw_orders")
    for index in (2, 0, 1, 0):
        current = incremental.upsert_orders(warehouse, order_batches[index])
    columns = (
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "store_id",
        "loaded_at",
    )
    assert_matches_sql(
        current.select(*columns),
        tangled_dir,
        load_crosscheck_sql("plans", "orders_upsert"),
    )


@pytest.mark.parametrize("order", [(1, 2, 2, 1), (2, 1, 1)])
def test_incremental_load_matches_full_refresh_with_late_replayed_and_failed_batches(
    spark, warehouse, frame, batches, tangled_dir, monkeypatch, order
):
    products = frame(schemas.PRODUCTS, tangled.TABLES["raw_products"])
    silver_batches = [
        (
            silver.dim_orders(orders),
            silver.fact_order_items(items, products),
            silver.tickets(tickets),
        )
        for orders, items, tickets in zip(
            *map(batches, ("raw_orders", "raw_items", "raw_tickets"))
        )
    ]
    for table, df in zip(
        (tables.DIM_ORDERS, tables.FACT_ORDER_ITEMS, tables.TICKETS), silver_batches[0]
    ):
        warehouse.replace(table, df)
    refresh.gold_refresh(spark, warehouse.root)

    def fail_on_avg_order_value(table, df, **options):
        if table == tables.AVG_ORDER_VALUE:
            raise ConnectionError("lost the cluster")
        return Warehouse.replace(warehouse, table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "replace", fail_on_avg_order_value)
        incremental.apply_increment(warehouse, order[0], *silver_batches[order[0]])
    for batch_id in order:
        incremental.apply_increment(warehouse, batch_id, *silver_batches[batch_id])

    for table in (
        tables.AVG_ORDER_VALUE,
        tables.TICKETS_PER_ORDER,
        tables.FACT_ORDER_ITEMS,
    ):
        assert_matches_sql(
            warehouse.read(table), tangled_dir, load_crosscheck_sql("plans", table.name)
        )
        assert warehouse.version(table).number == 3


def test_marts_stay_correct_when_full_and_incremental_loads_alternate(
    spark, warehouse, frame
):
    def apply_batch(batch_id: int, order_ids: list[int], line_total: float):
        orders = frame("order_id int", order_ids)
        items = frame("order_id int, line_total double", [(1, line_total)])
        tickets = frame("order_id int, ticket_id string", [(2, "t")])
        incremental.apply_increment(warehouse, batch_id, orders, items, tickets)

    apply_batch(1, [1], 0.1)
    apply_batch(2, [], 0.2)
    refresh.gold_refresh(spark, warehouse.root)
    apply_batch(2, [], 0.2)
    warehouse.compact(tables.TICKETS)
    apply_batch(3, [2], -0.3)
    assert sorted(warehouse.read(tables.AVG_ORDER_VALUE).collect()) == [
        (1, 0, 0),
        (2, 0, 0),
    ]
    assert_rows_equal(warehouse.read(tables.TICKETS_PER_ORDER), [(1, 0), (2, 3)])


def test_small_increment_rewrites_at_most_one_tickets_per_order_file(
    spark, warehouse, frame
):
    def apply_batch(batch_id: int, orders, ticket_order_ids: list[int]) -> set[str]:
        items = frame("order_id bigint, line_total double")
        tickets = frame(
            "order_id bigint, ticket_id string", [(n, "t") for n in ticket_order_ids]
        )
        incremental.apply_increment(
            warehouse, batch_id, orders.toDF("order_id"), items, tickets
        )
        return set(warehouse.read(tables.TICKETS_PER_ORDER).inputFiles())

    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        apply_batch(1, spark.range(4000), [])
        files_before = apply_batch(2, spark.range(4000, 4100), [*range(3900, 4000)])
    files_after = apply_batch(3, spark.range(4100, 4200), [*range(4050, 4150)])
    assert len(files_before & files_after) >= len(files_before) - 1 >= 7
    assert_rows_equal(
        warehouse.read(tables.TICKETS_PER_ORDER),
        [(n, int(3900 <= n < 4000 or 4050 <= n < 4150)) for n in range(4200)],
    )
