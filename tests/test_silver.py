"""Test how the silver and gold models handle schema drift and invalid schemas."""

import pytest

from tests.helpers import assert_rows_equal, assert_job_fails
from tests.tangled import NAN
from tillhouse.plans import gold, silver


def test_missing_optional_columns_are_skipped_and_unknown_columns_pass_through(frame):
    assert silver.dim_customers(frame("id int, `opt.in` int")).columns == [
        "customer_id",
        "opt.in",
    ]
    assert silver.dim_customers(frame("id int, customer_id int")).columns == [
        "id",
        "customer_id",
    ]
    orders = silver.dim_orders(frame("id int, order_id int, x int"))
    assert orders.columns == ["id", "order_id", "x"]
    assert silver.tickets(frame("ticket_id int, orderID int")).columns == [
        "ticket_id",
        "order_id",
    ]


def test_ticket_column_aliases_have_fixed_precedence(frame):
    raw = frame("ticket_id int, id int, orderID int, order_id int")
    assert silver.tickets(raw).columns == [
        "ticket_id_1",
        "ticket_id",
        "orderID",
        "order_id",
    ]


def test_tickets_reports_all_missing_key_columns(frame):
    with pytest.raises(KeyError, match="lacks ticket_id, order_id"):
        silver.tickets(frame("ID int, orderId int"))


@pytest.mark.parametrize("item_key", ["product_id", "product", "sku"])
@pytest.mark.parametrize("product_key", ["product_id", "id", "sku"])
def test_all_product_key_aliases_produce_same_fact_table(frame, item_key, product_key):
    items = frame(
        f"id int, order_id int, {item_key} string, quantity double", [(1, 7, "A", 2.9)]
    )
    fact = silver.fact_order_items(
        items, frame(f"{product_key} string, price int", [("A", 3)])
    )
    assert fact.columns == [
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "price",
        "line_total",
    ]
    assert_rows_equal(fact, [(1, 7, "A", 2, 3.0, 6.0)])


def test_product_id_takes_precedence_over_sku_as_join_key(frame):
    products = frame("sku string, id string, price int", [("A", "B", 1), ("B", "A", 2)])
    fact = silver.fact_order_items(
        frame("order_id int, sku string", [(7, "A")]), products
    )
    assert_rows_equal(fact.select("line_total"), [(2.0,)])


@pytest.mark.parametrize(
    ("item", "product", "total", "warns"),
    [
        ({"amount": 2.0}, {"price": 5.0}, 2.0, False),
        ({"amount": None}, {"price": 5.0}, None, False),
        ({"quantity": -1.5}, {"price": 5.0}, -5.0, False),
        ({"quantity": 2.0}, {"price": NAN}, None, False),
        ({"quantity": 2.0}, {"cost": 5.0}, 0.0, False),
        ({"price": 2.0}, {"price": 5.0}, 0.0, True),
        ({"quantity": 2.0}, {"quantity": 3.0, "price": 5.0}, 5.0, True),
    ],
)
def test_price_and_quantity_are_resolved_after_join(
    frame, caplog, item, product, total, warns
):
    def make_df(key: str, values: dict):
        schema = ", ".join(f"{name} double" for name in ["sku", key, *values])
        return frame(schema, [(1.0, 1.0, *values.values())])

    fact = silver.fact_order_items(make_df("order_id", item), make_df("size", product))
    assert_rows_equal(fact.select("line_total"), [(total,)])
    assert ("line totals use neither copy" in caplog.text) == warns


@pytest.mark.parametrize(
    ("items", "products", "message"),
    [
        ("order_id int", "id int", "raw_items lacks product_id"),
        ("order_id int, sku int", "code int", "raw_products lacks product_id"),
        ("sku int", "id int", "raw_items lacks order_id"),
    ],
)
def test_fact_order_items_reports_missing_key_column(frame, items, products, message):
    with pytest.raises(KeyError, match=message):
        silver.fact_order_items(frame(items), frame(products))


@pytest.mark.parametrize(
    ("quantity", "amount", "message"),
    [
        (None, "1", "quantity must be"),
        (NAN, "1", "quantity must be"),
        (1.0, "abc", "amount must be"),
    ],
)
def test_fact_order_items_rejects_invalid_numbers(frame, quantity, amount, message):
    items = frame(
        "order_id int, sku int, quantity double, amount string",
        [(1, 1, quantity, amount)],
    )
    with assert_job_fails(message):
        silver.fact_order_items(items, frame("sku int", [1])).collect()


@pytest.mark.parametrize(
    ("mart", "orders", "children", "message"),
    [
        (
            gold.avg_order_value,
            "ID int",
            "order_id int, line_total int",
            "dim_orders lacks order_id",
        ),
        (
            gold.avg_order_value,
            "id int",
            "x int",
            "fact_order_items lacks order_id, line_total",
        ),
        (
            gold.tickets_per_order,
            "ID int",
            "order_id int, ticket_id int",
            "dim_orders lacks order_id",
        ),
        (gold.tickets_per_order, "id int", "order_id int", "tickets lacks ticket_id"),
    ],
)
def test_marts_report_missing_columns(frame, mart, orders, children, message):
    with pytest.raises(KeyError, match=message):
        mart(silver.dim_orders(frame(orders)), frame(children))
