"""Tests for till CSV exports, using Python's CSV parser as the reference implementation."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.helpers import (
    assert_rows_equal,
    assert_scalable_plan,
    read_source_rows,
    parse_utc_timestamp,
)
from tillhouse.functions.csv_text import NULL_MARKERS
from tillhouse.plans import queries, till_exports
from tillhouse.plans.dataset import Dataset

PRODUCT_KEYS = ("product_id", "product", "sku")


class TillFile(NamedTuple):
    file_id: int
    source: str
    header: list[str]
    records: list[list[str | None]]

    def first(self, *names: str) -> str | None:
        return next((name for name in names if name in self.header), None)

    def named_records(self) -> list[dict]:
        return [dict(zip(self.header, record)) for record in self.records]


@pytest.fixture(scope="module")
def files(data_dir):
    def parse_file(row):
        parsed = [
            record
            for record in csv.reader(io.StringIO(row["csv_text"], newline=""))
            if record
        ]
        header, *records = parsed or [[]]
        padded = [record + [""] * (len(header) - len(record)) for record in records]
        cells = [
            [None if cell in NULL_MARKERS else cell for cell in record]
            for record in padded
        ]
        return TillFile(row["file_id"], row["source_name"], header, cells)

    return [parse_file(row) for row in read_source_rows(data_dir, "csv_exports")]


@pytest.fixture(params=["whole", "in pieces"])
def any_file_size(request, monkeypatch):
    """Run with the default thresholds, then with ones low enough to chunk nearly every file."""
    if request.param == "in pieces":
        monkeypatch.setattr(till_exports, "LARGE_FILE_BYTES", 2)
        monkeypatch.setattr(till_exports, "RECORDS_PER_PIECE", 2)


def filter_accepted_files(files, source=None):
    well_formed = [
        file for file in files if all(len(r) == len(file.header) for r in file.records)
    ]
    return [file for file in well_formed if source in (None, file.source)]


def is_integer(cell: str) -> bool:
    return (
        bool(re.fullmatch(r" *[+-]?[0-9]+ *", cell)) and -(2**63) <= int(cell) < 2**63
    )


def is_number(cell: str) -> bool:
    return bool(
        re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell)
    )


def find_invalid_cells(record: dict) -> list[tuple]:
    amount = record.get("amount")
    quantity = record.get("quantity", "1")
    is_valid = {
        "amount": amount is None or is_number(amount),
        "quantity": quantity
        and is_number(quantity)
        and is_integer(str(int(Decimal(quantity)))),
    }
    return [(name, record[name]) for name in is_valid if not is_valid[name]]


def test_scan(spark, data_dir, files, any_file_size):
    scanned_df = queries.csv_scan(spark, data_dir)
    assert_rows_equal(
        scanned_df,
        [
            (f.file_id, f.header, record)
            for f in filter_accepted_files(files)
            for record in f.records
        ],
    )
    assert_scalable_plan(scanned_df)


def test_column_types(spark, data_dir, files, any_file_size):
    def infer_type(cells):
        values = [cell for cell in cells if cell is not None]
        if not values:
            return "double" if cells else "string"
        checks = {
            "bigint": is_integer,
            "double": is_number,
            "boolean": lambda cell: cell.lower() in ("true", "false"),
        }
        return next(
            (name for name, check in checks.items() if all(map(check, values))),
            "string",
        )

    expected = []
    for file in filter_accepted_files(files):
        for index, name in enumerate(file.header):
            cells = [record[index] for record in file.records]
            expected.append(
                (file.file_id, index + 1, name, infer_type(cells), cells.count(None))
            )
    assert_rows_equal(queries.csv_column_types(spark, data_dir), expected)


def test_required_columns(spark, data_dir, files):
    def check_required_columns(file):
        keys = {
            "orders": {"order_id": file.first("order_id", "id")},
            "items": {
                "order_id": file.first("order_id"),
                "product_id": file.first(*PRODUCT_KEYS),
            },
        }.get(file.source, {})
        missing = [name for name, source_column in keys.items() if not source_column]
        return (
            file.file_id,
            file.source,
            keys.get("order_id"),
            keys.get("product_id"),
            missing,
        )

    assert_rows_equal(
        queries.csv_require_columns(spark, data_dir), map(check_required_columns, files)
    )


def test_dim_orders(spark, data_dir, files, any_file_size):
    expected = [
        (
            file.file_id,
            record.get(file.first("order_id", "id")),
            record.get(file.first("customer_id", "user_id")),
            record.get("id") if "order_id" in record else None,
            record.get("user_id") if "customer_id" in record else None,
            parse_utc_timestamp(record.get("order_date")),
            record.get("status"),
        )
        for file in filter_accepted_files(files, "orders")
        for record in file.named_records()
    ]
    assert_rows_equal(queries.csv_dim_orders(spark, data_dir), expected)


def test_cast_failures(spark, data_dir, files, any_file_size):
    failures = Counter(
        (file.file_id, *invalid_cell)
        for file in filter_accepted_files(files, "items")
        for record in file.named_records()
        for invalid_cell in find_invalid_cells(record)
    )
    assert_rows_equal(
        queries.csv_cast_failures(spark, data_dir),
        [(*key, n) for key, n in failures.items()],
    )


def test_fact_order_items(spark, data_dir, files, any_file_size):
    prices = defaultdict(list)
    for product in read_source_rows(data_dir, "raw_products"):
        price = product["price"]
        prices[product["id"]].append(
            None if price is None or math.isnan(price) else price
        )

    expected = []
    for file in filter_accepted_files(files, "items"):
        key, records = file.first(*PRODUCT_KEYS), file.named_records()
        if not key or "order_id" not in file.header:
            continue
        if any(
            find_invalid_cells(record) or not is_integer(record[key] or "0")
            for record in records
        ):
            continue
        for record in records:
            product_id = record[key] and int(record[key])
            quantity = int(Decimal(record.get("quantity", "1")))
            for price in prices.get(product_id, [None]):
                if "amount" in record:
                    price = record["amount"] and float(record["amount"])
                elif "price" in record:
                    price = 0.0
                total = None if price is None else price * quantity
                expected.append(
                    (
                        file.file_id,
                        record["order_id"],
                        product_id,
                        price,
                        quantity,
                        total,
                    )
                )
    assert_rows_equal(queries.csv_fact_order_items(spark, data_dir), expected)


def test_rejected_item_files_are_reported_with_reasons(
    spark, warehouse, tangled_dir, caplog
):
    dataset = Dataset(spark, tangled_dir)
    till_exports.fact_order_items(
        warehouse, dataset["csv_exports"], dataset["raw_products"]
    )
    results = (
        warehouse.read(till_exports.ITEM_FILE_VALIDATION_RESULTS)
        .orderBy("file_id")
        .collect()
    )
    assert [row.rejection for row in results if row.rejection] == [
        "no order_id column",
        "unusable amount: 4,50",
        "unusable quantity: two",
        "unusable sku: 1.0",
        "unusable sku: 9223372036854775808",
        "no order_id column",
        "no product_id or product or sku column",
        'record longer than its header: ["1","1","bad","extra"]',
    ]
    assert "Rejected 8 inputs" in caplog.text
    assert "1 item files have a clashing price column" in caplog.text
