import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, greatest, lit, to_json

from tests.helpers import (
    assert_no_task_skew,
    assert_rows_equal,
    assert_scalable_plan,
    read_source_rows,
    parse_utc_timestamp,
)
from tests.plain_feed import ALIASES, as_integer, as_text, conform_ticket, parse_feed
from tillhouse.operators import skew
from tillhouse.plans import queries, tables, ticket_dumps
from tillhouse.plans.dataset import Dataset

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


@pytest.fixture(scope="module")
def dumps(data_dir):
    """Return the parsed non-blank lines of each dump, keyed by feed ID."""
    rows = read_source_rows(data_dir, "ticket_feed")
    lines_by_dump = {row["feed_id"]: [] for row in rows}
    for line in parse_feed(rows):
        lines_by_dump[line.feed_id].append(line)
    return lines_by_dump


def filter_parseable_dumps(dumps):
    return [
        lines
        for lines in dumps.values()
        if all(line.record is not None for line in lines)
    ]


def conformed_tickets(dumps):
    for lines in filter_parseable_dumps(dumps):
        keys = {key for line in lines for key in line.record}
        resolved = [
            next((alias for alias in aliases if alias in keys), None)
            for aliases in ALIASES
        ]
        for line in lines if all(resolved[:2]) else []:
            ticket_id, *other_fields = conform_ticket(*map(line.record.get, resolved))
            shadowed_id = line.record.get("ticket_id") if resolved[0] == "id" else None
            yield line.line_id, line.feed_id, ticket_id, as_text(
                shadowed_id
            ), *other_fields


def test_malformed_lines(spark, data_dir, dumps):
    malformed_df = queries.malformed_json_lines(spark, data_dir)
    assert_rows_equal(
        malformed_df,
        [line[:4] for lines in dumps.values() for line in lines if line.record is None],
    )
    assert_scalable_plan(malformed_df)


def test_validation_results(spark, data_dir, dumps):
    def validate_dump(lines):
        if malformed := [line.line_no for line in lines if line.record is None]:
            return len(malformed), malformed[0], "malformed", []
        if not lines:
            return 0, None, "empty", []
        keys = {key for line in lines for key in line.record}
        required = zip(("ticket_id", "order_id"), ALIASES)
        missing = [name for name, aliases in required if keys.isdisjoint(aliases)]
        return 0, None, "missing_columns" if missing else "accepted", missing

    expected = [
        (feed_id, len(lines), *validate_dump(lines)) for feed_id, lines in dumps.items()
    ]
    assert_rows_equal(queries.ticket_feed_validation_results(spark, data_dir), expected)


def test_key_drift(spark, data_dir, dumps):
    occurrences = defaultdict(list)
    for line in (line for lines in dumps.values() for line in lines):
        for key, value in (line.record or {}).items():
            occurrences[key, JSON_TYPES[type(value)]].append(
                (line.fetched_at, line.feed_id)
            )
    assert_rows_equal(
        queries.ticket_feed_key_drift(spark, data_dir),
        [
            (
                *key,
                len(seen),
                len({feed_id for _, feed_id in seen}),
                min(seen)[0],
                max(seen)[0],
            )
            for key, seen in occurrences.items()
        ],
    )


def test_bronze_ingestion_is_all_or_nothing_per_dump(spark, data_dir, dumps):
    def to_bronze_row(record):
        casts = {"string": as_text, "bigint": as_integer}
        scalars = [
            casts[t](record.get(key))
            for key, t in ticket_dumps.KNOWN_KEYS.items()
            if t in casts
        ]
        meta = record.get("meta")
        return (
            *scalars,
            record.get("tags"),
            meta and (meta.get("priority"), meta.get("sla_hours")),
        )

    expected = [
        (line.feed_id, *to_bronze_row(line.record))
        for lines in filter_parseable_dumps(dumps)
        for line in lines
    ]
    assert_rows_equal(queries.bronze_tickets(spark, data_dir), expected)


def test_aliases_are_resolved_per_dump(spark, data_dir, dumps):
    assert_rows_equal(queries.feed_tickets(spark, data_dir), conformed_tickets(dumps))


def test_support_mart_counts_tickets_per_order(spark, data_dir, dumps):
    counts = Counter(
        row[4] for row in conformed_tickets(dumps) if None not in (row[2], row[4])
    )
    assert_rows_equal(
        queries.feed_gold_tickets_per_order(spark, data_dir),
        [
            (
                order["id"],
                order["user_id"],
                parse_utc_timestamp(order["order_date"]),
                counts[order["id"]],
            )
            for order in read_source_rows(data_dir, "raw_orders")
        ],
    )


def test_refresh_preserves_unknown_keys_and_unrelated_tables(
    spark, warehouse, frame, tangled_dir, caplog
):
    dataset = Dataset(spark, tangled_dir)
    warehouse.replace(tables.AVG_ORDER_VALUE, frame("a int", [1]))
    ticket_dumps.refresh_support_mart(
        warehouse, dataset["ticket_feed"], dataset["raw_orders"]
    )
    assert warehouse.version(tables.AVG_ORDER_VALUE).number == 1
    assert "each listed in bronze.ticket_dump_verdicts" in caplog.text

    bronze_df = warehouse.read(tables.RAW_TICKETS).filter("score IS NOT NULL")
    assert_rows_equal(
        bronze_df.select(
            "ID_1", "Order_id_1", "_1", "feed_id_1", to_json("`a.b```"), "score", "vip"
        ),
        [
            ("j", 1, 0, "k", '[1,{"c":2}]', 1.0, None),
            (None, None, None, None, '"m"', 1.5, False),
        ],
    )


def test_ingests_all_keys_of_wide_record(warehouse, frame):
    record = {f"key_{n}": n % 2 == 0 for n in range(2001)}
    feed_df = frame(
        "line_id bigint, feed_id bigint, line_text string", [(1, 1, json.dumps(record))]
    )
    assert (
        record.items()
        <= ticket_dumps.land_dumps(warehouse, feed_df).first().asDict().items()
    )


def test_large_dump_does_not_cause_task_skew(spark, warehouse, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    feed_df = spark.range(9000, numPartitions=2).select(
        col("id").alias("line_id"),
        greatest("id", lit(3000)).alias("feed_id"),
        lit('{"id": "t", "order_id": 1}').alias("line_text"),
    )
    assert_no_task_skew(spark, lambda: ticket_dumps.load_tickets(warehouse, feed_df))
    assert ticket_dumps.load_tickets(warehouse, feed_df).count() == 9000
