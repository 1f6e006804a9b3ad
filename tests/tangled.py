"""Small edge-case source tables: nearly every row has nulls, duplicates, ties or malformed values.

All content, including the contact details and the corrupted lines, is synthetic test data.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import schemas

NAN = float("nan")

TABLE_SCHEMAS = {
    **schemas.SCHEMAS_BY_SOURCE,
    "kiosk_orders": (
        "order_id string, customer_id bigint, ordered_at string, store_id bigint,"
        " order_total double"
    ),
    "kiosk_items": "order_item_id string, order_id string, sku string, name string",
    "kiosk_products": "sku string, name string, price double",
    "ticket_feed": schemas.TICKET_FEED,
    "csv_exports": "file_id bigint, source_name string, csv_text string, fetched_at timestamp_ntz",
}

# Includes the skipped and repeated DST hours in Los Angeles, and gaps of exactly 48 hours.
TIMESTAMP_STRINGS = [
    "2000-01-01",
    "2024-03-10 02:30:00",
    "2024-03-12T02:30:00Z",
    "2024-03-12T02:30:00.000001",
    "2024-03-31T23:30:00-05:00",
    "2024-04-28 04:30:00",
    "2024-11-03 01:30:00.5",
    "2024-12-31 23:59:59",
    "2025-01-01T01:00:00+02:00",
    "2025-01-01",
    "2025-03-02 12:00:00",
    "2024-04-31",
    "2024-1-2",
    "NULL",
    "",
    None,
]
LOAD_TIMES = [
    datetime(2024, 3, 10, 3, 30),
    datetime(2024, 3, 11, 2, 30),
    datetime(2024, 11, 3, 1, 30, 0, 250),
    datetime(2025, 1, 1),
    datetime(2025, 2, 28, 23, 59, 59, 999999),
    datetime(2025, 3, 1),
]
FREE_TEXTS = [
    None,
    "",
    "NA",
    " NA",
    'a "b", c',
    "two\nlines",
    "back\\slash\\",
    '"',
    "#1",
    "é🎂",
]

TICKET_DUMPS = [
    [
        '{"id": "a", "order_id": 1, "created_at": "2024-03-10T02:30:00+01:00"}',
        "",
        "\u3000",
    ]
    * 2,
    [
        '{"id": null, "ticket_id": "b", "orderID": 2}',
        '{"ticket_id": "c", "order_id": null}',
    ],
    [
        '{"ticket_id": 17, "orderID": 1, "status": null, "ticket_status": "open", "channel": "app"}'
    ],
    [
        '{"id": "d", "order_id": 1.0}',
        '{"id": "e", "order_id": "1"}',
        '{"id": "f", "order_id": 1e0}',
    ],
    [
        '{"id": "g", "order_id": 9223372036854775808, "orderID": 3}',
        '{"id": "h", "order_id": true}',
    ],
    [
        '  {"\\u0069d": "i\\n", "order_id": 2, "tags": ["x", null], "meta": {"sla_hours": 4}}\t'
    ],
    [
        '{"ID": "j", "Order_id": 1, "": 0, "feed_id": "k", "a.b`": [1, {"c": 2}], "score": 1}'
    ],
    ['{"id": "l", "score": 1.5, "a.b`": "m", "vip": false}', "{}"],
    [
        '{"order_id": 1, "message": "line\u2028separator\x85", "tags": null, "meta": null}'
    ],
    ["", " \t ", "\xa0"],
    [
        '{"id": "n", "order_id": 1}',
        "\t",
        '{"id": "n", "order_id": 1',
        "{'id': 'o'}",
        '{"id": 1,}',
    ],
    [
        '{"a": NaN}',
        '{"a": 1, "a": 2}',
        '{"a": 1} junk',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
    ],
    [
        '{"a": 1},0]',
        '{"a": 1}]',
        "[{}]",
        "12",
        '"{}"',
        "null",
        '{"a": 01}',
        '{"a": 1}\xa0',
        "\x1c",
    ],
]

TILL_FILES = [
    (
        "orders",
        'id,user_id,order_date,status\r\n1,NA,2024-03-10 02:30:00,"a,\r\n""b"""\r\n\r\n007\r\n',
    ),
    ("orders", '\n"order_id",id,customer_id,user_id\n,1,,2\n3,4,5,6\n3,4,5,6'),
    ("orders", "ID,prepaid,note\n1,True,\n2,FALSE,null\n3,,"),
    ("orders", "id,status\n1,ok\n2,ok,\n"),
    ("orders", 'id,status\n \n""\n"NA",back\\\n'),
    ("orders", "id,status\n"),
    ("orders", ""),
    ("items", "\r\n\n"),
    (
        "items",
        "order_id,product_id,quantity,amount\n1,1,2.9,1.5\n1, +2 , -1.5 ,\n,NA,1e1,.5\n",
    ),
    ("items", "order_id,sku,product\n1,x,1\n2,x,2\n3,x\n4,x,99\n"),
    ("items", "order_id,sku,quantity,price\n1,1,3,abc\n"),
    ("items", "order_id,sku,price,amount\n1,1,3,4\n"),
    (
        "items",
        'order_id,sku,amount\n1,1,"4,50"\n1,1,$7.25\n1,1,$7.25\n1,1,inf\n1,1,1d\n1,1,"1\n"\n',
    ),
    (
        "items",
        "order_id,sku,quantity\n1,1,two\n1,1\n1,1,N/A\n1,1,9223372036854775808\n1,1,1e19\n",
    ),
    (
        "items",
        "order_id,sku,quantity\n1,9,9223372036854775807\n1,9,-9223372036854775808.9\n1,9,1e-999",
    ),
    ("items", "order_id,sku\n1,1.0\n"),
    ("items", "order_id,sku\n1,9223372036854775808\n"),
    ("items", "id,sku\n1,1\n"),
    ("items", "order_id,SKU\n1,1\n"),
    ("items", "order_id,sku,quantity\n1,1,bad,extra\n"),
    (
        "customers",
        '"opt.in","a\nb",NA,,mixed\ntrue, 1 ,2024-01-01,1.,1\nfalse,-2,,2,true\n',
    ),
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables from low-cardinality value domains, skewed toward key 1."""
    choose = random.Random(seed).choice

    def generate_rows(count: int, *domains) -> list[tuple]:
        sampled_rows = [
            tuple(choose(domain) for domain in domains) for _ in range(count)
        ]
        return sampled_rows + sampled_rows[: count // 5]

    def make_ids(max_id: int) -> list:
        return [None, *[1] * (max_id // 3), *range(1, max_id + 1)]

    names = [
        None,
        "NULL",
        "o'BELKA-ren 3rd",
        " ÉLODIE ",
        "маРИЯ",
        "カキ",
        "\U0001f382",
        "\uff5e",
    ]
    emails = [
        None,
        "NA",
        " A@x.example ",
        *(f"{name}@x.example" for name in "abcdefghijklmnop"),
    ]
    phones = [*[None] * 12, "12-34-56", "123456", "+1 (234) 567", "1234567", "7654321"]
    prices = [None, NAN, 0.0, -0.0, 0.1, 0.2, 0.3, 4.55, 10.0]
    ticket_ids = [None, *["T1"] * 8, "t1", *(f"T{number}" for number in range(30))]
    skus = [None, "A", "A", "a", "A ", "B", "C"]
    kiosk_ids = [None, "k1", "K1", "k2", "k3"]
    tags = [None, [], [None, "", " "], ["CAFÉ", " café", "vip"], ["vip", "vip\t"]]
    meta_values = [
        None,
        (None, None),
        ("high", 48),
        ("High", 0),
        ("low", 2**62),
        ("low", None),
    ]
    feed_lines = [
        (feed_id, text) for feed_id, texts in enumerate(TICKET_DUMPS) for text in texts
    ]
    return {
        "raw_customers": generate_rows(
            40, make_ids(24), names, names[:3], emails, phones, LOAD_TIMES
        ),
        "raw_orders": generate_rows(
            150,
            make_ids(60),
            make_ids(27),
            TIMESTAMP_STRINGS,
            [None, "placed", "Placed"],
            make_ids(4),
            [None, "counter", "delivery"],
            FREE_TEXTS,
            LOAD_TIMES,
        ),
        "raw_items": generate_rows(
            400,
            make_ids(200),
            make_ids(66),
            make_ids(6),
            [-1.5, -1.0, 0.0, 0.9, 1.0, 2.9],
            prices,
            LOAD_TIMES,
        ),
        "raw_products": generate_rows(10, make_ids(5), FREE_TEXTS, prices, FREE_TEXTS),
        "raw_stores": generate_rows(
            5,
            make_ids(3),
            FREE_TEXTS,
            [None, "East", "east"],
            TIMESTAMP_STRINGS,
            prices,
        ),
        "raw_supplies": generate_rows(
            20, make_ids(4), FREE_TEXTS, prices, [None, True, True, False], make_ids(7)
        ),
        "raw_tickets": generate_rows(
            70,
            ticket_ids,
            make_ids(66),
            TIMESTAMP_STRINGS,
            [None, "open", "closed"],
            [None, "email", "Email", "app"],
            [None, "late", "billing"],
            [*[None] * 40, "gone", *ticket_ids],
            [*[None] * 10, *TIMESTAMP_STRINGS],
            [*FREE_TEXTS, "The courier was late. Hello", "My card was charged twice"],
            tags,
            meta_values,
            LOAD_TIMES,
        ),
        "kiosk_orders": generate_rows(
            10, kiosk_ids, make_ids(3), TIMESTAMP_STRINGS, make_ids(3), prices
        ),
        "kiosk_items": generate_rows(20, kiosk_ids, kiosk_ids, skus, FREE_TEXTS),
        "kiosk_products": generate_rows(6, skus, FREE_TEXTS, prices),
        "ticket_feed": [
            (index**3 - 50, feed_id, text, choose(LOAD_TIMES))
            for index, (feed_id, text) in enumerate(feed_lines)
        ][::-1],
        "csv_exports": [
            (file_id, *file, choose(LOAD_TIMES))
            for file_id, file in enumerate(TILL_FILES)
        ],
    }


TABLES = generate_tables(seed=7)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
