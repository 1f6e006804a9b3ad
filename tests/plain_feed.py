"""Reference implementation that parses the ticket feed line by line with Python's json module."""

import json
from collections import Counter
from typing import NamedTuple

from tests.helpers import parse_utc_timestamp

ALIASES = [
    ("id", "ticket_id"),
    ("order_id", "orderID"),
    ("created_at", "ticket_created_at"),
    ("status", "ticket_status"),
    ("channel", "ticket_channel"),
]


class FeedLine(NamedTuple):
    line_id: int
    feed_id: int
    line_no: int
    text: str
    fetched_at: object
    record: dict | None


def parse_feed(rows: list[dict]) -> list[FeedLine]:
    """Parse non-blank lines in `line_id` order. `record` is None for malformed lines."""
    lines, line_counts = [], Counter()
    for row in sorted(rows, key=lambda row: row["line_id"]):
        line_id, feed_id, text, fetched_at = row.values()
        if any(not char.isspace() or "\x1c" <= char <= "\x1f" for char in text):
            line_counts[feed_id] += 1
            lines.append(
                FeedLine(
                    line_id,
                    feed_id,
                    line_counts[feed_id],
                    text,
                    fetched_at,
                    _parse_record(text),
                )
            )
    return lines


def _parse_record(text: str) -> dict | None:
    def reject(invalid_value):
        raise ValueError(invalid_value)

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    try:
        value = json.loads(
            text, object_pairs_hook=require_unique_keys, parse_constant=reject
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value) -> str | None:
    return None if value is None else str(value)


def as_integer(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def conform_ticket(ticket_id, order_id, created_at, status, channel) -> tuple:
    return (
        as_text(ticket_id),
        as_integer(order_id),
        parse_utc_timestamp(created_at),
        status,
        channel,
    )


def to_landed_row(line: FeedLine) -> tuple:
    """Return the row that streaming ingestion writes, using each column's first non-null alias."""
    get = line.record.get
    values = [
        get(fallback) if get(primary) is None else get(primary)
        for primary, fallback in ALIASES
    ]
    return line.line_id, line.feed_id, *conform_ticket(*values)
