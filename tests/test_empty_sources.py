"""Check that every query except `require_non_empty` succeeds on empty source tables."""

import pytest

from tillhouse.named_queries import QUERIES

# Table metadata and global aggregate queries return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "avg_tickets_per_order": 1,
    "column_profile": 20,
    "load_metrics": 11,
    "orders_with_tickets": 1,
    "overall_aov": 1,
    "sampled_aov": 1,
    "table_list": 13,
    "table_retention": 4,
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != "require_non_empty"]
)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_require_non_empty_rejects_empty_feed(spark, empty_dir):
    with pytest.raises(ValueError, match="ticket_feed is empty"):
        QUERIES["require_non_empty"](spark, empty_dir)
