from datetime import UTC, date, datetime

import pytest

from tests.helpers import assert_rows_equal
from tests.tangled import NAN
from tillhouse.errors import InvalidInputError
from tillhouse.operators import columns, rows


def test_renames_are_simultaneous_and_case_sensitive(frame):
    df = frame("a int, b int, ID int, `opt.in` int")
    renamed_df = columns.rename(
        df, {"a": "b", "b": "c", "id": "key", "opt.in": "consent"}
    )
    assert renamed_df.columns == ["b", "c", "ID", "consent"]


def test_rename_if_absent_keeps_both_columns_when_target_exists(frame):
    df = frame("id int, order_id int, user_id int")
    renamed_df = columns.rename_if_absent(
        df, {"id": "order_id", "user_id": "customer_id"}
    )
    assert renamed_df.columns == ["id", "order_id", "customer_id"]


def test_rejects_column_names_that_differ_only_by_case(frame):
    with pytest.raises(InvalidInputError, match="differ by more than case"):
        columns.rename_if_absent(frame("id int, Order_ID int"), {"id": "order_id"})
    with pytest.raises(InvalidInputError, match="Quantity"):
        columns.with_default(frame("Quantity int"), "quantity", 1)


def test_conflicting_column_gets_first_available_suffix(frame):
    df = frame("key int, key_1 int, id int")
    renamed_df = columns.normalize_aliases(df, {"key": ["id", "key"]})
    assert renamed_df.columns == ["key_2", "key_1", "key"]


def test_resolve_key_error_lists_candidate_columns(frame):
    with pytest.raises(KeyError, match="menu lacks key: expected one of key, sku"):
        columns.resolve_key(frame("SKU int"), "key", ["key", "sku"], "menu")


def test_pick_column_uses_schema_not_row_values(frame):
    df = frame("price double, amount double", [(1.0, None)])
    assert columns.pick_column(df, ["amount", "price"], 0.0) == (df, "amount")
    filled_df, column_name = columns.pick_column(
        frame("x int", [1]), ["amount", "price"], 0.0
    )
    assert column_name == "amount"
    assert_rows_equal(filled_df, [(1, 0.0)])


@pytest.mark.parametrize(
    ("data_type", "value", "expected"),
    [
        (
            "timestamp",
            datetime(2024, 11, 3, 9, 30, tzinfo=UTC),
            datetime(2024, 11, 3, 9, 30),
        ),
        ("timestamp_ntz", datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 30)),
        ("date", date(2024, 3, 10), datetime(2024, 3, 10)),
        ("bigint", 20240310, None),
    ],
)
def test_time_columns_are_normalized_to_utc(frame, data_type, value, expected):
    assert_rows_equal(
        columns.parse_time_if_present(frame(f"at {data_type}", [value]), "at"),
        [(expected,)],
    )


def test_drop_null_keys_and_fill_missing_treat_nan_as_null(frame):
    df = frame("`a.b` double", [1.0, NAN, None])
    assert_rows_equal(rows.drop_null_keys(df, ["a.b"]), [(1.0,)])
    assert_rows_equal(rows.fill_missing(df, {"a.b": 0.0}), [(1.0,), (0.0,), (0.0,)])


def test_preview_sorts_nulls_last(frame):
    preview_df = rows.preview(frame("n int", [None, 3, 1, 2]), "n", 2)
    assert [row.n for row in preview_df.collect()] == [1, 2]


def test_require_non_empty_rejects_empty_input(frame):
    with pytest.raises(ValueError, match="feed is empty"):
        rows.require_non_empty(
            rows.drop_blank_lines(frame("value string", ["", "\t"])), "feed"
        )
