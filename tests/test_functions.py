import csv
import io
import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, map_keys, transform

from tests.helpers import assert_job_fails, settings, parse_utc_timestamp
from tests.tangled import NAN, TIMESTAMP_STRINGS
from tillhouse.functions import csv_text, json_text, numbers, text, times


@pytest.fixture(scope="module")
def evaluate(frame):
    """Return a helper that applies a column function to values and collects the results."""

    def apply(function, values, data_type="string"):
        result_df = frame(f"value {data_type}", values).select(function(col("value")))
        return [row[0] for row in result_df.collect()]

    return apply


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@given(st.lists(st.text("aZéÉłßǆДдカª -'’3\t\n\u0301", max_size=8), min_size=50))
@example(
    ["o'BELKA-ren 3rd", "mary-JANE", "van der berg", "McDONALD", "ΟΔΟΣ", "ﬁn", "İİ", ""]
)
def test_title_case_matches_python(evaluate, names):
    assert evaluate(text.title_case, names) == [name.title() for name in names]


def test_title_case_preserves_null_and_accepts_numbers(evaluate):
    assert evaluate(text.title_case, [None, 7], "bigint") == [None, "7"]


def test_has_text_treats_only_unicode_whitespace_as_blank(evaluate):
    assert evaluate(text.has_text, ["", " \t", "\xa0\u3000\x85\u2028"]) == [False] * 3
    assert evaluate(text.has_text, [" x", "\u200b", "\x1c"]) == [True] * 3


def test_words_returns_lowercase_alphabetic_tokens(evaluate):
    assert evaluate(text.words, ["Crème, 2 BOXES!", None]) == [["crème", "boxes"], []]


@given(
    st.lists(
        st.from_regex(
            r"20[0-9]{2}-[01][0-9]-[0-3][0-9]"
            r"([T ][012][0-35]:[0-6][0-9]:[0-6][0-9](\.[0-9]{1,9})?(Z|[+-]0[0-9]:[0-5]0)?)?",
            fullmatch=True,
        ),
        min_size=50,
    )
)
@example(TIMESTAMP_STRINGS)
@example(
    [
        "2024",
        " 2024-01-02",
        "2024-01-02\n",
        "2024-01-02T03:04",
        "0000-01-01",
        "٢٠٢٤-01-02",
    ]
)
@example(
    ["2024-01-02T03:04:05-00:30", "2024-01-02Z", "2023-02-29", "1582-10-10", "today"]
)
def test_iso_timestamp_parsing_matches_python(evaluate, texts):
    assert evaluate(times.coerce_timestamp, texts) == [
        parse_utc_timestamp(value) for value in texts
    ]


def test_coerce_timestamp_tries_fallback_formats_in_order(evaluate, any_ansi_mode):
    def parse(value):
        return times.coerce_timestamp(
            value, ["dd/MM/yyyy", "MM/dd/yyyy", "yyyyMMdd HHmm"]
        )

    texts = [
        "01/02/2024",
        "01/13/2024",
        "20240310 0230",
        "2024-05-06",
        "31/31/2024",
        "1/2/2024 x",
    ]
    assert evaluate(parse, texts) == [
        datetime(2024, 2, 1),
        datetime(2024, 1, 13),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 5, 6),
        None,
        None,
    ]


def test_calendar_functions_ignore_daylight_saving(evaluate):
    dst_gap = [datetime(2024, 3, 10, 2, 30, 1, 5)]
    assert evaluate(times.hour_start, dst_gap, "timestamp_ntz") == [
        datetime(2024, 3, 10, 2)
    ]
    assert evaluate(times.week_start, dst_gap, "timestamp_ntz") == [date(2024, 3, 4)]
    assert evaluate(times.month_start, dst_gap, "timestamp_ntz") == [date(2024, 3, 1)]
    assert (
        evaluate(times.in_utc, [dst_gap[0].replace(tzinfo=UTC)], "timestamp") == dst_gap
    )
    assert (
        str(evaluate(times.epoch_seconds, dst_gap, "timestamp_ntz")[0])
        == "1710037801.000005"
    )


def test_to_double(evaluate, any_ansi_mode):
    assert evaluate(numbers.to_double, ["4.5", " 1e1 ", "NaN", None]) == [
        4.5,
        10.0,
        None,
        None,
    ]
    with assert_job_fails("value must be a number, but is: abc"):
        evaluate(numbers.to_double, ["abc"])


def test_to_long_strict_truncates_toward_zero_without_precision_loss(
    evaluate, any_ansi_mode
):
    assert evaluate(numbers.to_long_strict, [2.9, -1.5, -0.0, 1e18], "double") == [
        2,
        -1,
        0,
        10**18,
    ]
    extremes = [2**63 - 1, -(2**63), 2**53 + 1]
    assert evaluate(numbers.to_long_strict, extremes, "bigint") == extremes
    assert (
        evaluate(numbers.to_long_strict, [f"{value}.9" for value in extremes])
        == extremes
    )


@pytest.mark.parametrize("quantity", [None, NAN, float("inf"), 2.0**63])
def test_to_long_strict_rejects_null_non_finite_and_overflow(
    evaluate, any_ansi_mode, quantity
):
    with assert_job_fails("must be a finite 64-bit number"):
        evaluate(numbers.to_long_strict, [quantity], "double")


@pytest.mark.parametrize(
    ("values", "total"),
    [([1.5, NAN, None], 1.5), ([None], 0.0), ([0.1, 0.2, -0.3], 0.0)],
)
def test_money_sum(evaluate, values, total):
    assert evaluate(numbers.money_sum, values, "double") == [total]


@given(
    st.lists(
        st.lists(st.lists(st.text('a,"\n\r \\é', max_size=4), min_size=1)), min_size=20
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_text_round_trip(evaluate, files, line_ending):
    def to_csv(records):
        buffer = io.StringIO()
        for record in records:
            quoting = csv.QUOTE_ALL if "\r" in "".join(record) else csv.QUOTE_MINIMAL
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(
                record
            )
        return buffer.getvalue()

    def parse(value):
        return transform(csv_text.split_records(value), csv_text.split_cells)

    texts = [to_csv(records) for records in files]
    assert evaluate(parse, texts) == files
    assert evaluate(csv_text.header_cells, texts) == [
        next(iter(file), []) for file in files
    ]


def test_split_records_handles_very_long_quoted_cell(evaluate):
    cell = '""x,\n' * 200_000
    assert evaluate(csv_text.split_records, [f'\ufeffa\n"{cell}",b']) == [
        ["a", f'"{cell}",b']
    ]


def test_quote_in_unquoted_cell_is_literal(evaluate):
    assert evaluate(csv_text.split_records, ['12" pan,a\n9" pan,b']) == [
        ['12" pan,a', '9" pan,b']
    ]
    assert evaluate(csv_text.split_cells, ['12" pan,a']) == [['12" pan', "a"]]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", " ", "[", '"']),
            st.sampled_from(
                ['{"a": 1}', '{"a": [1, {"b": null}], "c": "}"}', "{}", '{"a": "']
            ),
            st.text('{}[],":0 ', max_size=4),
        ).map("".join),
        min_size=100,
    )
)
def test_json_strictness_matches_python(evaluate, lines):
    def parse_keys(line):
        try:
            value = json.loads(line)
        except ValueError:
            return None
        return sorted(value) if isinstance(value, dict) else None

    actual = evaluate(lambda line: map_keys(json_text.json_fields(line)), lines)
    assert actual == [parse_keys(line) for line in lines]
