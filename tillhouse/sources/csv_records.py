"""Reassemble CSV lines into records, independent of Spark's input splits.

Whether a line starts inside a quoted field depends on all preceding lines. Each line, and then each
split, is therefore summarized by its ending quote state for both possible start states: outside
quotes (`from_outside`) and inside (`from_inside`). One summary row per split is then enough to
resolve the start state of every split.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    format_string,
    instr,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.csv_text import ends_inside_quotes

_SPLIT_KEYS = ["file", "split"]


class ReadStrategy(IntEnum):
    """CSV read strategies, cheapest first. All that are valid for an input return the same rows."""

    BY_LINE = 0  # Spark's parser on each line
    BY_FILE = 1  # Spark's parser on each whole file
    BY_RECORD = 2  # `read_records`


def choose_read_strategy(spark: SparkSession, location: str) -> ReadStrategy:
    """Scan the files and choose the cheapest strategy that reads them correctly and in parallel.

    Line by line, Spark's parser mishandles quoted line breaks, embedded carriage returns and
    whitespace-only lines. On whole files, it alters carriage returns, misses unclosed quotes, and
    reads a large file in a single task.
    """
    line = col("value")
    has_cr = line.contains("\r")
    is_whitespace = (line < "!") & (line != "\r") & line.rlike(r"\A[\x00-\x20]++\z")
    has_embedded_cr = has_cr & (instr(line, "\r") < length(line))
    affects_state = col("from_outside") | ~col("from_inside")
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    fails_by_line = bool_or(col("from_outside") | is_whitespace | has_embedded_cr)
    # All quotes are closed if, in each split, the last line that can affect quote state opens none.
    may_be_unclosed = max_by("from_outside", when(affects_state, col("line_no")))
    fails_by_file = bool_or(has_cr | (col("file_size") > split_bytes)) | may_be_unclosed
    by_split = _read_lines(spark, location).groupBy(*_SPLIT_KEYS)
    splits = by_split.agg(fails_by_line.alias("line"), fails_by_file.alias("whole"))
    line_mode_fails, file_mode_fails = splits.agg(
        bool_or("line"), bool_or("whole")
    ).first()
    if not line_mode_fails:
        return ReadStrategy.BY_LINE
    return ReadStrategy.BY_RECORD if file_mode_fails else ReadStrategy.BY_FILE


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw `record` with its `file` and zero-based `record_no` within that file.

    A record ends at LF or CRLF outside quotes, and empty lines are skipped. A file with an unclosed
    quote fails the job. Lines are only ever aggregated per record.
    """
    text = col("value")
    lines = _accumulate_quote_state(
        _read_lines(spark, location), _SPLIT_KEYS, "line_no"
    )

    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no")
    in_quotes = _select_by_start_state("from_outside", "from_inside")
    record_offset = count_if(~in_quotes & ~col("is_empty")).over(
        _preceding_rows(split_window)
    )
    numbered = lines.join(_split_start_states(lines), _SPLIT_KEYS).withColumns(
        {
            "record_no": col("records_before") + record_offset,
            "is_piece": in_quotes
            | coalesce(lag(in_quotes).over(split_window), "starts_inside"),
        }
    )
    parts = sort_array(collect_list(struct("split", "line_no", text)))["value"]
    merged = (
        numbered.filter("is_piece")
        .groupBy("file", "record_no")
        .agg(array_join(parts, "\n"))
    )
    single_line = numbered.filter("NOT is_piece AND NOT is_empty").select(
        "file", "record_no", text
    )
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return single_line.union(merged).select("file", "record_no", record.alias("record"))


def _read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read all lines, with a `line_no` that increases monotonically within each split."""
    text = col("value")
    return spark.read.text(location, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        "_metadata.file_size",
        monotonically_increasing_id().alias("line_no"),
        text,
        text.isin("", "\r").alias("is_empty"),
        ends_inside_quotes(text, False).alias("from_outside"),
        ends_inside_quotes(text, True).alias("from_inside"),
    )


def _accumulate_quote_state(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Make `from_outside` and `from_inside` cumulative within each window partition.

    Each row is a transition that preserves the quote state, toggles it, or resets it to a constant.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    outside = col("from_outside")
    inside = col("from_inside")
    flipped = col("flipped")
    with_parity = df.withColumn(
        "flipped", count_if(outside & ~inside).over(window) % 2 == 1
    )
    reset = last(when(outside == inside, outside != flipped), ignorenulls=True).over(
        window
    )
    return with_parity.withColumns(
        {
            "from_outside": coalesce(reset, lit(False)) != flipped,
            "from_inside": coalesce(reset, lit(True)) != flipped,
        }
    )


def _split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's start state (`starts_inside`) and record offset (`records_before`)."""
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        max_by("from_outside", "line_no").alias("from_outside"),
        max_by("from_inside", "line_no").alias("from_inside"),
        count_if(expr("NOT (from_outside OR is_empty)")).alias("ends_from_outside"),
        count_if(expr("NOT (from_inside OR is_empty)")).alias("ends_from_inside"),
    )
    file_window = Window.partitionBy("file")
    is_unclosed = max_by("from_outside", "split").over(file_window)
    unclosed_error = raise_error(format_string("A quote is never closed in %s", "file"))
    starts_inside = lag("from_outside", default=False).over(
        file_window.orderBy("split")
    )
    start_states = _accumulate_quote_state(splits, ["file"], "split").withColumn(
        "starts_inside", when(is_unclosed, unclosed_error).otherwise(starts_inside)
    )
    record_count = F.sum(
        _select_by_start_state("ends_from_outside", "ends_from_inside")
    )
    offset = coalesce(
        record_count.over(_preceding_rows(file_window.orderBy("split"))), lit(0)
    )
    return start_states.select(
        *_SPLIT_KEYS, "starts_inside", offset.alias("records_before")
    )


def _select_by_start_state(if_outside: str, if_inside: str) -> Column:
    return when(col("starts_inside"), col(if_inside)).otherwise(col(if_outside))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
