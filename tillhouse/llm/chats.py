"""Render logged conversations for training, dropping those that are prefixes of longer ones.

Chat logs often store a new snapshot of a conversation after every turn. A rolling hash is computed
for every prefix, and an anti-join drops conversations whose full hash matches another's prefix.

Prefix sums and rendering both operate on parts with a bounded number of turns, so no task needs to
hold an entire conversation, regardless of its length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    md5,
    octet_length,
    replace,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.operators.skew import materialize_key_counts
from tillhouse.storage.scratch import materialize

TURNS_PER_PART = 4_096

_PART_KEY = ["conv_id", "part"]
_STANDARD_ROLES = ["system", "user", "assistant"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `start`, role, newline, text, `end` and newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        return concat(lit(self.start), self._defused(role), lit("\n"))

    def body(self, text: Column) -> Column:
        return concat(self._defused(text), lit(self.end + "\n"))

    def _defused(self, text: Column) -> Column:
        """Escape template markers with a zero-width space to prevent turn injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]}\u200b{marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render `turns` (`conv_id`, `turn`, `role`, `text`), dropping prefixes of other conversations.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`, the character
    ranges of the trained role's messages, including the end marker. A part covers `turns_per_part`
    turn numbers, so nearly every conversation fits in one row; for longer ones, concatenate the
    parts in order. Conversations are compared by their sequence of roles and texts, not by turn
    numbers. Among `n_copies` duplicates, the one with the lowest id is kept.

    Duplicate rows count once. Turns with the same number are ordered by role (system, user,
    assistant, others) and then by hash. A null turn number defaults to 0, a null role to "unknown"
    and a null text to empty. Rows with a null `conv_id` are dropped. Other columns are ignored.
    """
    turn_number = greatest("turn", lit(0)).cast("long")
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    precedence = -array_position(lit(_STANDARD_ROLES[::-1]), role)
    digest = unhex(md5(concat_ws(":", octet_length(role), role, text)))
    turns = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        call_function("div", turn_number, lit(turns_per_part)).alias("part"),
        struct(
            coalesce("turn", lit(0)).alias("turn"),
            precedence.alias("precedence"),
            digest.alias("digest"),
        ).alias("order"),
        role.alias("role"),
        text.alias("text"),
    )
    digests, hot_keys = materialize_key_counts(
        turns.groupBy(*_PART_KEY, "order").count(), "conv_id", "count"
    )
    # Shuffle the texts only once, unless a row has too many duplicates for a single task.
    partitioned = (turns.distinct() if hot_keys else turns).repartition(*_PART_KEY)
    return _render(
        partitioned.join(_drop_prefix_conversations(digests), _PART_KEY).distinct(),
        template,
    )


def _drop_prefix_conversations(digests: DataFrame) -> DataFrame:
    """Drop duplicate and prefix conversations; return the remaining part keys with `n_copies`."""
    numbered = _with_prefix_sum(digests, lit(1), "position")
    # A prefix hash is a sum of 96-bit terms, each of which depends on its turn's position.
    high, low = (xxhash64(lit(seed), "position", "order.digest") for seed in range(2))
    term = high.cast("decimal(19)") * 2**32 + shiftright(low, 32)
    terms = materialize(numbered.withColumn("term", term))

    prefix_hashes = (
        _with_prefix_sum(terms, col("term"), "hash").select("hash").distinct()
    )
    full_hashes = terms.groupBy("conv_id").agg(F.sum("term").alias("hash"))
    deduplicated = full_hashes.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    # Materialize, or the optimizer would push down the anti-join and send all copies to one task.
    retained = (
        materialize(deduplicated).join(prefix_hashes, "hash", "left_anti").drop("hash")
    )
    return materialize(terms.select(*_PART_KEY).distinct().join(retained, "conv_id"))


def _with_prefix_sum(turns: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add the sum of `value` over all preceding turns of the conversation, across parts."""
    totals = turns.groupBy(*_PART_KEY).agg(F.sum(value).alias("total"))
    part_offsets = totals.select(
        *_PART_KEY,
        _exclusive_prefix_sum(col("total"), ["conv_id"], "part").alias(output_col),
    )
    joined = turns.join(part_offsets, _PART_KEY)
    return joined.withColumn(
        output_col, col(output_col) + _exclusive_prefix_sum(value, _PART_KEY, "order")
    )


def _exclusive_prefix_sum(
    value: Column, partition_cols: list[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = template.header(col("role"))
    rendered = turns.withColumn("piece", concat(header, template.body(col("text"))))
    with_offsets = rendered.withColumn(
        "offset", _exclusive_prefix_sum(length("piece"), _PART_KEY, "order")
    )
    span = struct(
        (col("offset") + length(header)).alias("start"),
        (col("offset") + length("piece") - 1).alias("end"),
    )
    trained_spans = collect_list(when(col("role") == template.trained_role, span))
    sorted_turns = sort_array(collect_list(struct("offset", "piece")))
    return with_offsets.groupBy(*_PART_KEY).agg(
        count("*").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        array_join(sorted_turns["piece"], "").alias("text"),
        sort_array(trained_spans).alias("trained_spans"),
    )
